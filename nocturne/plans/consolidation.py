"""One current episode per note across all uploads.

The same note can be exported again in a later upload, unchanged or amended.
Its latest version is the row with the greatest ``revised_at`` (missing counts
as oldest), then the greatest upload time, then the greatest upload id. Each
version is parsed with its own upload's date parameters.

Every row is parsed first, so that only compact rows and no note text are shuffled.
Picking the latest version is then a grouped ``max_by`` on the version key, with
partial aggregation before the shuffle. It gives the same result in any order and
however often a row is applied. The maintained tables build on that: an upload only
adds its own versions, and readers pick the latest ones.
"""

from __future__ import annotations

from itertools import islice
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nocturne.plans import uploads as U
from nocturne.plans.steps import StepTables

NOTE_COLUMNS = ("note_id", "upload_id", "resident_name", "progress_note", "note_type", "written_at", "revised_at")
EPISODE_OUT = (
    "upload_id", "note_id", "Name", "start_dt", "end_dt", "duration_hr", "interruptions",
    "intr_start_mins_list", "intr_end_mins_list", "intr_start_mean_min", "intr_end_mean_min",
)

#: Most steps in which a backlog of uploads is applied, however long it is.
BACKLOG_STEPS = 8


def _oldest() -> Column:
    return F.lit("0001-01-01 00:00:00").cast("timestamp_ntz")


def version_key(revised_at: Column, uploaded_at: Column, upload_id: Column) -> Column:
    """Orderable key: later revisions win, then later uploads, then larger ids."""
    return F.struct(
        revised_at.isNotNull().alias("revised"),
        F.coalesce(revised_at, _oldest()).alias("revised_at"),
        uploaded_at.alias("uploaded_at"),
        upload_id.alias("upload_id"),
    )


def raw_note_rows(uploads: DataFrame, notes: DataFrame) -> DataFrame:
    """Note rows of uploads accepted with the raw layout, with their upload time."""
    runs = U.runs_with_layout(uploads, "raw").select("upload_id", "uploaded_at")
    return notes.select(*NOTE_COLUMNS).join(runs, "upload_id")


def latest_note_versions(uploads: DataFrame, notes: DataFrame) -> DataFrame:
    """One row per note_id: its latest version, the number of input rows
    (exact repeats included) and of distinct texts (NULL counts as one)."""
    rows = raw_note_rows(uploads, notes)
    key = version_key(F.col("revised_at"), F.col("uploaded_at"), F.col("upload_id"))
    latest = F.max_by(F.struct(*[F.col(c) for c in NOTE_COLUMNS if c != "note_id"]), key)
    g = rows.groupBy("note_id").agg(
        latest.alias("_v"),
        F.count(F.lit(1)).alias("n_rows"),
        F.size(F.collect_set(F.xxhash64("progress_note"))).cast("long").alias("n_versions"),
    )
    return g.select("note_id", *[F.col(f"_v.{c}").alias(c) for c in NOTE_COLUMNS if c != "note_id"],
                    "n_rows", "n_versions")


def consolidated_episodes(uploads: DataFrame, notes: DataFrame) -> DataFrame:
    """One current episode per note whose latest version yields one."""
    return current_episodes(note_candidates(notes, U.runs_with_layout(uploads, "raw")))


def consolidated_block_report(uploads: DataFrame, notes: DataFrame) -> DataFrame:
    """Block reports per person (by Name alone) over the consolidated episodes."""
    return U.block_report(consolidated_episodes(uploads, notes), keys=("Name",))


# ----------------------------------------------------------------------------
# Maintained episodes table
# ----------------------------------------------------------------------------

STATE_SCHEMA = T.StructType([
    T.StructField("note_id", T.LongType()),
    T.StructField("vkey", T.StructType([
        T.StructField("revised", T.BooleanType()),
        T.StructField("revised_at", T.TimestampNTZType()),
        T.StructField("uploaded_at", T.TimestampNTZType()),
        T.StructField("upload_id", T.LongType()),
    ])),
    T.StructField("has_episode", T.BooleanType()),
    T.StructField("upload_id", T.LongType()),
    T.StructField("Name", T.StringType()),
    T.StructField("start_dt", T.TimestampNTZType()),
    T.StructField("end_dt", T.TimestampNTZType()),
    T.StructField("duration_hr", T.DoubleType()),
    T.StructField("interruptions", T.DoubleType()),
    T.StructField("intr_start_mins_list", T.ArrayType(T.IntegerType())),
    T.StructField("intr_end_mins_list", T.ArrayType(T.IntegerType())),
    T.StructField("intr_start_mean_min", T.IntegerType()),
    T.StructField("intr_end_mean_min", T.IntegerType()),
])


def parsed_versions(notes_with_runs: DataFrame, runs: DataFrame) -> DataFrame:
    """Every note row as a state row, with its version key and episode, if any."""
    stages = U.note_stages(notes_with_runs, runs, keep_extra=("revised_at",))
    valid = F.col("start_dt").isNotNull() & F.col("duration_hr").isNotNull()
    return stages.select(
        "note_id",
        version_key(F.col("revised_at"), F.col("uploaded_at"), F.col("upload_id")).alias("vkey"),
        valid.alias("has_episode"),
        "upload_id", "Name", "start_dt", "end_dt", "duration_hr",
        F.col("interruptions").cast("double").alias("interruptions"),
        "intr_start_mins_list", "intr_end_mins_list", "intr_start_mean_min", "intr_end_mean_min",
    )


def note_candidates(notes_with_runs: DataFrame, runs: DataFrame) -> DataFrame:
    """State rows of arriving notes: one per note_id, its latest version among them."""
    return merge_state(parsed_versions(notes_with_runs, runs))


def merge_state(rows: DataFrame) -> DataFrame:
    """Keep, per note_id, the row with the greatest version key."""
    cols = [c for c in STATE_SCHEMA.fieldNames() if c != "note_id"]
    g = rows.groupBy("note_id").agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("vkey")).alias("_r"))
    return g.select("note_id", *[F.col(f"_r.{c}").alias(c) for c in cols])


def current_episodes(state: DataFrame) -> DataFrame:
    return state.where(F.col("has_episode")).select(*EPISODE_OUT)


def version_spans(versions: DataFrame, arrival: Column) -> DataFrame:
    """When each version (``_r``) of a note was current, by the ``arrival`` of its upload.

    A version is current from its arrival (``valid_from``) until a newer one arrives
    (``valid_to``, NULL until then), whether or not that one gives an episode. Versions
    that arrive after a newer one never count. The windows hold the versions of one note,
    at most one for each arrival."""
    cols = [c for c in versions.columns if c != "note_id"]
    newest = F.max_by(F.struct(*cols), "vkey").alias("_r")
    arrived = versions.groupBy("note_id", arrival.alias("valid_from")).agg(newest)
    in_order = Window.partitionBy("note_id").orderBy("valid_from")
    before = F.max("_r.vkey").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    current = arrived.withColumn("_before", before).where("_before is null or _r.vkey > _before")
    return current.withColumn("valid_to", F.lead("valid_from").over(in_order))


def episode_history(versions: DataFrame) -> DataFrame:
    """Every version of :func:`parsed_versions` that was current at some time and gave an
    episode, with the upload times between which it was current."""
    return version_spans(versions, F.col("vkey.uploaded_at")).where("_r.has_episode").select(
        "note_id", "valid_from", "valid_to", *[F.col(f"_r.{c}").alias(c) for c in EPISODE_OUT if c != "note_id"]
    )


class EpisodeStore:
    """A maintained episodes table keyed by note_id, under ``root``.

    Applying an upload writes only the episodes of its own notes; the current
    episode of a note is the latest version among all applied ones."""

    def __init__(self, spark: SparkSession, root: str):
        self.steps = StepTables(spark, root)

    def applied_uploads(self) -> DataFrame:
        return self.steps.done().select(F.col("key").alias("upload_id")).distinct()

    def versions(self) -> DataFrame:
        return self.steps.read("versions", STATE_SCHEMA)

    def apply(self, candidates: DataFrame, applied: DataFrame) -> None:
        """Add candidate rows and record the uploads in ``applied`` (one column, their ids)."""
        step = self.steps.begin()
        self.steps.write("versions", step, candidates)
        self.steps.finish(step, applied)

    def current(self) -> DataFrame:
        return current_episodes(merge_state(self.versions()))


def versions_of(people: DataFrame, versions: DataFrame) -> DataFrame:
    """All versions of the notes that ever bore the name of some people (column ``Name``)."""
    notes = versions.join(people, "Name", "left_semi").select("note_id").distinct()
    return versions.join(notes, "note_id", "left_semi")


def episodes_of(people: DataFrame, versions: DataFrame) -> DataFrame:
    """Current episodes of some people (column ``Name``)."""
    merged = merge_state(versions_of(people, versions))
    return current_episodes(merged).join(people, "Name", "left_semi")


def people_of(arrived: DataFrame, versions: DataFrame) -> DataFrame:
    """Distinct names of arrived notes and of their earlier ``versions``."""
    earlier = versions.join(arrived.select("note_id").distinct(), "note_id", "left_semi")
    return arrived.select("Name").unionByName(earlier.select("Name")).distinct()


def incremental_episode_merge(spark: SparkSession, uploads: DataFrame, notes: DataFrame, store: EpisodeStore,
                              batch_size: int | None = None, max_batches: int | None = None) -> DataFrame:
    """Apply accepted raw uploads in arrival order (uploaded_at, upload_id),
    ``batch_size`` uploads per committed step, skipping uploads the store has
    already applied. Each step reads the notes table, so by default a long backlog
    is split into at most ``BACKLOG_STEPS`` steps; a short one takes one upload a
    step. Stopping after ``max_batches`` steps and calling again
    resumes at the first unapplied upload. Returns the maintained table."""
    runs = U.runs_with_layout(uploads, "raw")
    pending = runs.join(store.applied_uploads(), "upload_id", "left_anti").orderBy("uploaded_at", "upload_id")
    batch_size = batch_size or max(1, ceil(pending.count() / BACKLOG_STEPS))
    ids = (r["upload_id"] for r in pending.select("upload_id").toLocalIterator())
    done = 0
    while (max_batches is None or done < max_batches) and (batch := list(islice(ids, batch_size))):
        own = F.col("upload_id").isin(batch)
        store.apply(note_candidates(notes.where(own), runs.where(own)), runs.where(own).select("upload_id"))
        done += 1
    return store.current()


# ----------------------------------------------------------------------------
# Maintained notes table (latest version per note)
# ----------------------------------------------------------------------------

NOTES_STATE_SCHEMA = T.StructType([
    T.StructField("note_id", T.LongType()),
    T.StructField("vkey", STATE_SCHEMA["vkey"].dataType),
    T.StructField("upload_id", T.LongType()),
    T.StructField("resident_name", T.StringType()),
    T.StructField("progress_note", T.StringType()),
    T.StructField("note_type", T.StringType()),
    T.StructField("written_at", T.TimestampNTZType()),
    T.StructField("revised_at", T.TimestampNTZType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("text_hashes", T.ArrayType(T.LongType())),
])


def note_version_partials(rows: DataFrame) -> DataFrame:
    """Per note_id of the given note rows (with ``uploaded_at``): the latest
    version, the row count and the set of text hashes."""
    key = version_key(F.col("revised_at"), F.col("uploaded_at"), F.col("upload_id"))
    cols = [c for c in NOTE_COLUMNS if c != "note_id"]
    g = rows.groupBy("note_id").agg(
        F.max_by(F.struct(key.alias("vkey"), *[F.col(c) for c in cols]), key).alias("_v"),
        F.count(F.lit(1)).alias("n_rows"),
        F.array_sort(F.collect_set(F.xxhash64("progress_note"))).alias("text_hashes"),
    )
    return g.select("note_id", "_v.vkey", *[F.col(f"_v.{c}").alias(c) for c in cols], "n_rows", "text_hashes")


def merge_note_versions(parts: DataFrame) -> DataFrame:
    """Combine partial rows per note_id: latest by version key, counts added,
    hash sets united."""
    cols = [c for c in NOTES_STATE_SCHEMA.fieldNames() if c not in ("note_id", "n_rows", "text_hashes")]
    g = parts.groupBy("note_id").agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("vkey")).alias("_v"),
        F.sum("n_rows").alias("n_rows"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("text_hashes")))).alias("text_hashes"),
    )
    return g.select("note_id", *[F.col(f"_v.{c}").alias(c) for c in cols], "n_rows", "text_hashes")


def note_versions_view(state: DataFrame) -> DataFrame:
    return state.select(
        *NOTE_COLUMNS, "n_rows", F.size("text_hashes").cast("long").alias("n_versions")
    )


class NoteVersionStore:
    """The latest version of every note, kept like the episodes of
    :class:`EpisodeStore`. Uploads that were merged before are skipped, so a
    rerun leaves the table unchanged."""

    def __init__(self, spark: SparkSession, root: str):
        self.steps = StepTables(spark, root)

    def merge_uploads(self, uploads: DataFrame, notes: DataFrame) -> None:
        """Merge the notes of all accepted raw uploads that are not merged yet, in one step."""
        merged = self.steps.done().select(F.col("key").alias("upload_id"))
        todo = U.runs_with_layout(uploads, "raw").select("upload_id").join(merged, "upload_id", "left_anti")
        if todo.isEmpty():
            return
        rows = raw_note_rows(uploads, notes).join(todo, "upload_id", "left_semi")
        step = self.steps.begin()
        self.steps.write("versions", step, note_version_partials(rows))
        self.steps.finish(step, todo)

    def current(self) -> DataFrame:
        return note_versions_view(merge_note_versions(self.steps.read("versions", NOTES_STATE_SCHEMA)))
