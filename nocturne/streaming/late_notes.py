"""Structured Streaming: audit how often late notes reshape reports.

A person's six-month blocks are laid back from the last night, so one late or
amended note can move all of them. Uploads count in arrival order. For each,
the first and last night of the people it touches are compared before and after,
and people whose bounds moved within known history get a row. The notes of a
micro-batch, the new bounds and the audit rows count together once it is done, so a
stop and restart changes nothing.

A micro-batch may bring any number of uploads. They are compared one by one, but in
the same few Spark jobs: every version of a note is current from one upload to another,
and a person's bounds after an upload are those of the versions current then.

The bounds of all people are kept as well, so that only the notes of touched people
are read again for a micro-batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from nocturne.operators import blocks as B
from nocturne.operators.numbering import number_rows
from nocturne.plans import consolidation as C
from nocturne.plans import uploads as U
from nocturne.session import WorkTables

BOUNDS_SCHEMA = T.StructType([
    T.StructField("Name", T.StringType()),
    T.StructField("first_date", T.DateType()),
    T.StructField("last_date", T.DateType()),
    T.StructField("uploaded_at", T.TimestampNTZType()),
    T.StructField("upload_id", T.LongType()),
])
IMPACT_SCHEMA = T.StructType([
    T.StructField("upload_id", T.LongType()),
    T.StructField("Name", T.StringType()),
    *[T.StructField(c, T.DateType()) for c in ("first_before", "first_after", "last_before", "last_after")],
    T.StructField("n_blocks_moved", T.LongType()),
])


def _span_blocks(size: int) -> Column:
    """The few blocks of places that make up valid_from to before valid_to.

    ``size`` is a power of two above every place. Block 1 holds all places, and block b
    is halved into blocks 2b and 2b + 1, down to single places."""
    start, end = F.col("valid_from") + size, F.coalesce("valid_to", F.lit(size)) + size
    blocks = []
    for level in range(size.bit_length()):
        low, high = F.shiftright(start + (2**level - 1), level), F.shiftright(end, level)
        blocks += [F.when((low < high) & (low % 2 == 1), low), F.when((low < high) & (high % 2 == 1), high - 1)]
    return F.explode(F.array_compact(F.array(*blocks)))


def bounds_at(spans: DataFrame, places: DataFrame, keys: list[str], size: int) -> DataFrame:
    """First and last date of the ``spans`` that hold at each of the ``places``.

    Spans are summed up per block of places, so that a place reads one row for each size
    of block and not every span that holds there."""
    bounds = [F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date")]
    summed = spans.select(*keys, "first_date", "last_date", _span_blocks(size).alias("_block"))
    around = F.explode(F.array(*[F.shiftright(F.col("place") + size, level) for level in range(size.bit_length())]))
    asked = places.select(*keys, "place", around.alias("_block"))
    found = asked.join(summed.groupBy(*keys, "_block").agg(*bounds), [*keys, "_block"], "left")
    return found.groupBy(*keys, "place").agg(*bounds)


def moved_people(changes: DataFrame, newest: DataFrame) -> DataFrame:
    """People whose first or last date changed to one before the newest date known until
    then, with the number of their earlier blocks that no longer exist.

    ``changes`` has a person's first_date and last_date at each place where they may have
    changed, and before the first one; ``newest`` has place and the newest date before it."""
    earlier = Window.partitionBy("Name").orderBy("place")
    pairs = changes.select(
        "place", "Name", F.lag("first_date").over(earlier).alias("first_before"), F.col("first_date").alias("first_after"),
        F.lag("last_date").over(earlier).alias("last_before"), F.col("last_date").alias("last_after"),
    )
    late = lambda bound: (F.col(f"{bound}_before") != F.col(f"{bound}_after")) & (F.col(f"{bound}_after") < F.col("newest"))
    moved = pairs.join(newest, "place").where(late("first") | late("last")).drop("newest")
    keys = ["place", "Name"]
    before, after = (
        B.blocks_between(moved.select(*keys, F.col(f"first_{x}").alias("first_date"), F.col(f"last_{x}").alias("last_date")), keys)
        for x in ("before", "after")
    )
    gone = before.join(after, [*keys, "block_start", "block_end"], "left_anti")
    gone = gone.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_blocks_moved"))
    return moved.join(gone, keys, "left").fillna(0, ["n_blocks_moved"])


class LateNoteAudit:
    """Note versions, people's bounds and audit rows under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = C.EpisodeStore(spark, root)
        self.steps = self.store.steps

    def impact(self) -> DataFrame:
        """The audit rows of all uploads."""
        return self.steps.read("impact", IMPACT_SCHEMA)

    def bounds(self) -> DataFrame:
        """First and last date of every person with episodes: Name, first_date, last_date."""
        latest = F.max_by(F.struct("first_date", "last_date"), F.struct("uploaded_at", "upload_id"))
        people = self.steps.read("bounds", BOUNDS_SCHEMA).groupBy("Name").agg(latest.alias("_b"))
        return people.select("Name", "_b.first_date", "_b.last_date").where("first_date is not null")

    def process_batch(self, batch: DataFrame, uploads: DataFrame) -> None:
        """Apply the uploads of a micro-batch that are not applied yet. All notes of
        an upload must come in one micro-batch."""
        arrived = batch.select("upload_id").distinct().join(self.store.applied_uploads(), "upload_id", "left_anti")
        with WorkTables(self.spark, "late-notes") as work:
            runs = work.table(U.runs_with_layout(uploads, "raw").join(arrived, "upload_id", "left_semi"))
            if count := runs.count():
                self._apply(work, C.parsed_versions(batch, runs), runs.select("upload_id", "uploaded_at"), count)

    def _apply(self, work: WorkTables, notes: DataFrame, runs: DataFrame, count: int) -> None:
        """Apply the ``notes`` of ``count`` uploads. An upload's place is its number in
        arrival order, from 1; place 0 is the time before all of them."""
        versions, step = self.store.versions(), self.steps.begin()
        order = work.table(number_rows(runs, [], ["uploaded_at", "upload_id"], "place"))
        arrived = self.steps.write("versions", step, notes)
        people = work.table(C.people_of(arrived, versions))
        touched = C.versions_of(people, versions.unionByName(arrived)).join(order.select("upload_id", "place"), "upload_id", "left")
        current = C.version_spans(touched, F.coalesce("place", F.lit(0))).where("_r.has_episode")
        night = F.to_date("_r.start_dt")
        spans = current.groupBy(F.col("_r.Name").alias("Name"), "valid_from", "valid_to").agg(
            F.min(night).alias("first_date"), F.max(night).alias("last_date")
        )
        spans = work.table(spans.join(people, "Name", "left_semi"))
        size = 2 ** count.bit_length()
        places = spans.select("Name", F.explode(F.array_compact(F.array("valid_from", "valid_to"))).alias("place"))
        changes = work.table(bounds_at(spans, places.distinct(), ["Name"], size))
        others = self.bounds().join(people, "Name", "left_anti").agg(F.max("last_date")).first()[0]
        before = order.select((F.col("place") - 1).alias("place"))
        newest = bounds_at(spans, before, [], size).select(
            (F.col("place") + 1).alias("place"), F.greatest("last_date", F.lit(others).cast("date")).alias("newest")
        )
        bounds = changes.join(order, "place")
        self.steps.write("bounds", step, bounds.select(*BOUNDS_SCHEMA.fieldNames()))
        impact = moved_people(changes, newest).join(order, "place")
        self.steps.write("impact", step, impact.select(*IMPACT_SCHEMA.fieldNames()))
        self.steps.finish(step, order.select("upload_id"))


def start_late_note_audit(spark: SparkSession, note_stream: DataFrame, uploads: DataFrame, root: str,
                          checkpoint: str) -> StreamingQuery:
    """Start the audit of a stream of note exports into ``root``; it ends when the stream has no more files."""
    audit = LateNoteAudit(spark, root)
    writer = note_stream.writeStream.foreachBatch(lambda batch, _: audit.process_batch(batch, uploads))
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
