"""The per-upload charting job: uploads to episodes to block reports.

Each upload is its own run. Its layout decides the path: raw uploads read
their free-text notes, parsed uploads their typed lines; rejected uploads
contribute nothing. The run's "today" (``as_of``) is the upload date, and its
default year for notes without one is that date's year.

Plan shape: note extraction is a narrow stage over ``note_exports`` and only
its compact output is joined to the (small) per-upload run table, so the
note text is never shuffled. Episodes of both layouts are unioned, then one
grouped min/max gives the block bounds, one range join attaches blocks and
one grouped aggregation gives the report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nocturne.operators import blocks as B
from nocturne.operators import episodes as E
from nocturne.operators import notes as N
from nocturne.operators import report as R
from nocturne.session import spread
from nocturne.sources.layout import upload_runs

PERSON = ("upload_id", "Name")

VALID_COLUMNS = (
    "upload_id", "source", "row_ref", "Name", "start_dt", "end_dt", "duration_hr", "interruptions",
    "intr_start_mins_list", "intr_end_mins_list", "intr_start_mean_min", "intr_end_mean_min",
)


def runs_with_layout(uploads: DataFrame, layout: str | None) -> DataFrame:
    runs = upload_runs(uploads)
    if layout is not None:
        runs = runs.where(F.col("layout") == layout)
    return runs


def _run_columns(runs: DataFrame) -> DataFrame:
    return runs.select("upload_id", "uploaded_at", "layout", "error", "as_of", "default_year")


def note_stages(notes: DataFrame, runs: DataFrame, corrected: bool = False, how: str = "inner",
                keep_extra: tuple[str, ...] = (), whole_nights: bool | None = None) -> DataFrame:
    """Every note row with its fields and each intermediate value of the raw path.

    Columns added along the way: ``date`` (M/D/YYYY), ``start_dt`` and
    ``end_dt`` as built from the note (``start_built``/``end_built``), after
    the overnight rollover (``start_rolled``/``end_rolled``), ``duration_hr``,
    and the repaired ``start_dt``/``end_dt``. ``corrected`` reads date ranges by
    their evident intent; ``whole_nights`` (as ``corrected`` unless given) makes
    the repair move a night's start and end together.
    """
    fields = N.extract_note_fields(spread(notes), keep=("upload_id", "note_id", *keep_extra))
    j = fields.join(_run_columns(runs), "upload_id", how)
    year = N.date_year(F.col("default_year"), corrected)
    j = j.withColumn("date", N.date_text(year))
    j = E.build_timestamps(j, year)
    j = j.withColumns({"start_built": F.col("start_dt"), "end_built": F.col("end_dt")})
    j = E.with_rollover(j)
    j = j.withColumns({"start_rolled": F.col("start_dt"), "end_rolled": F.col("end_dt")})
    j = E.with_duration(j)
    return E.with_future_repair(j, F.col("as_of"), corrected if whole_nights is None else whole_nights)


def raw_episodes(uploads: DataFrame, notes: DataFrame, corrected: bool = False) -> DataFrame:
    """Episodes of accepted raw-layout uploads, one per note row that yields
    a start and a duration (repeated rows repeat)."""
    stages = note_stages(notes, runs_with_layout(uploads, "raw"), corrected)
    # Selected first, so that values which no episode holds are never computed.
    return E.keep_valid(stages.select(
        "upload_id", "note_id", "Name", "start_dt", "end_dt", "duration_hr",
        F.col("interruptions").cast("double").alias("interruptions"),
        "intr_start_mins_list", "intr_end_mins_list", "intr_start_mean_min", "intr_end_mean_min",
    ))


def parsed_stages(rows: DataFrame, runs: DataFrame, corrected: bool = False, how: str = "inner") -> DataFrame:
    """Every parsed line, typed, with its values before (``start_before``,
    ``end_before``) and after the future-date repair."""
    typed = rows.select(
        "upload_id", "line_no",
        *[F.col(c).alias(f"_raw_{c}") for c in ("intr_start_mean_min", "intr_end_mean_min", "unit", "details")],
        "name", "start_dt", "end_dt", "duration_hr", "interruptions",
        "intr_start_mean_min", "intr_end_mean_min",
    )
    coerced = E.coerce_parsed(
        spread(typed),
        keep=("upload_id", "line_no", "_raw_intr_start_mean_min", "_raw_intr_end_mean_min", "_raw_unit", "_raw_details"),
    )
    j = coerced.join(_run_columns(runs), "upload_id", how)
    j = j.withColumns({"start_before": F.col("start_dt"), "end_before": F.col("end_dt")})
    return E.with_future_repair(j, F.col("as_of"), corrected)


def parsed_episodes(uploads: DataFrame, rows: DataFrame, corrected: bool = False) -> DataFrame:
    """Episodes of accepted parsed-layout uploads; extra columns pass through
    as text. Duration is trusted as typed."""
    stages = parsed_stages(rows, runs_with_layout(uploads, "parsed"), corrected)
    return E.keep_valid(stages).select(
        "upload_id", "line_no", "Name", "start_dt", "end_dt", "duration_hr", "interruptions",
        F.col("_raw_intr_start_mean_min").alias("intr_start_mean_min"),
        F.col("_raw_intr_end_mean_min").alias("intr_end_mean_min"),
        F.col("_raw_unit").alias("unit"),
        F.col("_raw_details").alias("details"),
    )


def typed_parsed_episodes(uploads: DataFrame, rows: DataFrame, corrected: bool = False) -> DataFrame:
    """Episodes of accepted parsed-layout uploads in the shape of :func:`valid_episodes`."""
    stages = parsed_stages(rows, runs_with_layout(uploads, "parsed"), corrected)
    return E.keep_valid(stages).select(
        "upload_id", F.lit("sleep_rows").alias("source"), F.col("line_no").alias("row_ref"),
        "Name", "start_dt", "end_dt", "duration_hr", "interruptions",
        F.lit(None).cast("array<int>").alias("intr_start_mins_list"),
        F.lit(None).cast("array<int>").alias("intr_end_mins_list"),
        "intr_start_mean_min", "intr_end_mean_min",
    )


def valid_episodes(uploads: DataFrame, notes: DataFrame, rows: DataFrame, corrected: bool = False) -> DataFrame:
    """The unified episodes table of every accepted upload, both layouts."""
    raw = raw_episodes(uploads, notes, corrected).select(
        "upload_id", F.lit("note_exports").alias("source"), F.col("note_id").alias("row_ref"),
        *VALID_COLUMNS[3:],
    )
    return raw.unionByName(typed_parsed_episodes(uploads, rows, corrected))


def block_report(episodes: DataFrame, keys=PERSON, corrected: bool = False) -> DataFrame:
    """One report row per person and non-empty six-month block."""
    blocks = B.person_blocks(episodes, keys)
    assigned = B.assign_blocks(episodes, blocks, keys, corrected)
    return R.block_report_from_assigned(assigned, keys)


def assigned_episodes(episodes: DataFrame, keys=PERSON, corrected: bool = False) -> DataFrame:
    blocks = B.person_blocks(episodes, keys)
    return B.assign_blocks(episodes, blocks, keys, corrected)

