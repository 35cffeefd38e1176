"""Jobs over a folder of input tables, one function per result.

Every function takes ``(spark, folder)``, reads the Parquet tables it needs
from ``folder`` and returns a lazy DataFrame; nothing is collected to the
driver. Library code below this layer takes DataFrames, so the same logic
runs on any source.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nocturne.operators import blocks as B
from nocturne.operators import labels as L
from nocturne.operators import notes as N
from nocturne.operators import people as PE
from nocturne.operators import report as R
from nocturne.operators.episodes import coerce_parsed
from nocturne.functions.columns import normalized_name
from nocturne.plans import audits as A
from nocturne.plans import charts as CH
from nocturne.plans import consolidation as C
from nocturne.plans import csv_files as CF
from nocturne.plans import outputs as O
from nocturne.plans import regularity as RG
from nocturne.plans import research as RS
from nocturne.plans import residents as RE
from nocturne.plans import unread as UN
from nocturne.plans import uploads as U
from nocturne.plans import wakefulness as W
from nocturne.sources import csv_bodies
from nocturne.sources import tables as T
from nocturne.session import fresh_path, materialize, spread
from nocturne.streaming import episode_upsert as S
from nocturne.sources.layout import detect_upload_layout as _detect

PERSON = U.PERSON


def _inputs(spark: SparkSession, folder: str):
    return T.uploads(spark, folder), T.note_exports(spark, folder), T.sleep_rows(spark, folder)


# ----------------------------------------------------------------------------
# Uploads and episodes
# ----------------------------------------------------------------------------

def detect_upload_layout(spark: SparkSession, folder: str) -> DataFrame:
    return _detect(T.uploads(spark, folder))


def normalize_names(spark: SparkSession, folder: str) -> DataFrame:
    n = T.note_exports(spark, folder).select(
        "upload_id", F.lit("note_exports").alias("source"), F.col("note_id").alias("row_ref"),
        normalized_name(F.col("resident_name")).alias("Name"),
    )
    r = T.sleep_rows(spark, folder).select(
        "upload_id", F.lit("sleep_rows").alias("source"), F.col("line_no").alias("row_ref"),
        normalized_name(F.col("name")).alias("Name"),
    )
    return n.unionByName(r)


def coerce_parsed_rows(spark: SparkSession, folder: str) -> DataFrame:
    return coerce_parsed(T.sleep_rows(spark, folder))


def load_raw_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Episodes of raw uploads, written to the work folder and read back."""
    up, notes, _ = _inputs(spark, folder)
    return materialize(spark, U.raw_episodes(up, notes), "raw-episodes")


def load_parsed_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Episodes of parsed uploads, written to the work folder and read back."""
    up, _, rows = _inputs(spark, folder)
    return materialize(spark, U.parsed_episodes(up, rows), "parsed-episodes")


def valid_episodes(spark: SparkSession, folder: str, corrected: bool = False) -> DataFrame:
    """All episodes, written to the work folder and read back."""
    return materialize(spark, U.valid_episodes(*_inputs(spark, folder), corrected=corrected), "episodes")


def _stored_episodes(spark: SparkSession, folder: str, corrected: bool = False) -> DataFrame:
    """Episodes written once to the work folder, for jobs that read them
    more than once (block bounds and block assignment)."""
    return valid_episodes(spark, folder, corrected)


# ----------------------------------------------------------------------------
# Note extraction (every note row, each with its upload's default year)
# ----------------------------------------------------------------------------

def _all_note_stages(spark: SparkSession, folder: str, corrected: bool = False) -> DataFrame:
    up, notes, _ = _inputs(spark, folder)
    return U.note_stages(notes, U.runs_with_layout(up, None), corrected)


def _note_fields(spark: SparkSession, folder: str) -> DataFrame:
    return N.extract_note_fields(spread(T.note_exports(spark, folder)))


def extract_note_dates(spark: SparkSession, folder: str) -> DataFrame:
    return _all_note_stages(spark, folder).select("upload_id", "note_id", F.col("date").alias("date_text"))


def extract_note_dates_corrected(spark: SparkSession, folder: str) -> DataFrame:
    return _all_note_stages(spark, folder, corrected=True).select(
        "upload_id", "note_id", F.col("date").alias("date_text")
    )


def extract_clock_times(spark: SparkSession, folder: str) -> DataFrame:
    return _note_fields(spark, folder).select(
        "upload_id", "note_id", "start_time", "start_ampm", "end_time", "end_ampm"
    )


def extract_interruption_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _note_fields(spark, folder).select("upload_id", "note_id", "interruptions")


def extract_stated_totals(spark: SparkSession, folder: str) -> DataFrame:
    return _note_fields(spark, folder).select("upload_id", "note_id", "hours", "minutes")


def extract_interruption_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return _note_fields(spark, folder).select(
        "upload_id", "note_id", "intr_start_mins_list", "intr_end_mins_list"
    )


def note_interruption_means(spark: SparkSession, folder: str) -> DataFrame:
    return N.with_mean_timestamps(_note_fields(spark, folder)).select(
        "upload_id", "note_id", "intr_start_mean_min", "intr_end_mean_min", "intr_start_mean_ts", "intr_end_mean_ts"
    )


def parse_notes(spark: SparkSession, folder: str) -> DataFrame:
    st = N.with_mean_timestamps(_all_note_stages(spark, folder))
    return st.select("upload_id", "note_id", "Name", *N.NOTE_FIELD_COLUMNS)


def build_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    return _all_note_stages(spark, folder).select(
        "upload_id", "note_id", F.col("start_built").alias("start_dt"), F.col("end_built").alias("end_dt")
    )


def roll_overnight(spark: SparkSession, folder: str) -> DataFrame:
    return _all_note_stages(spark, folder).select(
        "upload_id", "note_id", F.col("start_rolled").alias("start_dt"), F.col("end_rolled").alias("end_dt")
    )


def resolve_duration(spark: SparkSession, folder: str) -> DataFrame:
    return _all_note_stages(spark, folder).select("upload_id", "note_id", "duration_hr")


def interruption_events(spark: SparkSession, folder: str) -> DataFrame:
    return A.interruption_events(_note_fields(spark, folder))


def interruption_count_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return A.interruption_count_mismatch(_note_fields(spark, folder))


def duration_disagreements(spark: SparkSession, folder: str, tol_hr: float = 0.25) -> DataFrame:
    return A.duration_disagreements(_all_note_stages(spark, folder), tol_hr)


def note_parse_stats(spark: SparkSession, folder: str) -> DataFrame:
    up, notes, _ = _inputs(spark, folder)
    runs = U.runs_with_layout(up, "raw")
    return A.note_parse_stats(U.note_stages(notes, runs), runs)


# ----------------------------------------------------------------------------
# Future-date repair
# ----------------------------------------------------------------------------

def repair_future_dates(spark: SparkSession, folder: str, corrected: bool = False) -> DataFrame:
    r = A.repaired_dates(*_inputs(spark, folder), corrected=corrected)
    return r.select("upload_id", "source", "row_ref", F.col("start_after").alias("start_dt"),
                    F.col("end_after").alias("end_dt"))


def repair_future_dates_corrected(spark: SparkSession, folder: str) -> DataFrame:
    return repair_future_dates(spark, folder, corrected=True)


def future_date_repairs(spark: SparkSession, folder: str) -> DataFrame:
    return A.future_date_repairs(*_inputs(spark, folder))


def rejected_rows_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Rows without an episode, written to the work folder and read back."""
    return materialize(spark, A.rejected_rows_quarantine(*_inputs(spark, folder)), "quarantine")


def episode_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    up, notes, _ = _inputs(spark, folder)
    return A.episode_arrival_lag(up, notes)


# ----------------------------------------------------------------------------
# Blocks and report
# ----------------------------------------------------------------------------

def person_blocks(spark: SparkSession, folder: str) -> DataFrame:
    # Read once, so nothing is stored and interruptions are never computed.
    return B.person_blocks(U.valid_episodes(*_inputs(spark, folder)), PERSON)


def _assigned(spark: SparkSession, folder: str, corrected_assignment: bool = False) -> DataFrame:
    return U.assigned_episodes(_stored_episodes(spark, folder), PERSON, corrected_assignment)


def assign_blocks(spark: SparkSession, folder: str) -> DataFrame:
    return _assigned(spark, folder).select(
        "upload_id", "source", "row_ref", "Name", "block_index", "start_dt", "duration_hr"
    )


def assign_blocks_corrected(spark: SparkSession, folder: str) -> DataFrame:
    return _assigned(spark, folder, True).select(
        "upload_id", "source", "row_ref", "Name", "block_index", "start_dt", "duration_hr"
    )


def _report_partials(spark: SparkSession, folder: str) -> DataFrame:
    group = [*PERSON, "block_index", "block_start", "block_end"]
    p = R.block_partials(_assigned(spark, folder), group)
    return p.withColumn("avg_start_min", R.mean_start())


def _key_cols():
    return [*PERSON, "block_index"]


def block_means(spark: SparkSession, folder: str) -> DataFrame:
    return _report_partials(spark, folder).select(*_key_cols(), "n_episodes", "avg_hr", "avg_interruptions")


def block_mean_start(spark: SparkSession, folder: str) -> DataFrame:
    return _report_partials(spark, folder).select(*_key_cols(), "avg_start_min")


def block_mean_end(spark: SparkSession, folder: str) -> DataFrame:
    p = _report_partials(spark, folder)
    return p.select(*_key_cols(), R.mean_end(F.col("avg_start_min")).alias("avg_end_min"))


def block_interruption_means(spark: SparkSession, folder: str) -> DataFrame:
    p = _report_partials(spark, folder)
    m = R.pooled_means()
    return p.select(
        *_key_cols(), F.col("n_pool_start").cast("long"), F.col("n_pool_end").cast("long"),
        m["pool_start_min"].alias("pool_start_min"), m["pool_end_min"].alias("pool_end_min"),
    )


def block_interruption_fallback(spark: SparkSession, folder: str) -> DataFrame:
    p = _report_partials(spark, folder)
    m = R.final_interruption_means()
    return p.select(*_key_cols(), *[c.alias(k) for k, c in m.items()])


def block_trend(spark: SparkSession, folder: str) -> DataFrame:
    p = _report_partials(spark, folder)
    return p.select(*_key_cols(), *[c.alias(k) for k, c in R.trend().items()])


def block_span(spark: SparkSession, folder: str) -> DataFrame:
    p = _report_partials(spark, folder)
    return p.select(*_key_cols(), *[c.alias(k) for k, c in R.span().items()])


def block_report(spark: SparkSession, folder: str) -> DataFrame:
    return U.block_report(_stored_episodes(spark, folder))


def block_report_corrected(spark: SparkSession, folder: str) -> DataFrame:
    return U.block_report(_stored_episodes(spark, folder, corrected=True), corrected=True)


def block_series(spark: SparkSession, folder: str) -> DataFrame:
    # Stored without the values that no point shows, which are then never computed.
    points = U.valid_episodes(*_inputs(spark, folder)).select(*PERSON, "start_dt", "duration_hr")
    return R.block_series(U.assigned_episodes(materialize(spark, points, "episodes")))


def label_report(spark: SparkSession, folder: str) -> DataFrame:
    return L.label_report(block_report(spark, folder))


def label_report_corrected(spark: SparkSession, folder: str) -> DataFrame:
    return L.label_report(block_report(spark, folder), corrected=True).select(
        *PERSON, "block_index", "hr_label"
    )


def approx_block_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return R.block_duration_quantiles(_assigned(spark, folder), PERSON)


def person_overall_means(spark: SparkSession, folder: str) -> DataFrame:
    return R.person_overall_means(valid_episodes(spark, folder), PERSON)


# ----------------------------------------------------------------------------
# People and outputs
# ----------------------------------------------------------------------------

def person_roster(spark: SparkSession, folder: str) -> DataFrame:
    return PE.person_roster(valid_episodes(spark, folder))


def report_manifest(spark: SparkSession, folder: str) -> DataFrame:
    eps = _stored_episodes(spark, folder)
    return PE.report_manifest(eps, U.block_report(eps))


def report_listing(spark: SparkSession, folder: str) -> DataFrame:
    return PE.report_listing(report_manifest(spark, folder))


def slug_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return PE.slug_collisions(valid_episodes(spark, folder))


def name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return PE.name_variants(valid_episodes(spark, folder))


def duplicate_episodes(spark: SparkSession, folder: str) -> DataFrame:
    return A.duplicate_episodes(valid_episodes(spark, folder))


def upload_summary(spark: SparkSession, folder: str) -> DataFrame:
    up, notes, rows = _inputs(spark, folder)
    eps = _stored_episodes(spark, folder)
    return A.upload_summary(up, notes, rows, eps, U.block_report(eps))


def approx_people_per_upload(spark: SparkSession, folder: str) -> DataFrame:
    return R.approx_people(valid_episodes(spark, folder), "upload_id")


# ----------------------------------------------------------------------------
# Raw CSV file bodies
# ----------------------------------------------------------------------------

def read_csv_uploads(spark: SparkSession, folder: str) -> DataFrame:
    return csv_bodies.read_csv_uploads(T.csv_files(spark, folder))


def csv_file_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Episodes of uploaded CSV files, written to the work folder and read back."""
    return materialize(spark, CF.csv_file_episodes(T.csv_files(spark, folder)), "csv-file-episodes")


def csv_file_block_report(spark: SparkSession, folder: str) -> DataFrame:
    return CF.csv_file_block_report(T.csv_files(spark, folder))


def csv_folder_block_report(spark: SparkSession, folder: str) -> DataFrame:
    """Block report of the CSV files lying in ``folder``, each with its modification time as upload date."""
    return CF.csv_folder_block_report(csv_bodies.read_csv_files(spark, folder))


# ----------------------------------------------------------------------------
# Written outputs (each run writes to a fresh folder under the work folder)
# ----------------------------------------------------------------------------

def upload_sleep_reports(spark: SparkSession, folder: str) -> DataFrame:
    return O.upload_sleep_reports(spark, *_inputs(spark, folder), fresh_path(spark, "sleep-reports"))


def _written_reports(spark: SparkSession, folder: str) -> str:
    """Folder of a new job with the reports of every person."""
    job_dir = fresh_path(spark, "person-reports")
    episodes_path = os.path.join(job_dir, "episodes")
    O.write_episodes(valid_episodes(spark, folder), episodes_path)
    episodes = spark.read.parquet(episodes_path)
    O.write_failures(T.uploads(spark, folder), episodes, os.path.join(job_dir, "failures"))
    O.write_person_reports(episodes, job_dir)
    return job_dir


def write_person_reports(spark: SparkSession, folder: str) -> DataFrame:
    return O.read_series(spark, _written_reports(spark, folder))


def fetch_person_report(spark: SparkSession, folder: str, upload_id: int | None = None,
                        name: str | None = None, job_dir: str | None = None) -> DataFrame:
    """Read back one person's written report from the finished job in
    ``job_dir``; without one, the reports are written first. Without a person
    given, the person with the most report blocks (then lowest upload id and
    name) is fetched."""
    job_dir = job_dir or _written_reports(spark, folder)
    if upload_id is None or name is None:
        manifest = O.read_manifest(spark, os.path.join(job_dir, "manifest"))
        top = manifest.orderBy(F.col("n_blocks").desc(), "upload_id", "Name").select("upload_id", "Name").first()
        upload_id, name = (top["upload_id"], top["Name"]) if top else (None, None)
    return O.fetch_person_report(spark, job_dir, upload_id, name)


def fetch_job_reports(spark: SparkSession, folder: str, upload_id: int | None = None,
                      job_dir: str | None = None) -> DataFrame:
    """Everybody's report of one upload (all by default) from the finished job in
    ``job_dir``; without one, the reports are written first."""
    return O.fetch_job_reports(spark, job_dir or _written_reports(spark, folder), upload_id)


def person_chart_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Everybody's sleep charts as PDF files, written to a new job folder and read back."""
    return CH.write_charts(valid_episodes(spark, folder), fresh_path(spark, "charts"))


def export_parsed_episodes(spark: SparkSession, folder: str) -> DataFrame:
    up = T.uploads(spark, folder)
    job_dir = fresh_path(spark, "parsed-export")
    episodes_path = os.path.join(job_dir, "episodes")
    O.write_episodes(valid_episodes(spark, folder), episodes_path)
    return O.export_parsed_episodes(spark, up, spark.read.parquet(episodes_path), os.path.join(job_dir, "csv"))


# ----------------------------------------------------------------------------
# Residents over all uploads
# ----------------------------------------------------------------------------

def _resident_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return materialize(spark, RE.resident_candidates(*_inputs(spark, folder)), "resident-candidates")


def resident_history_report(spark: SparkSession, folder: str) -> DataFrame:
    """One block report per resident over both layouts and all spellings of the name."""
    candidates = _resident_candidates(spark, folder)
    counted = materialize(spark, RE.counted_episodes(candidates), "resident-episodes")
    return RE.resident_report(candidates, counted)


def unrecorded_nights(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of nights missing from each resident's history."""
    return RE.unrecorded_nights(RE.counted_episodes(_resident_candidates(spark, folder)))


def night_wakefulness_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """Most residents awake at the same moment of each night."""
    up, notes, _ = _inputs(spark, folder)
    return W.night_wakefulness_peaks(C.consolidated_episodes(up, notes))


def sleep_regularity(spark: SparkSession, folder: str) -> DataFrame:
    """How alike each person's days are, block by block."""
    return RG.sleep_regularity(_stored_consolidated(spark, folder))


def research_sleep_export(spark: SparkSession, folder: str, key: bytes | None = None) -> DataFrame:
    """All residents' sleep histories under code names and moved dates, written and read back.

    Exports with the same secret ``key`` fit together. Without one, a new random key is
    used and forgotten, so nobody can link the subjects to names or to another export."""
    counted = RE.counted_episodes(RE.resident_candidates(*_inputs(spark, folder)))
    return materialize(spark, RS.research_export(counted, key or secrets.token_bytes(32)), "research-export")


# ----------------------------------------------------------------------------
# Across uploads: latest versions, incremental and streaming maintenance
# ----------------------------------------------------------------------------

def latest_note_versions(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Merge the notes of every accepted raw upload into a notes table keyed
    by note_id (a new one under the work folder unless given) and return it.
    Uploads already merged into the table are skipped, so a rerun leaves it
    unchanged."""
    up, notes, _ = _inputs(spark, folder)
    store = C.NoteVersionStore(spark, store_root or fresh_path(spark, "note-versions"))
    store.merge_uploads(up, notes)
    return store.current()


def consolidated_episodes(spark: SparkSession, folder: str) -> DataFrame:
    up, notes, _ = _inputs(spark, folder)
    return C.consolidated_episodes(up, notes)


def _stored_consolidated(spark: SparkSession, folder: str) -> DataFrame:
    return materialize(spark, consolidated_episodes(spark, folder), "consolidated-episodes")


def consolidated_block_report(spark: SparkSession, folder: str) -> DataFrame:
    return U.block_report(_stored_consolidated(spark, folder), keys=("Name",))


def episode_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every state of every night with the time over which it was current, written and read back."""
    up, notes, _ = _inputs(spark, folder)
    versions = C.parsed_versions(notes, U.runs_with_layout(up, "raw"))
    return materialize(spark, C.episode_history(versions), "episode-history")


def unread_note_formats(spark: SparkSession, folder: str) -> DataFrame:
    """Shapes of dates and times that cost notes their episode."""
    up, notes, _ = _inputs(spark, folder)
    return UN.unread_note_formats(up, notes)


def incremental_episode_merge(spark: SparkSession, folder: str, store_root: str | None = None,
                              batch_size: int | None = None) -> DataFrame:
    """Apply every accepted raw upload in arrival order into a maintained table
    (a new one under the work folder unless given)."""
    up, notes, _ = _inputs(spark, folder)
    store = C.EpisodeStore(spark, store_root or fresh_path(spark, "episode-store"))
    return C.incremental_episode_merge(spark, up, notes, store, batch_size=batch_size)


def _run_stream(spark: SparkSession, folder: str, reports: bool = True) -> S.StreamingReports:
    """Stream all note exports. A micro-batch holds enough files to keep every core busy."""
    up = T.uploads(spark, folder)
    schema = T.note_exports(spark, folder).schema
    stream = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", 4 * spark.sparkContext.defaultParallelism)
        # As a pattern, the path may be a file as well as a folder of part files.
        .parquet(T.table_path(folder, "note_exports").removesuffix(".parquet") + "[.]parquet")
    )
    root = fresh_path(spark, "streaming-reports")
    query = S.start_upsert_stream(spark, stream, up, root, os.path.join(root, "checkpoint"), reports=reports)
    query.awaitTermination()
    return S.StreamingReports(spark, root)


def streaming_episode_upsert(spark: SparkSession, folder: str) -> DataFrame:
    return _run_stream(spark, folder, reports=False).store.current()


def streaming_block_report(spark: SparkSession, folder: str) -> DataFrame:
    return _run_stream(spark, folder).report()


# Reference SQL for the name key over tables named ``note_exports`` and
# ``sleep_rows``: NULL becomes 'Individual', outer whitespace of the Unicode
# whitespace set goes.
NORMALIZED_NAMES_SQL = r"""
SELECT upload_id, 'note_exports' AS source, note_id AS row_ref,
       CASE WHEN resident_name IS NULL THEN 'Individual'
            ELSE regexp_replace(resident_name, '^[\s\x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END AS Name
FROM note_exports
UNION ALL
SELECT upload_id, 'sleep_rows', line_no,
       CASE WHEN name IS NULL THEN 'Individual'
            ELSE regexp_replace(name, '^[\s\x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END
FROM sleep_rows
"""


def block_to_block_changes(spark: SparkSession, folder: str) -> DataFrame:
    """How each person's sleep moved from one six-month block to the next."""
    return R.block_to_block_changes(block_report(spark, folder), PERSON)
