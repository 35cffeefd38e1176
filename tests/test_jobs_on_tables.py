"""Laws that tie the jobs together, checked on the small sample tables.

Incremental and streaming maintenance must converge to the batch
consolidation; quarantined and valid rows must account for every input row;
written outputs must read back as computed.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from nocturne.plans import consolidation as C
from nocturne.plans import jobs
from nocturne.session import fresh_path
from nocturne.sources import csv_bodies as CB
from nocturne.sources import tables as T


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _rows(df, cols):
    out = []
    for r in df.select(*cols).collect():
        out.append(tuple(round(v, 9) if isinstance(v, float) else (tuple(v) if isinstance(v, list) else v)
                         for v in r))
    return sorted(out, key=repr)


EP_COLS = ["note_id", "upload_id", "Name", "start_dt", "end_dt", "duration_hr", "interruptions",
           "intr_start_mins_list", "intr_end_mins_list", "intr_start_mean_min", "intr_end_mean_min"]


def test_incremental_equals_consolidated_and_resumes(spark, folder):
    up, notes = T.uploads(spark, folder), T.note_exports(spark, folder)
    expected = _rows(C.consolidated_episodes(up, notes), EP_COLS)
    root = fresh_path(spark, "store-test")
    store = C.EpisodeStore(spark, root)
    C.incremental_episode_merge(spark, up, notes, store, max_batches=2)
    assert store.applied_uploads().count() == 2
    resumed = C.incremental_episode_merge(spark, up, notes, C.EpisodeStore(spark, root))
    assert _rows(resumed, EP_COLS) == expected
    # Applying an already-applied upload again changes nothing.
    first = store.applied_uploads().orderBy("upload_id").limit(1)
    runs = jobs.U.runs_with_layout(up, "raw")
    store.apply(C.note_candidates(notes.join(first, "upload_id", "left_semi"), runs), first)
    assert _rows(store.current(), EP_COLS) == expected


def test_consolidated_episodes_come_from_the_latest_versions(spark, folder):
    up, notes = T.uploads(spark, folder), T.note_exports(spark, folder)
    latest = C.latest_note_versions(up, notes).select(*C.NOTE_COLUMNS)
    assert _rows(C.consolidated_episodes(up, notes), EP_COLS) == _rows(jobs.U.raw_episodes(up, latest), EP_COLS)


def test_streaming_equals_consolidated(spark, folder):
    up, notes = T.uploads(spark, folder), T.note_exports(spark, folder)
    got = jobs.streaming_episode_upsert(spark, folder)
    assert _rows(got, EP_COLS) == _rows(C.consolidated_episodes(up, notes), EP_COLS)
    rep_cols = ["Name", "block_index", "block_start", "n_episodes", "avg_hr", "avg_start_min", "trend_slope"]
    assert _rows(jobs.streaming_block_report(spark, folder), rep_cols) == _rows(
        C.consolidated_block_report(up, notes), rep_cols)


def test_quarantine_accounts_for_every_row(spark, folder):
    valid = jobs.valid_episodes(spark, folder).count()
    quarantined = jobs.rejected_rows_quarantine(spark, folder).count()
    total = T.note_exports(spark, folder).count() + T.sleep_rows(spark, folder).count()
    assert valid + quarantined == total


def test_written_reports_read_back(spark, folder):
    report = jobs.block_report(spark, folder)
    cols = ["upload_id", "Name", "block_index", "n_episodes", "avg_hr", "avg_start_min", "tick_step"]
    assert _rows(jobs.upload_sleep_reports(spark, folder), cols) == _rows(report, cols)
    series = jobs.write_person_reports(spark, folder)
    assert series.count() == jobs.block_series(spark, folder).count()
    fetched = jobs.fetch_person_report(spark, folder).orderBy("rank").collect()
    assert [r["rank"] for r in fetched] == list(range(1, len(fetched) + 1))
    assert all(a["block_start"] > b["block_start"] for a, b in zip(fetched, fetched[1:]))


def test_parsed_export_reloads(spark, folder):
    back = jobs.export_parsed_episodes(spark, folder)
    valid = jobs.valid_episodes(spark, folder)
    cols = ["upload_id", "start_dt", "duration_hr", "interruptions", "intr_start_mean_min"]
    assert _rows(back, cols) == _rows(valid, cols)


def test_csv_reader(spark):
    # Made-up file bodies covering quoting, line ends and missing values.
    body = (
        "\ufeffName,Details,Unit\r\n"
        '"Lane, Ada","Date: 5/1/2025\r\nStart time: 9:00 PM\nsaid ""fine""",North\r\n'
        "\r\n"
        "NA,,N/A\r\n"
        "Bo,short\r\n"
        "Cy , x ,null\r\n"
    )
    files = spark.createDataFrame(
        [(1, "a.CSV", dt.datetime(2025, 6, 1), body), (2, "b.xlsx", dt.datetime(2025, 6, 1), body)],
        "file_id long, file_name string, uploaded_at timestamp_ntz, body string",
    )
    got = {(r["record_no"], r["field"]): r["value"] for r in CB.read_csv_uploads(files).collect()}
    assert got[(1, "Name")] == "Lane, Ada"
    assert got[(1, "Details")] == 'Date: 5/1/2025\r\nStart time: 9:00 PM\nsaid "fine"'
    assert got[(1, "Unit")] == "North"
    assert (got[(2, "Name")], got[(2, "Details")], got[(2, "Unit")]) == (None, None, None)
    assert (got[(3, "Details")], got[(3, "Unit")]) == ("short", None)
    assert (got[(4, "Name")], got[(4, "Details")], got[(4, "Unit")]) == ("Cy ", " x ", None)
    assert len(got) == 12


def test_note_version_store_merges_and_reruns(spark, folder):
    up, notes = T.uploads(spark, folder), T.note_exports(spark, folder)
    cols = ["note_id", "upload_id", "progress_note", "revised_at", "n_rows", "n_versions"]
    expected = _rows(C.latest_note_versions(up, notes), cols)
    raw = [r["upload_id"] for r in jobs.U.runs_with_layout(up, "raw").orderBy("uploaded_at").collect()]
    store = C.NoteVersionStore(spark, fresh_path(spark, "notes-store"))
    for u in raw:
        store.merge_uploads(up.where(F.col("upload_id") == u), notes)
    assert _rows(store.current(), cols) == expected
    steps = store.steps.done().count()
    store.merge_uploads(up, notes)  # a rerun applies nothing
    assert store.steps.done().count() == steps == len(raw)
    assert _rows(store.current(), cols) == expected


def test_csv_files_from_a_folder(spark, tmp_path):
    # Made-up export files: one raw-note file, one parsed file, one bad name.
    (tmp_path / "notes.csv").write_text(
        'Resident Name,Progress Note Note\n"Ada Lane","Date: 5/1/2025\nStart time: 10:00 PM\nEnd time: 6:00 AM"\n',
        encoding="utf-8")
    (tmp_path / "rows.CSV").write_text(
        "Name,start_dt,end_dt,duration_hr,interruptions\nBo,2025-05-01 22:00:00,2025-05-02 06:00:00,8,1\n",
        encoding="utf-8")
    (tmp_path / "sheet.xlsx").write_text("Name,Details\nCy,Date: 5/1/2025\n", encoding="utf-8")
    files = CB.read_csv_files(spark, str(tmp_path))
    assert files.count() == 3
    from nocturne.plans import csv_files as CF

    eps = {r["Name"]: r for r in CF.csv_file_episodes(files).collect()}
    assert set(eps) == {"Ada Lane", "Bo"}
    assert eps["Ada Lane"]["layout"] == "raw" and eps["Ada Lane"]["duration_hr"] == 8.0
    assert eps["Bo"]["layout"] == "parsed" and eps["Bo"]["interruptions"] == 1.0


def test_corrected_report_keeps_every_night(spark, folder):
    rep = jobs.block_report_corrected(spark, folder).groupBy("upload_id", "Name").agg(F.sum("n_episodes").alias("n"))
    eps = jobs.valid_episodes(spark, folder, corrected=True).groupBy("upload_id", "Name").count()
    joined = eps.join(rep, ["upload_id", "Name"], "full")
    assert joined.where(~F.col("n").eqNullSafe(F.col("count"))).count() == 0


def test_raw_and_parsed_forms_give_the_same_means(spark, folder):
    from nocturne.plans import uploads as U

    back = jobs.export_parsed_episodes(spark, folder).withColumns({
        "intr_start_mins_list": F.lit(None).cast("array<int>"),
        "intr_end_mins_list": F.lit(None).cast("array<int>"),
    })
    original = jobs.valid_episodes(spark, folder).withColumn(
        "Name", F.when(F.col("Name") == "", "Individual").otherwise(F.col("Name")))
    cols = ["upload_id", "Name", "block_index", "n_episodes", "avg_hr", "avg_interruptions",
            "avg_start_min", "avg_end_min"]
    assert _rows(U.block_report(back), cols) == _rows(U.block_report(original), cols)
