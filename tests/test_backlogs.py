"""Work that has piled up: many people, many files, many uploads. All names and notes are invented."""

import datetime as dt
import os

from pyspark.sql import functions as F

from nocturne.operators import report as R
from nocturne.plans import consolidation as C
from nocturne.plans import jobs
from nocturne.plans import uploads as U
from nocturne.session import materialize
from tests.fixtures import NOTE_SCHEMA, ROW_SCHEMA, UPLOAD_SCHEMA


def _tables(spark, n):
    """``n`` uploads with two notes each; the second note is exported again by every upload."""
    at = dt.datetime(2025, 6, 1)
    uploads = [(i, "n.csv", at + dt.timedelta(days=i), ["Name", "Details"]) for i in range(1, n + 1)]
    text = "Date: 5/{}/2025\nStart time: 10:00 PM\nHours: {}"
    notes = [(i * 10, i, "Ann", text.format(i, 7), None, None, None) for i in range(1, n + 1)]
    notes += [(1, i, f"Bo {i % 2}", text.format(i, i % 9), None, None, None) for i in range(1, n + 1)]
    return spark.createDataFrame(uploads, UPLOAD_SCHEMA), spark.createDataFrame(notes, NOTE_SCHEMA)


def test_files_that_wait_are_streamed_together(spark, tmp_path):
    uploads, notes = _tables(spark, 6)
    uploads.write.parquet(str(tmp_path / "uploads.parquet"))
    notes.repartition(6, "upload_id").write.option("maxRecordsPerFile", 2).parquet(str(tmp_path / "note_exports.parquet"))
    assert sum(f.endswith(".parquet") for f in os.listdir(tmp_path / "note_exports.parquet")) > 4
    stream = jobs._run_stream(spark, str(tmp_path))
    assert stream.steps.done().count() == 1
    got, want = stream.report(), C.consolidated_block_report(uploads, notes)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.select(got.columns).collect()))


def test_the_episode_stream_computes_no_reports(spark, tmp_path):
    uploads, notes = _tables(spark, 3)
    uploads.write.parquet(str(tmp_path / "uploads.parquet"))
    notes.write.parquet(str(tmp_path / "note_exports.parquet"))
    stream = jobs._run_stream(spark, str(tmp_path), reports=False)
    assert not os.path.exists(os.path.join(stream.steps.root, "report"))
    assert sorted(map(str, stream.store.current().collect())) == sorted(
        map(str, C.consolidated_episodes(uploads, notes).collect()))


def test_a_long_backlog_of_uploads_takes_few_steps(spark, tmp_path):
    uploads, notes = _tables(spark, 20)
    store = C.EpisodeStore(spark, str(tmp_path))
    C.incremental_episode_merge(spark, uploads, notes, store, max_batches=2)
    assert {r["upload_id"] for r in store.applied_uploads().collect()} == set(range(1, 7))
    got = C.incremental_episode_merge(spark, uploads, notes, store)
    assert store.steps.done().select("step").distinct().count() <= 2 + C.BACKLOG_STEPS
    assert sorted(map(str, got.collect())) == sorted(map(str, C.consolidated_episodes(uploads, notes).collect()))


def _count_stored(spark, tmp_path, monkeypatch):
    """Tables of two uploads in ``tmp_path`` and the columns of every table that a job stores."""
    uploads, notes = _tables(spark, 2)
    notes = notes.union(notes.withColumn("progress_note", F.regexp_replace("progress_note", "5/", "4/")))
    rows = spark.createDataFrame([], ROW_SCHEMA)
    for name, table in (("uploads", uploads), ("note_exports", notes), ("sleep_rows", rows)):
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    stored = []
    monkeypatch.setattr(jobs, "materialize", lambda s, df, label: stored.append(df.columns) or materialize(s, df, label))
    return U.valid_episodes(uploads, notes, rows), stored


def test_blocks_are_laid_without_storing_episodes(spark, tmp_path, monkeypatch):
    episodes, stored = _count_stored(spark, tmp_path, monkeypatch)
    got = jobs.person_blocks(spark, str(tmp_path)).select("upload_id", "Name", "block_start", "block_end").collect()
    nights = [(i, name, dt.date(2025, 4, i), dt.date(2025, 5, i)) for i, name in ((1, "Ann"), (1, "Bo 1"), (2, "Ann"), (2, "Bo 0"))]
    assert sorted(map(tuple, got)) == nights
    assert stored == [] and episodes.count() == 8


def test_plotted_points_store_only_what_they_show(spark, tmp_path, monkeypatch):
    episodes, stored = _count_stored(spark, tmp_path, monkeypatch)
    got = jobs.block_series(spark, str(tmp_path))
    assert sorted(map(str, got.collect())) == sorted(map(str, R.block_series(U.assigned_episodes(episodes)).collect())) != []
    assert stored == [["upload_id", "Name", "start_dt", "duration_hr"]]
