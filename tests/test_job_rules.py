"""Rules of whole jobs, on the sample tables and on copies of them as folders of part files."""

import os
import shutil

from pyspark.sql import functions as F
from nocturne.operators import blocks
from nocturne.plans import jobs
from nocturne.sources.csv_bodies import read_csv_uploads


def test_corrected_repair_keeps_starts(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    keys = ["upload_id", "source", "row_ref", "start_dt"]
    plain = jobs.repair_future_dates(spark, folder).select(keys)
    corrected = jobs.repair_future_dates_corrected(spark, folder).select(keys)
    assert plain.exceptAll(corrected).count() == corrected.exceptAll(plain).count() == 0


def test_stream_reads_folder_tables(spark, data_dir, tmp_path):
    for name in ("uploads", "note_exports", "sleep_rows"):
        source = os.path.join(data_dir, "sf0.001", f"{name}.parquet")
        if name == "note_exports":
            spark.read.parquet(source).repartition(2).write.parquet(str(tmp_path / f"{name}.parquet"))
        else:
            shutil.copy(source, tmp_path)
    streamed = jobs.streaming_episode_upsert(spark, str(tmp_path))
    batch = jobs.consolidated_episodes(spark, str(tmp_path))
    assert streamed.count() == batch.count() > 0


def test_parse_stats_cover_uploads_without_notes(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    for name in ("uploads", "sleep_rows"):
        shutil.copy(os.path.join(folder, f"{name}.parquet"), tmp_path)
    spark.read.parquet(os.path.join(folder, "note_exports.parquet")).where(F.lit(False)).write.parquet(
        str(tmp_path / "note_exports.parquet")
    )
    stats = jobs.note_parse_stats(spark, str(tmp_path))
    assert stats.count() == jobs.detect_upload_layout(spark, folder).where("layout = 'raw'").count() > 0
    assert stats.where("n_rows <> 0").isEmpty()


def test_quarantine_gives_the_listed_reasons_only(spark, data_dir):
    reasons = jobs.rejected_rows_quarantine(spark, os.path.join(data_dir, "odd")).select("reason").distinct()
    assert {r[0] for r in reasons.collect()} <= {"bad_suffix", "unknown_layout", "no_start", "no_duration"}


def test_one_person_is_joined_by_many_tasks(spark):
    episodes = spark.range(2_000).selectExpr(
        "1L as upload_id", "'Ada' as Name", "timestamp_ntz'2025-01-01 22:00:00' + make_dt_interval(cast(id % 150 as int)) as start_dt"
    )
    people = blocks.person_blocks(episodes, ["upload_id", "Name"])
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    small = "spark.sql.adaptive.coalescePartitions.enabled"
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set(small, "false")
        joined = blocks.assign_blocks(episodes, people, ["upload_id", "Name"], corrected=True)
        tasks = joined.groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
        spark.conf.set(small, "true")
    assert sum(r["count"] for r in tasks) == 2_000 and len(tasks) > 2


def test_csv_fields_keep_their_written_names(spark):
    files = spark.createDataFrame([(1, "a.csv", None, "x,,x\n1,2,3\n")], "file_id long, file_name string, uploaded_at timestamp_ntz, body string")
    assert [(r["field"], r["value"]) for r in read_csv_uploads(files).collect()] == [("x", "1"), ("", "2"), ("x", "3")]
