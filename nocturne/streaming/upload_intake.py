"""Structured Streaming: chart every CSV file that arrives in a folder, once.

Each micro-batch holds whole files. They are split once, their episodes are charted
per person, and every file gets a status row: charted, or why not. A bad file costs
only itself. Reports and status of a batch count together once the batch is done,
so after a stop the batch is run again and no file is lost or charted twice.
Spark's file source passes over files of zero bytes; they get no status row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from nocturne.plans import outputs as O
from nocturne.plans.csv_files import split_file_episodes
from nocturne.plans.steps import StepTables
from nocturne.session import WorkTables
from nocturne.sources.csv_bodies import file_bodies, split_files
from nocturne.sources.layout import layout_columns

FILE = T.StructField("source_file", T.StringType())
STATUS_SCHEMA = T.StructType([
    FILE,
    *[T.StructField(c, T.StringType()) for c in ("layout", "error")],
    *[T.StructField(c, T.LongType()) for c in ("n_records", "n_episodes", "n_people", "n_blocks")],
])
REPORT_SCHEMA = T.StructType([*[f for f in O.REPORT_SCHEMA if f.name != "upload_id"], FILE])


def file_status(split: DataFrame, episodes: DataFrame, blocks: DataFrame) -> DataFrame:
    """One row per file with its layout or error and what came of it."""
    layout, error = layout_columns(F.col("file_name"), F.col("header"))
    people = episodes.groupBy("source_file", "Name").agg(F.count(F.lit(1)).alias("n"))
    people = people.groupBy("source_file").agg(F.sum("n").alias("n_episodes"), F.count(F.lit(1)).alias("n_people"))
    pages = blocks.groupBy("source_file").agg(F.count(F.lit(1)).alias("n_blocks"))
    files = split.select(
        F.col("file_id").alias("source_file"), layout.alias("layout"), error.alias("error"),
        F.size("records").cast("long").alias("n_records"),
    )
    counts = files.join(people, "source_file", "left").join(pages, "source_file", "left").fillna(
        0, ["n_episodes", "n_people", "n_blocks"]
    )
    empty = F.when(F.col("n_episodes") == 0, F.lit("no_valid_records"))
    return counts.withColumn("error", F.coalesce("error", empty)).select(*STATUS_SCHEMA.fieldNames())


class UploadIntake:
    """Status and person reports of all files charted so far, under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.steps = StepTables(spark, root)

    def status(self) -> DataFrame:
        """One row per file."""
        return self.steps.read("status", STATUS_SCHEMA)

    def reports(self) -> DataFrame:
        """The written report pages of every person of every charted file."""
        return self.steps.read("report", REPORT_SCHEMA).where("block_index is not null")

    def process_batch(self, files: DataFrame, batch_id: int) -> None:
        """Chart one micro-batch of file bodies."""
        if not self.steps.done().where(F.col("key") == batch_id).isEmpty():
            return
        step = self.steps.begin()
        with WorkTables(self.spark, "intake") as work:
            split = work.table(split_files(files))
            episodes = work.table(split_file_episodes(split).withColumnRenamed("file_id", "source_file"))
            paths = O.write_person_reports(episodes, self.root, "source_file", f"step={step}")
            self.steps.write("status", step, file_status(split, episodes, self.spark.read.parquet(paths["blocks"])))
        self.steps.finish(step, self.spark.range(batch_id, batch_id + 1))


def start_upload_intake(spark: SparkSession, folder: str, root: str, files_per_batch: int = 10_000,
                        available_now: bool = True) -> StreamingQuery:
    """Start charting the files of ``folder`` into ``root``, oldest first.

    Files count as new by their path, however old their modification time is. A batch
    costs many Spark jobs however few files it holds, so waiting files share one up to
    ``files_per_batch``; a stop costs the files of one batch another run."""
    intake = UploadIntake(spark, root)
    texts = (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch).option("maxFileAge", "36500d")
        .text(folder, wholetext=True)
    )
    writer = file_bodies(texts).writeStream.foreachBatch(intake.process_batch)
    writer = writer.option("checkpointLocation", os.path.join(root, "checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
