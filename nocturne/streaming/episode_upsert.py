"""Structured Streaming: keep current episodes and block reports while note
exports arrive.

Each micro-batch of note rows is parsed with the static uploads table (its
upload's date parameters) and reduced to one row per note. These rows are added
to the maintained versions of all notes; the latest version of a note counts (see
:mod:`nocturne.plans.consolidation`), so late and amended notes land correctly
whatever the batch boundaries.

Then the reports of the people touched by the batch are computed anew: the names
of its notes and the names these notes had before. A late note can move a person's
last night and so every block boundary of that person; whole people keep that
right. Only their rows are written, and each person's latest rows are the report.

Episodes and reports of a batch are recorded as done together. A batch that is
replayed after a stop is skipped if it was done and otherwise run again from the
same state as at first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from nocturne.plans import consolidation as C
from nocturne.plans import uploads as U
from nocturne.plans.outputs import REPORT_SCHEMA
from nocturne.session import WorkTables

REPORT_COLUMNS = [f.name for f in REPORT_SCHEMA if f.name not in ("upload_id", "slug")]
#: One row per person, block and batch; a person left without blocks has one row without a block.
REPORT_VERSIONS = T.StructType([T.StructField("batch_id", T.LongType()), *[REPORT_SCHEMA[c] for c in REPORT_COLUMNS]])


class StreamingReports:
    """Maintained episodes and block reports under ``root``; without ``reports``, episodes only."""

    def __init__(self, spark: SparkSession, root: str, reports: bool = True):
        self.spark, self.reports = spark, reports
        self.store = C.EpisodeStore(spark, root)
        self.steps = self.store.steps

    def report(self) -> DataFrame:
        rows = self.steps.read("report", REPORT_VERSIONS)
        latest = rows.groupBy("Name").agg(F.max("batch_id").alias("batch_id"))
        return rows.join(latest, ["Name", "batch_id"]).where("block_index is not null").select(*REPORT_COLUMNS)

    def process_batch(self, batch: DataFrame, batch_id: int, uploads: DataFrame) -> None:
        """Merge one micro-batch of note rows and renew the reports it touches."""
        if not self.steps.done().where(F.col("key") == batch_id).isEmpty():
            return
        before = self.store.versions()
        step = self.steps.begin()
        arrived = self.steps.write("versions", step, C.note_candidates(batch, U.runs_with_layout(uploads, "raw")))
        if self.reports:
            self._renew_reports(arrived, before, batch_id, step)
        self.steps.finish(step, self.spark.range(batch_id, batch_id + 1))

    def _renew_reports(self, arrived: DataFrame, before: DataFrame, batch_id: int, step: str) -> None:
        with WorkTables(self.spark, "stream-batch") as work:
            people = work.table(C.people_of(arrived, before))
            episodes = work.table(C.episodes_of(people, before.unionByName(arrived)))
            fresh = people.join(U.block_report(episodes, keys=("Name",)), "Name", "left")
            batch_no = F.lit(batch_id).cast("long").alias("batch_id")
            self.steps.write("report", step, fresh.select(batch_no, *REPORT_COLUMNS))


def start_upsert_stream(spark: SparkSession, note_stream: DataFrame, uploads: DataFrame, root: str,
                        checkpoint: str, available_now: bool = True, reports: bool = True) -> StreamingQuery:
    """Start the streaming upsert of episodes, and of reports if wanted, into ``root``."""
    target = StreamingReports(spark, root, reports)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        target.process_batch(batch, batch_id, uploads)

    writer = note_stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
