"""Session settings and the shared work folder.

Jobs that cut lineage or keep state write to the folder the cluster names in
``spark.checkpoint.dir``. A session on one machine that lacks the setting gets
a temporary folder; a cluster without it is refused.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every session of these jobs relies on: wall-clock timestamps are
# TIMESTAMP_NTZ and the session zone is UTC, so no daylight-saving shift can
# creep into a duration; adaptive execution re-plans joins and skewed
# partitions from runtime sizes.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.timestampType": "TIMESTAMP_NTZ",
}


def configure(spark: SparkSession) -> SparkSession:
    for k, v in SESSION_CONF.items():
        spark.conf.set(k, v)
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Without that setting a session on one machine gets a temporary folder of
    its own. A cluster has no folder that every executor sees unless it names
    one, so there the missing setting is an error.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        if not re.match(r"local(\[|$)", spark.conf.get("spark.master", "")):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        d = tempfile.mkdtemp(prefix="nocturne-")
        spark.conf.set("spark.checkpoint.dir", d)
    return d


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder name under the work folder for one job's output."""
    return os.path.join(work_dir(spark), f"{label}-{uuid.uuid4().hex}")


def materialize(spark: SparkSession, df, label: str):
    """Write ``df`` once as a Parquet table in the work folder and return it
    read back: later stages that read it several times then scan compact
    columns instead of recomputing its lineage."""
    path = fresh_path(spark, label)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


class WorkTables:
    """Intermediate tables of one job, dropped when the job's result is written.

    ``with WorkTables(spark, "job") as work:`` gives each stage a Parquet table
    in the shared work folder, which cuts the lineage and survives lost
    executors. ``keep`` writes a table that outlives the block. Only folders
    made here are removed.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark, self.label, self.made = spark, label, []

    def __enter__(self) -> WorkTables:
        return self

    def __exit__(self, *_) -> None:
        for path in self.made:
            at = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            at.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(at, True)

    def table(self, df):
        path = fresh_path(self.spark, self.label)
        self.made.append(path)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def keep(self, df):
        return materialize(self.spark, df, self.label)


def spread(df):
    """Deal rows out before expensive per-row work if the session asks for it.

    ``nocturne.input.partitions`` suits inputs of few, unsplittable files. Without
    it inputs keep their own splits; the input itself is never inspected.
    """
    wanted = df.sparkSession.conf.get("nocturne.input.partitions", None)
    return df.repartition(int(wanted)) if wanted else df
