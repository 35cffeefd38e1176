"""Tables that a job extends step by step, each step counted once.

A step writes its rows into new folders and then records itself as done in one
small file. Readers join that record, so the rows of a step that was stopped never
count, and the step is simply run again. All tables of a step become visible
together. Nothing that was written is ever changed or removed.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class StepTables:
    """Tables under ``root``; every step is known by the keys (long) it has worked off."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def _read(self, name: str, schema: T.StructType | str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(os.path.join(self.root, name))
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def done(self) -> DataFrame:
        """``key, step`` of everything worked off."""
        return self._read("done", "key long, step string")

    def begin(self) -> str:
        return f"s-{uuid.uuid4().hex}"

    def write(self, name: str, step: str, rows: DataFrame) -> DataFrame:
        """Write a step's rows of one table and return them read back."""
        path = os.path.join(self.root, name, f"step={step}")
        rows.write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def finish(self, step: str, keys: DataFrame) -> None:
        """Make the step's rows count; ``keys`` has one column (long)."""
        named = keys.toDF("key").selectExpr("key", f"'{step}' AS step")
        named.coalesce(1).write.mode("append").parquet(os.path.join(self.root, "done"))

    def read(self, name: str, schema: T.StructType) -> DataFrame:
        """Rows of all finished steps; empty before the first one."""
        rows = self._read(name, T.StructType([*schema.fields, T.StructField("step", T.StringType())]))
        return rows.join(self.done().select("step").distinct(), "step", "left_semi").drop("step")
