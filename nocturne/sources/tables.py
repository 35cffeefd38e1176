"""Readers for the input tables.

Inputs arrive as Parquet tables in one folder: ``uploads`` (one row per
uploaded file, with its header), ``note_exports`` (free-text notes of raw
uploads), ``sleep_rows`` (lines of already-parsed uploads) and ``csv_files``
(raw file bodies). Reading is lazy; Spark prunes columns and pushes filters
into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def uploads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "uploads")


def note_exports(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "note_exports")


def sleep_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sleep_rows")


def csv_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "csv_files")
