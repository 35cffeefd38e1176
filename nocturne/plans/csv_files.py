"""The charting job over raw uploaded CSV file bodies.

Each file is its own run, exactly like an upload: its header decides the
layout (``detect_upload_layout`` rules), its arrival date is ``as_of`` and
that date's year the default year. Columns bind by header name, never by
position. Records go through the same episode and report logic as uploads,
with the file id as the run key and the record number as the row reference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nocturne.plans import uploads as U
from nocturne.session import materialize
from nocturne.sources.csv_bodies import named_records, split_files
from nocturne.sources.layout import layout_columns

FILE_PERSON = ("file_id", "Name")


def split_file_episodes(split: DataFrame) -> DataFrame:
    """Episodes of files that :func:`split_files` has split, one row per record
    that yields one. ``split`` is read for each layout, so it should be a written table."""
    layout = layout_columns(F.col("file_name"), F.col("header"))[0]
    split = split.withColumn("_layout", layout)
    notes = named_records(split.where("_layout = 'raw'"), ("Name", "Details")).select(
        F.col("file_id").alias("upload_id"),
        F.col("record_no").alias("note_id"),
        F.col("Name").alias("resident_name"),
        F.col("Details").alias("progress_note"),
    )
    values = ("start_dt", "end_dt", "duration_hr", "interruptions", "intr_start_mean_min", "intr_end_mean_min")
    rows = named_records(split.where("_layout = 'parsed'"), ("Name", *values)).select(
        F.col("file_id").alias("upload_id"),
        F.col("record_no").alias("line_no"),
        F.col("Name").alias("name"),
        *values,
        F.lit(None).cast("string").alias("unit"),
        F.lit(None).cast("string").alias("details"),
    )
    runs = split.select(F.col("file_id").alias("upload_id"), "file_name", "uploaded_at", "header")
    eps = U.valid_episodes(runs, notes, rows)
    return eps.select(
        F.col("upload_id").alias("file_id"),
        F.col("row_ref").alias("record_no"),
        F.when(F.col("source") == "note_exports", F.lit("raw")).otherwise(F.lit("parsed")).alias("layout"),
        *U.VALID_COLUMNS[3:],
    )


def csv_file_episodes(files: DataFrame) -> DataFrame:
    """One row per record that yields a valid episode, with its layout. Every
    file is split once; its records are written to the work folder."""
    return split_file_episodes(materialize(files.sparkSession, split_files(files), "csv-records"))


def csv_file_block_report(files: DataFrame) -> DataFrame:
    """The block report of each file. Episodes are written once, as the report reads them twice."""
    episodes = materialize(files.sparkSession, csv_file_episodes(files), "csv-episodes")
    return U.block_report(episodes, keys=FILE_PERSON)


def csv_folder_block_report(files: DataFrame) -> DataFrame:
    """The block report of files read from a folder, by their names in it (``source_file``)."""
    return csv_file_block_report(files).withColumnRenamed("file_id", "source_file")
