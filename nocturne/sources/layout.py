"""Upload validation and layout detection.

An upload is accepted when its file name ends in ``.csv`` (any case) and its
header, after renaming the export columns 'Progress Note Note' to 'Details'
and 'Resident Name' to 'Name', holds either the five parsed columns (parsed
layout) or Name and Details (raw layout). Header names compare exactly. A
header with both layouts is read as parsed and its notes are ignored.

Each upload is its own run: its "today" (``as_of``) is the date it arrived and
its default year for notes without one is that date's year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARSED_COLUMNS = ("Name", "start_dt", "end_dt", "duration_hr", "interruptions")
RAW_COLUMNS = ("Name", "Details")
# Export header aliases: the note column and the name column of care-system
# exports.
HEADER_ALIASES = {"Progress Note Note": "Details", "Resident Name": "Name"}


def renamed_header(header: Column) -> Column:
    def rename(h: Column) -> Column:
        out = h
        for old, new in HEADER_ALIASES.items():
            out = F.when(h == old, F.lit(new)).otherwise(out)
        return out

    return F.transform(header, rename)


def _holds_all(header: Column, names) -> Column:
    cond = F.lit(True)
    for n in names:
        cond = cond & F.array_contains(header, F.lit(n))
    return cond


def layout_columns(file_name: Column, header: Column) -> tuple[Column, Column]:
    """(layout, error) for a file name and its header array."""
    h = renamed_header(header)
    good_suffix = F.lower(file_name).endswith(".csv")
    parsed = _holds_all(h, PARSED_COLUMNS)
    raw = _holds_all(h, RAW_COLUMNS)
    layout = (
        F.when(~good_suffix, F.lit(None))
        .when(parsed, F.lit("parsed"))
        .when(raw, F.lit("raw"))
        .cast("string")
    )
    error = (
        F.when(~good_suffix, F.lit("bad_suffix"))
        .when(parsed | raw, F.lit(None))
        .otherwise(F.lit("unknown_layout"))
        .cast("string")
    )
    return layout, error


def detect_upload_layout(uploads: DataFrame) -> DataFrame:
    """One row per upload: layout ('parsed' / 'raw') or error
    ('bad_suffix' / 'unknown_layout')."""
    layout, error = layout_columns(F.col("file_name"), F.col("header"))
    return uploads.select("upload_id", layout.alias("layout"), error.alias("error"))


def upload_runs(uploads: DataFrame) -> DataFrame:
    """Per-upload run parameters: layout, error, as_of date and default year."""
    layout, error = layout_columns(F.col("file_name"), F.col("header"))
    return uploads.select(
        "upload_id",
        "uploaded_at",
        layout.alias("layout"),
        error.alias("error"),
        F.to_date("uploaded_at").alias("as_of"),
        F.year("uploaded_at").alias("default_year"),
    )


# The same layout rules in plain SQL over a table named ``uploads``: a
# reference for the expression-based version above.
UPLOAD_LAYOUT_SQL = """
WITH renamed AS (
  SELECT upload_id, file_name,
         list_transform(header, lambda h: CASE h WHEN 'Progress Note Note' THEN 'Details'
                                            WHEN 'Resident Name' THEN 'Name' ELSE h END) AS h
  FROM uploads
), flags AS (
  SELECT upload_id,
         lower(file_name) LIKE '%.csv' AS good_suffix,
         list_contains(h, 'Name') AND list_contains(h, 'start_dt') AND list_contains(h, 'end_dt')
           AND list_contains(h, 'duration_hr') AND list_contains(h, 'interruptions') AS parsed,
         list_contains(h, 'Name') AND list_contains(h, 'Details') AS raw
  FROM renamed
)
SELECT upload_id,
       CASE WHEN NOT good_suffix THEN NULL WHEN parsed THEN 'parsed' WHEN raw THEN 'raw' END AS layout,
       CASE WHEN NOT good_suffix THEN 'bad_suffix' WHEN parsed OR raw THEN NULL ELSE 'unknown_layout' END AS error
FROM flags
"""
