"""Reading uploaded CSV file bodies stored as text in a table.

Each body is one whole file: comma-separated with double-quote quoting, where a
quoted cell may hold commas, line breaks and doubled quotes; an optional
UTF-8 byte-order mark; LF or CRLF record ends. The first record is the
header; blank lines add no record. Each file carries its own header, so the
files cannot share one ``spark.read.csv`` schema; instead every body is split
into records and cells with regular expressions on the executors, one row per
file in, one row per record out, with no shuffle.

The patterns consume whole quoted segments or whole runs of plain characters
per step (possessively), so long notes never make the regex engine recurse
per character.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nocturne.functions import patterns as P
from nocturne.session import spread
from nocturne.sources.layout import renamed_header

# A record: quoted segments or runs of characters other than quote and LF,
# ended by LF or the end of the body.
RECORD = r'((?:"[^"]*+"|[^"\n]++)*+)(?:\n|\z)'
# A cell: a comma, then quoted segments or runs of characters other than quote
# and comma. Records are read with a comma put in front, so every cell match
# includes its comma and none is empty (an empty match would make the search
# skip the next character, losing a delimiter).
CELL = r',((?:"[^"]*+"|[^",]++)*+)'


def _unquote(cell: Column) -> Column:
    quoted = cell.startswith('"') & cell.endswith('"') & (F.length(cell) >= 2)
    inner = F.substring(cell, F.lit(2), F.length(cell) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(cell)


def _cells(record: Column) -> Column:
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(CELL), 1), _unquote)


def _missing_as_null(value: Column) -> Column:
    return F.when((value == "") | value.isin(*P.NA_TOKENS), F.lit(None).cast("string")).otherwise(value)


def _header_names(cells: Column) -> Column:
    """Header names as a reader exposes them: an empty name becomes
    'Unnamed: <i>', and a repeated name gains '.1', '.2', ... in order."""
    named = F.transform(
        cells, lambda c, i: F.when(c == "", F.concat(F.lit("Unnamed: "), i.cast("string"))).otherwise(c)
    )
    return F.transform(
        named,
        lambda c, i: F.when(
            i == 0, c
        ).otherwise(
            F.when(
                F.size(F.filter(F.slice(named, 1, i), lambda x: x == c)) > 0,
                F.concat(c, F.lit("."), F.size(F.filter(F.slice(named, 1, i), lambda x: x == c)).cast("string")),
            ).otherwise(c)
        ),
    )


def split_files(files: DataFrame) -> DataFrame:
    """One row per file: file_id, file_name, uploaded_at, header (distinct names),
    written_header (as in the file) and records (its data records, as text).

    Files without the ``.csv`` suffix have no header and no records. This is the
    only step that reads whole bodies; jobs that need it twice write it once."""
    named = F.when(F.lower("file_name").endswith(".csv"), F.regexp_replace("body", "^\ufeff", "")).otherwise(F.lit(""))
    records = F.filter(
        F.transform(F.regexp_extract_all(named, F.lit(RECORD), 1), lambda r: F.regexp_replace(r, "\r\\z", "")),
        lambda r: r != "",
    )
    staged = spread(files).select("file_id", "file_name", "uploaded_at", records.alias("_records"))
    no_names = F.array().cast("array<string>")
    return staged.select(
        "file_id", "file_name", "uploaded_at",
        F.coalesce(_cells(F.get(F.col("_records"), 0)), no_names).alias("written_header"),
        F.slice("_records", 2, F.greatest(F.size("_records") - 1, F.lit(0))).alias("records"),
    ).withColumn("header", _header_names(F.col("written_header")))


def _records(split: DataFrame, *of_file: str) -> DataFrame:
    """One row per data record of split files: the columns ``of_file``, record_no
    (from 1) and cells (array, missing-value tokens as NULL)."""
    exploded = split.select(*of_file, F.posexplode("records").alias("_pos", "_record"))
    return exploded.select(
        *of_file,
        (F.col("_pos") + 1).cast("long").alias("record_no"),
        F.transform(_cells(F.col("_record")), _missing_as_null).alias("cells"),
    )


def read_csv_uploads(files: DataFrame) -> DataFrame:
    """One row per data record and header field: file_id, record_no, field (the
    name as written, so it may be empty or repeated), value (NULL when missing; a short record gives NULL for absent fields)."""
    recs = _records(split_files(files), "file_id", "written_header")
    out = recs.select("file_id", "record_no", "cells", F.posexplode("written_header").alias("_i", "field"))
    return out.select("file_id", "record_no", "field", F.get(F.col("cells"), F.col("_i")).alias("value"))


def named_records(split: DataFrame, names: Sequence[str]) -> DataFrame:
    """One row per data record of split files: file_id, record_no and the named
    columns (after export-name aliases), NULL where a file lacks one.

    Where a file has its columns is found once for the file, not for each record."""
    header = F.col("_header")
    found = split.withColumn("_header", renamed_header(F.col("header")))
    places = found.withColumn("_places", F.array(*[F.array_position(header, F.lit(n)).cast("int") for n in names]))
    records = _records(places, "file_id", "_places")
    value = lambda i: F.get(F.col("cells"), F.get(F.col("_places"), F.lit(i)) - 1)
    return records.select("file_id", "record_no", *[value(i).alias(n) for i, n in enumerate(names)])


def _utc_wall_clock(instant: Column) -> Column:
    """The UTC date and time of an instant, whatever the session's time zone."""
    seconds = (F.unix_micros(instant) / 1_000_000).cast("decimal(18,6)")
    no = F.lit(0)
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(no, no, no, seconds)


def file_bodies(texts: DataFrame) -> DataFrame:
    """Files read whole by Spark's text source as a table of bodies: file_id and
    file_name (the file's name in its folder), uploaded_at (its modification time
    in UTC, wall-clock) and body."""
    raw = texts.select("value", "_metadata")
    name = F.col("_metadata.file_name")
    return raw.select(
        name.alias("file_id"), name.alias("file_name"),
        _utc_wall_clock(F.col("_metadata.file_modification_time")).alias("uploaded_at"),
        F.col("value").alias("body"),
    )


def read_csv_files(spark, path: str) -> DataFrame:
    """Uploaded CSV files from a folder as a table of bodies.

    Each file is read whole by one task, since a quoted note may span lines;
    many files spread over many tasks. Files without the ``.csv`` suffix are
    kept here and rejected by the readers, like any upload with a bad name."""
    return file_bodies(spark.read.text(path, wholetext=True))
