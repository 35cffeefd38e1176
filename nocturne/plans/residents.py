"""One history per resident over all uploads.

A resident is known by name only, and names are typed in many ways. The key turns
``Last, First`` round and ignores case and spacing, so that these never split a
person. A night that was sent more than once, as a note and as a parsed row or in
several uploads, counts once: the latest upload wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nocturne.functions.columns import strip_ws
from nocturne.operators.people import name_key
from nocturne.plans import consolidation as C
from nocturne.plans import uploads as U


def resident_key(name: Column) -> Column:
    """Case-folded name with single spaces; with one comma between two parts, these swap places."""
    parts = F.split(name, ",")
    last, first = strip_ws(F.get(parts, 0)), strip_ws(F.get(parts, 1))
    turned = F.when((F.size(parts) == 2) & (last != "") & (first != ""), F.concat(first, F.lit(" "), last))
    return name_key(strip_ws(F.coalesce(turned, name)))


def resident_candidates(uploads: DataFrame, notes: DataFrame, rows: DataFrame) -> DataFrame:
    """Every episode that may count: the current one of each note and all parsed rows, with ``resident``."""
    current = C.consolidated_episodes(uploads, notes).select(
        "upload_id", F.lit("note_exports").alias("source"), F.col("note_id").alias("row_ref"), *U.VALID_COLUMNS[3:]
    )
    found = current.unionByName(U.typed_parsed_episodes(uploads, rows))
    return found.join(uploads.select("upload_id", "uploaded_at"), "upload_id").withColumn(
        "resident", resident_key(F.col("Name"))
    )


def counted_episodes(candidates: DataFrame) -> DataFrame:
    """One episode per resident and start: that of the latest upload, then of its last row."""
    columns = U.VALID_COLUMNS[4:]
    latest = F.max_by(F.struct(*columns), F.struct("uploaded_at", "upload_id", "row_ref"))
    return candidates.groupBy("resident", F.col("start_dt").alias("_start")).agg(latest.alias("_e")).select(
        "resident", *[F.col(f"_e.{c}").alias(c) for c in columns]
    )


def resident_report(candidates: DataFrame, counted: DataFrame) -> DataFrame:
    """The six-month block report of each resident, with all spellings of the name."""
    names = candidates.groupBy("resident").agg(F.array_sort(F.collect_set("Name")).alias("names"))
    report = U.block_report(counted, keys=("resident",)).join(names, "resident")
    return report.select("resident", "names", *[c for c in report.columns if c not in ("resident", "names")])


def unrecorded_nights(counted: DataFrame) -> DataFrame:
    """Runs of dates between a resident's first and last recorded date on which no episode starts.

    The window holds each date of one resident once, a few hundred a year."""
    dates = counted.select("resident", F.to_date("start_dt").alias("night")).distinct()
    before = F.lag("night").over(Window.partitionBy("resident").orderBy("night"))
    gaps = dates.withColumn("_before", before).where(F.datediff("night", "_before") > 1)
    return gaps.select(
        "resident", F.date_add("_before", 1).alias("gap_start"), F.date_sub("night", 1).alias("gap_end"),
        (F.datediff("night", "_before") - 1).cast("long").alias("n_nights"),
    )
