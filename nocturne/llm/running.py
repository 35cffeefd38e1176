"""Running totals over groups of any size.

A window over a whole group is one task. Here the group is first cut into
buckets that follow its order; totals of the buckets give each bucket's offset,
and windows cover single buckets only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a bucket on average.
BUCKET_ROWS = 2_000


def bucket_bits(rows: int) -> int:
    """Leading bits of an even 64-bit order key that cut ``rows`` rows into buckets."""
    return max(0, (rows // BUCKET_ROWS).bit_length())


def running_total(df: DataFrame, group: str, bucket: Column, order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the group's rows before this one.

    ``bucket`` must rise with ``order``. A null group is a group like any other.
    """
    # A struct is never null, so windows and join share one key and the rows are shuffled once.
    cut = df.withColumns({"_group": F.struct(group), "_bucket": bucket})
    key = ["_group", "_bucket"]
    own = Window.partitionBy(*key).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    buckets = cut.groupBy(*key).agg(F.sum(value).alias("_sum"))
    before = Window.partitionBy("_group").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = buckets.select(*key, (F.sum("_sum").over(before) - F.col("_sum")).alias("_offset"))
    return (
        cut.withColumn("_within", F.sum(value).over(own) - F.col(value))
        .join(offsets, key)
        .withColumn(name, F.col("_offset") + F.col("_within"))
        .drop(*key, "_offset", "_within")
    )
