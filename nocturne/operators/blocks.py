"""Six-month blocks per person and the assignment of episodes to them.

Blocks are laid backwards from a person's last night: e(0) is the last start
date and e(k+1) is e(k) minus six calendar months, clamped to the month's last
day when that day does not exist. The clamping accumulates step by step
(2025-08-31, 2025-02-28, 2024-08-28), so the ends are folded one step at a
time rather than computed as "last date minus 6k months". Block k runs from
max(e(k+1) + 1 day, first date) to e(k) and exists while e(k) is not before
the first date; block 0 is the newest. Blocks tile [first, last] exactly.

The extents are a grouped min/max (partial aggregation before the shuffle, so
a person holding a large share of all rows costs no more than any other).
Episodes meet their block through an equi-join on the person key and a slice of
the person's episodes, with a range condition; adaptive execution broadcasts the
block table when it is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nocturne.functions.columns import ts_at_midnight

#: Slices over which one person's episodes are spread when they meet their blocks.
PERSON_SLICES = 16


def person_extents(episodes: DataFrame, keys: Sequence[str]) -> DataFrame:
    d = F.to_date("start_dt")
    return episodes.groupBy(*keys).agg(F.min(d).alias("first_date"), F.max(d).alias("last_date"))


def _block_ends(last: Column, n: Column, months: int) -> Column:
    """[e(0), e(1), ..., e(n)] folded one step at a time."""
    return F.aggregate(
        F.sequence(F.lit(1), n),
        F.array(last),
        lambda acc, _i: F.concat(acc, F.array(F.add_months(F.element_at(acc, -1), -months))),
    )


def person_blocks(episodes: DataFrame, keys: Sequence[str], months: int = 6) -> DataFrame:
    """One row per person and block (empty blocks included):
    keys, block_index, block_start, block_end."""
    return blocks_between(person_extents(episodes, keys), keys, months)


def blocks_between(extents: DataFrame, keys: Sequence[str], months: int = 6) -> DataFrame:
    """The blocks that cover first_date to last_date of each person."""
    first, last = F.col("first_date"), F.col("last_date")
    n = (F.floor(F.months_between(last, first) / months) + 2).cast("int")
    ext = extents.withColumn("_n", n)
    ext = ext.withColumn("_ends", _block_ends(last, F.col("_n"), months))
    n, ends = F.col("_n"), F.col("_ends")
    blocks = F.filter(
        F.transform(
            F.sequence(F.lit(0), n - 1),
            lambda k: F.struct(
                k.alias("block_index"),
                F.greatest(F.date_add(F.get(ends, k + 1), 1), first).alias("block_start"),
                F.get(ends, k).alias("block_end"),
            ),
        ),
        lambda b: b["block_end"] >= first,
    )
    return ext.select(*keys, F.inline(blocks)).select(
        *keys,
        F.col("block_index").cast("int").alias("block_index"),
        "block_start",
        "block_end",
    )


def assign_blocks(episodes: DataFrame, blocks: DataFrame, keys: Sequence[str],
                  corrected: bool = False) -> DataFrame:
    """Attach each episode to the block whose range holds its start.

    As written, a block ends at midnight beginning its last day, so later
    starts that day belong to no block (this usually drops each person's
    newest night). The corrected rule compares dates, so no night is lost.

    A person's few blocks are repeated per slice, and each episode joins one
    slice, so that a person with very many episodes is joined by many tasks."""
    slices = F.explode(F.sequence(F.lit(0), F.lit(PERSON_SLICES - 1))).alias("_b_slice")
    b = blocks.select(*[F.col(k).alias(f"_b_{k}") for k in keys], "block_index", "block_start", "block_end", slices)
    cond = [F.col(k) == F.col(f"_b_{k}") for k in keys]
    cond.append(F.pmod(F.xxhash64("start_dt"), F.lit(PERSON_SLICES)).cast("int") == F.col("_b_slice"))
    if corrected:
        d = F.to_date("start_dt")
        cond.append(d.between(F.col("block_start"), F.col("block_end")))
    else:
        cond.append(F.col("start_dt") >= ts_at_midnight(F.col("block_start")))
        cond.append(F.col("start_dt") <= ts_at_midnight(F.col("block_end")))
    joined = episodes.join(b, on=cond, how="inner")
    return joined.drop(*[f"_b_{k}" for k in keys], "_b_slice")
