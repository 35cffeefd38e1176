"""A bit filter of fixed size for 64-bit hashes, built by Spark and held by every task.

It lets through all hashes it was built from and few others. With more hashes than
it has room for it lets more through, which costs time but no results.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 26


def build_filter(hashes: DataFrame) -> np.ndarray:
    """Filter of the column ``seed`` (long); every hash sets two of ``2 ** FILTER_BITS`` bits."""
    place = [F.col("seed").bitwiseAND((1 << FILTER_BITS) - 1), F.shiftrightunsigned("seed", 64 - FILTER_BITS)]
    words = (
        hashes.select(F.explode(F.array(*place)).alias("place"))
        .groupBy(F.shiftright("place", 6).alias("at"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits"))
        .toArrow()
    )
    out = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    out[words["at"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return out


def _set(bits: np.ndarray, place: np.ndarray) -> np.ndarray:
    return (bits[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63))) & np.uint64(1) > 0


def passing(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Positions of the hashes that the filter lets through."""
    at = np.flatnonzero(_set(bits, hashes & np.uint64((1 << FILTER_BITS) - 1)))
    return at[_set(bits, hashes[at] >> np.uint64(64 - FILTER_BITS))]
