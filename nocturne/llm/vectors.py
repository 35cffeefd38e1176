"""Embedding columns as whole numbers and as NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_vectors(vectors: DataFrame, scale: int, width: int) -> DataFrame:
    """``vec_id, v``: the vectors of ``width`` finite components as ``floor(scale * x)``."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where((F.array_size("embedding") == width) & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double"))).alias("v"),
    )


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A list column of equally long rows as a matrix."""
    rows = len(column)
    flat = column.combine_chunks().flatten() if isinstance(column, pa.ChunkedArray) else column.flatten()
    return flat.to_numpy(zero_copy_only=False).reshape(rows, len(flat) // max(rows, 1))
