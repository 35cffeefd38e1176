"""Clusters of vectors by k-means, with a table of pivot distances.

The distances of every vector to a few fixed pivots are computed and stored once.
By the triangle inequality, the difference between a vector's and a centroid's
distance to a pivot bounds their own distance from below. In each round a vector
therefore meets the centroid with the lowest bound first, and then only centroids
whose bound does not exceed the distance found. These distances are exact.

Components become integers, ``floor(scale * x)``. Centroids start as vectors in the
order of a hash of their ids and move to the rounded-down mean of their vectors; a
centroid without vectors stays. Ties go to the centroid with the smaller number.

Vectors that are null, hold a null, NaN or infinite component or have another width
take no part. With fewer vectors than clusters, each vector starts one; rows without
an id start clusters last. Repeated rows count as often as they occur. An empty
table gives an empty result. Components of ``LARGEST`` or more after scaling could
overflow a distance and raise an error.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nocturne.llm.vectors import matrix, whole_vectors
from nocturne.session import WorkTables

PIVOTS = 12
#: First vectors in hash order among which pivots are chosen.
PIVOT_CHOICE = 256
#: Vectors compared at a time, which bounds a task's memory.
SLICE = 2_048
LARGEST = 1 << 27


def far_apart(vectors: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` different vectors, each with the greatest total distance to those before it."""
    chosen = [0]
    total = np.zeros(len(vectors))
    while len(chosen) < count:
        total += np.sqrt(((vectors - vectors[chosen[-1]]) ** 2).sum(axis=1))
        total[chosen] = 0
        if not total.max():
            break
        chosen.append(int(total.argmax()))
    return vectors[chosen]


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.stack([((vectors - p) ** 2).sum(axis=1) for p in pivots], axis=1).astype(float))


def nearest(vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray):
    """Number and squared distance of each vector's nearest centroid, and the count of distances computed."""
    bound = np.zeros((len(vectors), len(centroids)))
    for own, other in zip(to_pivots.T, pivot_distances(centroids, pivots).T):
        np.maximum(bound, np.abs(own[:, None] - other), out=bound)
    first = ((vectors - centroids[bound.argmin(axis=1)]) ** 2).sum(axis=1)
    # Bounds are rounded; a margin keeps centroids that are as near as the first.
    able = np.maximum(bound - 1e-3, 0) ** 2 <= first[:, None]
    row, column = np.nonzero(able)
    distance = np.full(bound.shape, np.iinfo(np.int64).max)
    distance[row, column] = ((vectors[row] - centroids[column]) ** 2).sum(axis=1)
    return distance.argmin(axis=1), distance.min(axis=1), len(row)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in batches:
        for lo in range(0, batch.num_rows, SLICE):
            part = batch.slice(lo, SLICE)
            yield part, matrix(part["v"]), matrix(part["to_pivots"])


def _measure(pivots: np.ndarray):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = matrix(batch["v"])
            if batch.num_rows and np.abs(v).max() >= LARGEST:
                raise ValueError(f"vector components must stay below {LARGEST} after scaling")
            yield batch.append_column("to_pivots", pa.array(list(pivot_distances(v, pivots)), pa.list_(pa.float64())))

    return measure


def _sum_up(centroids: np.ndarray, pivots: np.ndarray):
    """One row per cluster and task: number and sums of its vectors."""

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros(len(centroids), np.int64)
        sums = np.zeros(centroids.shape, np.int64)
        for _, v, to_pivots in _slices(batches):
            cluster = nearest(v, to_pivots, centroids, pivots)[0]
            count += np.bincount(cluster, minlength=len(centroids))
            np.add.at(sums, cluster, v)
        held = np.flatnonzero(count)
        yield pa.RecordBatch.from_pydict(
            {"cluster": pa.array(held, pa.int32()), "n": count[held], "sums": pa.array(list(sums[held]), pa.list_(pa.int64()))}
        )

    return sum_up


def _assign(centroids: np.ndarray, pivots: np.ndarray):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, v, to_pivots in _slices(batches):
            cluster, distance, _ = nearest(v, to_pivots, centroids, pivots)
            yield pa.RecordBatch.from_arrays(
                [part["vec_id"], pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"]
            )

    return assign


def cluster_vectors(
    vectors: DataFrame, clusters: int = 16, rounds: int = 3, scale: int = 64, width: int = 64, seed: int = 1
) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid`` for every usable vector.

    ``vectors`` has ``vec_id`` and ``embedding``. ``distance`` is squared;
    ``cluster_inertia`` and ``inertia`` are its sums over the cluster and over all
    vectors. ``centroid`` holds the integer components of the vector's centroid.
    """
    spark = vectors.sparkSession
    names = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>"
    with WorkTables(spark, "clusters") as work:
        rows = whole_vectors(vectors, scale, width)
        order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
        leading = rows.orderBy(order.asc_nulls_last(), "v").limit(max(clusters, PIVOT_CHOICE)).select("v").collect()
        if not leading:
            return spark.createDataFrame([], names)
        leading = np.array([r["v"] for r in leading], np.int64)
        centroids, pivots = leading[:clusters], far_apart(leading, PIVOTS)
        stored = work.table(rows.mapInArrow(_measure(pivots), "vec_id long, v array<long>, to_pivots array<double>"))
        for _ in range(rounds):
            parts = stored.mapInArrow(_sum_up(centroids, pivots), "cluster int, n long, sums array<long>")
            sums = parts.select("cluster", "n", F.posexplode("sums").alias("at", "part")).groupBy("cluster", "at")
            centroids = centroids.copy()
            for r in sums.agg(F.sum("n").alias("n"), F.sum("part").alias("total")).collect():
                centroids[r["cluster"], r["at"]] = r["total"] // r["n"]
        found = work.table(stored.mapInArrow(_assign(centroids, pivots), "vec_id long, cluster int, distance long"))
        inertia = {r[0]: r[1] for r in found.groupBy("cluster").agg(F.sum("distance")).collect()}
        whole = sum(inertia.values())
        table = [(c, inertia[c], whole, centroids[c].tolist()) for c in inertia]
        names = "cluster int, cluster_inertia long, inertia long, centroid array<long>"
        return work.keep(found.join(F.broadcast(spark.createDataFrame(table, names)), "cluster").select(
            "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"
        ))
