"""Exact top-k inner products by norm-bucketed retrieval.

Vectors are grouped by length. A query first meets a bucket of long vectors,
whose k-th best product is a threshold for all others. Against each further
bucket the threshold becomes a cosine: above 1 the whole bucket is too short
(length pruning); otherwise the leading coordinates and the length of the rest
bound every product (coordinate pruning). Vectors that pass are multiplied out.

Components are turned into integers, ``floor(scale * x)``, so products are exact.
Vectors that are null or hold a null, NaN or infinite component take no part.
Vectors of different dimensions are never compared. Ties go to the smaller id;
fewer than k candidates give shorter lists; no queries give an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nocturne.session import WorkTables

#: Vectors and queries that one task multiplies at a time.
BUCKET_ROWS = 8_192
QUERY_ROWS = 2_048
#: Vectors pruned together, and leading coordinates that bound a product.
SLICE = 1_024
LEADING = 16
#: Products below this are exact in doubles.
EXACT = 1 << 53


def _matrix(table: pa.Table) -> np.ndarray:
    flat = table["v"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(table.num_rows, -1)


def _search(k: int):
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])

    def search(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        if not queries.num_rows or not vectors.num_rows:
            return schema.empty_table()
        q, v = _matrix(queries), _matrix(vectors)
        ids = vectors["vec_id"].to_numpy()
        query_ids, floor = queries["vec_id"].to_numpy(), queries["floor"].to_numpy()
        size = float(np.abs(q).max()) * float(np.abs(v).max()) * q.shape[1]
        kind = np.float64 if size < EXACT else np.int64
        order = np.lexsort((ids, -np.linalg.norm(v.astype(float), axis=1)))
        v, ids = v[order].astype(kind), ids[order]
        q = q.astype(kind)
        lead = np.argsort(-(q.astype(float) ** 2).sum(axis=0), kind="stable")[:LEADING]
        rest = np.setdiff1d(np.arange(q.shape[1]), lead)
        length = np.linalg.norm(q.astype(float), axis=1)
        q_rest = np.linalg.norm(q[:, rest].astype(float), axis=1)
        out = []
        for lo in range(0, len(v), SLICE):
            part, part_ids = v[lo : lo + SLICE], ids[lo : lo + SLICE]
            longest = np.linalg.norm(part.astype(float), axis=1).max()
            asked = np.flatnonzero(length * longest >= floor - 1)
            if not len(asked):
                continue
            v_rest = np.linalg.norm(part[:, rest].astype(float), axis=1)
            bound = (q[asked][:, lead] @ part[:, lead].T).astype(float) + np.outer(q_rest[asked], v_rest)
            able = bound >= floor[asked, None] - 1
            columns = np.flatnonzero(able.any(axis=0))
            product = (q[asked] @ part[columns].T).astype(np.int64)
            a, b = np.nonzero(able[:, columns] & (product >= floor[asked, None]))
            a_ids, b_ids = query_ids[asked[a]], part_ids[columns[b]]
            other = a_ids != b_ids
            out.append((a_ids[other], b_ids[other], product[a, b][other]))
        if not out:
            return schema.empty_table()
        a, b, score = map(np.concatenate, zip(*out))
        order = np.lexsort((b, -score, a))
        a, b, score = a[order], b[order], score[order]
        first = np.searchsorted(a, a, "left")
        best = np.arange(len(a)) - first < k
        return pa.Table.from_arrays([pa.array(x[best]) for x in (a, b, score)], schema=schema)

    return search


def top_products(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query its ``k`` best other vectors.

    ``vectors`` has ``vec_id`` and ``embedding`` (array of numbers).
    """
    usable = F.col("vec_id").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    )
    whole = F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double")))
    with WorkTables(vectors.sparkSession, "top-products") as work:
        rows = vectors.where(usable & (F.array_size("embedding") > 0)).select(
            F.col("vec_id").cast("long").alias("vec_id"), whole.alias("v"), is_query.alias("asks")
        )
        length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
        bucket = [F.array_size("v").alias("width"), F.floor(F.log2(length + 1) * 4).cast("int").alias("level")]
        rows = work.table(rows.select("*", *bucket))

        # Number the buckets; a level with many vectors is several buckets. Levels are few at any size.
        levels = rows.groupBy("width", "level").agg(F.count("*").alias("n"), F.count_if("asks").alias("queries"))
        levels = levels.orderBy("width", F.desc("level")).collect()
        plan, first = [], 0
        for width in sorted({x["width"] for x in levels}):
            own = [x for x in levels if x["width"] == width]
            start, parts = first, [-(-x["n"] // BUCKET_ROWS) for x in own]
            asking = -(-sum(x["queries"] for x in own) // QUERY_ROWS)
            for x, n in zip(own, parts):
                plan.append((width, x["level"], first, n, start, start + sum(parts) - 1, max(asking, 1)))
                first += n
        names = "width int, level int, first int, parts int, low int, high int, blocks int"
        plan = F.broadcast(vectors.sparkSession.createDataFrame(plan, names))
        placed = rows.join(plan, ["width", "level"])
        block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        part = F.col("first") + F.pmod(F.xxhash64("vec_id"), "parts").cast("int")
        stored = placed.select("vec_id", "v", part.alias("part"), block.alias("block"))
        own_block = F.pmod(F.xxhash64("vec_id", F.lit(1)), "blocks").cast("int").alias("block")
        queries = placed.where("asks").select("vec_id", "v", "low", "high", own_block)

        def search(asked: DataFrame, held: DataFrame) -> DataFrame:
            keys = ["part", "block"]
            held = held.toDF(*held.columns)  # both sides come from one table
            found = asked.toDF(*asked.columns).groupBy(*keys).cogroup(held.groupBy(*keys))
            return found.applyInArrow(_search(k), "query_id long, vec_id long, score long")

        none = F.lit(-(1 << 62)).cast("long")
        longest = queries.select("vec_id", "v", F.col("low").alias("part"), "block", none.alias("floor"))
        seen = work.table(search(longest, stored.join(F.broadcast(longest.select("part").distinct()), "part", "left_semi")))
        floors = seen.groupBy(F.col("query_id").alias("vec_id")).agg(
            F.when(F.count("*") >= k, F.min("score")).alias("reached")
        )
        others = (
            queries.join(floors, "vec_id", "left")
            .withColumn("part", F.explode(F.sequence("low", "high")))
            .where("part > low")
            .select("vec_id", "v", "part", "block", F.coalesce("reached", none).alias("floor"))
        )
        best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return work.keep(
            seen.unionByName(search(others, stored))
            .withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score")
        )
