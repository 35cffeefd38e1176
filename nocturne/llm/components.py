"""Connected components of an edge table, by randomised contraction.

In every round each node joins the neighbour (or itself) that comes first in a
random order, and the graph shrinks to the chosen nodes. Rounds work on tables
only; nothing but a row count reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nocturne.session import WorkTables


def connected_components(edges: DataFrame, work: WorkTables) -> DataFrame:
    """``node, component`` for every node of ``edges`` (a, b: long).

    ``component`` is the smallest node of its component. Loops, repeated edges and
    either direction are fine; an empty edge table gives an empty result.
    """
    left = work.table(edges.where("a <> b").distinct())
    nodes = None
    turn = 0
    while not left.isEmpty():
        turn += 1
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = lambda c: F.struct(F.xxhash64(c, F.lit(turn)).alias("rank"), F.col(c).alias("to"))
        chosen = work.table(
            both.groupBy("a").agg(F.min(first("b")).alias("near")).select("a", F.least("near", first("a"))["to"].alias("to"))
        )
        step = lambda c: chosen.select(F.col("a").alias(c), F.col("to").alias(f"{c}_to"))
        left = work.table(
            left.join(step("a"), "a")
            .join(step("b"), "b")
            .select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b"))
            .where("a <> b")
            .distinct()
        )
        if nodes is None:
            nodes = chosen.select(F.col("a").alias("node"), F.col("to").alias("component"))
        else:
            nodes = nodes.join(step("component"), "component", "left").select(
                "node", F.coalesce("component_to", "component").alias("component")
            )
        nodes = work.table(nodes)
    if nodes is None:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    smallest = nodes.groupBy("component").agg(F.min("node").alias("smallest"))
    return nodes.join(smallest, "component").select("node", F.col("smallest").alias("component"))
