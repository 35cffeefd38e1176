"""Sharding by best-fit-decreasing bin packing.

Rows with equal texts are a group and stay together. Groups enter shards from the
largest to the smallest, each into the shard with the least room that still
holds it. Groups below a small part of a shard are first bundled by a hash of their
text, which bounds the packing at any scale; they fill up the gaps between large
ones. With a fixed number of shards, a group larger than an even share gets a shard
of its own, and the others share the rest evenly.

Null texts form one group. An empty table gives an empty result; repeated rows
get slots of their own. Extra columns of any name are kept.
"""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nocturne.llm.running import bucket_bits, running_total
from nocturne.session import WorkTables

#: Bundles of small groups per shard. Groups larger than a bundle on average are packed
#: one by one, so there are at most as many of them.
BUNDLES = 500
#: Bytes of a row besides its text.
ROW_BYTES = 16


def best_fit_decreasing(sizes: dict[int, int], capacity: int, shards: int | None = None) -> dict[int, int]:
    """Shard of every item of ``sizes`` (item: size).

    A new shard opens when no open one has room. With ``shards`` given, all of
    them are open from the start, and an item that fits nowhere goes where most
    room is left.
    """
    room = [(capacity, s) for s in range(shards or 0)]
    opened, placed = len(room), {}
    for size, item in sorted(((s, i) for i, s in sizes.items()), key=lambda x: (-x[0], x[1])):
        at = bisect_left(room, (size, -1))
        if at < len(room):
            left, shard = room.pop(at)
        elif shards:
            left, shard = room.pop()
        else:
            left, shard, opened = capacity, opened, opened + 1
        placed[item] = shard
        insort(room, (left - size, shard))
    return placed


def even_shards(sizes: dict[int, int], shards: int) -> dict[int, int]:
    """Shard of every item of ``sizes``, so that shards are as even as the largest items allow."""
    placed, total, open_ = {}, sum(sizes.values()), shards
    for item in sorted(sizes, key=lambda i: (-sizes[i], i)):
        if open_ == 1 or sizes[item] * open_ <= total:
            break
        open_, total = open_ - 1, total - sizes[item]
        placed[item] = open_
    rest = {i: s for i, s in sizes.items() if i not in placed}
    return placed | best_fit_decreasing(rest, -(-total // open_), open_)


def shard_documents(documents: DataFrame, shards: int | None = None, capacity: int | None = None) -> DataFrame:
    """Add ``size, shard, slot``: slots run without gaps from 0.

    Give either the number of ``shards``, which get near equal bytes, or their
    ``capacity`` in bytes, for as few shards as best fit finds; only a single group
    larger than that overfills its shard. ``documents`` needs ``doc_id`` and
    ``text``; columns of the new names are replaced.
    """
    kept = F.struct(*[c for c in documents.columns if c not in ("size", "shard", "slot")]).alias("kept")
    numbered = _number(_sized(documents, kept, "doc_id"), shards, capacity)
    return numbered.select("kept.*", "size", "shard", "slot")


def _sized(documents: DataFrame, *columns) -> DataFrame:
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES
    return documents.select(*columns, size.cast("long").alias("size"), F.xxhash64("text").alias("group"))


def _plan(sized: DataFrame, shards: int | None, capacity: int | None) -> tuple[dict[int, int], dict[int, int], int, int]:
    """Shards of large groups and of bundles of small ones, the number of bundles, and rows per shard."""
    total, rows = sized.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    expected = shards or max(1, -(-total // capacity))
    bundles = expected * BUNDLES
    groups = sized.groupBy("group").agg(F.sum("size").alias("size"))
    large = F.col("size") * bundles >= total
    single = {r["group"]: r["size"] for r in groups.where(large).collect()}
    bundle = F.pmod("group", F.lit(bundles))
    small = groups.where(~large).groupBy(bundle.alias("bundle")).agg(F.sum("size").alias("size")).collect()
    sizes = dict(enumerate([*single.values(), *(r["size"] for r in small)]))
    placed = even_shards(sizes, shards) if shards else best_fit_decreasing(sizes, capacity)
    return (
        {g: placed[i] for i, g in enumerate(single)},
        {r["bundle"]: placed[i] for i, r in enumerate(small, len(single))},
        bundles,
        rows // expected,
    )


def _number(sized: DataFrame, shards: int | None, capacity: int | None = None) -> DataFrame:
    """Pack the groups of ``sized`` and number the rows of every shard."""
    spark = sized.sparkSession
    single, small, bundles, shard_rows = _plan(sized, shards, capacity)
    single = spark.createDataFrame(list(single.items()), "group long, own int")
    small = spark.createDataFrame(list(small.items()), "bundle long, shared int")
    placed = (
        sized.withColumn("bundle", F.pmod("group", F.lit(bundles)))
        .join(F.broadcast(single), "group", "left")
        .join(F.broadcast(small), "bundle", "left")
        .withColumns({"shard": F.coalesce("own", "shared"), "order": F.xxhash64("doc_id", "group"), "one": F.lit(1)})
    )
    bits = bucket_bits(shard_rows)
    bucket = F.shiftright("order", 64 - bits) if bits else F.lit(0)
    return running_total(placed, "shard", bucket, ["order", "doc_id", "size"], "one", "slot")


def shard_manifest(documents: DataFrame, shards: int) -> DataFrame:
    """Per row: ``doc_id, size, text_crc32, law, shard, slot, grown_shard``, without the texts."""
    with WorkTables(documents.sparkSession, "sharding") as work:
        checksum = F.crc32(F.col("text").cast("binary")).alias("text_crc32")
        sized = work.table(_sized(documents, "doc_id", checksum))
        return work.keep(
            _number(sized, shards).select(
                "doc_id",
                "size",
                "text_crc32",
                F.lit("bytes").alias("law"),
                "shard",
                "slot",
                F.lit(None).cast("int").alias("grown_shard"),
            )
        )
