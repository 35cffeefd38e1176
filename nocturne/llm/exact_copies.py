"""Removal of exact copies of whole texts.

Texts are grouped by a 128-bit content hash. Groups of two or more have their
bytes compared, so that different texts with one hash never count as copies.
One document of each group stays: the one with the smallest (or largest) id.

Only hashes and ids are shuffled for texts that occur once. A hash that many
documents share is found first and met by a broadcast, so that its documents stay
spread over all tasks. Such hashes hold at least one row in ``HOT_SHARE`` each, so
there are never more than ``HOT_SHARE`` of them.

A null text counts as empty, and empty texts are copies of each other. A document
without an id stays only if no copy of it has one. Rows that repeat both id and
text are one document and share its decision. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nocturne.session import WorkTables

HOT_SHARE = 1_000


def leading_half(digest: Column) -> Column:
    """The first 128 bits of a SHA-256 digest."""
    return F.substring(digest, 1, 16)


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def _meet(rows: DataFrame, groups: DataFrame, by: str, how: str, hot_from: float) -> DataFrame:
    """Join rows to their group (with its size ``n``), large groups by broadcast."""
    hot = F.broadcast(groups.where(F.col("n") >= hot_from))
    rest = rows.join(hot.select(by), by, "left_anti")
    return rows.join(hot, by).unionByName(rest.join(groups.where(F.col("n") < hot_from), by, how), True)


def text_copies(
    docs: DataFrame,
    work: WorkTables,
    keep: str = "smallest",
    content_hash: Callable[[Column], Column] = leading_half,
) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, digest`` for every row of ``docs``.

    ``docs`` has ``doc_id`` and ``text``. ``keep`` is ``smallest`` or ``largest``.
    ``digest`` is the binary SHA-256 of the text; ``content_hash`` shortens it to
    the hash by which texts are grouped.
    """
    best = {"smallest": F.min, "largest": F.max}[keep]("doc_id").alias("keep_id")
    size = F.count("*").alias("n")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), _digest(F.col("text")).alias("digest"))
    texts = texts.withColumn("hash", content_hash(F.col("digest")))
    rows = work.table(texts.select("doc_id", "digest", "hash"))
    hot_from = max(rows.count() / HOT_SHARE, 2)
    groups = work.table(rows.groupBy("hash").agg(size, best).where("n > 1"))

    compared = _meet(texts.select("hash", "text"), groups.select("hash", "n"), "hash", "inner", hot_from)
    mixed = compared.groupBy("hash").agg((F.min("text") != F.max("text")).alias("differ")).where("differ")
    mixed = work.table(mixed.select("hash"))
    if mixed.isEmpty():
        found = _meet(rows, groups, "hash", "left", hot_from)
    else:
        clear = _meet(rows.join(mixed, "hash", "left_anti"), groups, "hash", "left", hot_from)
        unclear = work.table(texts.join(mixed, "hash", "left_semi"))
        by_text = unclear.groupBy("text").agg(size, best)
        found = clear.unionByName(_meet(unclear, by_text, "text", "inner", hot_from).drop("text"))
    alone = F.col("n").isNull()
    keep_id = F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "digest",
    )


def without_copies(docs: DataFrame, work: WorkTables, keep: str = "smallest") -> DataFrame:
    """``docs``, all columns, without the copies that :func:`text_copies` does not keep."""
    gone = text_copies(docs, work, keep).where("not kept").select(F.col("doc_id").alias("_gone"), "digest").distinct()
    same = F.col("doc_id").eqNullSafe(F.col("_gone")) & (_digest(F.col("text")) == gone["digest"])
    return docs.join(gone, same, "left_anti")
