"""Prepare a corpus for training: filter, deduplicate, decontaminate, mix and shard.

``run(spark, folder)`` applies ``STAGES`` to the ``documents`` table of ``folder``.
Every stage takes ``(spark, docs, folder)`` and its result is written before the
next one reads it, so a lost executor costs a stage at most. All stages but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nocturne.llm import decontamination, mixing, ngram_join, sharding, toxicity
from nocturne.session import WorkTables, materialize
from nocturne.sources.tables import read_table

SHARDS = 40


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the labelled examples do not mark as toxic."""
    labels = read_table(spark, folder, "labels").where(~toxicity.held_out(F.col("doc_id")))
    scored = toxicity.score_documents(docs, *toxicity.fit_examples(docs, labels))
    return scored.where(F.col("score") < toxicity.TOXIC_FROM).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of every group of near copies; rows without an id stay."""
    groups = ngram_join.ngram_groups(docs, length=5, threshold=80)
    copies = groups.where("doc_id <> component_id").select("doc_id").hint("merge")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without copies of benchmark items."""
    leaks = decontamination.benchmark_leaks(docs, read_table(spark, folder, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their target weights."""
    return mixing.mix_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their shard and slot; shards have near equal bytes."""
    return sharding.shard_documents(docs, SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("shards", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_table(spark, folder, "documents")
    with WorkTables(spark, "corpus") as work:
        for _, stage in STAGES[:-1]:
            docs = work.table(stage(spark, docs, folder))
        return materialize(spark, STAGES[-1][1](spark, docs, folder), "corpus")
