"""One function of ``(spark, folder)`` for each corpus operator.

``folder`` holds the Parquet tables ``documents(doc_id, text, lang, source,
n_chars)``, ``labels(doc_id, quality, toxic)``, ``benchmark(item_id, text)``,
``embeddings(vec_id, embedding)`` and ``pages(page_id, url, html)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nocturne.llm import (
    decontamination,
    exact_copies,
    mixing,
    ngram_join,
    pivot_clusters,
    repeated_passages,
    secrets,
    sharding,
    similar_lines,
    top_products,
    toxicity,
    whitening,
)
from nocturne.session import WorkTables
from nocturne.sources.tables import read_table


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Calibrated toxicity of every document with its nearest labelled examples."""
    return toxicity.toxicity_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def ngram_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose 3-word shingles overlap by at least 90 percent."""
    return ngram_join.ngram_groups(read_table(spark, folder, "documents"), length=3, threshold=90)


def mixed_words(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources to weighted targets takes of every document."""
    return mixing.words_taken(read_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of near equal bytes, equal texts together."""
    return sharding.shard_manifest(read_table(spark, folder, "documents"), shards=40)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold whole, edited or partial copies of benchmark items."""
    return decontamination.benchmark_leaks(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 best inner products of every hundredth vector with all others."""
    return top_products.top_products(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of known forms and random strings in every document."""
    return secrets.secret_spans(read_table(spark, folder, "documents"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Checksums of all documents without passages of 20 words that occur earlier."""
    with WorkTables(spark, "passages") as work:
        kept = repeated_passages.kept_passages(read_table(spark, folder, "documents"), work)
        return work.keep(kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document that resemble an earlier line by at least 80 percent of their words."""
    return similar_lines.similar_lines(read_table(spark, folder, "documents"))


def copied_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the newest (largest id) document of the same text, which stays."""
    with WorkTables(spark, "copies") as work:
        found = exact_copies.text_copies(read_table(spark, folder, "documents"), work, keep="largest")
        return work.keep(found.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """All vectors in 16 clusters after three rounds, with a checksum of each centroid."""
    found = pivot_clusters.cluster_vectors(read_table(spark, folder, "embeddings"), clusters=16, rounds=3)
    checksum = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.withColumn("centroid_sha256", checksum).drop("centroid")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The four leading whitened components of every vector."""
    return whitening.whiten(read_table(spark, folder, "embeddings"), components=4)
