"""Benchmark decontamination: find copies of test items in documents.

Test items are cut into short word runs (seeds). Passages of documents that hold
seeds are joined to the items by them, and a Smith-Waterman alignment of the
words scores each pair, so that copies with changed, added or missing words are
found as well.

Every seed of an item nominates the passages that hold it, so a copy is found
from a single unchanged run of ``SEED_WORDS`` words. Pairs that share too few
words for the least score are dropped unaligned. Items that are shorter than
a seed cannot be told from chance and match nothing; null and empty texts match
nothing. Repeated items or documents give a row for each distinct pair of ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nocturne.llm.seed_filter import build_filter, passing
from nocturne.llm.words import phrase_hashes, word_slices
from nocturne.session import WorkTables

SEED_WORDS = 3
#: Alignment: points for an equal word, a changed word, and a word on one side only.
EQUAL, CHANGED, GAP = 2, -1, -1
#: Share of an item's best possible alignment that counts as a copy.
MIN_SCORE = 0.5


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo, hi, words in word_slices(batch.column(1), lower=True, letters=True):
            seeds, at = phrase_hashes(words, SEED_WORDS)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(lo, hi - lo),
                    pa.ListArray.from_arrays(pa.array(words.first.astype(np.int32)), pa.array(words.hash.view(np.int64))),
                    pa.ListArray.from_arrays(
                        pa.array(np.searchsorted(at, words.first).astype(np.int32)), pa.array(seeds.view(np.int64))
                    ),
                ],
                ["item_id", "item_words", "seeds"],
            )


def _passages(seed_filter, reach: int):
    """Stretches of documents around possible seeds, ``reach`` words to either side."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = seed_filter.value
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            out: dict[str, list] = {"doc_id": [], "from_word": [], "words": [], "seeds": []}
            for lo, _, words in word_slices(batch.column(1), lower=True, letters=True):
                seeds, at = phrase_hashes(words, SEED_WORDS)
                hit = passing(bits, seeds)
                row = np.searchsorted(words.first, at[hit], "right") - 1
                cuts = np.flatnonzero((np.diff(row) > 0) | (np.diff(at[hit]) > reach)) + 1
                for group, r in zip(np.split(hit, cuts), np.split(row, cuts)):
                    if len(group):
                        start = max(words.first[r[0]], at[group[0]] - reach)
                        stop = min(words.first[r[0] + 1], at[group[-1]] + SEED_WORDS + reach)
                        out["doc_id"].append(ids[lo + r[0]])
                        out["from_word"].append(start - words.first[r[0]])
                        out["words"].append(words.hash[start:stop].view(np.int64))
                        out["seeds"].append(np.unique(seeds[group]).view(np.int64))
            kinds = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(out.values(), kinds)], list(out))

    return find


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Best local alignment score and the end of the aligned stretch of ``passage``."""
    slope = -GAP * np.arange(len(passage) + 1)
    above, best, end = np.zeros(len(passage) + 1, np.int64), 0, 0
    for word in item:
        row = np.maximum(above + GAP, 0)
        row[1:] = np.maximum(row[1:], above[:-1] + np.where(passage == word, EQUAL, CHANGED))
        above = np.maximum.accumulate(row + slope) - slope
        at = int(above.argmax())
        if above[at] > best:
            best, end = int(above[at]), at
    return best, end


def _score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out: dict[str, list] = {"doc_id": [], "item_id": [], "score": [], "from_word": [], "to_word": []}
        for i in range(batch.num_rows):
            doc, start, passage, item_id, item = (batch.column(k)[i] for k in range(5))
            passage, item = passage.values.to_numpy(), item.values.to_numpy()
            # Every point of a score comes from an item word that the passage holds.
            if np.isin(item, passage).sum() < MIN_SCORE * len(item):
                continue
            best, end = align(item, passage)
            if best >= MIN_SCORE * EQUAL * len(item):
                _, length = align(item[::-1], passage[:end][::-1])
                start = start.as_py()
                row = (doc.as_py(), item_id.as_py(), best / (EQUAL * len(item)), start + end - length, start + end)
                for values, value in zip(out.values(), row):
                    values.append(value)
        kinds = [pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(out.values(), kinds)], list(out))


def find_leaks(documents: DataFrame, benchmark: DataFrame, work: WorkTables) -> DataFrame:
    """``doc_id, item_id, score, from_word, to_word`` for every copy of an item.

    ``score`` is the share of the item's best possible alignment, ``from_word`` and
    ``to_word`` (exclusive) bound the copy in the document; of several copies in one
    document the best is returned.
    """
    items = work.table(
        benchmark.where("item_id is not null")
        .select(F.col("item_id").cast("long").alias("item_id"), "text")
        .mapInArrow(_item_words, "item_id long, item_words array<long>, seeds array<long>")
        .where(F.array_size("seeds") > 0)
        .withColumn("item", F.xxhash64("item_id", "item_words"))
        .dropDuplicates(["item"])
    )
    seeds = work.table(items.select("item", F.explode(F.array_distinct("seeds")).alias("seed")))
    reach = items.agg(F.coalesce(F.max(F.array_size("item_words")), F.lit(0))).first()[0]
    seed_filter = documents.sparkSession.sparkContext.broadcast(build_filter(seeds))
    passages = work.table(
        documents.where("doc_id is not null")
        .select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .mapInArrow(_passages(seed_filter, reach), "doc_id long, from_word long, words array<long>, seeds array<long>")
        .withColumn("passage", F.xxhash64("doc_id", "from_word", "words"))
    )
    held = passages.select("passage", F.explode("seeds").alias("seed"))
    pairs = held.join(seeds, "seed").select("passage", "item").distinct()
    scored = (
        pairs.join(passages.dropDuplicates(["passage"]).drop("seeds"), "passage")
        .join(items.drop("seeds"), "item")
        .select("doc_id", "from_word", "words", "item_id", "item_words")
        .mapInArrow(_score, "doc_id long, item_id long, score double, from_word long, to_word long")
    )
    best = F.max(F.struct("score", -F.col("from_word"), "to_word")).alias("best")
    return scored.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", "best.score", (-F.col("best.col2")).alias("from_word"), "best.to_word"
    )


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Written result of :func:`find_leaks`."""
    with WorkTables(documents.sparkSession, "decontamination") as work:
        return work.keep(find_leaks(documents, benchmark, work))
