"""Toxicity scores from the nearest labelled examples.

A document is compared with labelled examples by the cosine of TF-IDF vectors.
Its nearest examples vote with weights that fall with their distance, and the
share of toxic votes is calibrated on the examples themselves. The ids and
similarities of the voters are returned as evidence.

Terms are lower-cased words and their first 4, 5 and 6 bytes, so that inflected
and compound forms share a term. Every term of the examples counts. Its weight is
its inverse document frequency in the whole corpus, raised the more its share of
toxic examples differs from the usual one.

Null and empty texts, and texts that share no term with any example, have no
neighbours and get the observed share of toxic ones among such examples. Repeated
rows get equal scores. Without usable labels every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nocturne.llm.words import Words, mix, word_slices
from nocturne.session import WorkTables

#: Labelled examples kept at most. They and the lengths of their texts bound the index.
MAX_EXAMPLES = 2_000
NEIGHBOURS = 15
TOXIC_FROM = 0.3
BLOCK = 64
#: Terms, from the most frequent on, whose weights lie in tables by block; others have lists.
TABLED_TERMS = 2_048
#: Documents searched at a time, and blocks that each of them visits first.
QUERIES = 64
LEADING_BLOCKS = 4
PREFIXES = (4, 5, 6)

EVIDENCE = "array<struct<doc_id: bigint, similarity: double, toxic: int>>"


def _terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Row and term hash of every word and of its leading bytes."""
    row, length = words.row, words.end - words.start
    data = words.data.astype(np.uint64)
    upper = (words.data >= 65) & (words.data <= 90)
    data[upper] += np.uint64(32)
    rows, terms = [row], [words.hash]
    lead = np.zeros(len(row), np.uint64)
    for k in range(max(PREFIXES)):
        at = np.minimum(words.start + k, len(data) - 1)
        lead = lead * np.uint64(257) + data[at] + np.uint64(1)
        if k + 1 in PREFIXES:
            has = length > k
            rows.append(row[has])
            terms.append(mix(lead[has] + np.uint64(k)))
    return np.concatenate(rows), np.concatenate(terms)


class Vocabulary:
    """Sorted term hashes. ``slots`` leads from the low bits of a hash to its number."""

    LOW = np.uint64((1 << 22) - 1)

    def __init__(self, terms: np.ndarray):
        self.terms = terms

    @cached_property
    def slots(self) -> np.ndarray:
        """Term number by low bits, -1 without one and -2 with several. Made in the tasks, so it is never sent."""
        low = (self.terms & self.LOW).astype(np.int64)
        slots = np.full(int(self.LOW) + 1, -1, np.int32)
        slots[low] = np.arange(len(self.terms))
        slots[np.bincount(low, minlength=len(slots)) > 1] = -2
        return slots

    def counts(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, term number and count of every known term of a row, in this order."""
        rows, terms = _terms(words)
        at = self.slots[terms & self.LOW]
        likely = at != -1
        rows, terms, at = rows[likely], terms[likely], at[likely].astype(np.int64)
        shared = at == -2
        at[shared] = np.minimum(np.searchsorted(self.terms, terms[shared]), len(self.terms) - 1)
        known = self.terms[at] == terms
        key, count = np.unique(rows[known] * len(self.terms) + at[known], return_counts=True)
        return key // len(self.terms), key % len(self.terms), count


@dataclass
class Calibration:
    """Votes from ``steps[i]`` on score ``levels[i]``; documents without neighbours score ``unknown``."""

    steps: np.ndarray = field(default_factory=lambda: np.zeros(1))
    levels: np.ndarray = field(default_factory=lambda: np.zeros(1))
    unknown: float = 0.0

    def score(self, vote: float | None) -> float:
        if vote is None:
            return self.unknown
        return float(self.levels[max(0, np.searchsorted(self.steps, vote + 1e-5) - 1)])


class ExampleIndex:
    """Block-max inverted index of the labelled examples.

    Examples of one label and similar length share a block. For frequent terms,
    ``postings[b, c]`` holds the weights of the term in column ``c`` in the examples
    of block ``b``, and ``peak[c, b]`` the largest of them. Rarer terms have short
    lists of holders, which every query adds up in full. A query then visits the blocks
    of highest upper bound, and after them only those that can still reach its top list.
    """

    def __init__(self, vocabulary: Vocabulary, factor: np.ndarray, ids: np.ndarray, toxic: np.ndarray, entries):
        """``entries``: example number, term number and count of every term of an example."""
        self.vocabulary, self.factor = vocabulary, factor
        row, term, count = entries
        order = np.lexsort((ids, np.bincount(row, minlength=len(ids)), toxic))
        self.ids, self.toxic = ids[order], toxic[order]
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        row, weight = place[row], self._unit(row, term, count)
        held = np.bincount(term, minlength=len(factor))
        tabled = np.argsort(-held, kind="stable")[:TABLED_TERMS]
        self.column = np.full(len(factor), -1, np.int32)
        self.column[tabled] = np.arange(len(tabled))
        blocks, column = -(-len(ids) // BLOCK), self.column[term]
        has = column >= 0
        self.postings = np.zeros((blocks, len(tabled), BLOCK), np.float32)
        self.postings[row[has] // BLOCK, column[has], row[has] % BLOCK] = weight[has]
        self.peak = np.ascontiguousarray(self.postings.max(axis=2).T)
        row, term, weight = row[~has], term[~has], weight[~has]
        by_term = np.argsort(term, kind="stable")
        self.holders, self.weights = row[by_term].astype(np.int32), weight[by_term].astype(np.float32)
        self.starts = np.searchsorted(term[by_term], np.arange(len(factor) + 1))

    def _unit(self, row: np.ndarray, term: np.ndarray, count: np.ndarray) -> np.ndarray:
        """Weights of unit length in each row."""
        weight = (1 + np.log(count)) * self.factor[term]
        return weight / np.sqrt(np.bincount(row, weight**2))[row] if len(row) else weight

    def nearest(self, words: Words, skip: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For every row with a known term, numbers and cosines of its nearest examples.

        Ties go to the lower id. ``skip`` holds one example id a row that is passed over.
        """
        row, term, count = self.vocabulary.counts(words)
        weight = self._unit(row, term, count).astype(np.float32)
        for lo in range(0, len(words.first) - 1, QUERIES):
            part = slice(*np.searchsorted(row, (lo, lo + QUERIES)))
            if part.start < part.stop:
                rows, at = np.unique(row[part], return_inverse=True)
                found = self._search(at, term[part], weight[part], len(rows), None if skip is None else skip[rows])
                yield from zip(rows.tolist(), *found)

    def _search(self, row: np.ndarray, term: np.ndarray, weight: np.ndarray, rows: int, skip: np.ndarray | None):
        """Lists of the numbers and cosines of the nearest examples of each of ``rows`` queries."""
        blocks, width, _ = self.postings.shape
        column = self.column[term]
        has = column >= 0
        query = np.zeros((rows, width), np.float32)
        query[row[has], column[has]] = weight[has]
        row, term, weight = row[~has], term[~has], weight[~has]
        size = self.starts[term + 1] - self.starts[term]
        at = np.repeat(self.starts[term] - np.cumsum(size) + size, size) + np.arange(size.sum())
        cell = np.repeat(row * (blocks * BLOCK), size) + self.holders[at]
        listed = np.bincount(cell, self.weights[at] * np.repeat(weight, size), rows * blocks * BLOCK)
        listed = listed.astype(np.float32).reshape(rows, blocks, BLOCK)

        bound = query @ self.peak + listed.max(axis=2)
        cosine = np.zeros_like(listed)
        leading = np.zeros(bound.shape, bool)
        np.put_along_axis(leading, np.argsort(-bound, axis=1)[:, :LEADING_BLOCKS], True, axis=1)
        least = np.zeros((rows, 1), np.float32)
        for visit in (leading, ~leading):
            visit = visit & (bound >= least - 1e-5)
            for b in np.flatnonzero(visit.any(axis=0)):
                asked = np.flatnonzero(visit[:, b])
                cosine[asked, b] = listed[asked, b] + query[asked] @ self.postings[b]
            flat = cosine.reshape(rows, -1)
            if skip is not None:
                flat[:, : len(self.ids)][self.ids == skip[:, None]] = 0
            least = np.partition(flat, -NEIGHBOURS, axis=1)[:, -NEIGHBOURS, None]
        numbers, cosines = [], []
        for values, last in zip(flat, least[:, 0]):
            near = np.flatnonzero(values > max(last - 2e-6, 1e-6))
            value = np.round(values[near].astype(np.float64), 6)
            top = np.lexsort((self.ids[near], -value))[:NEIGHBOURS]
            numbers.append(near[top])
            cosines.append(value[top])
        return numbers, cosines

    def vote(self, numbers: np.ndarray, cosines: np.ndarray) -> float | None:
        """Share of toxic votes; a vote weighs the inverse of its distance. None without neighbours."""
        if not len(numbers):
            return None
        weight = 1 / (1.05 - np.minimum(cosines, 1))
        return float(weight @ self.toxic[numbers] / weight.sum())


def _isotonic(vote: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising step function from votes to the observed share of toxic examples."""
    steps, inverse = np.unique(vote, return_inverse=True)
    hits, sizes = np.bincount(inverse, toxic), np.bincount(inverse)
    pools: list[list[float]] = []
    for start, hit, size in zip(steps, hits, sizes):
        pools.append([start, hit, size])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            _, hit, size = pools.pop()
            pools[-1][1] += hit
            pools[-1][2] += size
    start, hit, size = np.array(pools).T
    return start, hit / size


def _runs(values: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Each run of equal neighbouring values with its bounds."""
    cuts = np.flatnonzero(np.diff(values)) + 1
    bounds = [0, *cuts.tolist(), len(values)] if len(values) else []
    for lo, hi in zip(bounds, bounds[1:]):
        yield int(values[lo]), lo, hi


def _example_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct terms of every example and their counts."""
    for batch in batches:
        for lo, hi, words in word_slices(batch.column(1), lower=True, letters=True):
            rows, terms = _terms(words)
            order = np.lexsort((terms, rows))
            rows, terms = rows[order], terms[order]
            first = np.flatnonzero(np.append(True, (np.diff(rows) != 0) | (terms[1:] != terms[:-1]))[: len(rows)])
            offsets = pa.array(np.searchsorted(rows[first], np.arange(hi - lo + 1)), pa.int32())
            counts = np.diff(np.append(first, len(rows))).astype(np.int32)
            lists = [pa.ListArray.from_arrays(offsets, pa.array(v)) for v in (terms[first].view(np.int64), counts)]
            yield pa.RecordBatch.from_arrays([batch.column(0)[lo:hi], *lists], ["doc_id", "terms", "counts"])


def _document_frequencies(documents: DataFrame, vocabulary: Vocabulary) -> tuple[int, np.ndarray]:
    """Number of documents, and of those that hold each term, over the whole corpus."""
    shared, size = documents.sparkSession.sparkContext.broadcast(vocabulary), len(vocabulary.terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(size + 1, np.int64)
        for batch in batches:
            found[size] += batch.num_rows
            for _, _, words in word_slices(batch.column(0), lower=True, letters=True):
                found[:size] += np.bincount(shared.value.counts(words)[1], minlength=size)
        held = np.flatnonzero(found)
        yield pa.RecordBatch.from_pydict({"term": held, "n": found[held]})

    counted = documents.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    found = np.zeros(size + 1, np.int64)
    found[counted["term"].to_numpy()] = counted["n"].to_numpy()
    return int(found[size]), found[:size]


def _telling(row: np.ndarray, term: np.ndarray, toxic: np.ndarray, size: int) -> np.ndarray:
    """By how many standard deviations the toxic examples of each term differ from their usual share."""
    held, hits, share = np.bincount(term, minlength=size), np.bincount(term, toxic[row], size), toxic.mean()
    return np.abs(hits - held * share) / np.sqrt(held * share * (1 - share) + 0.25)


def fit_examples(documents: DataFrame, labels: DataFrame) -> tuple[Broadcast | None, Calibration]:
    """Build the index from ``labels`` (doc_id, toxic), share it with all tasks and calibrate its votes.

    At most ``MAX_EXAMPLES`` labelled rows are used, picked by a hash of their id;
    document frequencies cover all of ``documents``. There is no index unless both
    labels occur.
    """
    chosen = (
        labels.where("toxic in (0, 1) and doc_id is not null")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(MAX_EXAMPLES)
    )
    with WorkTables(documents.sparkSession, "toxicity") as work:
        found = documents.select("doc_id", "text").join(F.broadcast(work.table(chosen)), "doc_id")
        found = found.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.col("toxic").cast("int").alias("toxic"))
        examples = work.table(found.groupBy("doc_id").agg(F.max("toxic").alias("toxic"), F.min("text").alias("text")))
        rows = examples.select("doc_id", "toxic").orderBy("doc_id").toArrow()
        ids, toxic = rows["doc_id"].to_numpy(), rows["toxic"].to_numpy()
        if not 0 < toxic.sum() < len(toxic):
            return None, Calibration()
        schema = "doc_id long, terms array<long>, counts array<int>"
        held = examples.select("doc_id", "text").mapInArrow(_example_terms, schema).toArrow().combine_chunks()
        lists = held["terms"].combine_chunks()
        row = np.repeat(np.searchsorted(ids, held["doc_id"].to_numpy()), lists.value_lengths().to_numpy())
        terms, term = np.unique(lists.flatten().to_numpy().view(np.uint64), return_inverse=True)
        if not len(terms):
            return None, Calibration(unknown=float(toxic.mean()))
        vocabulary = Vocabulary(terms)
        n, held_by = _document_frequencies(documents, vocabulary)
        factor = np.log((n + 1) / (held_by + 0.5)) * (1 + _telling(row, term, toxic, len(terms)))
        index = ExampleIndex(vocabulary, factor, ids, toxic, (row, term, held["counts"].combine_chunks().flatten().to_numpy()))
        shared = documents.sparkSession.sparkContext.broadcast(index)
        votes = _votes(examples.select("doc_id", "toxic", "text"), shared).select("toxic", "vote").toArrow()
    toxic, vote = votes["toxic"].to_numpy(), votes["vote"].to_numpy()
    silent = np.isnan(vote)
    calibration = Calibration(unknown=float(toxic[silent].sum() / max(silent.sum(), 1)))
    if not silent.all():
        calibration.steps, calibration.levels = _isotonic(vote[~silent], toxic[~silent])
    return shared, calibration


def _votes(examples: DataFrame, shared: Broadcast) -> DataFrame:
    """The vote on every example by all others; null without neighbours."""

    def votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            found: list[float | None] = [None] * batch.num_rows
            ids = batch.column(0).to_numpy()
            for lo, hi, words in word_slices(batch.column(2), lower=True, letters=True):
                for i, numbers, cosines in index.nearest(words, skip=ids[lo:hi]):
                    found[lo + i] = index.vote(numbers, cosines)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(found, pa.float64())], ["doc_id", "toxic", "vote"])

    return examples.mapInArrow(votes, "doc_id long, toxic int, vote double")


def score_documents(documents: DataFrame, shared: Broadcast | None, calibration: Calibration) -> DataFrame:
    """All columns of ``documents``, plus ``score`` and ``neighbours``.

    ``shared`` and ``calibration`` come from ``fit_examples``. Every task reads the
    whole index; ``MAX_EXAMPLES`` bounds its size. Columns of these two names are
    replaced.
    """
    documents = documents.drop("score", "neighbours")
    place = documents.columns.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value if shared else None
        kind = pa.list_(pa.struct([("doc_id", pa.int64()), ("similarity", pa.float64()), ("toxic", pa.int32())]))
        for batch in batches:
            scores = np.full(batch.num_rows, calibration.unknown)
            near: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for first, _, words in word_slices(batch.column(place), lower=True, letters=True) if index else ():
                for i, numbers, cosines in index.nearest(words):
                    scores[first + i] = calibration.score(index.vote(numbers, cosines))
                    voters = zip(index.ids[numbers].tolist(), cosines.tolist(), index.toxic[numbers].tolist())
                    near[first + i] = [{"doc_id": d, "similarity": c, "toxic": t} for d, c, t in voters]
            names = [*batch.schema.names, "score", "neighbours"]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores), pa.array(near, kind)], names)

    schema = T.StructType([*documents.schema]).add("score", "double").add("neighbours", T.DataType.fromDDL(EVIDENCE))
    return documents.mapInArrow(score, schema)


def held_out(doc_id: Column) -> Column:
    """Rows whose labels are kept for testing: a quarter, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: ``doc_id, held_out, score, predicted, neighbours``.

    ``predicted`` is 1 from a score of ``TOXIC_FROM`` on. Labels of held-out rows
    are never read.
    """
    fitted = fit_examples(documents, labels.where(~held_out(F.col("doc_id"))))
    return score_documents(documents.select("doc_id", "text"), *fitted).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
        "neighbours",
    )
