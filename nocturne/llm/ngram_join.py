"""N-gram Jaccard join by a blocked sparse matrix product.

Documents are rows of an incidence matrix whose columns are word n-grams. Two
documents link when the intersection of their n-gram sets holds at least
``threshold`` percent of the union. The product of the matrix with its transpose
would count all overlaps; it is restricted to blocks that can hold a link:

1. The size of a set bounds how many n-grams a partner may lack or add, so with
   more column groups than that, linked documents agree on a whole column group.
   A set with enough non-empty groups to be sure of one among them leaves out its
   empty ones, on which unrelated documents would agree. Documents that agree on
   no group with any other are discarded.
   Among those that agree, n-gram counts over ``BANDS`` bands of columns bound
   the overlap from above; pairs below what their sizes ask for are discarded.
2. What is left spans families of related documents. Each family is cut into row
   blocks of bounded weight, and each pair of blocks is one sparse product that
   accumulates overlap counts. A block pair returns a spanning forest of its
   links, never all pairs.
3. Connected components of the links are the groups.

Documents with equal sets are one row of the matrix. Documents with fewer words
than an n-gram have their whole sequence as the only member; null and wordless
texts have an empty set and link with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nocturne.llm.components import connected_components
from nocturne.llm.words import Words, mix, phrase_hashes, word_slices
from nocturne.session import WorkTables

#: N-grams in a row block of the product at most, but for one document's own.
BLOCK_WEIGHT = 1_500_000
#: Sets that one task compares by band counts at a time.
SET_ROWS = 20_000
#: Bands of columns whose n-gram counts bound an overlap.
BANDS = 256


def ngram_sets(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of every row, sorted within it, and the bounds of each row."""
    hashes, at = phrase_hashes(words, length)
    row = words.row[at]
    for i in np.flatnonzero((np.diff(words.first) > 0) & (np.diff(words.first) < length)):
        whole = np.zeros(1, np.uint64)
        for h in words.hash[words.first[i] : words.first[i + 1]]:
            whole = mix(whole + h)
        row, hashes = np.append(row, i), np.append(hashes, whole)
    order = np.lexsort((hashes, row))
    row, hashes = row[order], hashes[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])
    return hashes[new], np.searchsorted(row[new], np.arange(len(words.first)))


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def _size_classes(threshold: int) -> np.ndarray:
    """Upper set sizes of classes so wide that linked documents are in one or in neighbouring ones."""
    tops = [1]
    while tops[-1] < 1 << 40:
        tops.append(max(tops[-1] + 1, (tops[-1] + 1) * 100 // threshold))
    return np.array(tops)


def _allowed_differences(sizes: np.ndarray, tops: np.ndarray, threshold: int) -> np.ndarray:
    """N-grams in which linked sets of a size class can differ."""
    return (2 * tops[sizes] * (100 - threshold)) // (100 + threshold)


def _signatures(hashes: np.ndarray, bounds: np.ndarray, threshold: int, tops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of column groups' contents, for a row's own size class and the next, and the bounds of each row."""
    size = np.diff(bounds)
    rows, out = [], []
    own = np.searchsorted(tops, size)
    for shift in (0, 1):
        differences = _allowed_differences(own + shift, tops, threshold)
        # A few groups more than needed make up for empty ones.
        groups = np.where(size > 0, differences + differences // 16 + 2, 0)
        start = np.concatenate([[0], np.cumsum(groups)])
        row = np.repeat(np.arange(len(size)), size)
        cell = start[row] + ((hashes >> np.uint64(20)) % groups[row].astype(np.uint64)).astype(np.int64)
        order = np.argsort(cell, kind="stable")
        cuts = np.searchsorted(cell[order], np.arange(start[-1] + 1))
        content = _sums(mix(hashes[order] + np.uint64(7)), cuts)
        row = np.repeat(np.arange(len(size)), groups)
        filled = np.diff(cuts) > 0
        needed = filled | (np.bincount(row, filled, len(size)) <= differences)[row]
        column = np.arange(start[-1]) - start[row]
        label = (own[row] + shift).astype(np.uint64) * np.uint64(1 << 32) + column.astype(np.uint64)
        rows.append(row[needed])
        out.append(mix(content + mix(label + np.uint64(1)))[needed])
    row, out = np.concatenate(rows), np.concatenate(out)
    order = np.argsort(row, kind="stable")
    return out[order], np.searchsorted(row[order], np.arange(len(size) + 1))


def _band_counts(hashes: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """N-grams of every row in each band; counts stop at 255, which keeps differences below the true ones."""
    rows = len(bounds) - 1
    band = np.repeat(np.arange(rows), np.diff(bounds)) * BANDS + (hashes >> np.uint64(8)).astype(np.int64) % BANDS
    counts = np.minimum(np.bincount(band, minlength=rows * BANDS), 255).astype(np.uint8)
    offsets = np.arange(rows + 1, dtype=np.int32) * BANDS
    return pa.Array.from_buffers(pa.binary(), rows, [None, pa.py_buffer(offsets), pa.py_buffer(counts)])


def _possible_links(threshold: int):
    """Per set of agreeing documents, a spanning forest of the pairs that band counts allow to link."""

    def connect(nodes: tuple, sizes: tuple, bands: tuple) -> pa.RecordBatch:
        nodes, sizes = np.array(nodes), np.array(sizes)
        counts = np.frombuffer(b"".join(bands), np.uint8).reshape(-1, BANDS).astype(np.int16)
        rest, a, b = np.arange(len(nodes)), [], []
        while len(rest):
            reached, rest = [rest[0]], rest[1:]
            while reached and len(rest):
                at = reached.pop()
                differ = np.abs(counts[rest] - counts[at]).sum(axis=1)
                near = differ * (100 + threshold) <= (100 - threshold) * (sizes[rest] + sizes[at])
                found, rest = rest[near], rest[~near]
                reached.extend(found)
                a.append(np.full(len(found), nodes[at]))
                b.append(nodes[found])
        none = np.zeros(0, np.int64)
        return pa.RecordBatch.from_pydict({"a": np.concatenate([none, *a]), "b": np.concatenate([none, *b])})

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches, keys=3):
            yield connect(*zip(*group))

    return links


def _groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[list[tuple]]:
    """Rows, without their first ``keys`` columns, of each run of rows with equal keys; single rows are left out."""
    key, rows = None, []
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if row[:keys] != key:
                if len(rows) > 1:
                    yield rows
                key, rows = row[:keys], []
            rows.append(row[keys:])
    if len(rows) > 1:
        yield rows


def _describe(length: int):
    """Size, checksums and band counts of every row's set."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, words in word_slices(batch.column(1), lower=True):
                hashes, bounds = ngram_sets(words, length)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(lo, hi - lo),
                        pa.array(np.diff(bounds)),
                        pa.array(_sums(hashes, bounds).view(np.int64)),
                        pa.array(_sums(mix(hashes), bounds).view(np.int64)),
                        _band_counts(hashes, bounds),
                    ],
                    ["doc_id", "n_shingles", "set_a", "set_b", "bands"],
                )

    return describe


def _column_cells(length: int, threshold: int):
    """One row for each column group of a set; ``node`` is the set's first checksum."""
    tops = _size_classes(threshold)

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, words in word_slices(batch.column(0), lower=True):
                hashes, bounds = ngram_sets(words, length)
                groups, cuts = _signatures(hashes, bounds, threshold, tops)
                nodes = np.repeat(_sums(hashes, bounds), np.diff(cuts))
                yield pa.RecordBatch.from_pydict({"cell": groups.view(np.int64), "node": nodes.view(np.int64)})

    return cells


def _links(hashes: np.ndarray, row: np.ndarray, sizes: np.ndarray, rows: np.ndarray, threshold: int) -> list[tuple[int, int]]:
    """Spanning forest of the links between ``rows`` and all rows after or outside them."""
    order = np.argsort(hashes, kind="stable")
    hashes, holder = hashes[order], row[order]
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    start = np.flatnonzero(new)
    length = np.diff(np.append(start, len(hashes)))
    column = np.empty(len(hashes), np.int64)
    column[order] = np.cumsum(new) - 1
    first = np.searchsorted(row, np.arange(len(sizes) + 1))
    group, forest = np.arange(len(sizes)), []
    for a in rows:
        columns = column[first[a] : first[a + 1]]
        columns = columns[length[columns] > 1]
        if not len(columns):
            continue
        run = length[columns]
        ends = np.cumsum(run)
        at = np.arange(ends[-1]) + np.repeat(start[columns] - ends + run, run)
        overlap = np.bincount(holder[at], minlength=len(sizes))
        for b in np.flatnonzero((100 * overlap >= threshold * (sizes[a] + sizes - overlap)) & (group != group[a])):
            if group[b] != group[a]:
                group[group == group[b]] = group[a]
                forest.append((int(a), int(b)))
    return forest


def _multiply(length: int, threshold: int):
    """Sparse products of row blocks; rows arrive sorted by the pair of blocks."""

    def solve(ids: tuple, left: tuple, texts: tuple) -> pa.RecordBatch:
        hashes, row, base = [], [], 0
        for lo, hi, words in word_slices(pa.array(texts, pa.large_string()), lower=True):
            found, bounds = ngram_sets(words, length)
            hashes.append(found)
            row.append(np.repeat(np.arange(lo, hi), np.diff(bounds)))
        hashes, row = np.concatenate(hashes), np.concatenate(row)
        sizes = np.bincount(row, minlength=len(ids))
        forest = _links(hashes, row, sizes, np.flatnonzero(left), threshold)
        a, b = zip(*forest) if forest else ((), ())
        return pa.RecordBatch.from_pydict(
            {"a": pa.array([ids[i] for i in a], pa.int64()), "b": pa.array([ids[i] for i in b], pa.int64())}
        )

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches, keys=3):
            yield solve(*zip(*group))

    return multiply


def ngram_groups(documents: DataFrame, length: int = 5, threshold: int = 80) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): ``doc_id, n_shingles, component_id``.

    ``component_id`` is the smallest doc_id that links reach, the document's own
    included. Rows without a doc_id are kept and belong to no group. Other columns
    are ignored.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    with WorkTables(spark, "ngram-join") as work:
        described = work.table(
            texts.mapInArrow(
                _describe(length), "doc_id long, n_shingles long, set_a long, set_b long, bands binary"
            )
        )
        filled = described.where("n_shingles > 0 and doc_id is not null")

        # Equal sets are one node. Cells with the same nodes are one group.
        cell = Window.partitionBy("cell")
        sharing = (
            texts.where("doc_id is not null")
            .select("text")
            .mapInArrow(_column_cells(length, threshold), "cell long, node long")
            .select(
                "node",
                F.min("node").over(cell).alias("low"),
                F.max("node").over(cell).alias("high"),
                F.count("*").over(cell).alias("size"),
                F.sum(F.shiftrightunsigned(F.xxhash64("node"), 34)).over(cell).alias("sum"),
            )
            .where("low < high")
            .select(F.xxhash64("low", "high", "size", "sum").alias("members"), F.ceil(F.col("size") / SET_ROWS).alias("parts"), "node")
            .distinct()
        )
        # Many agreeing sets are compared in pairs of parts.
        part = F.pmod(F.xxhash64("node", F.lit(1)), "parts")
        pair = ["members", "i", "j"]
        sharing = sharing.select("members", "node", part.alias("own"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
        sharing = sharing.select("members", "node", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
        nodes = filled.select(F.col("set_a").alias("node"), "n_shingles", "bands").dropDuplicates(["node"])
        related = (
            sharing.join(nodes, "node")
            .select(*pair, "node", "n_shingles", "bands")
            .repartition(*pair)
            .sortWithinPartitions(*pair)
            .mapInArrow(_possible_links(threshold), "a long, b long")
        )
        family = connected_components(related, work).select(
            F.col("node").alias("set_a"), F.col("component").alias("family")
        )
        alike = ["n_shingles", "set_a", "set_b"]
        firsts = work.table(filled.groupBy(*alike).agg(F.min("doc_id").alias("first_id")))
        rows = work.table(firsts.join(family, "set_a").select("first_id", "family", "n_shingles"))

        # Each pair of a family's row blocks is one product.
        weight = rows.groupBy("family").agg(F.ceil(F.sum("n_shingles") / BLOCK_WEIGHT).cast("int").alias("blocks"))
        placed = rows.join(weight, "family").select(
            F.col("first_id").alias("doc_id"),
            "family",
            "blocks",
            F.pmod(F.xxhash64("first_id"), "blocks").cast("int").alias("own"),
        )
        pairs = (
            texts.join(placed.distinct().hint("merge"), "doc_id")
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select(
                "family",
                F.least("own", "other").alias("i"),
                F.greatest("own", "other").alias("j"),
                "doc_id",
                (F.col("own") <= F.col("other")).alias("left"),
                "text",
            )
        )
        links = (
            pairs.repartition("family", "i", "j")
            .sortWithinPartitions("family", "i", "j")
            .mapInArrow(_multiply(length, threshold), "a long, b long")
        )
        groups = connected_components(links, work)

        joined = firsts.join(groups, firsts.first_id == groups.node, "left").select(
            *alike, F.coalesce("component", "first_id").alias("group_id")
        )
        return work.keep(
            described.drop("bands")
            .join(joined, alike, "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("group_id", "doc_id")).alias("component_id"))
        )
