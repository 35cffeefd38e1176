"""Removal of repeated passages with Aho-Corasick automata.

A passage is a window of ``WINDOW`` consecutive words. A word goes if a window that
covers it also starts earlier, in a document with a smaller id or further up in
the same one.

1. Every window is known by its rarest-ranked short phrase, its anchor. Anchors are
   counted over the corpus; those that recur fill a filter of fixed size.
2. Stretches of text around recurring anchors are sharded by anchor, equal ones
   merged under their first place. Stretches around crowded
   anchors are sharded further, by whole windows. In each shard the windows that different
   stretches share are compiled into an automaton, which is run over the stretches
   in order: the first place of a window owns it.
3. All documents are read again, and lose the words of recurring windows that
   they do not own. What stays is returned as text, what goes as spans of words.

Null and wordless texts have no words and lose none. Rows without a doc_id keep
all words. Rows that share a doc_id count as one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nocturne.llm.seed_filter import build_filter, passing
from nocturne.llm.words import Words, sliding_hashes, whole_phrases, word_slices
from nocturne.session import WorkTables

WINDOW = 20
#: Words of an anchor. WINDOW - ANCHOR + 1 must be a power of two.
ANCHOR = 5
KEPT = "doc_id long, n_words long, n_removed long, removed array<struct<from_word: long, to_word: long>>, kept_text string"
#: Stretches that one automaton serves, up to those of its last anchor.
AUTOMATON_STRETCHES = 20_000
#: Anchors with more stretches than this are crowded.
CROWDED = 1_000


def _anchors(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with one anchor: its hash, and the first and last window of each run."""
    windows = whole_phrases(words, WINDOW)
    least = sliding_hashes(words, ANCHOR)
    place = np.arange(len(least))
    step = 1
    while step <= (WINDOW - ANCHOR) // 2 + 1 and len(least) > step:
        later = least[step:] < least[:-step]
        place = np.where(later, place[step:], place[:-step])
        least = np.where(later, least[step:], least[:-step])
        step *= 2
    if not len(windows):
        return np.zeros(0, np.uint64), windows, windows
    place = place[windows]
    new = np.flatnonzero((np.diff(place) != 0) | (np.diff(windows) != 1)) + 1
    first = np.concatenate([[0], new])
    last = np.concatenate([new, [len(windows)]]) - 1
    return least[windows[first]], windows[first], windows[last]


def _list_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, words in word_slices(batch.column(0)):
            yield pa.RecordBatch.from_pydict({"seed": _anchors(words)[0].view(np.int64)})


def _stretches(recurring, crowded):
    """Text around recurring anchors as 32-bit word codes, with its place.

    ``seed`` is the anchor. Around ``crowded`` anchors every window is a stretch of
    its own and ``seed`` is the window's hash, so only equal windows share it.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, many = recurring.value, crowded.value
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for lo, _, words in word_slices(batch.column(1)):
                anchor, first, last = _anchors(words)
                at = passing(bits, anchor)
                anchor, first, last = anchor[at], first[at], last[at]
                alone = np.zeros(len(anchor), bool)
                alone[passing(many, anchor)] = True
                if alone.any():
                    size = (last - first + 1)[alone]
                    windows = np.repeat(first[alone] - np.cumsum(size) + size, size) + np.arange(size.sum())
                    anchor = np.concatenate([anchor[~alone], sliding_hashes(words, WINDOW)[windows]])
                    first, last = np.concatenate([first[~alone], windows]), np.concatenate([last[~alone], windows])
                row = np.searchsorted(words.first, first, "right") - 1
                size = last - first + WINDOW
                ends = np.cumsum(size)
                codes = words.hash[np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + size, size)]
                codes = (codes >> np.uint64(32)).astype(np.uint32)
                offsets = np.concatenate([[0], ends * 4]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(anchor.view(np.int64)),
                        pa.array(ids[lo + row], pa.int64()),
                        pa.array(first - words.first[row]),
                        pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(codes)]),
                    ],
                    ["seed", "doc_id", "place", "codes"],
                )

    return cut


def _as_text(codes: np.ndarray) -> str:
    """Each code as two characters from separate ranges, so that matches begin at words only."""
    pairs = np.empty((len(codes), 2), np.uint32)
    pairs[:, 0] = 0x10000 + (codes >> 16)
    pairs[:, 1] = 0x20000 + (codes & 0xFFFF)
    return pairs.tobytes().decode("utf-32-le")


def _owned(rows: list[tuple]) -> pa.RecordBatch:
    """Windows whose first place is in one of ``rows`` (doc_id, place, codes), which are in order of places."""
    texts = [_as_text(np.frombuffer(codes, np.uint32)) for _, _, codes in rows]
    width = 2 * WINDOW
    seen: set[str] = set()
    shared = ahocorasick.Automaton()
    for text in texts:
        for i in range(0, len(text) - width + 1, 2):
            window = text[i : i + width]
            if window not in seen:
                seen.add(window)
            elif window not in shared:
                shared.add_word(window, len(shared))
    found: set[int] = set()
    if len(shared):
        shared.make_automaton()
    ids, places = [], []
    for (doc_id, place, _), text in zip(rows, texts):
        later = set()
        if len(shared):
            for end, number in shared.iter(text):
                if number in found:
                    later.add((end + 1 - width) // 2)
                found.add(number)
        own = [place + i for i in range(len(text) // 2 - WINDOW + 1) if i not in later]
        ids += [doc_id] * len(own)
        places += own
    return pa.RecordBatch.from_pydict({"doc_id": pa.array(ids, pa.int64()), "window": pa.array(places, pa.int64())})


def _find_owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run an automaton over the stretches of several anchors; rows arrive sorted by anchor."""
    rows: list[tuple] = []
    last = None
    for batch in batches:
        for seed, *row in zip(*(c.to_pylist() for c in batch.columns)):
            if seed != last and len(rows) >= AUTOMATON_STRETCHES:
                yield _owned(sorted(rows))
                rows = []
            last = seed
            rows.append(tuple(row))
    if rows:
        yield _owned(sorted(rows))


def _remove(recurring):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = recurring.value
        for batch in batches:
            texts, owned = batch.column(1), batch.column(2)
            ids = batch.column(0).to_pylist()
            total, gone, spans, left = [], [], [np.zeros((0, 2), np.int64)], []
            cuts = [0]
            for lo, hi, words in word_slices(texts):
                anchor, first, last = _anchors(words)
                at = passing(bits, anchor)
                edges = np.zeros(len(words.hash) + 1, np.int64)
                repeated = np.zeros(len(words.hash) + 1, np.int64)
                np.add.at(repeated, first[at], 1)
                np.add.at(repeated, last[at] + 1, -1)
                repeated = np.cumsum(repeated)[:-1] > 0
                for i in range(lo, hi):
                    if ids[i] is None:
                        repeated[words.first[i - lo] : words.first[i - lo + 1]] = False
                    elif owned[i].is_valid:
                        repeated[words.first[i - lo] + owned[i].values.to_numpy()] = False
                starts = np.flatnonzero(repeated)
                np.add.at(edges, starts, 1)
                np.add.at(edges, starts + WINDOW, -1)
                kept = np.cumsum(edges)[:-1] == 0
                for i in range(lo, hi):
                    keep = kept[words.first[i - lo] : words.first[i - lo + 1]]
                    text = (texts[i].as_py() or "").encode().split()
                    left.append(b" ".join(text if keep.all() else compress(text, keep.tolist())).decode())
                    total.append(len(keep))
                    gone.append(len(keep) - int(keep.sum()))
                    spans.append(np.flatnonzero(np.diff(keep, prepend=True, append=True)).reshape(-1, 2))
                    cuts.append(cuts[-1] + len(spans[-1]))
            bounds = np.concatenate(spans)
            removed = pa.StructArray.from_arrays([pa.array(bounds[:, 0]), pa.array(bounds[:, 1])], ["from_word", "to_word"])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(total, pa.int64()),
                    pa.array(gone, pa.int64()),
                    pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), removed),
                    pa.array(left, pa.string()),
                ],
                ["doc_id", "n_words", "n_removed", "removed", "kept_text"],
            )

    return remove


def _sharded_stretches(texts: DataFrame, repeated: DataFrame, recurring) -> DataFrame:
    """Distinct stretches under their first place: ``seed, doc_id, place, codes``."""
    crowded = texts.sparkSession.sparkContext.broadcast(build_filter(repeated.where(F.col("n") > CROWDED)))
    stretches = texts.where("doc_id is not null").mapInArrow(
        _stretches(recurring, crowded), "seed long, doc_id long, place long, codes binary"
    )
    first = F.min(F.struct("doc_id", "place")).alias("first")
    return stretches.groupBy("seed", "codes").agg(first).select("seed", "first.doc_id", "first.place", "codes")


def _repeated_anchors(texts: DataFrame) -> DataFrame:
    counted = texts.where("doc_id is not null").select("text").mapInArrow(_list_anchors, "seed long")
    return counted.groupBy("seed").agg(F.count("*").alias("n")).where("n > 1")


def kept_passages(documents: DataFrame, work: WorkTables) -> DataFrame:
    """Per row: ``doc_id, n_words, n_removed, removed, kept_text``.

    ``removed`` lists the removed stretches by the numbers of their first word and
    of the word after them. ``kept_text`` holds the other words, parted by single
    spaces.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    repeated = work.table(_repeated_anchors(texts))
    recurring = spark.sparkContext.broadcast(build_filter(repeated))
    owners = (
        _sharded_stretches(texts, repeated, recurring)
        .repartition("seed")
        .sortWithinPartitions("seed")
        .mapInArrow(_find_owners, "doc_id long, window long")
    )
    owned = work.table(owners.groupBy("doc_id").agg(F.collect_list("window").alias("owned")))
    return texts.join(owned, "doc_id", "left").mapInArrow(_remove(recurring), KEPT)


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """Written result of :func:`kept_passages`."""
    with WorkTables(documents.sparkSession, "passages") as work:
        return work.keep(kept_passages(documents, work))
