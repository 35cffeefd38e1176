"""Words of whole Arrow text columns as NumPy arrays.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return. Every word gets a 64-bit hash that
depends on its bytes alone, so hashes agree between tasks, runs and machines.
Texts are read in slices of a few megabytes, which bounds the memory of a task
by its longest document rather than by its batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21
_SEPARATORS = np.zeros(256, bool)
_SEPARATORS[[0x20, *range(0x09, 0x0E)]] = True
#: Everything in ASCII but letters and digits, for callers that want bare letters.
_MARKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values evenly (one to one)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _byte_values(lower: bool) -> np.ndarray:
    values = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _STEP)
    if lower:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64."""
    base = 0xD1342543DE82EF95
    out = []
    for b in (base, pow(base, -1, 1 << 64)):
        p = np.full(n, b, np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


@dataclass
class Words:
    """Words of consecutive rows; row ``i`` holds words ``first[i]:first[i + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    @property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def _words(data: np.ndarray, bounds: np.ndarray, lower: bool, separators: np.ndarray) -> Words:
    n = len(data)
    inside = ~separators[data]
    edge = np.zeros(n + 1, bool)
    edge[bounds] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:n]
    finishes = inside.copy()
    finishes[:-1] &= ~inside[1:] | edge[1:n]
    start, end = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    if len(start):
        size = 1 << max(21, (n - 1).bit_length())
        up, down = _powers(size)
        sums = np.add.reduceat(np.where(inside, _byte_values(lower)[data] * up[:n], 0), start)
        hashes = mix(sums * down[start])
    else:
        hashes = np.zeros(0, np.uint64)
    return Words(data, start, end, hashes, np.searchsorted(start, bounds))


def word_slices(texts: pa.Array, lower: bool = False, letters: bool = False) -> Iterator[tuple[int, int, Words]]:
    """Yield ``(from_row, to_row, words)`` for consecutive slices of a string column.

    A null text has no words. ``lower`` hashes A-Z as a-z and leaves all other
    letters alone. ``letters`` also ends words at ASCII punctuation.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    rows = len(texts)
    if not rows:
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, kind)[texts.offset : texts.offset + rows + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    lo = 0
    while lo < rows:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + SLICE_BYTES, "right")) - 1)
        yield lo, hi, _words(data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo], lower, _MARKS if letters else _SEPARATORS)
        lo = hi


def sliding_hashes(words: Words, length: int) -> np.ndarray:
    """Hashes of ``length`` words from every word on, across rows, as far as there are words."""
    n = max(len(words.hash) - length + 1, 0)
    total = np.zeros(n, np.uint64)
    for k in range(length if n else 0):
        total = total * _STEP + words.hash[k : k + n]
    return mix(total)


def whole_phrases(words: Words, length: int) -> np.ndarray:
    """Positions of the words from which ``length`` words lie in one row."""
    n = max(len(words.hash) - length + 1, 0)
    last = np.repeat(words.first[1:], np.diff(words.first))[:n]
    return np.flatnonzero(np.arange(n) + length <= last)


def phrase_hashes(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` words within a row, and the position of their first words."""
    at = whole_phrases(words, length)
    return sliding_hashes(words, length)[at], at
