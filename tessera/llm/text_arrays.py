"""NumPy helpers for whole texts inside Arrow batches: byte runs, word spans and span hashes.

A column of texts is handled as one array of UTF-8 bytes with row offsets, so that work on
words and windows is done for a few megabytes of text at a time and never per character in
Python. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 500_000

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

#: Bytes of words that end only at ASCII white space.
SPACED_WORD = np.ones(256, dtype=bool)
SPACED_WORD[[0x20, *range(0x09, 0x0E)]] = False

#: Bytes of words made of lower-case ASCII letters, digits and anything beyond ASCII.
ALNUM_WORD = np.zeros(256, dtype=bool)
ALNUM_WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about ``limit`` bytes: (first row, end row, bytes, offsets).

    A single text longer than the limit forms a run of its own; texts are never cut.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return
    _, ends, values = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(values, np.uint8) if values is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        end = min(end, len(column))
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_spans(data: np.ndarray, offsets: np.ndarray, table: np.ndarray,
               breaks: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of maximal runs of word bytes, and each document's first word (n + 1 values).

    Where ``breaks`` is true, a new word begins even inside a run.
    """
    inside = table[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = offsets[1:] > offsets[:-1]
    first, last = offsets[:-1][filled], offsets[1:][filled] - 1
    starts[first], ends[last] = inside[first], inside[last]
    if breaks is not None:
        starts |= inside & breaks
        ends[:-1] |= inside[:-1] & breaks[1:]
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class SpanHash:
    """64-bit hashes of any spans of one sequence, after one pass over it."""

    def __init__(self, codes: np.ndarray):
        """``codes``: bytes, or 64-bit values that already stand for words."""
        codes = _CODES[codes] if codes.dtype == np.uint8 else codes
        n = len(codes) + 1
        if len(_powers["up"]) < n:
            for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
                factors = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
                factors[0] = 1
                _powers[name] = np.cumprod(factors, dtype=np.uint64)
        self.prefix = np.zeros(n, np.uint64)
        np.cumsum(codes * _powers["up"][:n - 1], out=self.prefix[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of each span ``[start, end)``; equal content gives equal hashes."""
        return mix((self.prefix[ends] - self.prefix[starts]) * _powers["down"][starts] + (ends - starts).astype(np.uint64))

    def windows(self, width: int) -> np.ndarray:
        """Hash of every full window of ``width`` items, by start."""
        n = len(self.prefix) - width
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mix((self.prefix[width:] - self.prefix[:n]) * _powers["down"][:n] + np.uint64(width))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The integers ``start .. start + count - 1`` of every pair, end to end."""
    counts = np.asarray(counts, np.int64)
    before = np.cumsum(counts) - counts
    return np.arange(int(counts.sum())) + np.repeat(np.asarray(starts, np.int64) - before, counts)


class WordCache:
    """Remembers what was worked out for a word, so that repeated words cost a lookup.

    Rows are handed out in order of learning. When more than ``limit`` words are known, the cache
    starts over, which changes the cost and never the result.
    """

    def __init__(self, limit: int = 500_000):
        self.limit = limit
        self.keys, self.rows = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def lookup(self, hashes: np.ndarray, learn) -> np.ndarray:
        """The row of every word; ``learn(indices, restart)`` adds rows for the words at ``indices``."""
        unique, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        restart = len(self.keys) > self.limit
        if restart:
            self.keys, self.rows = self.keys[:0], self.rows[:0]
        at = np.searchsorted(self.keys, unique)
        known = np.zeros(len(unique), bool)
        inside = at < len(self.keys)
        known[inside] = self.keys[at[inside]] == unique[inside]
        rows = np.empty(len(unique), np.int64)
        rows[known] = self.rows[at[known]]
        rows[~known] = np.arange(len(self.keys), len(self.keys) + int((~known).sum()))
        if restart or not known.all():
            learn(first[~known], restart)
            self.keys = np.concatenate([self.keys, unique[~known]])
            self.rows = np.concatenate([self.rows, rows[~known]])
            order = np.argsort(self.keys, kind="stable")
            self.keys, self.rows = self.keys[order], self.rows[order]
        return rows[inverse]
