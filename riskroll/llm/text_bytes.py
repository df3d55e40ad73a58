"""Numpy helpers over the UTF-8 bytes of many texts at once.

Arrow hands a task its texts as one buffer with offsets.  These helpers find
words in the whole buffer and hash any number of byte spans in a few vector
operations, so no Python loop runs per word.  Memory is bounded by working on
slices of a few megabytes; only a single longer text makes a longer slice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text worked on at a time.
SLICE_BYTES = 2_000_000

#: Powers of the hash base are kept for as many bytes as needed, rounded up to a multiple of this number.
POWER_STEP = 1 << 18

#: True for ASCII white space, the bytes 09 to 0D and 20.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Lower-cases A-Z and leaves all other bytes.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers = np.ones((2, 1), np.uint64)


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, row after the last, bytes, row offsets)`` for runs of rows of about ``limit`` bytes; null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(last, len(column))
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def find_words(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every run of bytes that are not marked in ``between`` (ASCII white space)."""
    inside = ~between[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    first[edges] |= inside[edges]
    last[edges - 1] |= inside[edges - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(offsets, starts, "right") - 1


def mix_bits(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(n: int) -> np.ndarray:
    """Powers 0 to ``n`` of the hash base and of its inverse, modulo 2**64."""
    global _powers
    if _powers.shape[1] <= n:
        size = -(-(n + 1) // POWER_STEP) * POWER_STEP
        _powers = np.ones((2, size), np.uint64)
        for row, base in enumerate((_BASE, _INVERSE)):
            _powers[row, 1:] = base
            np.cumprod(_powers[row], out=_powers[row])
    return _powers


class SpanHasher:
    """64-bit hashes of any spans of bytes, or of other numbers that are spread over 64 bits, from one running sum."""

    def __init__(self, data: np.ndarray):
        codes = _BYTE_CODES[data] if data.dtype == np.uint8 else data
        self.powers = _power_table(len(data))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes * self.powers[0, : len(data)], out=self.sums[1:])

    def chained(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes from which ``chain`` makes those of joined spans."""
        return (self.sums[ends] - self.sums[starts]) * self.powers[1, starts]

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix_bits(self.chained(starts, ends) + (ends - starts).astype(np.uint64))


def chain(left: np.ndarray, left_length: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Chained hash of the span that joins ``left`` and ``right``."""
    return left + _power_table(64)[0, left_length] * right


def group_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Index of the first of each run of equal values."""
    if not len(sorted_values):
        return np.zeros(0, np.int64)
    return np.flatnonzero(np.concatenate([[True], sorted_values[1:] != sorted_values[:-1]]))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All indices ``start, start + 1, ...`` of the given ranges, one range after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)
