"""Vectorised 64-bit fingerprints of bytes, words and runs of words in Arrow text columns.

A batch of texts is handled as one byte array, in slices of about a megabyte, so
the cost for each text is a few array operations and memory stays bounded by
the slice (or by one text, where a text is longer than a slice).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (one to one)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least n of each."""
    if len(_powers[0]) < n:
        for k, factor in enumerate((_BASE, _INVERSE)):
            steps = np.full(max(n, SLICE_BYTES + 1), factor, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


class Fingerprints:
    """Fingerprints of any stretch of a symbol array, each in constant time."""

    def __init__(self, symbols: np.ndarray):
        powers, self.inverse = _power_tables(len(symbols) + 1)
        self.sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * powers[: len(symbols)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return mix((self.sums[start + length] - self.sums[start]) * self.inverse[start])

    def every(self, length: int) -> np.ndarray:
        """Fingerprints of the stretches of one length at every start that has room."""
        n = len(self.sums) - length
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mix((self.sums[length:] - self.sums[:n]) * self.inverse[:n])


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, byte offset of each row and of the end) for slices of a text column; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


class Words:
    """The words of a slice of texts: byte ranges, fingerprints, and the first word of each text."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITE_SPACE):
        gap = separators[data]
        filled = offsets[:-1][offsets[1:] > offsets[:-1]]
        before = np.ones(len(data), bool)
        before[1:] = gap[:-1]
        before[filled] = True
        after = np.ones(len(data), bool)
        after[:-1] = gap[1:]
        after[filled[filled > 0] - 1] = True
        self.start = np.flatnonzero(~gap & before)
        self.end = np.flatnonzero(~gap & after) + 1
        self.first = np.searchsorted(self.start, offsets)
        self.count = np.diff(self.first)
        self.data = data

    def fingerprints(self) -> np.ndarray:
        length = self.end - self.start
        return mix(Fingerprints(BYTE_VALUES[self.data])(self.start, length) + length.astype(np.uint64))

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.count)), self.count)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each `width` neighbouring values."""
    out, done = values, 1
    while done * 2 <= width:
        out = np.minimum(out[:-done], out[done:])
        done *= 2
    rest = width - done
    return np.minimum(out[:-rest], out[rest:]) if rest else out


_POSITION_BITS = np.uint64((1 << 24) - 1)


def lowest_positions(values: np.ndarray, width: int) -> np.ndarray:
    """For each run of `width` values, the position of its lowest one (by the upper 40 bits; the leftmost of equals).

    The choice depends on the run's own values alone, so equal runs choose alike wherever they stand.
    """
    n = len(values) - width + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    out, step = np.empty(n, np.int64), 1 << 23
    for at in range(0, n, step):
        part = values[at : min(at + step, n) + width - 1]
        marked = (part & ~_POSITION_BITS) | np.arange(len(part), dtype=np.uint64)
        low = sliding_minimum(marked, width)
        out[at : at + len(low)] = (low & _POSITION_BITS).astype(np.int64) + at
    return out


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, `count` numbers each, one after another."""
    total = int(counts.sum())
    if not total:
        return np.zeros(0, np.int64)
    steps = np.repeat(starts - np.concatenate(([0], np.cumsum(counts)[:-1])), counts)
    return steps + np.arange(total)


def covered(length: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Which of `length` places lie in any of the ranges start to stop (end exclusive)."""
    edges = np.zeros(length + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, stops, -1)
    return np.cumsum(edges[:-1]) > 0
