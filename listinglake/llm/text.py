"""Fast passes over whole texts: byte buffers, word spans and word hashes.

Arrow hands a task its texts as one byte buffer.  Working on that buffer with
numpy costs a few nanoseconds a byte, where a Python object for every word
would cost hundreds.  Slices keep the working arrays small whatever the batch
holds; one text longer than a slice gets a slice of its own, so no text is
ever cut.
"""

from __future__ import annotations

import sys
import types
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
# The white space that separates words: tab to carriage return, and space.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def worker_state() -> dict:
    """A dictionary that lives as long as the Python worker, across its tasks."""
    return sys.modules.setdefault("_listinglake_worker", types.ModuleType("_listinglake_worker")).__dict__


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit keys over all bits."""
    h = (h ^ (h >> np.uint64(30))) * _MIX
    return h ^ (h >> np.uint64(29))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    state = worker_state()
    have = state.get("powers")
    if have is None or len(have[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        steps = [np.full(size, x, np.uint64) for x in (_BASE, pow(_BASE, -1, 1 << 64))]
        for s in steps:
            s[0] = 1
        have = state["powers"] = tuple(np.cumprod(s, dtype=np.uint64) for s in steps)
    return have


class Texts:
    """Some whole texts as one array of bytes, with the words in them."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, first: int):
        self.data, self.offsets, self.first = data, offsets, first
        self.count = len(offsets) - 1
        self._prefixes: dict[bool, np.ndarray] = {}

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end byte of every word, and the offsets of each text's words."""
        n = len(self.data)
        inside = np.zeros(n + 2, bool)
        np.logical_not(IS_SPACE[self.data], out=inside[1:-1])
        starts = inside[1:-1] & ~inside[:-2]
        ends = inside[1:-1] & ~inside[2:]
        edge = self.offsets[1:-1]  # texts touch each other: a word ends there too
        edge = edge[(edge > 0) & (edge < n)]
        starts[edge] |= inside[edge + 1]
        ends[edge - 1] |= inside[edge]
        starts = np.flatnonzero(starts)
        return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, self.offsets)

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray, lower: bool = True) -> np.ndarray:
        """64-bit hashes of byte spans; equal bytes give equal hashes anywhere."""
        power, inverse = _powers(len(self.data) + 1)
        if lower not in self._prefixes:
            codes = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
            codes = codes[LOWER] if lower else codes
            total = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(codes[self.data] * power[: len(self.data)], out=total[1:])
            self._prefixes[lower] = total
        total = self._prefixes[lower]
        return mixed((total[ends] - total[starts]) * inverse[starts])


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each segment of ``values``; empty segments give 0."""
    total = np.zeros((len(values) + 1, *values.shape[1:]), np.float64)
    np.cumsum(values, axis=0, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """The texts of a column (NULL as empty) in order, about ``limit`` bytes at a time."""
    column = column.cast(pa.large_string()).fill_null("")
    if len(column) == 0:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    i = 0
    while i < len(column):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + limit, "right")) - 1)
        yield Texts(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], i)
        i = j
