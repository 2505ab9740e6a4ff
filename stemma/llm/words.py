"""Words of an Arrow text column as 64-bit hashes, a whole batch at a time.

A word is a run of bytes other than space and the controls 9 to 13. Hashes are
polynomials over the word's bytes, taken from running sums over the batch, so
that no word becomes a Python object.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stemma.workers import ship_by_value

ship_by_value(__name__)

_MULTIPLIER = 0x9E3779B97F4A7C15
_SLICE_BYTES = 1 << 20


class Words(NamedTuple):
    """Words of rows ``first_row`` to ``first_row + rows`` of a batch, in text order."""

    first_row: int
    rows: int
    row: np.ndarray  # of each word, counted from first_row
    hashes: np.ndarray
    begins: np.ndarray  # byte positions in ``data``
    ends: np.ndarray
    data: np.ndarray  # the slice's bytes
    offsets: np.ndarray  # rows + 1 byte positions in ``data``


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all bits."""
    x = values.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


class WordHasher:
    """Cuts text columns into words; equal words have equal hashes in every process."""

    def __init__(self, fold_case: bool = True) -> None:
        self.codes = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))
        if fold_case:
            self.codes[65:91] = self.codes[97:123]
        self.powers = self.inverses = np.empty(0, np.uint64)

    def _grow(self, size: int) -> None:
        if len(self.powers) < size:
            size = max(size, _SLICE_BYTES)
            steps = [_MULTIPLIER, pow(_MULTIPLIER, -1, 1 << 64)]
            self.powers, self.inverses = (
                np.cumprod(np.full(size, step, np.uint64), dtype=np.uint64) for step in steps
            )

    def slices(self, texts: pa.Array) -> Iterator[Words]:
        """Words of all rows, in slices of about a megabyte of text; null counts as empty."""
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][: len(texts) + 1]
        body = texts.buffers()[2]
        data = np.frombuffer(body, np.uint8) if body else np.empty(0, np.uint8)
        first = 0
        while first < len(texts):
            last = int(np.searchsorted(bounds, bounds[first] + _SLICE_BYTES, "right")) - 1
            last = min(max(last, first + 1), len(texts))
            offsets = bounds[first : last + 1] - bounds[first]
            yield self._cut(first, data[bounds[first] : bounds[last]], offsets)
            first = last

    def _cut(self, first: int, data: np.ndarray, offsets: np.ndarray) -> Words:
        size = len(data)
        self._grow(size)
        edges = np.zeros(size + 2, bool)
        edges[1:-1] = ~((data == 32) | ((data >= 9) & (data <= 13)))
        inside = edges[1:-1]
        before, after = edges[:-2].copy(), edges[2:].copy()
        before[offsets[offsets < size]] = False
        after[offsets[offsets > 0] - 1] = False
        begins = np.flatnonzero(inside & ~before)
        ends = np.flatnonzero(inside & ~after) + 1
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(self.codes[data] * self.powers[:size], out=sums[1:])
        hashes = mixed((sums[ends] - sums[begins]) * self.inverses[begins])
        row = np.searchsorted(offsets, begins, "right") - 1
        return Words(first, len(offsets) - 1, row, hashes, begins, ends, data, offsets)


def shingle_sets(words: Words, width: int) -> Iterator[np.ndarray]:
    """Each row's distinct ``width``-word shingles as sorted hashes.

    A row with fewer words has its whole word sequence as the one shingle; a
    row without words has none.
    """
    sizes = np.bincount(words.row, minlength=words.rows)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    factors = mixed(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    count = max(len(words.hashes) - width + 1, 0)
    windows = np.zeros(count, np.uint64)
    for j in range(width):
        windows += words.hashes[j : j + count] * factors[j]
    windows = mixed(windows)
    for begin, size in zip(starts[:-1].tolist(), sizes.tolist()):
        if size >= width:
            yield np.unique(windows[begin : begin + size - width + 1])
        elif size:
            whole = (words.hashes[begin : begin + size] * factors[:size]).sum(dtype=np.uint64)
            yield mixed(np.array([whole + np.uint64(size)], np.uint64))
        else:
            yield np.empty(0, np.uint64)
