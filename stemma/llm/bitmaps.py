"""Bitmaps of a fixed size that tasks fill apart and Spark merges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stemma.llm.words import mixed
from stemma.workers import ship_by_value

ship_by_value(__name__)

SCHEMA = "segment int, bits binary"
_SEGMENT = 1 << 17
_KEY_BITS = 1 << 25


def segments(bits: np.ndarray) -> Iterator[pa.RecordBatch]:
    """A task's bits, one flag each, as rows for ``merged_bitmap``."""
    if bits.any():
        parts = np.packbits(bits).reshape(-1, _SEGMENT)
        columns = [pa.array(range(len(parts)), pa.int32()), pa.array([p.tobytes() for p in parts])]
        yield pa.record_batch(columns, ["segment", "bits"])


def _merge(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(_SEGMENT, np.uint8)
    for batch in batches:
        for part in batch.column("bits"):
            total |= np.frombuffer(part.as_py(), np.uint8)
    yield pa.record_batch([pa.array([key[0].as_py()], pa.int32()), pa.array([total.tobytes()])], ["segment", "bits"])


def merged_bitmap(rows: DataFrame, size: int) -> np.ndarray:
    """The union of all tasks' bits, packed into ``size / 8`` bytes."""
    bits = np.zeros(size // 8, np.uint8)
    for row in rows.groupBy("segment").applyInArrow(_merge, SCHEMA).collect():
        bits[row.segment * _SEGMENT :][:_SEGMENT] = np.frombuffer(row.bits, np.uint8)
    return bits


def probe(bits: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Which of the places are set."""
    return (bits[places >> 3] >> (7 - (places & 7)).astype(np.uint8)) & 1 == 1


def _place(keys: np.ndarray) -> np.ndarray:
    return (mixed(keys.view(np.uint64)) % np.uint64(_KEY_BITS)).astype(np.int64)


def _fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    bits = np.zeros(_KEY_BITS, bool)
    for batch in batches:
        bits[_place(batch.column(0).to_numpy())] = True
    yield from segments(bits)


def key_bitmap(keys: DataFrame) -> np.ndarray:
    """Marks the hashes of a table's long keys, to pass over most other rows early."""
    return merged_bitmap(keys.mapInArrow(_fill, SCHEMA), _KEY_BITS)


def may_hold(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """False for keys that are surely not in the table that ``bits`` marks."""
    return probe(bits, _place(keys))
