"""Texts rearranged so that a model learns to fill in a missing middle.

A text is cut twice between its units (runs of ASCII letters, or single other
characters). Marks go in before its three parts, inside one byte buffer, and the
parts change places there by rotation: reversing two neighbours and then both
together exchanges them. The same rotation, run backwards, restores the text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stemma.workers import ship_by_value

ship_by_value(__name__)

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
PLAIN, SUFFIX_LAST, SUFFIX_FIRST = "plain", "psm", "spm"

_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True


def unit_starts(text: bytes) -> np.ndarray:
    """The byte positions where the units of a UTF-8 text begin."""
    data = np.frombuffer(text, np.uint8)
    letter = _LETTER[data]
    begins = (data & 0xC0) != 0x80
    begins[1:] &= ~(letter[1:] & letter[:-1])
    return np.flatnonzero(begins)


def exchange(buffer: bytearray, start: int, between: int, end: int) -> None:
    """Let ``buffer[start:between]`` and ``buffer[between:end]`` change places."""
    for a, b in ((start, between), (between, end), (start, end)):
        buffer[a:b] = buffer[a:b][::-1]


def rearrange(text: bytes, first: int, second: int, form: str) -> bytearray:
    """The text with marks, its middle (bytes ``first`` to ``second``) moved to the end."""
    buffer = bytearray(text)
    buffer[second:second] = SUFFIX
    buffer[first:first] = MIDDLE
    buffer[0:0] = PREFIX
    middle, suffix = first + len(PREFIX), second + len(PREFIX) + len(MIDDLE)
    exchange(buffer, middle if form == SUFFIX_LAST else 0, suffix, len(buffer))
    return buffer


def restore(output: bytes, form: str) -> bytearray:
    """The text that ``rearrange`` was given."""
    buffer = bytearray(output)
    if form == PLAIN:
        return buffer
    start = buffer.index(SUFFIX) if form == SUFFIX_LAST else 0
    between = buffer.index(MIDDLE if form == SUFFIX_LAST else PREFIX)
    exchange(buffer, start, between, len(buffer))
    for mark in (SUFFIX, MIDDLE, PREFIX):
        place = buffer.index(mark)
        del buffer[place : place + len(mark)]
    return buffer


def _chars(text: bytes) -> int:
    return int(((np.frombuffer(text, np.uint8) & 0xC0) != 0x80).sum())


def _rearranged(seed: int, plain_percent: int, suffix_first_percent: int):
    def one(key: str, text: bytes):
        starts = unit_starts(text)
        n = len(starts)
        digest = hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()
        h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
        if not n or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or h3 % 100 >= 100 - plain_percent:
            return n, PLAIN, None, None, text
        form = SUFFIX_FIRST if h4 % 100 < suffix_first_percent else SUFFIX_LAST
        first, second = (int(starts[i]) if i < n else len(text) for i in sorted((h1 % (n + 1), h2 % (n + 1))))
        return n, form, _chars(text[:first]), _chars(text[first:second]), bytes(rearrange(text, first, second, form))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["n_units", "form", "prefix_chars", "middle_chars", "output"]
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
        for batch in batches:
            texts = (t.as_py() or b"" for t in batch.column("text"))
            rows = [one(k.as_py(), t) for k, t in zip(batch.column("name"), texts)]
            columns = [pa.array(c, kind) for c, kind in zip(zip(*rows) if rows else [()] * 5, kinds)]
            columns[-1] = columns[-1].cast(pa.string())
            yield pa.record_batch([batch.column("key"), *columns], ["key", *names])

    return run


def fill_in_middle(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    seed: int = 1,
    plain_percent: int = 10,
    suffix_first_percent: int = 20,
) -> DataFrame:
    """Rearrange whole texts; returns ``key, n_units, form, prefix_chars, middle_chars, output``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or
    ``plain`` for a text left as it is, which has null lengths. Cuts and form follow
    from the seed and the key alone, so reruns and repeated rows agree. A share of
    texts stays plain, and so do empty texts and those that already contain a mark.
    Null texts count as empty, a null key is written as nothing. Any text fits that
    fits one value; memory holds a batch of rows. Other columns are not read, and an
    empty table gives an empty table.
    """
    kind = docs.schema[key].dataType.simpleString()
    columns = [
        F.col(key).alias("key"),
        F.coalesce(F.col(key).cast("string"), F.lit("")).alias("name"),
        F.col(text).cast("binary").alias("text"),
    ]
    return docs.select(*columns).mapInArrow(
        _rearranged(seed, plain_percent, suffix_first_percent),
        f"key {kind}, n_units long, form string, prefix_chars long, middle_chars long, output string",
    )


def restored(output: Column, form: Column) -> Column:
    """The original text, rebuilt from a rearranged one and its form alone."""

    def run(outputs, forms):
        rows = zip(outputs, forms)
        return pa.array([bytes(restore(o.as_py().encode(), f.as_py())).decode() for o, f in rows], pa.string())

    return F.arrow_udf(run, T.StringType())(output, form)
