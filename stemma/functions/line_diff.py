"""Lines of file contents, and which of them two versions of a file share.

A line ends with a line feed, which belongs to it. The shared lines are a longest
common subsequence, computed with integers as bit vectors: one step for each old
line handles thousands of new lines at a time. Texts too large for one table are
halved where both halves together keep the longest sequence, so memory stays in
proportion to the number of lines.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np

from stemma.workers import ship_by_value

_BINARY_HEAD = 8000
_COLUMNS = 4096
_TABLE_BITS = 1 << 26


def is_binary(data: bytes) -> bool:
    return b"\x00" in data[:_BINARY_HEAD]


def split_lines(data: bytes) -> list[bytes]:
    """The lines of a text, line feeds included."""
    lines = [line + b"\n" for line in data.split(b"\n")]
    lines[-1] = lines[-1][:-1]
    return lines if lines[-1] else lines[:-1]


def line_ids(data: bytes) -> list[int]:
    """A 64-bit number for each line; equal lines have equal numbers."""
    return [int.from_bytes(blake2b(line, digest_size=8).digest(), "big", signed=True) for line in split_lines(data)]


def _masks(lines: list[int]) -> dict[int, int]:
    """The places of each line as bits."""
    masks: dict[int, int] = {}
    for j, line in enumerate(lines):
        masks[line] = masks.get(line, 0) | 1 << j
    return masks


def _growth(old: list[int], new: list[int]) -> np.ndarray:
    """For each count of new lines, the length of the longest sequence shared with all old ones."""
    carried = bytearray(len(old))
    steps = []
    for start in range(0, len(new), _COLUMNS):
        block = new[start : start + _COLUMNS]
        masks, width = _masks(block), len(block)
        full = row = (1 << width) - 1
        for i, line in enumerate(old):
            met = row & masks.get(line, 0)
            total = row + met + carried[i]
            carried[i] = total >> width
            row = total & full | row - met
        bits = np.frombuffer(row.to_bytes(width // 8 + 1, "little"), np.uint8)
        steps.append(1 - np.unpackbits(bits, bitorder="little")[:width].astype(np.int64))
    return np.concatenate([[0], np.cumsum(np.concatenate(steps))]) if steps else np.zeros(1, np.int64)


def _traced(old: list[int], new: list[int], old_start: int, new_start: int, found: list[int]) -> None:
    """Partners from the table of all rows, followed back from its last corner."""
    masks = _masks(new)
    full = row = (1 << len(new)) - 1
    rows = [row]
    for line in old:
        met = row & masks.get(line, 0)
        row = (row + met) & full | row - met
        rows.append(row)
    i, j = len(old), len(new)
    while i and j:
        if rows[i] >> (j - 1) & 1:
            j -= 1
        else:
            i -= 1
            if rows[i] >> (j - 1) & 1:
                j -= 1
                found[new_start + j] = old_start + i


def partners(old: list[int], new: list[int]) -> list[int]:
    """For each new line, the place of its partner among the old ones, or -1.

    Partners are equal, keep their order and are as many as possible.
    """
    found = [-1] * len(new)
    parts = [(0, len(old), 0, len(new))]
    while parts:
        a, b, c, d = parts.pop()
        while a < b and c < d and old[a] == new[c]:
            found[c] = a
            a, c = a + 1, c + 1
        while a < b and c < d and old[b - 1] == new[d - 1]:
            b, d = b - 1, d - 1
            found[d] = b
        # a line that only one side has can't have a partner
        both = set(old[a:b]) & set(new[c:d])
        rows = [i for i in range(a, b) if old[i] in both]
        columns = [j for j in range(c, d) if new[j] in both]
        left, right = [old[i] for i in rows], [new[j] for j in columns]
        if not both:
            continue
        if len(left) == 1 or len(left) * len(right) <= _TABLE_BITS:
            matched = [-1] * len(right)
            _traced(left, right, 0, 0, matched)
            for j, i in zip(columns, matched):
                if i >= 0:
                    found[j] = rows[i]
            continue
        middle = len(left) // 2
        total = _growth(left[:middle], right) + _growth(left[middle:][::-1], right[::-1])[::-1]
        cut = int(total.argmax())
        row, column = rows[middle], columns[cut] if cut < len(columns) else d
        parts += [(a, row, c, column), (row, b, column, d)]
    return found


ship_by_value(__name__)
