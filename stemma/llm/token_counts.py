"""Token counts of documents that change, without encoding them anew.

A text is cut into pre-tokens, which a byte-pair vocabulary encodes one by one.
Each document keeps them in blocks below a segment tree that sums characters and
tokens. An edit finds its place through the tree, cuts the text again from the
pre-token before it until the old cuts fit once more, counts only what is new,
and updates the sums above.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stemma.workers import ship_by_value

ship_by_value(__name__)

WORD_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_BLOCK = 64
_REMEMBERED = 1 << 19


class PieceCounter:
    """Cuts texts and counts each piece's tokens. The pattern must not look behind."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = WORD_PIECES) -> None:
        self.cut = regex.compile(pattern).findall
        self.encoding = tiktoken.Encoding("counted", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.known: dict[str, int] = {}

    def count(self, pieces: list[str]) -> int:
        known, total = self.known, 0
        for piece in pieces:
            found = known.get(piece)
            if found is None:
                if len(known) >= _REMEMBERED:
                    known.clear()
                found = len(self.encoding.encode_ordinary(piece))
                if len(piece) <= 32:
                    known[piece] = found
            total += found
        return total


class TokenTree:
    """One document's pre-tokens with sums of their characters and tokens."""

    def __init__(self, text: str, counter: PieceCounter) -> None:
        self.counter = counter
        pieces = counter.cut(text)
        self.blocks = [pieces[i : i + _BLOCK] for i in range(0, len(pieces), _BLOCK)] or [[]]
        self.size = 1 << (len(self.blocks) - 1).bit_length()
        self.chars, self.tokens = [0] * (2 * self.size), [0] * (2 * self.size)
        for i, block in enumerate(self.blocks, self.size):
            self.chars[i], self.tokens[i] = sum(map(len, block)), counter.count(block)
        for i in range(self.size - 1, 0, -1):
            self._add_up(i)
        self.recounted = 0

    def _add_up(self, i: int) -> None:
        for sums in (self.chars, self.tokens):
            sums[i] = sums[2 * i] + sums[2 * i + 1]

    @property
    def total(self) -> int:
        return self.tokens[1]

    def _find(self, place: int) -> tuple[int, int]:
        """The block that holds a character, and where the block begins."""
        i, begin = 1, 0
        while i < self.size:
            i *= 2
            if place >= begin + self.chars[i] and self.chars[i + 1]:
                begin += self.chars[i]
                i += 1
        return min(i - self.size, len(self.blocks) - 1), begin

    def _piece(self, place: int) -> tuple[int, int, int]:
        """The block, the place in it and the first character of a character's piece."""
        block, begin = self._find(max(place, 0))
        for i, piece in enumerate(self.blocks[block]):
            if begin + len(piece) > place:
                return block, i, begin
            begin += len(piece)
        return block, len(self.blocks[block]), begin

    def edit(self, start: int, end: int, new: str) -> None:
        """Replace the characters from ``start`` to ``end`` by ``new``."""
        start = max(0, min(start, self.chars[1]))
        end = max(start, min(end, self.chars[1]))
        _, _, begin = self._piece(start - 1)
        first, kept, begin = self._piece(begin - 1)  # its end may depend on the next piece
        last, _ = self._find(end)
        while True:
            last = min(last + 1, len(self.blocks) - 1)
            old = self.blocks[first][kept:] + [p for b in self.blocks[first + 1 : last + 1] for p in b]
            text = "".join(old)
            pieces = self.counter.cut(text[: start - begin] + new + text[end - begin :])
            shift = len(new) - (end - start)
            cuts, at = {}, 0
            for i, piece in enumerate(old):
                if at >= end - begin:
                    cuts[at + shift] = i
                at += len(piece)
            fresh, at, rest = pieces, 0, len(old)
            for i, piece in enumerate(pieces[:-1]):
                if at in cuts and at >= start - begin + len(new):
                    fresh, rest = pieces[:i], cuts[at]
                    break
                at += len(piece)
            if rest < len(old) or last == len(self.blocks) - 1:
                break
        self.recounted += sum(map(len, fresh))
        # whole old pieces after the last new one stay in the blocks they were in
        gone = rest
        room = len(self.blocks[first]) - kept
        self.blocks[first][kept:] = fresh + self.blocks[first][kept + gone :] if gone < room else fresh
        gone -= min(gone, room)
        touched = [first]
        for i in range(first + 1, last + 1):
            if not gone:
                break
            room = min(gone, len(self.blocks[i]))
            del self.blocks[i][:room]
            gone -= room
            touched.append(i)
        for i in touched:
            node = i + self.size
            self.chars[node], self.tokens[node] = sum(map(len, self.blocks[i])), self.counter.count(self.blocks[i])
            while node > 1:
                node //= 2
                self._add_up(node)


def _counted(ranks, pattern):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(ranks.value, pattern)
        for batch in batches:
            rows = []
            for text, edits in zip(batch.column("text"), batch.column("edits")):
                tree = TokenTree(text.as_py() or "", counter)
                before = tree.total
                for edit in edits.as_py() or []:
                    if edit is not None:
                        tree.edit(edit["start"] or 0, edit["end"] or 0, edit["new"] or "")
                rows.append((before, tree.total, tree.chars[1], tree.recounted))
            columns = zip(*rows) if rows else [()] * 4
            yield pa.record_batch(
                [batch.column("key"), *(pa.array(c, pa.int64()) for c in columns)],
                ["key", "n_tokens", "edited_tokens", "edited_chars", "recounted_chars"],
            )

    return run


def count_edited_tokens(
    docs: DataFrame, ranks: dict[bytes, int], pattern: str = WORD_PIECES, key: str = "doc_id", text: str = "text", edits: str = "edits"
) -> DataFrame:
    """Tokens of every text before and after its edits.

    ``edits`` is an array of ``start, end, new``: each replaces code points of the
    text that the edits before it left. Places outside the text move to its
    ends; null texts count as empty and null edits change nothing. Returns ``key,
    n_tokens, edited_tokens, edited_chars`` and ``recounted_chars``, the
    characters that had to be cut and counted again.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(edits).alias("edits")).mapInArrow(
        _counted(shared, pattern), f"key {kind}, n_tokens long, edited_tokens long, edited_chars long, recounted_chars long"
    )
