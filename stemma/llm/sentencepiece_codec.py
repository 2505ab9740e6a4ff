"""Encoding and decoding with a SentencePiece BPE model, whole texts at a time.

The encoder keeps a table with one entry for each prefix of the text: the last
token of that prefix's encoding, which is unique. An automaton lists the tokens
that end at a position, and the right one is the token that may stand after the
last token of the prefix before it, meaning that the merges of the two leave
them apart. The ids then follow backwards from the end of the text.

No piece of a supported vocabulary holds a space after another character, so a
text falls apart into words that are encoded alone and remembered.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stemma.workers import ship_by_value

ship_by_value(__name__)

SPACE = "▁"
_WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_NORMAL, _BYTE = 1, 6
_REMEMBERED = 1 << 17  # words and pairs of tokens; each worker of an executor holds its own
_NEVER = float("-inf")


class PieceCodec:
    """Encodes and decodes as the library does with the same model file."""

    def __init__(self, model: bytes) -> None:
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        kinds = {piece.type for piece in proto.pieces}
        spec = proto.normalizer_spec
        inner = re.compile(f"[^{SPACE}]{SPACE}")
        if (
            proto.trainer_spec.model_type != 2
            or not proto.trainer_spec.byte_fallback
            or not kinds <= {_NORMAL, 2, 3, _BYTE}
            or spec.precompiled_charsmap
            or spec.remove_extra_whitespaces
            or not (spec.add_dummy_prefix and spec.escape_whitespaces)
            or any(p.type == _NORMAL and inner.search(p.piece) for p in proto.pieces)
        ):
            raise ValueError("only plain BPE models with byte fallback and space-led pieces are supported")
        self.scores = {p.piece: p.score for p in proto.pieces if p.type == _NORMAL}
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == _NORMAL}
        self.byte_ids = [0] * 256
        self.pieces: list[bytes] = []
        self.raw: set[int] = set()
        for i, p in enumerate(proto.pieces):
            if p.type == _BYTE:
                value = int(p.piece[3:5], 16)
                self.byte_ids[value] = i
                self.raw.add(i)
                self.pieces.append(bytes([value]))
            elif p.type == _NORMAL:
                self.pieces.append(p.piece.replace(SPACE, " ").encode())
            else:
                self.pieces.append(b" \xe2\x81\x87 " if p.type == 2 else b"")
        self.end = next(i for i, p in enumerate(proto.pieces) if p.piece == "</s>")
        self.merges: dict[int, list[tuple[float, str, str]]] = {}
        self.automaton = ahocorasick.Automaton()
        for piece, token in self.ids.items():
            steps = self._merge_steps(piece)
            if steps[-1][1] == piece:
                self.merges[token] = steps
                self.automaton.add_word(piece, (len(piece), token))
        self.automaton.make_automaton()
        self.apart: dict[int, bool] = {}
        self.known: dict[str, tuple[int, ...]] = {}

    def _merge_steps(self, text: str) -> list[tuple[float, str, str]]:
        """Merge the best-scored neighbours, leftmost first, until none can merge.

        Each step has the score of the merge that follows it and the outer
        parts, first and last, before that merge."""
        parts, steps = list(text), []
        while True:
            best, place = _NEVER, -1
            for i in range(len(parts) - 1):
                score = self.scores.get(parts[i] + parts[i + 1], _NEVER)
                if score > best:
                    best, place = score, i
            steps.append((best, parts[0], parts[-1]))
            if place < 0:
                return steps
            parts[place : place + 2] = [parts[place] + parts[place + 1]]

    def _stay_apart(self, pair: int) -> bool:
        """Whether merging the texts of two tokens side by side never joins them."""
        if len(self.apart) >= _REMEMBERED:
            self.apart.clear()
        left, right = divmod(pair, len(self.pieces))
        found = self.apart[pair] = self._never_join(self.merges[left], self.merges[right])
        return found

    def _never_join(self, left: list, right: list) -> bool:
        i = j = 0
        while True:
            (own, _, last), (other, first, _) = left[i], right[j]
            joined = self.scores.get(last + first, _NEVER)
            if joined > own and joined >= other and joined > _NEVER:
                return False
            if own == other == _NEVER:
                return True
            if own >= other:
                i += 1
            else:
                j += 1

    def _word(self, word: str) -> tuple[int, ...]:
        apart, count = self.apart, len(self.pieces)
        last = [-1] * (len(word) + 1)  # stays -1 after a character outside the vocabulary
        lengths = last.copy()
        for end, (length, token) in self.automaton.iter(word):
            end += 1
            if last[end] < 0:
                before = last[end - length]
                if before >= 0:
                    fits = apart.get(before * count + token)
                    if fits is None:
                        fits = self._stay_apart(before * count + token)
                    if not fits:
                        continue
                last[end] = token
                lengths[end] = length
        ids: list[int] = []
        end = len(word)
        while end:
            if last[end] < 0:
                end -= 1
                ids += [self.byte_ids[b] for b in reversed(word[end].encode())]
            else:
                ids.append(last[end])
                end -= lengths[end]
        return tuple(ids[::-1])

    def encode(self, text: str) -> list[int]:
        """The ids of the whole text, with an end id."""
        ids: list[int] = []
        if text:
            known = self.known
            for word in _WORDS.findall(SPACE + text.replace(" ", SPACE)):
                found = known.get(word)
                if found is None:
                    found = self._word(word)
                    if len(word) <= 32:
                        if len(known) >= _REMEMBERED:
                            known.clear()
                        known[word] = found
                ids += found
        ids.append(self.end)
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text of the ids, without the space that encoding put in front."""
        text = b"".join(map(self.pieces.__getitem__, ids))
        if text[:1] == b" " and ids[0] not in self.raw:
            text = text[1:]
        return text.decode("utf-8", "replace")


def _coded(model: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model)
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            for first in range(0, len(texts), 256):
                part = batch.slice(first, 256)
                ids = [codec.encode(t.as_py() or "") for t in texts.slice(first, 256)]
                columns = part.columns[:-1]
                columns += [pa.array(ids, pa.list_(pa.int32())), pa.array(map(codec.decode, ids), pa.string())]
                yield pa.record_batch(columns, [*batch.schema.names[:-1], "ids", "decoded"])

    return run


def encode_texts(docs: DataFrame, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, ids, decoded`` for every row: the text's ids with an end id, and the
    text that the ids decode to. ``model`` is the content of the model file. A
    null text counts as empty and gives the end id alone."""
    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        _coded(model), f"key {kind}, ids array<int>, decoded string"
    )
