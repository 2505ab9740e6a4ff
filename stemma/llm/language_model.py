"""Log-probabilities of texts under a word-pair model in Bloom filters.

Word pairs are counted over all texts and held in log-frequency Bloom filters: a pair
that was seen n times is entered once for each doubling up to n, and a reader probes
level after level until one is missing. There are as many filters of a bounded size as
the training tokens need. They are broadcast, and a worker probes one after another.

Where a pair is rare or missing, pairs of word classes help. The most frequent words
are classes of their own; the others share classes by their last bytes. The chance of
a word's class after the class before it, times the chance of the word within its
class, takes a share that shrinks as the word before is seen more often. Counts of
class pairs are in a small filter of their own.

Word counts stay exact. Those of the most frequent words travel with the filters, and
all others are joined to the rarer words of each text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stemma.context import default_partitions, materialize
from stemma.llm import bitmaps
from stemma.llm.words import WordHasher, Words, mixed
from stemma.workers import ship_by_value

ship_by_value(__name__)

_ENDING_CLASSES = 256
_WORD_CLASSES = 767
_CLASSES = 1 + _WORD_CLASSES + _ENDING_CLASSES  # class 0 is the end of a text
_KNOWN_WORDS = 1 << 19
_FILTER_BITS = 1 << 26
_PROBES = 3
_SEGMENT_BITS = 1 << 20  # all probes for a word pair fall in one segment
_TOKEN_BITS = 5
_BROADCAST_SEGMENTS = 1 << 10
_GROUP_SEGMENTS = 32
_PAIR_BYTES = 5
_PROBED_BYTES = 1 << 24


class Vocabulary(NamedTuple):
    """Sorted hashes of the most frequent words, with their counts and classes."""

    hashes: np.ndarray
    counts: np.ndarray
    classes: np.ndarray


class LanguageModel(NamedTuple):
    words: Vocabulary
    bits: np.ndarray  # the filter
    class_chance: np.ndarray
    class_norm: np.ndarray  # log10 of what a word's count is divided by in its class
    seen_after: np.ndarray  # by class: filtered counts of all pairs that it begins
    followers: np.ndarray  # by class: how many different classes follow it
    total: int  # tokens learned from
    distinct: int
    ends: int  # texts learned from
    segments: int  # of the filters for word pairs
    rare_count: float  # how often a word that is not among the known ones was seen, on average


def _endings(words: Words) -> np.ndarray:
    last = words.data[words.ends - 1].astype(np.uint64)
    before = words.data[np.maximum(words.ends - 2, words.begins)].astype(np.uint64)
    return (mixed(last * np.uint64(256) + before) % np.uint64(_ENDING_CLASSES)).astype(np.int64)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher()
    for batch in batches:
        for words in hasher.slices(batch.column(0)):
            values, first, counts = np.unique(words.hashes, return_index=True, return_counts=True)
            endings = _endings(words)[first] if len(first) else first
            columns = (values.view(np.int64), endings.astype(np.int32), counts)
            yield pa.record_batch([pa.array(c) for c in columns], ["word", "ending", "n"])


def _classes(words: Words, known: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's class, its count where it is among the known words, else -1; and
    the words' places in the list of their distinct hashes."""
    values, first, where = np.unique(words.hashes, return_index=True, return_inverse=True)
    if not len(values):
        return where, where, where
    classes = 1 + _WORD_CLASSES + _endings(words)[first]
    counts = np.full(len(values), -1)
    if len(known.hashes):
        place = np.minimum(np.searchsorted(known.hashes, values), len(known.hashes) - 1)
        hit = known.hashes[place] == values
        counts[hit] = known.counts[place[hit]]
        own = known.classes[place]
        classes = np.where(hit & (own > 0), own, classes)
    return classes[where], counts[where], where


def _is_word(words: Words) -> np.ndarray:
    """Which tokens of a slice are words; each text has an end after its words."""
    inner = np.ones(len(words.hashes) + words.rows, bool)
    inner[np.cumsum(np.bincount(words.row, minlength=words.rows) + 1) - 1] = False
    return inner


def _in_line(inner: np.ndarray, values: np.ndarray, end: float = 0) -> tuple[np.ndarray, np.ndarray]:
    """A value for every token and that of the token before it."""
    line = np.full(len(inner), end, values.dtype)
    line[inner] = values
    return np.concatenate([np.full(1, end, values.dtype), line[:-1]]), line


def _pairs(words: Words, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Class pairs of neighbours as one number, text ends included, and their rows."""
    before, line = _in_line(_is_word(words), classes)
    return before * _CLASSES + line, np.repeat(np.arange(words.rows), np.bincount(words.row, minlength=words.rows) + 1)


def _word_pairs(words: Words) -> np.ndarray:
    """A hash of five bytes for every token and the word before it."""
    before, line = _in_line(_is_word(words), words.hashes)
    return (mixed(before * np.uint64(0xD6E8FEB86659FD93) + line) >> np.uint64(64 - 8 * _PAIR_BYTES)).view(np.int64)


def _pair_counts(known):
    def run(batches):
        hasher, counts = WordHasher(), np.zeros(_CLASSES**2, np.int64)
        for batch in batches:
            for words in hasher.slices(batch.column(0)):
                pairs, _ = _pairs(words, _classes(words, Vocabulary(*known.value))[0])
                values, n = np.unique(pairs, return_counts=True)
                counts[values] += n
        seen = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(seen), pa.array(counts[seen])], ["pair", "n"])

    return run


def _places(pairs: np.ndarray, level: int) -> np.ndarray:
    """The filter bits of pairs at one level, a row for each probe."""
    salt = mixed(np.arange(1, _PROBES + 1, dtype=np.uint64) + np.uint64(level * _PROBES))
    return mixed(pairs.astype(np.uint64)[None, :] ^ salt[:, None]) % np.uint64(_FILTER_BITS)


def _fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    bits = np.zeros(_FILTER_BITS, bool)
    for batch in batches:
        pairs, levels = batch.column(0).to_numpy(), np.frexp(batch.column(1).to_numpy().astype(float))[1]
        for level in range(1, int(levels.max(initial=0)) + 1):
            bits[_places(pairs[levels >= level], level).ravel().astype(np.int64)] = True
    yield from bitmaps.segments(bits)


def _word_pair_counts(segments: int, width: int):
    """Pairs and their counts, packed by groups of ``width`` filter segments."""

    def run(batches):
        hasher = WordHasher()
        for batch in batches:
            for words in hasher.slices(batch.column(0)):
                pairs, n = np.unique(_word_pairs(words), return_counts=True)
                group = pairs % segments // width
                order = np.argsort(group, kind="stable")
                groups, starts = np.unique(group[order], return_index=True)
                packed = np.ascontiguousarray(pairs[order]).view(np.uint8).reshape(-1, 8)[:, :_PAIR_BYTES]
                counts = np.minimum(n[order], 65535).astype(np.uint16)
                columns = [[part.tobytes() for part in np.split(c, starts[1:])] for c in (packed, counts)]
                yield pa.record_batch([pa.array(groups), *map(pa.array, columns)], ["group", "pairs", "n"])

    return run


def _segment_places(pairs: np.ndarray, level: int) -> np.ndarray:
    """The bits of word pairs within their segments, a row for each probe."""
    return (_places(pairs.view(np.uint64), level) % np.uint64(_SEGMENT_BITS)).astype(np.int64)


def _fill_segments(segments: int):
    """The filter segments of one group, from all counts of its pairs."""

    def run(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(np.frombuffer(p.as_buffer(), np.uint8), np.frombuffer(n.as_buffer(), np.uint16)) for b in batches for p, n in zip(b["pairs"], b["n"])]
        short = np.concatenate([p for p, _ in parts]).reshape(-1, _PAIR_BYTES)
        pairs = np.zeros((len(short), 8), np.uint8)
        pairs[:, :_PAIR_BYTES] = short
        pairs, where = np.unique(pairs.view(np.int64).ravel(), return_inverse=True)
        levels = np.frexp(np.bincount(where, np.concatenate([n for _, n in parts])))[1]
        owners, own = np.unique(pairs % segments, return_inverse=True)
        bits = np.zeros(len(owners) * _SEGMENT_BITS // 8, np.uint8)
        for level in range(1, int(levels.max()) + 1):
            chosen = levels >= level
            places = (_segment_places(pairs[chosen], level) + own[chosen] * _SEGMENT_BITS).ravel()
            np.bitwise_or.at(bits, places >> 3, (128 >> (places & 7)).astype(np.uint8))
        filled = [part.tobytes() for part in np.split(bits, len(owners))]
        yield pa.record_batch([pa.array(owners), pa.array(filled)], ["segment", "bits"])

    return run


def _pair_filters(texts: DataFrame, tokens: int) -> tuple[int, list[Broadcast]]:
    """The number of segments, and filters of at most 128 MB for all word pairs.

    A pair has at most as many levels as it was seen times, so the tokens bound what
    the filters have to hold.
    """
    sc = texts.sparkSession.sparkContext
    segments = 1 + tokens * _TOKEN_BITS // _SEGMENT_BITS
    width = max(1, min(_GROUP_SEGMENTS, segments // default_partitions(texts.sparkSession)))
    pairs = texts.mapInArrow(_word_pair_counts(segments, width), "group long, pairs binary, n binary")
    filled = pairs.groupBy("group").applyInArrow(_fill_segments(segments), "segment long, bits binary")
    stored = materialize(filled, "pair-filters")
    shared = []
    for first in range(0, segments, _BROADCAST_SEGMENTS):
        bits = np.zeros((min(_BROADCAST_SEGMENTS, segments - first), _SEGMENT_BITS // 8), np.uint8)
        for row in stored.where(F.col("segment").between(first, first + len(bits) - 1)).toLocalIterator():
            bits[row.segment - first] = np.frombuffer(row.bits, np.uint8)
        shared.append(sc.broadcast(bits.ravel()))
    return segments, shared


def _probed_word_pairs(slices: list[Words], segments: int, filters: list[Broadcast]) -> list[np.ndarray]:
    """Counts of the word pairs of some slices, from one filter after another."""
    pairs, where = np.unique(np.concatenate([_word_pairs(words) for words in slices]), return_inverse=True)
    segment, counts = pairs % segments, np.zeros(len(pairs))
    for number, shared in enumerate(filters):
        own = np.flatnonzero(segment // _BROADCAST_SEGMENTS == number)
        # several filters are read from disk in turn, so that one at a time is in memory
        bits = shared.value if len(filters) == 1 else shared.load_from_path(shared._path)
        base = (segment[own] - number * _BROADCAST_SEGMENTS) * _SEGMENT_BITS
        counts[own] = probed_counts(bits, pairs[own], lambda keys, level, at: _segment_places(keys, level) + base[at])
    ends = np.cumsum([len(words.hashes) + words.rows for words in slices])
    return np.split(counts[where], ends[:-1])


def _level_value(level):
    """The count that a level stands for: the middle of its range."""
    return np.where(level > 0, (3 * 2.0 ** (level - 1) - 1) / 2, 0.0)


def probed_counts(bits: np.ndarray, pairs: np.ndarray, places_of=lambda keys, level, _: _places(keys, level)) -> np.ndarray:
    """Counts of pairs as the filter knows them."""
    levels = np.zeros(len(pairs), np.int64)
    left = np.arange(len(pairs))
    level = 1
    while len(left):
        places = places_of(pairs[left], level, left).astype(np.int64)
        hit = bitmaps.probe(bits, places).all(axis=0)
        left = left[hit]
        levels[left] = level
        level += 1
    return _level_value(levels)


def learn(docs: DataFrame, text: str = "text") -> tuple[LanguageModel, list[Broadcast], DataFrame]:
    """The model of all texts in ``docs``, its filters for word pairs, and the exact
    counts ``word, n`` of all words."""
    spark = docs.sparkSession
    texts = docs.select(F.col(text).alias("text"))
    counts = materialize(
        texts.mapInArrow(_word_counts, "word long, ending int, n long").groupBy("word").agg(F.max("ending").alias("ending"), F.sum("n").alias("n")),
        "model-words",
    )
    ends = texts.count()
    top = counts.orderBy(F.desc("n"), "word").limit(_KNOWN_WORDS).toArrow()
    hashes, number, endings = (top[c].to_numpy() for c in ("word", "n", "ending"))
    hashes = hashes.view(np.uint64)
    order = np.argsort(hashes)
    own = np.where(np.arange(len(hashes)) < _WORD_CLASSES, np.arange(len(hashes)) + 1, 0)
    words = Vocabulary(hashes[order], number[order], own[order])

    sizes, kinds = np.zeros(_CLASSES), np.ones(_CLASSES)
    sizes[0] = ends
    for row in counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).collect():
        sizes[1 + _WORD_CLASSES + row.ending] = row.n
        kinds[1 + _WORD_CLASSES + row.ending] = row.kinds
    single = min(_WORD_CLASSES, len(hashes))
    sizes[1 : 1 + single] = number[:single]
    np.subtract.at(sizes, 1 + _WORD_CLASSES + endings[:single], number[:single])
    np.subtract.at(kinds, 1 + _WORD_CLASSES + endings[:single], 1)
    total, distinct = int(sizes.sum()), counts.count() + (ends > 0)

    pairs = materialize(
        texts.mapInArrow(_pair_counts(spark.sparkContext.broadcast(tuple(words))), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")),
        "model-pairs",
    )
    bits = bitmaps.merged_bitmap(pairs.coalesce(4).mapInArrow(_fill, bitmaps.SCHEMA), _FILTER_BITS)
    level = F.length(F.bin("n"))
    after, followers = np.zeros(_CLASSES), np.ones(_CLASSES)
    rough = F.sum((3 * F.pow(F.lit(2.0), level - 1) - 1) / 2)
    for row in pairs.groupBy(F.expr(f"pair div {_CLASSES}").alias("before")).agg(rough.alias("n"), F.count("*").alias("kinds")).collect():
        after[row.before], followers[row.before] = row.n, row.kinds
    segments, filters = _pair_filters(texts, total)
    rare = max(distinct - (ends > 0) - len(hashes), 0)
    return (
        LanguageModel(
            words,
            bits,
            (sizes + 0.5) / (total + 0.5 * _CLASSES),
            np.log10(sizes + 0.5 * (kinds + 1)),
            after,
            followers,
            total,
            distinct,
            ends,
            segments,
            (total - ends - int(number.sum())) / rare if rare else 0.0,
        ),
        filters,
        counts.select("word", "n"),
    )


def _chunks(slices: Iterator[Words], several: bool) -> Iterator[list[Words]]:
    """Slices that are probed together: one, or more where several filters take turns."""
    held: list[Words] = []
    for words in slices:
        held.append(words)
        if not several or sum(len(w.data) for w in held) >= _PROBED_BYTES:
            yield held
            held = []
    if held:
        yield held


def _word_chances(model: LanguageModel, words: Words, classes: np.ndarray, counts: np.ndarray, seen: np.ndarray):
    """For every token, the log-probability after the token before it, and whether it
    still lacks that of a rare word within its class."""
    inner = _is_word(words)
    pairs, _ = _pairs(words, classes)
    values, place = np.unique(pairs, return_inverse=True)
    before, to = np.divmod(values, _CLASSES)
    mass = model.followers[before]
    by_class = (probed_counts(model.bits, values) + mass * model.class_chance[to]) / (model.seen_after[before] + mass)
    within = np.where(classes > _WORD_CLASSES, np.log10(np.maximum(counts, 0) + 0.5) - model.class_norm[classes], 0.0)
    within[counts < 0] = -model.class_norm[classes[counts < 0]]
    chance = np.log10(by_class)[place]
    chance[inner] += within
    rare = np.zeros(len(inner), bool)
    rare[inner] = counts < 0

    context, _ = _in_line(inner, np.where(counts < 0, model.rare_count, counts).astype(float), model.ends)
    share = 3 * np.maximum(context, 1) ** 0.75  # what classes weigh: less and less of what was seen
    seen = np.minimum(seen, context)
    open_ = rare & (seen == 0)
    smooth = np.where(rare & ~open_, 0.0, share * 10.0**chance)  # beside a seen pair, a rare word's own chance is nothing
    scores = np.where(open_, chance + np.log10(share), np.log10(np.where(open_, 1.0, seen + smooth))) - np.log10(context + share)
    return scores, open_[inner]


def _scan(shared, filters):
    """One row for each text with all that the filters give, and one for each of its
    words that are not among the known ones."""

    def run(batches):
        words, *rest = shared.value
        model = LanguageModel(Vocabulary(*words), *rest)
        hasher, number = WordHasher(), TaskContext.get().partitionId() << 36
        for batch in batches:
            for chunk in _chunks(hasher.slices(batch.column(1)), len(filters) > 1):
                for words, seen in zip(chunk, _probed_word_pairs(chunk, model.segments, filters)):
                    yield _scanned_rows(model, words, seen, batch.column(0), number)
                    number += words.rows

    return run


def _scanned_rows(model: LanguageModel, words: Words, seen: np.ndarray, keys: pa.Array, number: int) -> pa.RecordBatch:
    classes, counts, where = _classes(words, model.words)
    scores, open_ = _word_chances(model, words, classes, counts, seen)
    sizes = np.bincount(words.row, minlength=words.rows) + 1
    known = counts >= 0
    logs = np.log10(counts + 0.5, where=known, out=np.zeros(len(counts)))
    texts = number + np.arange(words.rows)
    heads = [
        mixed(texts.astype(np.uint64)).view(np.int64),
        texts,
        np.zeros(words.rows, np.int32),
        np.zeros(words.rows, np.int32),
        np.bincount(words.row, logs, words.rows).astype(float),  # whole numbers if empty
        np.bincount(words.row, known, words.rows).astype(np.int32),
        sizes.astype(np.int32),
        np.bincount(np.repeat(np.arange(words.rows), sizes), scores, words.rows),
    ]
    rare = np.flatnonzero(~known)
    packed = words.row[rare] * (int(where.max(initial=0)) + 1) + where[rare]
    _, first, same, n = np.unique(packed, return_index=True, return_inverse=True, return_counts=True)
    unseen = np.bincount(same, open_[rare], len(n))
    rare = rare[first]
    tails = [words.hashes[rare].view(np.int64), number + words.row[rare], n.astype(np.int32), unseen.astype(np.int32)]
    columns = [pa.array(np.concatenate([h, t])) for h, t in zip(heads, tails)]
    columns += [pa.concat_arrays([pa.array(h), pa.nulls(len(rare), pa.array(h).type)]) for h in heads[4:]]
    own = keys.slice(words.first_row, words.rows)
    return pa.record_batch([*columns, pa.concat_arrays([own, pa.nulls(len(rare), keys.type)])], _SCANNED)


_SCANNED = ["word", "text_no", "times", "unseen", "logs", "known", "tokens", "score", "key"]


def score_texts(docs: DataFrame, training: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probabilities of all texts, learned from those where ``training`` holds.

    Returns ``key, n_tokens, n_known, train_tokens, base_score, score``. Words are
    folded from A-Z to a-z, and a text ends with a token of its own, so that an
    empty or null text has one token. ``base_score`` is that of single words with
    half a count added to each. Every row is scored, also with a null or repeated
    key. Without training rows all words are unknown.
    """
    model, filters, counts = learn(docs.filter(training), text)
    shared = docs.sparkSession.sparkContext.broadcast((tuple(model.words), *model[1:]))
    kind = docs.schema[key].dataType.simpleString()
    scanned = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        _scan(shared, filters),
        "word long, text_no long, times int, unseen int, logs double, known int, tokens int, score double, key " + kind,
    )
    joined = scanned.join(counts, "word", "left")
    chance = F.log10(F.coalesce("n", F.lit(0)) + 0.5)
    summed = joined.groupBy("text_no").agg(
        F.max("key").alias("key"),
        F.max("tokens").cast("long").alias("n_tokens"),
        F.sum(F.coalesce("known", F.lit(0)) + F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("n_known"),
        F.sum(F.col("times") * chance).alias("rare"),
        F.sum(F.col("unseen") * chance).alias("unseen"),
        F.max("logs").alias("logs"),
        F.max("score").alias("score"),
    )
    end = float(np.log10(model.ends + 0.5))
    norm = float(np.log10(model.total + 0.5 * (model.distinct + 1)))
    return summed.select(
        "key",
        "n_tokens",
        (F.col("n_known") + int(model.ends > 0)).cast("long").alias("n_known"),
        F.lit(model.total).cast("long").alias("train_tokens"),
        (F.col("rare") + F.col("logs") + end - F.col("n_tokens") * norm).alias("base_score"),
        (F.col("unseen") + F.col("score")).alias("score"),
    )
