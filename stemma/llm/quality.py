"""Text quality from a generalised additive model with pairwise interactions.

Each feature has a lookup table over its value bins, and so has each of a few
pairs of features. Training visits the features in turn, again and again, and
adds a small tree over one feature's bins to that feature's table. A score is
the sum of one table entry for each feature and pair.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stemma.llm.words import WordHasher, Words
from stemma.workers import ship_by_value

ship_by_value(__name__)

FEATURES = (
    "log_words",
    "word_length",
    "distinct_words",
    "commonest_word",
    "repeated_neighbours",
    "upper_case",
    "digits",
    "symbols",
    "symbol_endings",
    "lone_symbols",
    "lines_per_word",
)
_BINS = 32


def _word_facts(words: Words, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Features of each row of one slice."""
    data, rows = words.data, words.rows
    letter = (data | 32) - 97 < 26
    upper = (data >= 65) & (data <= 90)
    digit = (data >= 48) & (data <= 57)
    symbol = (data > 32) & (data < 127) & ~letter & ~digit
    sums = np.zeros((5, len(data) + 1))
    for i, flags in enumerate((upper, digit, symbol, data > 32, data == 10)):
        np.cumsum(flags, out=sums[i, 1:])
    upper_n, digit_n, symbol_n, printed, lines = sums[:, words.offsets[1:]] - sums[:, words.offsets[:-1]]
    count = np.bincount(words.row, minlength=rows).astype(float)
    some, printed = np.maximum(count, 1), np.maximum(printed, 1)

    order = np.lexsort((words.hashes, words.row))
    row, value = words.row[order], words.hashes[order]
    fresh = np.ones(len(row), bool)
    fresh[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
    starts = np.flatnonzero(fresh)
    runs = np.diff(np.append(starts, len(row)))
    most = np.zeros(rows)
    np.maximum.at(most, row[starts], runs)

    again = (words.row[1:] == words.row[:-1]) & (words.hashes[1:] == words.hashes[:-1])
    last = symbol[ends - 1] & (data[ends - 1] != 44) & (data[ends - 1] != 46)
    lone = (ends - begins == 1) & symbol[begins]

    def tally(where: np.ndarray) -> np.ndarray:
        return np.bincount(where, minlength=rows) / some

    return np.column_stack(
        [
            np.log1p(count),
            printed / some,
            tally(row[starts]),
            most / some,
            tally(words.row[1:][again]),
            upper_n / printed,
            digit_n / printed,
            symbol_n / printed,
            tally(words.row[last]),
            tally(words.row[lone]),
            lines / some,
        ]
    )


def text_features(texts: pa.Array) -> np.ndarray:
    """A row of ``FEATURES`` for every text; null counts as empty."""
    found = [_word_facts(w, w.begins, w.ends) for w in WordHasher().slices(texts)]
    return np.concatenate(found) if found else np.empty((0, len(FEATURES)))


def _tree(gain: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """The values of a tree of at most ``depth`` splits in a row over ordered bins."""
    total_g, total_w = gain.sum(), weight.sum()
    values = np.full(len(gain), total_g / (total_w + 1.0))
    if depth and len(gain) > 1:
        g, w = np.cumsum(gain)[:-1], np.cumsum(weight)[:-1]
        won = g**2 / (w + 1.0) + (total_g - g) ** 2 / (total_w - w + 1.0)
        cut = int(won.argmax()) + 1
        if won[cut - 1] > total_g**2 / (total_w + 1.0) + 1e-9:
            values = np.concatenate(
                [_tree(gain[:cut], weight[:cut], depth - 1), _tree(gain[cut:], weight[cut:], depth - 1)]
            )
    return values


class QualityModel:
    """Lookup tables for features and for pairs of features."""

    def __init__(self, features: np.ndarray, labels: np.ndarray, rounds: int = 150, pairs: int = 4, rate: float = 0.2) -> None:
        shares = np.linspace(0, 1, _BINS + 1)[1:-1]
        self.edges = [np.unique(np.quantile(column, shares)) for column in features.T] if len(features) else []
        wanted = float(labels.mean()) if len(labels) else 1.0
        self.base = float(np.log((wanted * len(labels) + 1) / ((1 - wanted) * len(labels) + 1)))
        self.tables = [np.zeros(_BINS) for _ in self.edges]
        self.pairs: dict[tuple[int, int], np.ndarray] = {}
        if not len(labels):
            return
        bins = self._bins(features)
        sums = np.full(len(labels), self.base)
        for _ in range(rounds):
            for place, table in zip(bins.T, self.tables):
                step = rate * _tree(*self._pull(sums, labels, place, _BINS), 2)
                table += step
                sums += step[place]
        crossed = {(a, b): bins[:, a] * _BINS + bins[:, b] for a, b in itertools.combinations(range(bins.shape[1]), 2)}

        def left(pair):
            coarse = bins[:, pair[0]] // 8 * 4 + bins[:, pair[1]] // 8
            gain, weight = self._pull(sums, labels, coarse, 16)
            return -(gain**2 / (weight + 1.0)).sum()

        self.pairs = {pair: np.zeros(_BINS * _BINS) for pair in sorted(crossed, key=left)[:pairs]}
        for _ in range(rounds // 3):
            for pair, table in self.pairs.items():
                gain, weight = (x.reshape(_BINS, _BINS) for x in self._pull(sums, labels, crossed[pair], _BINS**2))
                outer = _tree(gain.sum(1), weight.sum(1), 1)
                step = np.empty((_BINS, _BINS))
                for value in np.unique(outer):
                    rows = outer == value
                    step[rows] = _tree(gain[rows].sum(0), weight[rows].sum(0), 1)
                table += rate * step.ravel()
                sums += rate * step.ravel()[crossed[pair]]

    @staticmethod
    def _pull(sums, labels, place, size):
        """Gradient and curvature of the log loss, by bin."""
        chance = 1 / (1 + np.exp(-sums))
        return (
            np.bincount(place, labels - chance, size),
            np.bincount(place, chance * (1 - chance), size),
        )

    def _bins(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, column, "right") for e, column in zip(self.edges, features.T)])

    def scores(self, features: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row of features."""
        sums = np.full(len(features), self.base)
        if self.edges and len(features):
            bins = self._bins(features)
            for place, table in zip(bins.T, self.tables):
                sums += table[place]
            for (a, b), table in self.pairs.items():
                sums += table[bins[:, a] * _BINS + bins[:, b]]
        return 1 / (1 + np.exp(-sums))

    def score(self, text: Column) -> Column:
        """The chance that each text has label 1, as a column."""

        def run(texts):
            return pa.array(self.scores(text_features(texts)), pa.float64())

        return F.arrow_udf(run, T.DoubleType())(text)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", most_rows: int = 40_000
) -> QualityModel:
    """Learn ``label`` (0 or 1) from at most ``most_rows`` labelled texts.

    The rows are those whose keys have the smallest hashes, so that reruns learn
    the same. Labels or keys that are null are left out. With no rows, every
    text scores the same.
    """
    chosen = (
        labels.filter(F.col(key).isNotNull() & F.col(label).isin(0, 1))
        .groupBy(F.col(key).alias("key"))
        .agg(F.min(label).alias("label"))
        .orderBy(F.xxhash64("key"), "key")
        .limit(most_rows)
    )

    def facts(texts):
        return pa.array(list(text_features(texts)), pa.list_(pa.float64()))

    measured = docs.select(F.col(key).alias("key"), F.arrow_udf(facts, T.ArrayType(T.DoubleType()))(F.col(text)).alias("features"))
    rows = measured.join(chosen, "key").orderBy("key").toArrow()
    flat = rows["features"].combine_chunks().flatten().to_numpy()
    return QualityModel(flat.reshape(-1, len(FEATURES)), rows["label"].to_numpy().astype(float))
