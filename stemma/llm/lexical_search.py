"""The documents that match a text's words best, found exactly through blocked postings.

Documents are searched in shards that fit a task. In a shard, each term's posting
list is cut into blocks of documents that are alike, and every block keeps the
largest value that any of its documents has in each term. The sum of these maxima
over an item's terms bounds the score of every document in the block, so a block is
left out only when none of its documents can be among the best. Blocks live as long
as their shard is searched: they are larger than the postings they are made from,
and any other set of items would need other coordinates of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stemma.context import materialize
from stemma.llm.words import WordHasher, Words
from stemma.workers import ship_by_value

ship_by_value(__name__)

_SEARCHED_TERMS = 1 << 18  # of the items that are searched for in one go
_SHARD_POSTINGS = 1 << 21
_BLOCK_DOCS = 32
_SUMMARY_CELLS = 1 << 22
_SKETCH = 16

# what ends a term: ASCII other than digits and letters
_BLANKED = np.arange(256, dtype=np.uint8)
_BLANKED[:48] = _BLANKED[58:65] = _BLANKED[91:97] = _BLANKED[123:128] = 32


def _terms(hasher: WordHasher, texts: pa.Array) -> Iterator[Words]:
    """The terms of all rows: runs of ASCII digits, letters and other scripts."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    body = texts.buffers()[2]
    if body:
        blanked = pa.py_buffer(_BLANKED[np.frombuffer(body, np.uint8)])
        # only ASCII was replaced, by ASCII, so this is still UTF-8
        texts = pa.LargeStringArray.from_buffers(len(texts), texts.buffers()[1], blanked, offset=texts.offset)
    return hasher.slices(texts)


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher()
    for batch in batches:
        for part in _terms(hasher, batch.column("text")):
            keys = batch.column("key").take(pa.array(part.first_row + part.row))
            yield pa.record_batch([keys, pa.array(part.hashes.view(np.int64))], ["key", "term"])


def _postings(vocabulary):
    """Each document's size, and its searched terms with their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, known = WordHasher(), vocabulary.value
        for batch in batches:
            for part in _terms(hasher, batch.column("text")):
                place = np.minimum(np.searchsorted(known, part.hashes), len(known) - 1)
                found = known[place] == part.hashes
                cells, counts = np.unique(part.row[found] * len(known) + place[found], return_counts=True)
                ends = np.searchsorted(cells, np.arange(part.rows + 1) * len(known)).astype(np.int32)
                yield pa.record_batch(
                    [
                        batch.column("key").slice(part.first_row, part.rows),
                        pa.array(np.bincount(part.row, minlength=part.rows)),
                        pa.ListArray.from_arrays(ends, (cells % len(known)).astype(np.int32)),
                        pa.ListArray.from_arrays(ends, counts.astype(np.int32)),
                    ],
                    ["key", "size", "terms", "counts"],
                )

    return run


def _runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places of several runs, one run after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


class _Shard:
    """Some documents, as lists of terms with the value each adds to a score."""

    def __init__(self, sizes: np.ndarray, terms: np.ndarray, values: np.ndarray, n_terms: int) -> None:
        self.sizes, self.terms, self.values = sizes, terms, values
        self.starts = np.cumsum(sizes) - sizes
        docs = np.repeat(np.arange(len(sizes)), sizes)
        order = np.argsort(terms, kind="stable")
        self.listed = docs[order]
        self.list_starts = np.searchsorted(terms[order], np.arange(n_terms + 1))
        self.highest = np.zeros(n_terms, np.int64)
        np.maximum.at(self.highest, terms, values)
        # documents that share terms of weight have sketches in like directions
        directions = np.random.default_rng(0).standard_normal((n_terms, _SKETCH), np.float32)
        sketch = np.zeros((len(sizes), _SKETCH), np.float32)
        if len(terms):
            for i in range(_SKETCH):
                sketch[:, i] = np.bincount(docs, values * directions[terms, i], len(sizes))
        self.sketch = sketch / np.maximum(np.linalg.norm(sketch, axis=1, keepdims=True), 1e-9)

    def docs(self, term: int) -> np.ndarray:
        return self.listed[self.list_starts[term] : self.list_starts[term + 1]]

    def blocks(self, docs: np.ndarray) -> np.ndarray:
        """The block of each listed document: that of the most similar of some seeds."""
        seeds = docs[:: _BLOCK_DOCS]
        return np.concatenate(
            [(self.sketch[docs[i : i + 4096]] @ self.sketch[seeds].T).argmax(1) for i in range(0, len(docs), 4096)]
        )

    def summary(self, docs: np.ndarray, block: np.ndarray, n_blocks: int, column: np.ndarray, width: int) -> np.ndarray:
        """For each block, the largest value in every term that has a column."""
        at = _runs(self.starts[docs], self.sizes[docs])
        place = column[self.terms[at]]
        used = place >= 0
        cells = np.zeros(n_blocks * width, np.int64)
        np.maximum.at(cells, np.repeat(block, self.sizes[docs])[used] * width + place[used], self.values[at[used]])
        return cells.reshape(n_blocks, width)

    def scores(self, docs: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        at = _runs(self.starts[docs], self.sizes[docs])
        begins = np.cumsum(self.sizes[docs]) - self.sizes[docs]
        return np.add.reduceat(self.values[at] * wanted[self.terms[at]], begins)


class _Items:
    """The terms of all items, rarest first, and the best documents of a shard for each."""

    def __init__(self, item: np.ndarray, term: np.ndarray, count: int, n_terms: int, k: int) -> None:
        order = np.lexsort((term, item))
        self.item, self.term, self.k = item[order], term[order], k
        self.starts = np.searchsorted(self.item, np.arange(count + 1))
        self.by_term = np.argsort(self.term, kind="stable")
        self.term_starts = np.searchsorted(self.term[self.by_term], np.arange(n_terms + 1))
        self.n_terms = n_terms

    def search(self, shard: _Shard, floor: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Items, documents and scores of the k best with at least the item's floor."""
        floor = floor.copy()
        best = {}
        # the most that a document can score in this term and the item's later ones
        sums = np.concatenate([[0], np.cumsum(shard.highest[self.term])])
        rest = sums[self.starts[self.item + 1]] - sums[:-1]
        column, wanted = np.full(self.n_terms, -1), np.zeros(self.n_terms, bool)
        for term in np.flatnonzero(np.diff(self.term_starts) * np.diff(shard.list_starts)):
            places = self.by_term[self.term_starts[term] : self.term_starts[term + 1]]
            places = places[rest[places] >= floor[self.item[places]]]
            if not len(places):
                continue
            docs = shard.docs(term)
            block = shard.blocks(docs)
            order = np.argsort(block, kind="stable")
            docs, n_blocks = docs[order], int(block.max()) + 1
            bounds = np.searchsorted(block[order], np.arange(n_blocks + 1))
            widths = np.cumsum(self.starts[self.item[places] + 1] - places)
            for group in np.split(places, np.flatnonzero(np.diff(widths * n_blocks // _SUMMARY_CELLS)) + 1):
                # documents with an earlier term of the item have been looked at in that term's list
                later = [self.term[p : self.starts[self.item[p] + 1]] for p in group]
                used = np.unique(np.concatenate(later))
                column[used] = np.arange(len(used))
                summary = shard.summary(docs, block[order], n_blocks, column, len(used))
                for place, terms in zip(group, later):
                    item = self.item[place]
                    highest = summary[:, column[terms]].sum(1)
                    own = self.term[self.starts[item] : self.starts[item + 1]]
                    wanted[own] = True
                    left = np.flatnonzero(highest >= floor[item])
                    left, step = left[np.argsort(-highest[left], kind="stable")], 4
                    while len(left) and highest[left[0]] >= floor[item]:
                        now, left = left[:step], left[step:]
                        some = docs[_runs(bounds[now], bounds[now + 1] - bounds[now])]
                        self._keep(best, floor, item, some, shard.scores(some, wanted))
                        step *= 2
                    wanted[own] = False
                column[used] = -1
        items = np.repeat(np.array(list(best), np.int64), [len(d) for d, _ in best.values()])
        found = [np.concatenate([*(b[i] for b in best.values()), np.empty(0, np.int64)]) for i in (0, 1)]
        return items, *found

    def _keep(self, best: dict, floor: np.ndarray, item: int, docs: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= floor[item]
        old = best.get(item, (docs[:0], scores[:0]))
        docs, first = np.unique(np.concatenate([old[0], docs[good]]), return_index=True)
        scores = np.concatenate([old[1], scores[good]])[first]
        order = np.lexsort((docs, -scores))[: self.k]
        best[item] = docs[order], scores[order]
        if len(order) == self.k:
            floor[item] = max(floor[item], scores[order[-1]])


def _best(table: pa.Table, k: int) -> pa.Table:
    """The k best rows of each item: highest scores, then smallest keys, null last."""
    table = table.take(pc.sort_indices(table, [("item", "ascending"), ("score", "descending"), ("key", "ascending")]))
    item = table["item"].to_numpy()
    return table.filter(pa.array(np.arange(len(item)) - np.searchsorted(item, item) < k))


def _searched(shared, k: int):
    """Search shard after shard; what is found raises the floor for the shards that follow."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item, term, n_items, weights, number, n_docs, n_words = shared.value
        items = _Items(item, term, n_items, len(weights), k)
        floor, best, waiting, postings = np.ones(n_items, np.int64), None, [], 0

        def search() -> None:
            nonlocal best
            rows = pa.Table.from_batches(waiting)
            rows = rows.take(pc.sort_indices(rows, [("key", "ascending")])).combine_chunks()
            sizes = pc.list_value_length(rows["terms"]).to_numpy()
            terms, counts = (pc.list_flatten(rows[c]).to_numpy().astype(np.int64) for c in ("terms", "counts"))
            length = 10 + 90 * rows["size"].to_numpy() * n_docs // max(n_words, 1)
            values = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * np.repeat(length, sizes)))
            found, docs, scores = items.search(_Shard(sizes, number[terms], values, len(weights)), floor)
            table = pa.table({"item": found, "key": rows["key"].take(pa.array(docs)), "score": scores})
            best = _best(pa.concat_tables([best, table]) if best else table, k)
            every, at, times = np.unique(best["item"].to_numpy(), return_index=True, return_counts=True)
            full = times == k
            floor[every[full]] = best["score"].to_numpy()[at[full] + k - 1]

        for batch in batches:
            waiting.append(batch)
            postings += len(pc.list_flatten(batch.column("terms")))
            if postings >= _SHARD_POSTINGS:
                search()
                waiting, postings = [], 0
        if waiting:
            search()
        if best:
            yield from best.to_batches()

    return run


def rank_documents(
    docs: DataFrame, items: DataFrame, k: int = 10, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """The k documents that match each item's terms best: ``item, rank, key, score``.

    Terms are runs of letters and digits, with A-Z in lower case. A term that few
    documents hold weighs more, its repeats in a document add less and less, and
    long documents count less; all scores are whole numbers. Only scores above 0
    are returned, equal ones by ascending key. Items go in groups with a bounded
    number of terms, and the documents are read once for each group.

    Null texts have no terms. Rows of ``items`` that share an id, or have none, are
    one item with the terms of all their texts. Repeated rows of ``docs`` are
    documents of their own, and those without a key come last among equals. A text
    may be as long as a value can be. Other columns are not read. With no documents
    or no items the result is empty.
    """
    spark = docs.sparkSession
    item_kind, kind = items.schema[item].dataType.simpleString(), docs.schema[key].dataType.simpleString()
    asked = items.select(F.col(item).alias("key"), F.col(item_text).alias("text"))
    pairs = materialize(asked.mapInArrow(_item_terms, f"key {item_kind}, term long").distinct(), "item-terms")
    groups = 1 + pairs.count() // _SEARCHED_TERMS
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    found = []
    for group in range(groups):
        own = pairs.filter(F.pmod(F.xxhash64("key"), F.lit(groups)) == group).toArrow()
        if not len(own):
            continue
        names = own["key"].combine_chunks().dictionary_encode("encode")
        known, term = np.unique(own["term"].to_numpy().view(np.uint64), return_inverse=True)
        postings = materialize(
            texts.mapInArrow(
                _postings(spark.sparkContext.broadcast(known)), f"key {kind}, size long, terms array<int>, counts array<int>"
            ),
            "postings",
        )
        n_docs, n_words = postings.agg(F.count_if(F.col("size") > 0), F.coalesce(F.sum("size"), F.lit(0))).first()
        held = postings.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
        in_docs = np.zeros(len(known))
        in_docs[held["term"].to_numpy()] = held["count"].to_numpy()
        weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * in_docs + 1))).astype(np.int64)
        # terms are numbered anew, the weightiest first
        order = np.argsort(-weights, kind="stable")
        number = np.empty_like(order)
        number[order] = np.arange(len(order))
        shared = spark.sparkContext.broadcast(
            (names.indices.to_numpy(), number[term], len(names.dictionary), weights, number, n_docs, n_words)
        )
        best = postings.mapInArrow(_searched(shared, k), f"item long, key {kind}, score long")
        labels = spark.createDataFrame(pa.table({"item": np.arange(len(names.dictionary)), "name": names.dictionary}))
        found.append(best.join(F.broadcast(labels), "item"))
    if not found:
        return spark.createDataFrame([], f"item {item_kind}, rank int, key {kind}, score long")
    order = Window.partitionBy("name").orderBy(F.desc("score"), F.asc_nulls_last("key"))
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select(F.col("name").alias("item"), "rank", "key", "score")
