"""Exact nearest neighbours by inner product, with vector-approximation files.

Candidates are cut into blocks. Each block keeps, beside its exact vectors, a
coarse cell for every component. One scan over the cells bounds every score from
both sides; the exact vectors are then read in the order of their best possible
score until no unread one can enter the first k.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stemma.workers import ship_by_value

ship_by_value(__name__)

_CELLS = 16
_READ = 64
_EXACT = float(1 << 53)


def _cells(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The middle of each component's cell, and half the cell's width by component."""
    low, high = vectors.min(axis=0), vectors.max(axis=0)
    width = (high - low) / _CELLS
    step = np.where(width > 0, width, 1.0)
    cell = np.minimum(((vectors - low) / step).astype(np.uint8), _CELLS - 1)
    return low + (cell + 0.5) * width, width / 2


def _inner(vectors: np.ndarray, query: np.ndarray) -> list[int]:
    """Exact integer inner products, limited to what a long can hold."""
    if np.abs(vectors).max(initial=0) * np.abs(query).max(initial=0) * len(query) < _EXACT:
        return (vectors @ query).astype(np.int64).tolist()
    whole = [int(q) for q in query.tolist()]
    found = (sum(int(v) * q for v, q in zip(row.tolist(), whole)) for row in vectors)
    return [max(-(1 << 63), min((1 << 63) - 1, value)) for value in found]


def _search(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int):
    """The first ``k`` rows for each query: higher score first, then smaller id."""
    middle, half = _cells(vectors)
    for first in range(0, len(queries), 256):
        block = queries[first : first + 256]
        guess = block @ middle.T
        slack = np.abs(block) @ half
        slack += 1e-9 * (1 + np.abs(block) @ np.abs(vectors).max(axis=0))  # rounding
        for query, own, scores, off in zip(block, query_ids[first : first + 256], guess, slack):
            scores[ids == own] = -np.inf
            kth = np.partition(scores, -min(k, len(ids)))[-min(k, len(ids))]
            near = np.flatnonzero((scores + off >= kth - off) & (scores > -np.inf))
            near = near[np.argsort(-scores[near], kind="stable")]
            best: list[tuple[int, int]] = []
            for at in range(0, len(near), _READ):
                if len(best) == k and scores[near[at]] + off < -best[-1][0]:
                    break
                read = near[at : at + _READ]
                best += [(-s, i) for s, i in zip(_inner(vectors[read], query), ids[read].tolist())]
                best = sorted(best)[:k]
            yield from ((int(own), i, -s) for s, i in best)


def _blocks(k: int):
    def run(key: tuple[pa.Scalar, ...], left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            sides = []
            for side in (left, right):
                flat = side["vector"].combine_chunks().flatten().to_numpy()
                sides += [flat.reshape(side.num_rows, -1), side["id"].to_numpy()]
            found = list(_search(*sides, k))
        columns = zip(*found) if found else ([], [], [])
        return pa.table(dict(zip(["query_id", "vec_id", "score"], (pa.array(c, pa.int64()) for c in columns))))

    return run


def whole_vectors(vectors: DataFrame, key: str, vector: str, scale: int) -> DataFrame:
    """``id, vector`` with components ``floor(scale * x)``; rows that are null or hold
    a null or non-finite component are left out."""
    parts = F.col(vector).cast("array<double>")
    usable = F.forall(parts, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    whole = F.transform(parts, lambda x: F.rint(F.floor(x * scale)))
    return vectors.filter(F.col(key).isNotNull() & usable & (F.size(parts) > 0)).select(
        F.col(key).cast("long").alias("id"), whole.alias("vector")
    )


def top_inner_products(
    vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding", scale: int = 256, block_rows: int = 4096
) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` best other rows, exactly.

    ``is_query`` marks the queries among ``vectors``, by their column ``id``. Only
    vectors of equal length are compared. Scores are integers; ties go to the
    smaller id. Blocks of queries meet blocks of candidates, so that memory
    stays the same however many there are; a repeated row counts once.
    """
    rows = whole_vectors(vectors, key, vector, scale).distinct().withColumn("length", F.size("vector"))
    count = vectors.count()
    parts, turns = 1 + count // block_rows, 1 + rows.filter(is_query).count() // block_rows
    part, turn = (F.explode(F.expr(f"sequence(0L, {n - 1}L)")) for n in (parts, turns))
    queries = rows.filter(is_query).withColumn("turn", F.expr(f"pmod(xxhash64(id), {turns})")).withColumn("part", part)
    candidates = rows.withColumn("part", F.expr(f"pmod(xxhash64(id, 1), {parts})")).withColumn("turn", turn)
    by = ["length", "part", "turn"]
    found = queries.groupBy(*by).cogroup(candidates.groupBy(*by)).applyInArrow(_blocks(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
