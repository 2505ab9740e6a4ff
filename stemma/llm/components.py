"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stemma.context import materialize


def _star(edges: DataFrame, upward: bool) -> DataFrame:
    """Hang each node's neighbours (all larger ones, or all smaller ones) on the smallest."""
    if upward:
        edges = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = materialize(
        edges.groupBy("u").agg(F.least("u", F.min("v")).alias("root")), "component-roots"
    )
    hung = edges.join(least, "u")
    if upward:
        hung = hung.filter("v > u").select(F.col("v").alias("u"), F.col("root").alias("v"))
    else:
        own = least.select("u", F.col("root").alias("v"))
        hung = hung.select(F.col("v").alias("u"), F.col("root").alias("v")).unionByName(own)
    return materialize(hung.filter("u > v").distinct(), "component-edges")


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node with a link: the smallest node it can reach.

    ``edges`` holds long columns ``u, v``, in any direction. Every round moves
    rows in proportion to the links, and the rounds grow with the logarithm of
    the longest path.
    """
    seen = None
    edges = materialize(
        edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .filter("u > v")
        .distinct(),
        "component-edges",
    )
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == seen:
            break
        seen = state
        edges = _star(_star(edges, upward=True), upward=False)
    roots = edges.select(F.col("v").alias("node")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
        roots.select("node", F.col("node").alias("root"))
    )
