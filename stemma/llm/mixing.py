"""Mixing overlapping sources to target sizes, by a min-cost flow.

Documents that belong to the same sources are one pattern, and only the patterns'
sizes reach the driver. There a flow leads tokens from the patterns to the
sources' quotas. A pattern offers its size again for each repetition, at a higher
price, so that repeats are taken only where fresh documents do not suffice. The
flow says how much of each pattern to take; seeded draws say which documents.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_DRAWS = 4096


def shared_targets(sizes: dict[str | None, int], weights: tuple[float, ...], share: float, repeats: int) -> dict[str | None, float]:
    """Target size of each source: ``share`` of all sizes, dealt by weight.

    Sources take the weights in turn, by code point with null last. None gets
    more than ``repeats`` times its size; the excess is dealt again by weight.
    """
    ordered = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(ordered)}
    targets = dict.fromkeys(ordered, 0.0)
    left, open_ = share * sum(sizes.values()), ordered
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if unit * weight[s] > repeats * sizes[s]]
        if not full:
            targets.update({s: unit * weight[s] for s in open_})
            break
        for s in full:
            targets[s] = float(repeats * sizes[s])
            left -= targets[s]
        open_ = [s for s in open_ if s not in full]
    return targets


def cheapest_flow(sizes: dict[tuple, int], quotas: dict, repeats: int) -> dict[tuple, int]:
    """How much of each pattern to take so that the quotas are met at least cost.

    ``sizes`` maps a pattern, a tuple of sources, to its tokens. Each further
    repetition of a pattern costs one more for a token.
    """
    arcs: list[list] = []  # to, capacity left, cost; each is followed by its reverse
    out: dict = {}

    def arc(a, b, capacity, cost):
        for u, v, c, w in ((a, b, capacity, cost), (b, a, 0, -cost)):
            out.setdefault(u, []).append(len(arcs))
            arcs.append([v, c, w])

    for pattern, size in sizes.items():
        for times in range(repeats):
            arc("start", ("pattern", pattern), size, times)
        for source in pattern:
            arc(("pattern", pattern), ("source", source), repeats * size, 0)
    for source, quota in quotas.items():
        arc(("source", source), "end", quota, 0)
    while True:
        cost, path, queue = {"start": 0}, {}, deque(["start"])
        while queue:
            node = queue.popleft()
            for i in out.get(node, ()):
                to, capacity, price = arcs[i]
                if capacity and cost[node] + price < cost.get(to, float("inf")):
                    cost[to], path[to] = cost[node] + price, i
                    queue.append(to)
        if "end" not in path:
            break
        steps, node = [], "end"
        while node != "start":
            steps.append(path[node])
            node = arcs[path[node] ^ 1][0]
        amount = min(arcs[i][1] for i in steps)
        for i in steps:
            arcs[i][1] -= amount
            arcs[i ^ 1][1] += amount
    taken = dict.fromkeys(sizes, 0)
    for i in out.get("start", ()):
        taken[arcs[i][0][1]] += arcs[i ^ 1][1]
    return taken


def mix_sources(
    docs: DataFrame,
    sources: Column,
    size: Column,
    key: str = "doc_id",
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    repeats: int = 2,
    seed: int = 7,
) -> DataFrame:
    """All columns of ``docs`` and ``_mix``: size, pattern, times, source_size, target.

    ``sources`` is the array of sources that a document belongs to, ``size`` its
    tokens. ``times`` says how often the mix takes the document, 0 to ``repeats``;
    the taken size of each pattern misses its flow by at most half a document.
    ``source_size`` and ``target`` are those of the document's first source. The
    draw depends on the key and the seed alone. Rows with a null or repeated key
    are drawn one by one. There have to be few patterns, as a mixture's sources are.
    """
    facts = F.struct(
        F.coalesce(size, F.lit(0)).cast("long").alias("size"),
        F.array_sort(F.array_distinct(sources)).alias("pattern"),
        F.xxhash64(F.lit(seed), F.col(key)).alias("draw"),
    )
    rows = docs.select(F.struct("*").alias("_row"), facts.alias("_mix"), F.col(key).alias("_key"))
    name = F.to_json(F.struct("_mix.pattern"))
    slot = F.pmod(F.shiftrightunsigned("_mix.draw", 20), F.lit(_DRAWS))
    light = rows.select(name.alias("name"), "_mix.*", slot.alias("slot"))
    slots = light.groupBy("name", "slot").agg(F.first("pattern").alias("pattern"), F.sum("size").alias("size"))
    slots = slots.collect()

    sizes: dict[tuple, int] = {}
    names, by_slot = {}, {}
    for row in slots:
        pattern = tuple(row.pattern)
        names[pattern] = row["name"]
        sizes[pattern] = sizes.get(pattern, 0) + row["size"]
        by_slot.setdefault(pattern, {})[row.slot] = row["size"]
    of_source: dict = {}
    for pattern, amount in sizes.items():
        for source in pattern:
            of_source[source] = of_source.get(source, 0) + amount
    targets = shared_targets(of_source, weights, share, repeats)
    flow = cheapest_flow(sizes, {s: round(t) for s, t in targets.items()}, repeats)

    plan = []
    for pattern, taken in flow.items():
        times, rest = divmod(taken, sizes[pattern]) if sizes[pattern] else (0, 0)
        cut = 0
        while rest and cut < _DRAWS and by_slot[pattern].get(cut, 0) <= rest:
            rest -= by_slot[pattern].get(cut, 0)
            cut += 1
        first = pattern[0] if pattern else None
        plan.append((names[pattern], times, cut if rest or cut else -1, rest, of_source.get(first, 0), targets.get(first, 0.0)))
    table = docs.sparkSession.createDataFrame(plan, "name string, times int, cut int, rest long, source_size long, target double")

    rows = rows.withColumn("_name", name).join(F.broadcast(table), F.col("_name") == F.col("name"))
    order = Window.partitionBy("_name").orderBy("_mix.draw", "_key", "_mix.size")
    before = F.sum("_mix.size").over(order.rowsBetween(Window.unboundedPreceding, -1))
    drawn = F.coalesce(before, F.lit(0)) + F.col("_mix.size") / 2 <= F.col("rest")
    edge = rows.filter(slot == F.col("cut")).withColumn("more", F.when(drawn, 1).otherwise(0))
    clear = rows.filter(slot != F.col("cut")).withColumn("more", F.when(slot < F.col("cut"), 1).otherwise(0))
    mixed = clear.unionByName(edge)
    return mixed.select(
        "_row.*",
        F.struct(
            "_mix.size", "_mix.pattern", (F.col("times") + F.col("more")).alias("times"), "source_size", "target"
        ).alias("_mix"),
    )
