"""Documents whose word n-gram sets overlap: an exact Jaccard self-join.

The join is a product of the sparse document by n-gram matrix with its own
transpose. Two sets of sizes a and b reach the wanted similarity only if they
share ``t / (1 + t) * (a + b)`` n-grams, so with all columns in one order, from
rare to frequent, a pair that qualifies meets in the first ``a - ceil(t * a) + 1``
columns of its rows. Only those entries are multiplied, and a pair is dropped
when the columns after its last meeting cannot make up the missing overlap, or when
the parities of the two rows differ in more places than the n-grams that a qualifying
pair may have apart. What is left is counted exactly on the whole sets.

Groups of copies stay linear: equal sets are one row of the matrix, every row is
first compared with a few rows that it meets often, and only pairs that these
links have not connected yet go through the product.

These links connect each group but are not all that it has. As every link lies
within a group, all of them are counted there: a group's rows are cut into blocks,
and two blocks at a time are multiplied, which adds up the overlap of every pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stemma.context import default_partitions, materialize, release
from stemma.llm.bitmaps import key_bitmap, may_hold
from stemma.llm.components import components
from stemma.llm.words import WordHasher, shingle_sets
from stemma.workers import ship_by_value

ship_by_value(__name__)

_COUNTERS = 1 << 21
_SEGMENT = 1 << 16
_NO_KEY = -(1 << 63)
_PEERS = 8
_LARGE = 64
_TRIES = 24
_BYTES = 5
_COPIED_ROWS = 512
_BLOCK = 256
_BLOCK_ENTRIES = 1 << 19
_PRODUCT_COLUMNS = 1 << 14


class JaccardJoin(NamedTuple):
    """``members``: key, size, node (equal for equal sets, null for empty ones).
    ``links``: verified pairs of nodes u, v, enough to connect all that are alike;
    ``link_counts`` has the number of all.
    ``groups``: node, root (the same for all nodes that links connect)."""

    members: DataFrame
    links: DataFrame
    groups: DataFrame


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple]:
    hasher = WordHasher()
    for batch in batches:
        for words in hasher.slices(batch.column(1)):
            keys = batch.column(0).slice(words.first_row, words.rows).to_numpy(zero_copy_only=False)
            yield keys, list(shingle_sets(words, width))


def _marked_rows(batches: Iterator[pa.RecordBatch], marked: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Rows whose key is marked. Few are copied at a time, as workers keep the memory of large copies."""
    for batch in batches:
        for first in range(0, batch.num_rows, _COPIED_ROWS):
            part = batch.slice(first, _COPIED_ROWS)
            yield part.filter(pa.array(may_hold(marked, part.column(0).to_numpy())))


def _node(shingles: np.ndarray) -> int:
    """A row's identity: a hash of its whole set."""
    factors = np.arange(1, len(shingles) + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    total = int((shingles * factors).sum(dtype=np.uint64)) ^ (int(shingles[-1]) * 0x9E3779B97F4A7C15)
    return int(np.uint64(total & ((1 << 64) - 1)).astype(np.int64))


def _parity(shingles: np.ndarray) -> bytes:
    """How often each place is hit by a set's n-grams, odd or even.

    Every n-gram that only one of two sets has changes one place, so parities never
    differ in more places than the sets differ in n-grams. There are about as many
    places as n-grams; a longer parity folds to a shorter one.
    """
    places = max(256, 1 << (len(shingles) - 1).bit_length())
    hits = np.bincount((shingles & np.uint64(places - 1)).astype(np.int64), minlength=places)
    return np.packbits((hits & 1).astype(np.uint8), bitorder="little").tobytes()


def _may_be_alike(percent: int):
    """Pairs whose parities leave room for the wanted similarity."""

    def run(batches):
        for batch in batches:
            kept = []
            for i, (a, b, size) in enumerate(zip(batch.column("a"), batch.column("b"), batch.column("sizes"))):
                long, short = sorted((a.as_py(), b.as_py()), key=len, reverse=True)
                x, bits = int.from_bytes(long, "little"), 8 * len(long)
                while bits > 8 * len(short):
                    bits //= 2
                    x = x >> bits ^ x & (1 << bits) - 1
                apart = (x ^ int.from_bytes(short, "little")).bit_count()
                if (100 + percent) * apart <= (100 - percent) * size.as_py():
                    kept.append(i)
            yield batch.select(["u", "v"]).take(pa.array(kept, pa.int64()))

    return run


def _members(width: int):
    def run(batches):
        for keys, sets in _sets(batches, width):
            yield pa.record_batch(
                [
                    pa.array(keys, pa.int64()),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([_node(s) if len(s) else None for s in sets], pa.int64()),
                    pa.array([_parity(s) if len(s) else None for s in sets], pa.binary()),
                ],
                ["key", "size", "node", "parity"],
            )

    return run


def _count_columns(width: int):
    """How many rows each n-gram is in, added up by hash into a fixed table."""

    def run(batches):
        counts = np.zeros(_COUNTERS, np.int64)
        for _, sets in _sets(batches, width):
            places = np.concatenate(sets) & np.uint64(_COUNTERS - 1)
            counts += np.bincount(places.astype(np.int64), minlength=_COUNTERS)
        if counts.any():
            parts = np.minimum(counts, 65535).astype(np.uint16).reshape(-1, _SEGMENT)
            yield pa.record_batch(
                [pa.array(range(len(parts)), pa.int32()), pa.array([p.tobytes() for p in parts])],
                ["segment", "counts"],
            )

    return run


def _add_counts(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    total = np.zeros(_SEGMENT, np.int64)
    for batch in batches:
        for part in batch.column("counts"):
            total += np.frombuffer(part.as_py(), np.uint16)
    yield pa.record_batch([pa.array([key[0].as_py()], pa.int32()), pa.array([total.tobytes()])], ["segment", "counts"])


def _frequency_classes(texts: DataFrame, width: int) -> np.ndarray:
    """Doublings of each column's count above what chance adds to it: a byte for each counter.

    The table has the same size for any corpus. Its values only order the
    columns, so counters that several n-grams share cost time, not links.
    """
    counted = texts.mapInArrow(_count_columns(width), "segment int, counts binary")
    rows = (
        counted.groupBy("segment")
        .applyInArrow(_add_counts, "segment int, counts binary")
        .collect()
    )
    counts = np.zeros(_COUNTERS, np.int64)
    for row in rows:
        counts[row.segment * _SEGMENT :][:_SEGMENT] = np.frombuffer(row.counts, np.int64)
    mean = counts.mean()
    chance = 4 * np.sqrt(mean) + 4
    return np.ceil(np.log2(np.maximum((counts - mean) / chance, 1.0))).astype(np.uint8)


def _first_columns(width: int, percent: int, classes, marked):
    """The entries of each marked row that a qualifying partner must share one of."""

    def run(batches):
        frequency = classes.value
        for _, sets in _sets(_marked_rows(batches, marked.value), width):
            columns, nodes, sizes, places = [], [], [], []
            for shingles in sets:
                size = len(shingles)
                if not size:
                    continue
                rank = frequency[(shingles & np.uint64(_COUNTERS - 1)).astype(np.int64)]
                order = np.argsort(rank, kind="stable") if rank.any() else slice(None)
                kept = size - -(-percent * size // 100) + 1
                columns.append(shingles[order][:kept])
                nodes.append(np.full(kept, _node(shingles)))
                sizes.append(np.full(kept, size))
                places.append(np.arange(kept))
            if columns:
                yield pa.record_batch(
                    [
                        pa.array(np.concatenate(columns).view(np.int64)),
                        pa.array(np.concatenate(nodes), pa.int64()),
                        pa.array(np.concatenate(sizes), pa.int32()),
                        pa.array(np.concatenate(places), pa.int32()),
                    ],
                    ["gram", "node", "size", "place"],
                )

    return run


def _shared_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From entries sorted by column and node, those of columns that several nodes
    share. Each comes with the column's first node and with a peer, the node that
    stands a few places before it; the column decides how many. Between batches, the
    first entry of the column and the last one are kept."""
    names = ["gram", "node", "size", "place"]
    last = head = None
    for batch in batches:
        if not batch.num_rows:
            continue
        entries = [batch.column(n).to_numpy() for n in names]
        if last is not None:
            entries = [np.concatenate([[h, x], e]) for h, x, e in zip(head, last, entries)]
        gram, node = entries[:2]
        fresh = np.r_[True, gram[1:] != gram[:-1]]
        heads = np.flatnonzero(fresh)[np.cumsum(fresh) - 1]
        new = np.r_[False, node[1:] != node[:-1]] & ~fresh
        if last is not None:
            new[:2] = False
        head, last = [e[heads[-1]] for e in entries], [e[-1] for e in entries]
        rows = np.flatnonzero(new)
        if len(rows):
            peers = np.maximum(rows - 1 - gram[rows] % _PEERS, heads[rows])
            yield pa.record_batch(
                [pa.array(e[rows]) for e in entries]
                + [pa.array(e[heads[rows]]) for e in entries[1:]]
                + [pa.array(e[peers]) for e in entries[1:3]],
                [*names, "head", "head_size", "head_place", "peer", "peer_size"],
            )


def _set_bytes(width: int, marked):
    """The sets of the marked rows, five bytes for each n-gram."""

    def run(batches):
        for _, sets in _sets(_marked_rows(batches, marked.value), width):
            full = [s for s in sets if len(s)]
            packed = [s.view(np.uint8).reshape(-1, 8)[:, :_BYTES].tobytes() for s in full]
            yield pa.record_batch([pa.array([_node(s) for s in full], pa.int64()), pa.array(packed, pa.binary())], ["node", "grams"])

    return run


def _unpacked(grams: pa.Scalar) -> np.ndarray:
    short = np.frombuffer(grams.as_buffer(), np.uint8).reshape(-1, _BYTES)
    return np.pad(short, ((0, 0), (0, 8 - _BYTES))).view(np.uint64).ravel()


def _alike(percent: int):
    def run(batches):
        for batch in batches:
            kept = []
            for i, (a, b) in enumerate(zip(batch.column("a"), batch.column("b"))):
                x, y = _unpacked(a), _unpacked(b)
                shared = len(np.intersect1d(x, y))
                if 100 * shared >= percent * (len(x) + len(y) - shared):
                    kept.append(i)
            yield batch.select(["u", "v"]).take(pa.array(kept, pa.int64()))

    return run


def _verified(pairs: DataFrame, texts: DataFrame, distinct: DataFrame, width: int, percent: int) -> DataFrame:
    """The ``u, v`` pairs of nodes whose whole sets are alike enough."""
    side = distinct.select("node", "size", "parity")
    likely = pairs.join(side.toDF("u", "u_size", "a"), "u").join(side.toDF("v", "v_size", "b"), "v")
    likely = likely.select("u", "v", "a", "b", (F.col("u_size") + F.col("v_size")).alias("sizes"))
    pairs = materialize(likely.mapInArrow(_may_be_alike(percent), "u long, v long"), "jaccard-likely")
    nodes = materialize(pairs.select(F.col("u").alias("node")).union(pairs.select("v")).distinct(), "jaccard-nodes")
    marked = pairs.sparkSession.sparkContext.broadcast(key_bitmap(distinct.join(nodes, "node").select("key")))
    found = texts.mapInArrow(_set_bytes(width, marked), "node long, grams binary")
    found = materialize(found.join(nodes, "node", "left_semi"), "jaccard-sets")
    both = pairs.join(found.select(F.col("node").alias("u"), F.col("grams").alias("a")), "u").join(
        found.select(F.col("node").alias("v"), F.col("grams").alias("b")), "v"
    )
    links = both.select("u", "v", "a", "b").mapInArrow(_alike(percent), "u long, v long")
    links = materialize(links, "jaccard-links")
    release(pairs, nodes, found)
    return links


def jaccard_join(
    docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 75
) -> JaccardJoin:
    """Link the texts that share at least ``percent`` of their distinct word n-grams.

    Words are folded from A-Z to a-z. A text shorter than ``width`` words counts
    as one n-gram. Empty and null texts link with nothing. Rows with a null key,
    or a key that repeats, take part like any other; other columns are ignored.
    """
    texts = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(_NO_KEY)).alias("key"), F.col(text).alias("text"))
    schema = "key long, size long, node long, parity binary"
    members = materialize(texts.mapInArrow(_members(width), schema), "jaccard-members")
    # equal sets are one row of the matrix, whichever of their texts it is read from
    known = members.filter("node is not null").groupBy("node")
    known = materialize(known.agg(F.min("key").alias("key"), F.first("size").alias("size"), F.first("parity").alias("parity")), "jaccard-distinct")
    members = members.drop("parity")
    marked = docs.sparkSession.sparkContext.broadcast(key_bitmap(known.select("key")))

    classes = docs.sparkSession.sparkContext.broadcast(_frequency_classes(texts, width))
    schema = "gram long, node long, size int, place int"
    entries = texts.mapInArrow(_first_columns(width, percent, classes, marked), schema)
    shared = materialize(
        entries.repartition(default_partitions(docs.sparkSession), "gram")
        .sortWithinPartitions("gram", "node")
        .mapInArrow(_shared_columns, f"{schema}, head long, head_size int, head_place int, peer long, peer_size int"),
        "jaccard-columns",
    )

    close = "100 * least(size, other_size) >= {} * greatest(size, other_size)".format(percent)
    first = shared.select("node", "size", F.col("head").alias("other"), F.col("head_size").alias("other_size"), F.lit(1).alias("weight"))
    peers = shared.select("node", "size", F.col("peer").alias("other"), F.col("peer_size").alias("other_size"), F.lit(_PEERS).alias("weight"))
    nearest = (
        first.unionByName(peers.filter("peer <> head"))
        .filter(close)
        .groupBy(F.col("node").alias("u"), F.col("other").alias("v"), "size")
        .agg(F.sum("weight").alias("met"))
        .filter(f"1000 * met >= 3 * {100 - percent} * size")  # about a third of the first columns
        .select("u", "v")
    )
    links = _verified(materialize(nearest, "jaccard-nearest"), texts, known, width, percent)
    groups = materialize(components(links), "jaccard-groups")

    entries = _open_entries(shared, groups)
    strays = _near_large_groups(entries, groups, close)
    release(entries)
    if not strays.isEmpty():
        links = links.unionByName(_verified(strays, texts, known, width, percent))
        groups = materialize(components(links), "jaccard-groups")
    entries = _open_entries(shared, groups)
    release(shared)
    pairs = _open_pairs(entries, close, percent)
    release(entries)
    rest = _verified(pairs, texts, known, width, percent)
    links = links.unionByName(rest)
    members = members.withColumn("key", F.when(F.col("key") != _NO_KEY, F.col("key")))
    return JaccardJoin(members, links, materialize(components(links), "jaccard-groups"))


def _open_entries(shared: DataFrame, groups: DataFrame) -> DataFrame:
    """The entries of all columns in which nodes of different groups meet."""
    heads = shared.select("gram", F.col("head").alias("node"), F.col("head_size").alias("size"), F.col("head_place").alias("place"))
    entries = shared.select("gram", "node", "size", "place").unionByName(heads.distinct())
    entries = materialize(
        entries.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node")), "jaccard-entries"
    )
    mixed = entries.groupBy("gram").agg(F.min("root").alias("low"), F.max("root").alias("high"))
    mixed = materialize(mixed.filter("low < high").select("gram"), "jaccard-mixed")
    still_open = materialize(entries.join(mixed, "gram"), "jaccard-open")
    release(entries, mixed)
    return still_open


def _near_large_groups(entries: DataFrame, groups: DataFrame, close: str) -> DataFrame:
    """Pairs of a node outside a large group with some members that it meets.

    Most of these nodes belong to the group, and one link saves comparing them
    with all of its members; the others go through the product like any node.
    """
    large = groups.groupBy("root").count().filter(F.col("count") >= _LARGE).select("root")
    members = entries.join(large, "root").groupBy("gram", F.col("root").alias("other_root"))
    draw = F.min(F.struct(F.xxhash64("gram", "node"), F.col("node").alias("v"), F.col("size").alias("other_size")))
    met = entries.join(members.agg(draw.alias("other")).select("gram", "other_root", "other.*"), "gram")
    pairs = met.filter("root <> other_root").filter(close).select(F.col("node").alias("u"), "v", "other_root").distinct()
    order = Window.partitionBy("u", "other_root").orderBy(F.xxhash64("u", "v"))
    tries = pairs.withColumn("n", F.row_number().over(order)).filter(F.col("n") <= _TRIES)
    return materialize(tries.select("u", "v"), "jaccard-strays")


def _open_pairs(entries: DataFrame, close: str, percent: int) -> DataFrame:
    """Pairs of nodes in different groups whose overlap can still suffice.

    No column before a pair's first meeting is shared, so the columns from there
    on must hold the whole overlap. For the smaller row, that leaves only its
    first ``size - 2t / (1 + t) * size`` columns: where a passage is common to
    many rows that are not alike, it comes later, and its columns pair nothing.
    """
    short = entries.filter(f"{100 + percent} * (size - place) >= {2 * percent} * size")
    other = entries.select("gram", *(F.col(c).alias(f"other_{c}") for c in ("node", "size", "place", "root")))
    met = short.join(other, "gram").filter(
        f"""root <> other_root and {close}
        and (size < other_size or size = other_size and node < other_node)
        and {100 + percent} * least(size - place, other_size - other_place) >= {percent} * (size + other_size)"""
    )
    return materialize(met.select(F.col("node").alias("u"), F.col("other_node").alias("v")).distinct(), "jaccard-pairs")


def _entries_of(sets: list[np.ndarray], columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each entry that the sets have in ``columns``, by column."""
    values = np.concatenate(sets)
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    places = np.minimum(np.searchsorted(columns, values), len(columns) - 1)
    hit = np.flatnonzero(columns[places] == values)
    hit = hit[np.argsort(places[hit], kind="stable")]
    return rows[hit], places[hit]


def _overlaps(low: list[np.ndarray], high: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each set of one block shares with each set of another. Within
    one block, what a set shares with itself is left incomplete."""
    total = np.zeros((len(low), len(high)), np.int64)
    if low is high:
        values, counts = np.unique(np.concatenate(low), return_counts=True)
        columns = values[counts > 1]
    else:
        columns = np.intersect1d(np.concatenate(low), np.concatenate(high))
    if not len(columns):
        return total
    sides = [_entries_of(low, columns)]
    sides.append(sides[0] if low is high else _entries_of(high, columns))
    for first in range(0, len(columns), _PRODUCT_COLUMNS):
        width = min(_PRODUCT_COLUMNS, len(columns) - first)
        factors = []
        for sets, (rows, places) in zip((low, high), sides):
            begin, end = np.searchsorted(places, [first, first + width])
            factor = np.zeros((len(sets), width), np.float32)
            factor[rows[begin:end], places[begin:end] - first] = 1
            factors.append(factor)
        total += (factors[0] @ factors[1].T).astype(np.int64)
    return total


def _block_links(rows: pa.Table, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of two blocks, or of one, and how many texts of the other block, or
    of the same one, each is alike with."""
    nodes, first = np.unique(rows.column("node").to_numpy(), return_index=True)
    rows = rows.take(pa.array(first))
    copies, second = rows.column("copies").to_numpy(), rows.column("second").to_numpy()
    sets = [_unpacked(g) for g in rows.column("grams")]
    sizes = np.array([len(s) for s in sets])
    single = rows.column("single")[0].as_py()
    sides = [np.arange(len(sets))] * 2 if single else [np.flatnonzero(~second), np.flatnonzero(second)]
    links = np.zeros(len(sets), np.int64)
    if all(len(s) for s in sides):
        low = [sets[i] for i in sides[0]]
        shared = _overlaps(low, low if single else [sets[i] for i in sides[1]])
        alike = 100 * shared >= percent * (sizes[sides[0]][:, None] + sizes[sides[1]] - shared)
        if single:
            np.fill_diagonal(alike, False)
        else:
            links[sides[1]] = copies[sides[0]] @ alike
        links[sides[0]] = alike @ copies[sides[1]]
    return nodes, links


def _count_links(percent: int):
    """Links of each node, from rows sorted by the pair of blocks they are in."""

    def run(batches):
        def counted(parts):
            nodes, links = _block_links(pa.Table.from_batches(parts), percent)
            return pa.record_batch([pa.array(nodes), pa.array(links)], ["node", "links"])

        held, last = [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            pairs = batch.column("pair").to_numpy()
            cuts = [0, *(np.flatnonzero(pairs[1:] != pairs[:-1]) + 1).tolist(), len(pairs)]
            for begin, end in zip(cuts, cuts[1:]):
                if held and pairs[begin] != last:
                    yield counted(held)
                    held = []
                held.append(batch.slice(begin, end - begin))
                last = pairs[begin]
        if held:
            yield counted(held)

    return run


def _block_pairs(nodes: DataFrame, percent: int) -> DataFrame:
    """``node, copies, pair, second, single``: each node with all pairs of blocks that it
    is compared in.

    A group of few nodes is one block. Larger ones are cut by size into bands, so
    that alike nodes are in the same band or in neighbouring ones, and bands into
    blocks.
    """
    weight = [F.count("*").alias("rows"), F.sum("size").alias("entries")]
    large = nodes.groupBy("root").agg(*weight).filter((F.col("rows") > _BLOCK) | (F.col("entries") > _BLOCK_ENTRIES))
    step = max(float(np.log(100 / percent)), 1e-6) * (1 + 1e-6)  # a little wide, for rounding
    band = F.when(F.col("large"), F.floor(F.log("size") / step)).otherwise(0)
    banded = nodes.join(large.select("root", F.lit(True).alias("large")), "root", "left").withColumn("band", band)
    near = Window.partitionBy("root").orderBy("band")
    blocks = (
        banded.filter("large")
        .groupBy("root", "band")
        .agg(*weight)
        .withColumn("parts", F.ceil(F.greatest(F.col("rows") / _BLOCK, F.col("entries") / _BLOCK_ENTRIES)))
        .withColumn("below", F.sum("parts").over(near.rangeBetween(-1, -1)))
        .withColumn("above", F.sum("parts").over(near.rangeBetween(1, 1)))
        .select("root", "band", "parts", "below", "above")
    )
    placed = banded.join(blocks, ["root", "band"], "left").fillna({"parts": 1, "below": 0, "above": 0})
    placed = placed.withColumn("part", F.expr("pmod(xxhash64(node), parts)"))
    visit = "transform(filter(sequence(0L, {0}), q -> q < {0}), q -> struct(xxhash64(root, {1}) as pair, {2} as second, {3} as single))"
    visits = F.concat(
        F.expr(visit.format("parts", "band, least(part, q), band, greatest(part, q)", "part > q", "part = q")),
        F.expr(visit.format("above", "band, part, band + 1, q", "false", "false")),
        F.expr(visit.format("below", "band - 1, q, band, part", "true", "false")),
    )
    return placed.select("node", "copies", F.explode(visits).alias("visit")).select("node", "copies", "visit.*")


def link_counts(
    docs: DataFrame, found: JaccardJoin, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 75
) -> DataFrame:
    """``node, links`` for every node: how many other texts each of its texts is alike
    with, copies included. Takes what ``jaccard_join`` found with the same arguments."""
    texts = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(_NO_KEY)).alias("key"), F.col(text).alias("text"))
    copies = found.members.filter("node is not null").groupBy("node").agg(
        F.count("*").alias("copies"), F.max("size").alias("size"), F.coalesce(F.min("key"), F.lit(_NO_KEY)).alias("key")
    )
    copies = materialize(copies, "jaccard-copies")
    nodes = materialize(copies.join(found.groups, "node"), "jaccard-grouped")
    marked = docs.sparkSession.sparkContext.broadcast(key_bitmap(nodes.select("key")))
    sets = texts.mapInArrow(_set_bytes(width, marked), "node long, grams binary")
    compared = (
        sets.join(_block_pairs(nodes, percent), "node")
        .repartition(default_partitions(docs.sparkSession), "pair")
        .sortWithinPartitions("pair")
        .mapInArrow(_count_links(percent), "node long, links long")
    )
    others = materialize(compared.groupBy("node").agg(F.sum("links").alias("others")), "jaccard-counts")
    return copies.join(others, "node", "left").select("node", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("links"))


def near_duplicate_links(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 75) -> DataFrame:
    """``key, size, group, links`` for every row: as ``near_duplicate_groups``, with the
    exact number of other rows that it is alike with."""
    found = jaccard_join(docs, key, text, width, percent)
    links = link_counts(docs, found, key, text, width, percent)
    return _grouped(found).join(links, "node", "left").select("key", "size", "group", F.coalesce("links", F.lit(0)).alias("links"))


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 75) -> DataFrame:
    """``key, size, group`` for every row: its number of distinct n-grams, and the
    smallest key among the rows that links connect with it (its own if none)."""
    return _grouped(jaccard_join(docs, key, text, width, percent)).drop("node")


def _grouped(found: JaccardJoin) -> DataFrame:
    placed = materialize(
        found.members.join(found.groups, "node", "left").withColumn("root", F.coalesce("root", "node")), "jaccard-placed"
    )
    least = materialize(placed.filter("root is not null").groupBy("root").agg(F.min("key").alias("group")), "jaccard-least")
    return placed.join(least, "root", "left").select(
        "node", "key", "size", F.when(F.col("root").isNull(), F.col("key")).otherwise(F.col("group")).alias("group")
    )
