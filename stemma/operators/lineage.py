"""The lineage graph: parents, tips, walks, chains and ancestry.

Every registry row points to at most one parent (the first other row, in
recency order, whose reference equals its ``based_on``), so the rows form a
forest plus, in dirty data, cycles. Walking from each tip to its root one
level at a time would take as many Spark rounds as the deepest lineage. Here
the walk uses pointer doubling instead:

1. Jump table k holds ``(pos, anc)`` where ``anc`` is the ancestor ``2**k``
   levels above; table k+1 is table k joined with itself. A table holds only
   rows that have such an ancestor, so tables shrink as k grows and the build
   stops when one is empty. A table that does not shrink holds only rows that
   have ancestors at every distance: exactly the rows on or leading into a
   cycle, which are rejected.
2. Walks (or any ancestry) are expanded with the same tables: in round k each
   known ``(start, pos, hop)`` adds the row ``2**k`` above at ``hop + 2**k``.

Both take O(log depth) rounds. Each round is written to shared storage, which
cuts the plan, survives executor loss and keeps size estimates honest. Only
integers travel through the rounds; payload columns are joined at the end.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stemma.context import materialize
from stemma.functions.commits import chain_label
from stemma.operators.ranking import global_row_index


def parent_links(registry: DataFrame) -> DataFrame:
    """``pos, parent_pos`` for every row with a reference.

    The parent is the smallest ``pos`` among the *other* rows whose reference
    equals this row's ``based_on``; it may be newer or older. Null never
    matches. Only the two smallest positions per reference are needed, and the
    ``row_number() <= 2`` filter lets Spark keep at most two rows per reference
    in each task before the shuffle, so a much repeated reference costs nothing
    extra.
    """
    named = registry.where(F.col("reference").isNotNull())
    by_ref = Window.partitionBy("reference").orderBy("pos")
    first_two = (
        named.select("reference", "pos")
        .withColumn("__rn", F.row_number().over(by_ref))
        .where(F.col("__rn") <= 2)
        .groupBy("reference")
        .agg(
            F.min("pos").alias("__p1"),
            F.max(F.when(F.col("__rn") == 2, F.col("pos"))).alias("__p2"),
        )
        .withColumnRenamed("reference", "__ref")
    )
    rows = named.select("pos", "based_on")
    linked = rows.join(first_two, rows["based_on"] == first_two["__ref"], "left")
    parent = F.when(F.col("__p1") != F.col("pos"), F.col("__p1")).otherwise(F.col("__p2"))
    return linked.select("pos", parent.alias("parent_pos"))


def chain_tips(registry: DataFrame) -> DataFrame:
    """``pos, id, reference`` of rows no more recent row is based on.

    A row is a tip when its reference is not null and no row of smaller
    ``pos`` has that reference as ``based_on``. The smallest child position
    per ``based_on`` is aggregated first (map-side), so the check is an
    equi-join against one row per distinct ``based_on``.
    """
    first_child = (
        registry.where(F.col("based_on").isNotNull())
        .groupBy("based_on")
        .agg(F.min("pos").alias("__child"))
    )
    columns = [c for c in ("pos", "id", "reference") if c in registry.columns]  # some registries have no id
    named = registry.where(F.col("reference").isNotNull()).select(*columns)
    joined = named.join(first_child, named["reference"] == first_child["based_on"], "left")
    return joined.where(F.col("__child").isNull() | (F.col("__child") >= F.col("pos"))).select(*columns)


@dataclass
class JumpTables:
    """Ancestor tables by powers of two, and the rows with endless ancestry."""

    tables: list[DataFrame]
    cyclic: DataFrame

    @property
    def rounds(self) -> int:
        return len(self.tables)


def jump_tables(edges: DataFrame) -> JumpTables:
    """Build ``(pos, anc)`` tables for distances 1, 2, 4, ... from ``pos, parent_pos``."""
    spark = edges.sparkSession
    current = materialize(
        edges.where(F.col("parent_pos").isNotNull()).select("pos", F.col("parent_pos").alias("anc")),
        "jump",
    )
    size = current.count()
    tables: list[DataFrame] = []
    cyclic = spark.createDataFrame([], "pos bigint")
    while size > 0:
        tables.append(current)
        a, b = current.alias("a"), current.alias("b")
        doubled = a.join(b, F.col("a.anc") == F.col("b.pos")).select(F.col("a.pos"), F.col("b.anc"))
        nxt = materialize(doubled, "jump")
        nxt_size = nxt.count()
        if nxt_size == size:
            # Nothing left the table: every remaining row has ancestors at all
            # distances, so it is on a cycle or its parent path reaches one.
            cyclic = nxt.select("pos")
            break
        current, size = nxt, nxt_size
    return JumpTables(tables=tables, cyclic=cyclic)


def expand_ancestors(starts: DataFrame, jumps: JumpTables, start_col: str) -> DataFrame:
    """``start_col, pos, hop`` for every start row and every ancestor of it.

    ``starts`` has ``start_col`` and ``pos`` (hop 0). Starting rows on or
    leading into a cycle must be removed by the caller.
    """
    walk = [materialize(starts.select(start_col, "pos", F.lit(0).cast("bigint").alias("hop")), "walk")]
    for k, table in enumerate(jumps.tables):
        step = reduce(DataFrame.unionByName, walk).join(table, "pos").select(
            start_col, F.col("anc").alias("pos"), (F.col("hop") + F.lit(1 << k)).alias("hop")
        )
        walk.append(materialize(step, "walk"))  # what earlier rounds wrote stays where it is
    return reduce(DataFrame.unionByName, walk)


def lineage_ends(edges: DataFrame, added: str | None = None) -> DataFrame:
    """``pos, root_pos, depth`` and, with ``added``, the sum of that column of ``edges`` on the way.

    ``edges`` has ``pos, parent_pos`` for every row; a row without a parent is its own
    root. Each round looks as far ahead as all rounds before it, sums included, so no
    walk is written out. Rows on or leading into a cycle never end: they are left when
    a round ends no further row, and are not returned.
    """
    extra = F.col(added).cast("bigint") if added else F.lit(0).cast("bigint")
    is_root = F.col("parent_pos").isNull()
    first = materialize(
        edges.select(
            "pos",
            F.coalesce("parent_pos", "pos").alias("at"),
            F.when(is_root, 0).otherwise(1).cast("bigint").alias("steps"),
            F.when(is_root, 0).otherwise(extra).alias("total"),
            is_root.alias("ended"),
        ),
        "ends",
    )
    ended, going = [first.where("ended")], first.where("not ended")
    left = going.count()
    while left:
        ahead = reduce(DataFrame.unionByName, ended, going).toDF("at", "__at", "__steps", "__total", "__ended")
        moved = going.drop("ended").join(ahead, "at")
        moved = materialize(
            moved.select(
                "pos",
                F.col("__at").alias("at"),
                (F.col("steps") + F.col("__steps")).alias("steps"),
                (F.col("total") + F.col("__total")).alias("total"),
                F.col("__ended").alias("ended"),
            ),
            "ends",
        )
        ended.append(moved.where("ended"))
        going = moved.where("not ended")
        still = going.count()
        if still == left:
            break
        left = still
    columns = ["pos", F.col("at").alias("root_pos"), F.col("steps").alias("depth")]
    return reduce(DataFrame.unionByName, ended).select(*columns, *([F.col("total").alias(added)] if added else []))


def roots_of(rows: DataFrame, jumps: JumpTables) -> DataFrame:
    """``pos, root_pos, depth`` for every ``pos`` of ``rows``: the row where following its parents
    ends, and how many parents lead there.

    Each row takes the longest jump that its lineage still has, so every jump table is read
    once. Rows on or leading into a cycle never end and are not returned.
    """
    at = rows.select("pos", F.col("pos").alias("root_pos"), F.lit(0).cast("bigint").alias("depth"))
    at = at.join(jumps.cyclic, "pos", "left_anti")
    for k, table in reversed([*enumerate(jumps.tables)]):
        at = at.join(table.toDF("root_pos", "__anc"), "root_pos", "left").select(
            "pos",
            F.coalesce("__anc", "root_pos").alias("root_pos"),
            (F.col("depth") + F.when(F.col("__anc").isNull(), 0).otherwise(1 << k)).alias("depth"),
        )
    return at


def ancestor_walk(tips: DataFrame, jumps: JumpTables) -> DataFrame:
    """``tip_pos, pos, hop``: each tip (hop 0) and every row up to its root.

    Walks that reach a cycle are left out entirely; one-row walks are kept.
    """
    starts = tips.select(F.col("pos").alias("tip_pos"), "pos").join(jumps.cyclic, "pos", "left_anti")
    return expand_ancestors(starts, jumps, "tip_pos")


def first_walks(tips: DataFrame, jumps: JumpTables) -> DataFrame:
    """``tip_pos, pos, hop``: like :func:`ancestor_walk`, but a walk ends where it meets one of an earlier tip.

    The row where they meet is still on both. Versions near a root are on the walks of
    all tips above them, so whole walks together outgrow the registry. Here a round hands
    each row only the first of the tips that reach it, so none writes more rows than the
    registry has.
    """
    found = [materialize(tips.select(F.col("pos").alias("tip_pos"), "pos", F.lit(0).cast("bigint").alias("hop")), "first-walks")]

    def first(walks: DataFrame, pos: str, further: int) -> DataFrame:
        hop = F.min_by("hop", "tip_pos") + F.lit(further)
        least = walks.groupBy(F.col(pos).alias("pos")).agg(F.min("tip_pos").alias("tip_pos"), hop.alias("hop"))
        return least.select("tip_pos", "pos", "hop")

    for k, table in enumerate(jumps.tables):
        reached = reduce(DataFrame.unionByName, found).join(table, "pos").select("tip_pos", "anc", "hop")
        found.append(materialize(first(reached, "anc", 1 << k), "first-walks"))
    own = materialize(first(reduce(DataFrame.unionByName, found), "pos", 0), "first-walks")
    if not jumps.tables:
        return own
    last = own.groupBy("tip_pos").agg(F.max_by("pos", "hop").alias("pos"), (F.max("hop") + 1).alias("hop"))
    return own.unionByName(last.join(jumps.tables[0], "pos").select("tip_pos", F.col("anc").alias("pos"), "hop"))


def chain_ends(tips: DataFrame, jumps: JumpTables, registry: DataFrame, min_length: int = 2) -> DataFrame:
    """``tip_pos, top, root``: the root of each walk of ``min_length`` rows or more, and its hop.

    Jumps lead there, so no walk has to be written out.
    """
    ends = roots_of(tips, jumps).where(F.col("depth") + 1 >= min_length)
    roots = registry.select(F.col("pos").alias("root_pos"), F.col("reference").alias("root"))
    return ends.join(roots, "root_pos").select(F.col("pos").alias("tip_pos"), F.col("depth").alias("top"), "root")


def root_first_chains(walk: DataFrame, ends: DataFrame) -> DataFrame:
    """``tip_pos, step, pos, root``: walks reversed so the root has step 0.

    Walks that are not among the :func:`chain_ends` are dropped. Those are joined to the
    walk, so one very long walk does not have to sit in one window partition.
    """
    return walk.join(ends, "tip_pos").select(
        "tip_pos", (F.col("top") - F.col("hop")).alias("step"), "pos", "root"
    )


def chain_numbers(ends: DataFrame) -> DataFrame:
    """``tip_pos, chain_no``: chains numbered from 1 in tip order, across all roots."""
    return global_row_index(ends.select("tip_pos"), ["tip_pos"], "__n").select(
        "tip_pos", (F.col("__n") + 1).alias("chain_no")
    )


REGISTRY_FIELDS = ["id", "reference", "based_on", "creation_date", "author", "comments", "target"]
CHAIN_COLUMNS = ["chain_no", "step", "root", "chain_label", "pos", *REGISTRY_FIELDS]


def assemble_chains(chain_rows: DataFrame, numbers: DataFrame, registry: DataFrame) -> DataFrame:
    """Chains with their number, label and the registry fields of each step (``id`` if the registry has it)."""
    columns = [c for c in CHAIN_COLUMNS if c != "id" or c in registry.columns]
    payload = registry.select("pos", *[c for c in columns if c in REGISTRY_FIELDS])
    return (
        chain_rows.join(numbers, "tip_pos")
        .join(payload, "pos")
        .withColumn("chain_label", chain_label("root", "chain_no"))
        .select(*columns)
    )


def children_by_parent(registry: DataFrame) -> DataFrame:
    """``based_on, references``: references of the rows based on each value, by ``pos``.

    The null ``based_on`` is one group; repeated references repeat and null
    references are null elements.
    """
    pairs = F.array_sort(F.collect_list(F.struct("pos", "reference")))
    return registry.groupBy("based_on").agg(
        F.transform(pairs, lambda p: p["reference"]).alias("references")
    )


def distinct_roots(chains: DataFrame) -> DataFrame:
    """``root, first_chain_no``: each root once, with the first chain that starts from it.

    ``chains`` has ``root, chain_no``, for each chain or for each of its rows.
    """
    return chains.groupBy("root").agg(F.min("chain_no").alias("first_chain_no"))


def lineage_rejects(registry: DataFrame, cyclic: DataFrame) -> DataFrame:
    """``id, pos, reference, reason``: null references and rows on or into a cycle."""
    nulls = registry.where(F.col("reference").isNull()).select(
        "id", "pos", "reference", F.lit("null_reference").alias("reason")
    )
    cycles = registry.join(cyclic, "pos").select(
        "id", "pos", "reference", F.lit("cycle").alias("reason")
    )
    return nulls.unionByName(cycles)


def ancestry_closure(registry: DataFrame, jumps: JumpTables) -> DataFrame:
    """``ancestor_pos, descendant_pos, distance``: every pair along parent links.

    Rows with a null reference and rows on or leading into a cycle are left
    out. Its size is the sum of all depths, however deep the lineage.
    """
    starts = (
        registry.where(F.col("reference").isNotNull())
        .select(F.col("pos").alias("descendant_pos"), "pos")
        .join(jumps.cyclic, "pos", "left_anti")
    )
    expanded = expand_ancestors(starts, jumps, "descendant_pos")
    return expanded.where(F.col("hop") > 0).select(
        F.col("pos").alias("ancestor_pos"), "descendant_pos", F.col("hop").alias("distance")
    )


def descendants_of(registry: DataFrame, jumps: JumpTables, reference: str) -> DataFrame:
    """``pos, reference, distance``: rows descending from any row holding ``reference``.

    Instead of building all ancestor pairs, every row keeps the distance to
    the nearest start row among its first ``2**k`` ancestors, doubling k each
    round with the jump tables. Work is O(rows * log depth).
    """
    nodes = (
        registry.where(F.col("reference").isNotNull())
        .join(jumps.cyclic, "pos", "left_anti")
        .select("pos", "reference")
    )
    state = nodes.select(
        "pos", F.when(F.col("reference") == F.lit(reference), F.lit(0).cast("bigint")).alias("d")
    )
    state = materialize(state, "descend")
    for k, table in enumerate(jumps.tables):
        via = (
            table.join(state.select(F.col("pos").alias("anc"), F.col("d").alias("__ad")), "anc")
            .select("pos", (F.col("__ad") + F.lit(1 << k)).alias("__via"))
        )
        state = materialize(
            state.join(via, "pos", "left").select("pos", F.least("d", "__via").alias("d")),
            "descend",
        )
    return (
        state.where(F.col("d") > 0)
        .join(nodes, "pos")
        .select("pos", "reference", F.col("d").alias("distance"))
    )
