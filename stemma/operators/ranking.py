"""Distributed global numbering and ordered scans.

A window without ``partitionBy`` runs in a single task, and a window
partitioned by a hot key puts that key's rows in one task. The helpers here
number rows and carry values forward with work spread over many tasks:

- :func:`global_row_index` sorts by range (so a hot key is split between
  partitions), stores the sorted data with each row's place so the sampled range
  bounds cannot change between passes, counts each partition and adds the
  partition's offset to each row's position inside it. The driver only sees one count per
  partition.
- :func:`group_row_index` numbers rows within groups from a global index,
  without a per-group window.
- :func:`fill_forward` gives each row the last non-null value at or before it
  in its group, in two levels: inside fixed-size blocks of the order key, then
  across the (much smaller) table of block summaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stemma.context import default_partitions, materialize

_LOCAL_BITS = 33


def _as_column(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def global_row_index(
    df: DataFrame,
    order: Sequence[str | Column],
    name: str,
    num_partitions: int | None = None,
    distinct: bool | Sequence[str] = False,
) -> DataFrame:
    """Add ``name``: the 0-based position of each row in the total ``order``.

    ``order`` must be a total order (end it with a unique column); rows that
    tie get distinct, arbitrary positions, or with ``distinct`` only one of them is
    kept; where ``order`` has sort directions, ``distinct`` names its columns. The result is a stored table, so later steps read only the columns they use.
    """
    spark = df.sparkSession
    n = num_partitions or default_partitions(spark)
    cols = [_as_column(c) for c in order]
    ranged = df.repartitionByRange(n, *cols)
    if distinct:
        # rows that tie share a range, so they are found there with the sort that follows anyway
        keys = cols if distinct is True else [F.col(c) for c in distinct]
        tied = F.row_number().over(Window.partitionBy(*keys).orderBy(keys[-1]))
        ranged = ranged.withColumn("__tied", tied).where("__tied = 1").drop("__tied")
    ranged = ranged.sortWithinPartitions(*cols)
    tagged = materialize(ranged.withColumn("__mid", F.monotonically_increasing_id()), "ranked")
    part = F.shiftright(F.col("__mid"), _LOCAL_BITS)
    counts = dict(
        (r[0], r[1])
        for r in tagged.groupBy(part.alias("p")).count().collect()
    )
    offsets, total = [], 0
    for p in range(max(counts, default=-1) + 1):
        offsets.append(total)
        total += counts.get(p, 0)
    if not offsets:
        return tagged.withColumn(name, F.lit(None).cast("bigint")).drop("__mid")
    local = F.col("__mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    offset = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), (part + 1).cast("int"))
    return tagged.withColumn(name, offset + local).drop("__mid")


def group_row_index(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str | Column],
    name: str,
    start: int = 0,
) -> DataFrame:
    """Add ``name``: position of each row within its group in ``order``, from ``start``.

    Equivalent to ``row_number()`` over ``partitionBy(group).orderBy(order)``
    minus one plus ``start``, but a hot group is numbered by many tasks.
    """
    indexed = global_row_index(df, [*group, *order], "__g")
    # stored, as Spark splits a hot group only where no aggregate stands on the join's other side
    firsts = materialize(indexed.groupBy(*group).agg(F.min("__g").alias("__g0")), "group-starts")
    return (
        indexed.join(firsts, list(group))
        .withColumn(name, F.col("__g") - F.col("__g0") + F.lit(start))
        .drop("__g", "__g0")
    )


def fill_forward(
    df: DataFrame,
    group: Sequence[str],
    order_key: str,
    value: str,
    name: str,
    block_size: int = 4096,
) -> DataFrame:
    """Add ``name``: the last non-null ``value`` at or before each row in its group.

    ``order_key`` must be a non-negative integer that is unique within a group
    (for example a dense sequence number). Work is spread over blocks of
    ``block_size`` consecutive keys, so a group of any size is filled by many
    tasks; only the per-block summaries of one group meet in one task.
    """
    block = F.floor(F.col(order_key) / F.lit(block_size))
    with_block = df.withColumn("__blk", block)
    inside = Window.partitionBy(*group, "__blk").orderBy(order_key).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = with_block.withColumn("__local", F.last(value, ignorenulls=True).over(inside))
    # One summary row per block: its last non-null value, or null.
    last_in_block = F.max_by(value, F.when(F.col(value).isNotNull(), F.col(order_key)))
    summaries = with_block.groupBy(*group, "__blk").agg(last_in_block.alias("__last"))
    before = Window.partitionBy(*group).orderBy("__blk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_carry = summaries.select(
        *group, "__blk", F.last("__last", ignorenulls=True).over(before).alias("__in")
    )
    return (
        local.join(block_carry, [*group, "__blk"], "left")
        .withColumn(name, F.coalesce("__local", "__in"))
        .drop("__blk", "__local", "__in")
    )
