"""One registry from deliveries of several forms, with every version's place in its lineage."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stemma.operators import lineage as L
from stemma.operators import registry as R
from stemma.operators.ranking import global_row_index
from stemma.sources.stores import write_table


def combine_registries(sources: dict[str, DataFrame], pattern: str = R.DEFAULT_TARGET_PATTERN) -> DataFrame:
    """The kept rows of all sources with ``source`` and ``pos``, most recent first.

    Each source is a table as :func:`stemma.sources.sheets.sheet_table` gives it. Rows of
    the same date are ordered by kind, then by source as given, file and row.
    """
    tables = [
        R.union_registries(table).select(F.lit(name).alias("source"), F.lit(i).alias("source_no"), "*")
        for i, (name, table) in enumerate(sources.items())
    ]
    kept = R.target_filter(reduce(DataFrame.unionByName, tables), pattern)
    order = [F.col("creation_date").desc_nulls_last(), "source_rank", "source_no", "file", "row_no"]
    return global_row_index(kept, order, "pos").drop("source_no")


def link_sources(sources: dict[str, DataFrame], out: str, pattern: str = R.DEFAULT_TARGET_PATTERN) -> DataFrame:
    """Store the combined registry below ``out`` and place its rows in their lineages.

    Returns ``source, file, row_no, reference, root, depth, crossings``: the reference where
    following parents ends, the number of steps to it and how many of these lead into
    another source. A parent may be in any source. The last three are null for rows
    without a reference and for rows on, or leading into, a cycle.
    """
    registry = write_table(combine_registries(sources, pattern), f"{out.rstrip('/')}/registry")
    source = registry.select(F.col("pos").alias("parent_pos"), F.col("source").alias("__above"))
    edges = (
        L.parent_links(registry)
        .join(registry.select("pos", "source"), "pos")
        .join(source, "parent_pos", "left")
        .select("pos", "parent_pos", (F.col("source") != F.col("__above")).cast("int").alias("crossings"))
    )
    ends = L.lineage_ends(edges, "crossings")
    roots = registry.select(F.col("pos").alias("root_pos"), F.col("reference").alias("root"))
    return registry.join(ends.join(roots, "root_pos"), "pos", "left").select(
        "source", "file", "row_no", "reference", "root", "depth", "crossings"
    )
