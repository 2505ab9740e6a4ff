"""Lineage preparation: registry rows → root-to-tip version chains.

``LineagePlan`` wires the registry and graph operators together once, so the
iterative parts (global ranks, doubling rounds) run a single time however
many of its tables a caller reads.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stemma.context import materialize
from stemma.functions.commits import chain_label
from stemma.operators import lineage as L
from stemma.operators.registry import DEFAULT_TARGET_PATTERN, build_registry, validate_workbooks
from stemma.sources.sheets import header_rows, sheet_table

REGISTRY_COLUMNS = [
    "id",
    "pos",
    "file",
    "row_no",
    "kind",
    "reference",
    "based_on",
    "creation_date",
    "target",
    "author",
    "comments",
]


@dataclass
class LineagePlan:
    """All lineage tables of one registry. Build with :func:`plan_lineage`.

    ``registry`` holds every kept row with ``id``, ``pos`` and all fields
    (pass-through columns included); the other tables are derived from it.
    """

    registry: DataFrame
    min_length: int = 2
    _cache: dict = field(default_factory=dict, repr=False)

    @cached_property
    def edges(self) -> DataFrame:
        return L.parent_links(self.registry)

    @cached_property
    def tips(self) -> DataFrame:
        return L.chain_tips(self.registry)

    @cached_property
    def jumps(self) -> L.JumpTables:
        return L.jump_tables(self.edges)

    @cached_property
    def walk(self) -> DataFrame:
        return L.ancestor_walk(self.tips, self.jumps)

    @cached_property
    def chain_ends(self) -> DataFrame:
        return materialize(L.chain_ends(self.tips, self.jumps, self.registry, self.min_length), "chain-ends")

    def _steps(self, ends: DataFrame, walk: Callable[[DataFrame, L.JumpTables], DataFrame] = L.ancestor_walk) -> DataFrame:
        return L.root_first_chains(walk(ends.select(F.col("tip_pos").alias("pos")), self.jumps), ends)

    @cached_property
    def chain_rows(self) -> DataFrame:
        return self._steps(self.chain_ends)

    @cached_property
    def chain_numbers(self) -> DataFrame:
        return L.chain_numbers(self.chain_ends)

    @cached_property
    def chains(self) -> DataFrame:
        return materialize(L.assemble_chains(self.chain_rows, self.chain_numbers, self.registry), "chains")

    @cached_property
    def first_steps(self) -> DataFrame:
        """Those rows of ``chains`` that histories are made from: each chain from where it leaves earlier ones.

        A version is committed on the first chain that holds it and may fork from the step
        before it. Whole chains repeat the versions near a root once for every tip.
        """
        steps = self._steps(self.chain_ends, L.first_walks)
        return materialize(L.assemble_chains(steps, self.chain_numbers, self.registry), "first-steps")

    def chains_among(self, choose: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Like ``chains``, but only those that ``choose`` keeps of ``tip_pos, root, chain_no, chain_label``.

        The steps and registry fields of other chains are never put together.
        """
        labelled = self.chain_ends.join(self.chain_numbers, "tip_pos").withColumn("chain_label", chain_label("root", "chain_no"))
        chosen = materialize(choose(labelled), "chosen-chains")
        steps = self._steps(chosen.select("tip_pos", "top", "root"))
        return materialize(L.assemble_chains(steps, chosen.select("tip_pos", "chain_no"), self.registry), "chains")

    @cached_property
    def relation(self) -> DataFrame:
        return L.children_by_parent(self.registry)

    @cached_property
    def roots(self) -> DataFrame:
        return L.distinct_roots(self.chain_ends.join(self.chain_numbers, "tip_pos"))

    @cached_property
    def rejects(self) -> DataFrame:
        return L.lineage_rejects(self.registry, self.jumps.cyclic)

    def closure(self) -> DataFrame:
        return L.ancestry_closure(self.registry, self.jumps)

    def descendants_of(self, reference: str) -> DataFrame:
        return L.descendants_of(self.registry, self.jumps, reference)


def plan_lineage(
    sheet_rows: DataFrame,
    pattern: str = DEFAULT_TARGET_PATTERN,
    min_length: int = 2,
    keep_key_parts: bool = False,
    validate: bool = True,
    chain_fields_only: bool = False,
    with_ids: bool = True,
) -> LineagePlan:
    """Registry and lineage of decoded workbook rows.

    With ``validate`` the job first fails on workbooks whose kind folder is
    unknown or whose header lacks a required name, and when the kinds
    disagree on their non-key column names. ``chain_fields_only`` is for callers that
    read the chains and not the registry's other fields; if they need no ``id`` either,
    ``with_ids=False`` saves one of the two sorts.
    """
    headers = materialize(header_rows(sheet_rows), "header-rows")
    if validate:
        validate_workbooks(sheet_rows, headers)
    registry = build_registry(
        sheet_table(sheet_rows, headers, distinct=False),
        pattern,
        keep_key_parts=keep_key_parts,
        distinct=True,
        chain_fields_only=chain_fields_only,
        with_ids=with_ids,
    )
    return LineagePlan(registry=registry, min_length=min_length)
