"""Registry and lineage jobs against the sequential versions in brute.py."""

from __future__ import annotations

import pytest
from brute import read_rows

import brute
from stemma.operators.registry import repair_orphans
from stemma.plans import jobs
from stemma.plans.prepare import LineagePlan, plan_lineage
from stemma.sources.tables import read_table


@pytest.fixture(scope="module", params=["sample", "odd"])
def case(request, spark, sample_dir, odd_dir):
    folder = sample_dir if request.param == "sample" else odd_dir
    rows = read_rows(folder, "sheet_rows")
    reg = brute.registry(rows)
    expected = brute.lineage(reg)
    plan = plan_lineage(read_table(spark, folder, "sheet_rows"))
    return folder, reg, expected, plan


def test_registry_ids_and_positions(case):
    _, reg, _, plan = case
    got = sorted((r["id"], r["pos"], r["reference"], r["file"], r["row_no"]) for r in plan.registry.collect())
    want = sorted((r["id"], r["pos"], r["reference"], r["file"], r["row_no"]) for r in reg)
    assert got == want


def test_parent_links(case):
    _, _, expected, plan = case
    got = {r["pos"]: r["parent_pos"] for r in plan.edges.collect()}
    assert got == expected["parent"]


def test_chain_tips(case):
    _, _, expected, plan = case
    assert sorted(r["pos"] for r in plan.tips.collect()) == sorted(expected["tips"])


def test_chains_match_sequential_walk(case):
    _, _, expected, plan = case
    cols = ["chain_no", "step", "root", "chain_label", "pos", "id", "reference", "based_on",
            "creation_date", "author", "comments", "target"]
    got = sorted(tuple(r[c] for c in cols) for r in plan.chains.collect())
    want = sorted(tuple(r[c] for c in cols) for r in expected["chains"])
    assert got == want


def test_rejects(case):
    _, _, expected, plan = case
    got = sorted((r["id"], r["reason"]) for r in plan.rejects.collect())
    assert got == sorted(expected["rejects"])


def test_ancestor_walk_keeps_one_row_walks(case):
    _, _, expected, plan = case
    got = sorted((r["tip_pos"], r["hop"], r["pos"]) for r in plan.walk.collect())
    want = sorted((t, h, p) for t, path in expected["walks"].items() for h, p in enumerate(path))
    assert got == want


def test_closure_pairs(case):
    _, _, expected, plan = case
    parent = expected["parent"]
    want = set()
    for start in parent:
        if start in expected["cyclic"]:
            continue
        p, d = parent[start], 1
        while p is not None:
            want.add((p, start, d))
            p, d = parent[p], d + 1
    got = {(r["ancestor_pos"], r["descendant_pos"], r["distance"]) for r in plan.closure().collect()}
    assert got == want


def test_descendants_of_reference(case):
    _, reg, expected, plan = case
    ref = "Z9990000-A"
    starts = {r["pos"] for r in reg if r["reference"] == ref}
    by_pos = {r["pos"]: r for r in reg}
    parent = expected["parent"]
    want = {}
    for x in parent:
        if x in expected["cyclic"] or x in starts:
            continue
        p, d = parent[x], 1
        while p is not None:
            if p in starts:
                want.setdefault(x, d)
                break
            p, d = parent[p], d + 1
    got = {r["pos"]: (r["reference"], r["distance"]) for r in plan.descendants_of(ref).collect()}
    assert got == {x: (by_pos[x]["reference"], d) for x, d in want.items()}


def test_relation_lists_children_in_pos_order(case):
    _, reg, _, plan = case
    want = {}
    for r in reg:
        want.setdefault(r["based_on"], []).append(r["reference"])
    got = {r["based_on"]: list(r["references"]) for r in plan.relation.collect()}
    assert got == want


def test_prepare_lineage_stores_and_returns_chains(spark, case):
    folder, _, expected, _ = case
    got = jobs.prepare_lineage(spark, folder)
    assert got.count() == len(expected["chains"])


def repaired(reg):
    """The registry with orphans' parents found again, and what was delivered."""
    known = {r["reference"] for r in reg} - {None}
    loose = {}
    for reference in known:
        loose.setdefault(reference.strip().lower(), set()).add(reference)
    delivered = {}
    for row in reg:
        found = loose.get((row["based_on"] or "").strip().lower(), set())
        if row["based_on"] is not None and row["based_on"] not in known and len(found) == 1:
            delivered[row["pos"]] = row["based_on"]
    return [r | {"based_on": min(loose[r["based_on"].strip().lower()])} if r["pos"] in delivered else r for r in reg], delivered


def test_repaired_links_equal_a_search_for_each_orphan(spark, case):
    folder, reg, _, _ = case
    fixed, delivered = repaired(reg)
    lineage = brute.lineage(fixed)
    by_pos = {r["pos"]: r for r in fixed}
    want = set()
    for pos, text in delivered.items():
        at = None if pos in lineage["cyclic"] or by_pos[pos]["reference"] is None else pos
        while at is not None and lineage["parent"][at] is not None:
            at = lineage["parent"][at]
        row = by_pos[pos]
        want.add((row["id"], row["reference"], text, row["based_on"], None if at is None else by_pos[at]["reference"]))
    got = jobs.repair_orphan_links(spark, folder).collect()
    assert set(map(tuple, got)) == want and len(got) == len(want)


def test_repair_takes_only_unique_matches_and_settles(spark):
    rows = [
        (0, "A-1", None), (1, "a-2", "a-1 "), (2, "B", "A-2"), (3, "b ", None), (4, "C", " b"), (5, "D", "b\u00a0"), (6, "E", "none"),
        (7, "X", "y "), (8, "Y", "x"), (9, None, "X\t"), (10, "Z", "z"), (11, "A-1", "A-1"),
    ]
    registry = spark.createDataFrame(rows, "pos long, reference string, based_on string")
    once = repair_orphans(registry)
    got = {r["pos"]: r["based_on"] for r in once.collect() if r["delivered_based_on"] is not None}
    assert got == {1: "A-1", 2: "a-2", 7: "Y", 8: "X", 9: "X", 10: "Z"}
    assert once.count() == len(rows)
    again = repair_orphans(once.drop("delivered_based_on"))
    assert again.where("delivered_based_on is not null").count() == 0
    plan = LineagePlan(registry=once.drop("delivered_based_on").selectExpr("*", "pos as id"))
    assert {(r["pos"], r["reason"]) for r in plan.rejects.collect()} == {(7, "cycle"), (8, "cycle"), (9, "null_reference")}
