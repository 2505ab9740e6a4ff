"""Commit graph and refs against a sequential replay of the chains."""

from __future__ import annotations

import pytest
from brute import read_rows

import brute
from stemma.operators import history as H
from stemma.plans.prepare import plan_lineage
from stemma.sources.tables import read_table

COLS = ["root", "seq", "parent_seq", "chain_no", "reference", "branch", "message",
        "author_name", "author_email", "commit_time"]


@pytest.fixture(scope="module", params=["sample", "odd"])
def case(request, spark, sample_dir, odd_dir):
    folder = sample_dir if request.param == "sample" else odd_dir
    expected_chains = brute.lineage(brute.registry(read_rows(folder, "sheet_rows")))["chains"]
    chains = plan_lineage(read_table(spark, folder, "sheet_rows")).chains.cache()
    return chains, expected_chains


def test_commit_graph_matches_replay(case):
    chains, expected_chains = case
    got = sorted(tuple(r[c] for c in COLS) for r in H.commit_graph(chains).collect())
    want = sorted(tuple(r[c] for c in COLS) for r in brute.replay(expected_chains))
    assert got == want


def test_parents_are_older_and_tags_unique(case):
    chains, _ = case
    commits = H.commit_graph(chains)
    assert commits.where("parent_seq >= seq").count() == 0
    refs = H.history_refs(commits)
    tags = refs.where("ref_type = 'tag'").groupBy("root", "name").count().where("count <> 1")
    assert tags.count() == 0
    assert refs.where("ref_type = 'default'").count() == commits.where("seq = 0").count()


def test_heads_point_at_last_commit_of_branch(case):
    chains, expected_chains = case
    want = {}
    for c in brute.replay(expected_chains):
        if c["branch"] is not None:
            key = (c["root"], c["branch"])
            want[key] = max(want.get(key, 0), c["seq"])
    refs = H.history_refs(H.commit_graph(chains)).where("ref_type = 'head'").collect()
    assert {(r["root"], r["name"]): r["seq"] for r in refs} == want


def test_substring_visited_test_is_stricter(case):
    chains, _ = case
    exact = {(r["root"], r["reference"]) for r in H.new_versions(chains).collect()}
    sub = H.new_versions_substring(chains).collect()
    assert {(r["root"], r["reference"]) for r in sub} <= exact
    # a fork reference is only set on a later chain's first kept row
    assert all(r["fork_reference"] is None or r["step"] > 0 for r in sub)


def test_substring_visited_brute(case):
    chains, expected_chains = case
    want = set()
    by_root = {}
    for c in sorted(expected_chains, key=lambda c: (c["chain_no"], c["step"])):
        by_root.setdefault(c["root"], []).append(c)
    for root, rows in by_root.items():
        first = rows[0]["chain_no"]
        seen = []
        for c in rows:
            if c["chain_no"] == first:
                skip = c["reference"] in seen
            else:
                skip = any(c["reference"] in s for s in seen)
            if not skip:
                want.add((root, c["chain_no"], c["step"]))
            seen.append(c["reference"])
    got = {(r["root"], r["chain_no"], r["step"]) for r in H.new_versions_substring(chains).collect()}
    assert got == want
