"""Steps that many jobs share do their work once and spread it. All rows here are made up for the tests."""

from __future__ import annotations

import io
import zipfile

from pyspark.sql import functions as F

from stemma.operators.attach import match_references_substring
from stemma.operators import lineage, lines
from stemma.operators.history import commit_graph, new_versions, new_versions_substring
from stemma.operators.lineage import jump_tables, roots_of
from stemma.operators.ranking import global_row_index
from stemma.operators.registry import CHAIN_FIELDS
from stemma.operators.reports import _to_compare
from stemma.plans.prepare import LineagePlan, plan_lineage
from stemma.plans.rebuild import HistoryPlan, select_chains
from stemma.sources.archives import _member_rows
from stemma.sources.sheets import REQUIRED_COMMON_HEADERS
from stemma.streaming.ingest import archive_digest_rows


def _archive(*names: str) -> bytes:
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as archive:
        for name in names:
            archive.writestr(name, name * 3)
    return file.getvalue()


def test_ranked_rows_are_stored_by_column(spark):
    rows = spark.range(200).select((F.col("id") * 7 % 200).alias("k"), F.lit("text").alias("wide"))
    ranked = global_row_index(rows, ["k"], "n")
    assert ranked.select("n").inputFiles()
    assert all(r["k"] == r["n"] for r in ranked.collect())
    none = global_row_index(rows.where("k < 0"), ["k"], "n")
    assert none.columns == ["k", "wide", "n"] and none.count() == 0


def test_small_archives_are_unpacked_once(monkeypatch):
    content = _archive("x.c", "y.c")
    opened, read = [], zipfile.ZipFile.open
    monkeypatch.setattr(zipfile.ZipFile, "open", lambda self, info, *a, **kw: opened.append(info) or read(self, info, *a, **kw))
    rows = list(_member_rows("a.zip", content, keep_content=True))
    assert [r.get("content") for r in rows] == [None, b"x.cx.cx.c", b"y.cy.cy.c"]
    assert len(opened) == 2


def test_archives_of_one_file_are_expanded_by_many_tasks(spark):
    files = [(f"{i}.zip", bytearray(_archive("a.c"))) for i in range(40)]
    table = spark.createDataFrame(files, "path string, content binary").coalesce(1)
    found = archive_digest_rows(table).select("archive", F.spark_partition_id().alias("task")).collect()
    assert {r["archive"] for r in found} == {path for path, _ in files}
    assert len({r["task"] for r in found}) > 1


def test_own_archives_are_matched_once(spark):
    chains = spark.createDataFrame(
        [(1, i, "R-A", "R-A/1", i, i, f"R-{'ABC'[i]}", None, "41000", "Someone", None, "T") for i in range(3)],
        "chain_no long, step long, root string, chain_label string, pos long, id long, reference string,"
        " based_on string, creation_date string, author string, comments string, target string",
    )
    archives = spark.createDataFrame(
        [("in/R-B.zip", None, 1, bytearray(_archive("a.c")))], "path string, modification_time timestamp, length long, content binary"
    )
    own = HistoryPlan(chains=chains, archives=archives).own_archive
    assert own.inputFiles() and "Generate" not in own._jdf.queryExecution().toString()
    assert {r["reference"]: r["archive"] for r in own.collect()} == {"R-A": None, "R-B": "in/R-B.zip", "R-C": None}


def test_references_match_anywhere_in_a_path(spark):
    paths = ["b/7.zip", "a/x7y.zip", "a/é€-1.zip", "c/ABAB-2.zip"]
    names = ["7", "x7", "é€-1", "AB-2", "BAB", "-3", "c/ABAB-2.zip and more", ""]
    found = match_references_substring(
        spark.createDataFrame([(n,) for n in names], "reference string"), spark.createDataFrame([(p,) for p in paths], "path string")
    )
    want = {n: min((p for p in paths if n and n in p), default=None) for n in names}
    assert {r["reference"]: r["archive"] for r in found.collect()} == want


def test_first_versions_of_long_chains_in_late_numbers(spark):
    rows = [("R", 1 << 30, 5, "v", 9), ("R", 1 << 30, 1 << 30, "w", 8), ("R", (1 << 30) + 1, 0, "v", 7), ("S", 2, 0, "v", 6)]
    chains = spark.createDataFrame(rows, "root string, chain_no long, step long, reference string, pos long")
    kept = new_versions(chains)
    assert "SortAggregate" not in kept._jdf.queryExecution().toString()
    assert {tuple(r[c] for c in chains.columns) for r in kept.collect()} == {rows[0], rows[1], rows[3]}


def _plan(table) -> str:
    return table._jdf.queryExecution().optimizedPlan().toString()


def _history(spark) -> HistoryPlan:
    """Versions A, B and C of one family, where C forks from A and has no archive of its own."""
    steps = [(1, 0, "A"), (1, 1, "B"), (2, 0, "A"), (2, 1, "C")]
    chains = spark.createDataFrame(
        [(no, step, "R-A", f"R-A/{no}", step, step, f"R-{name}", None, "41000", "Someone", None, "T") for no, step, name in steps],
        "chain_no long, step long, root string, chain_label string, pos long, id long, reference string,"
        " based_on string, creation_date string, author string, comments string, target string",
    )
    archives = spark.createDataFrame(
        [("in/R-B.zip", None, 1, bytearray(_archive("a.c")))], "path string, modification_time timestamp, length long, content binary"
    )
    return HistoryPlan(chains=chains, archives=archives)


def test_repeated_rows_are_dropped_while_they_are_ranked(spark):
    rows = spark.range(100).select((F.col("id") % 40).alias("k"), F.lit("text").alias("wide"))
    ranked = global_row_index(rows, ["k"], "n", distinct=True)
    assert sorted((r["k"], r["n"]) for r in ranked.collect()) == [(k, k) for k in range(40)]


def test_chains_are_made_without_the_other_registry_fields(spark):
    header = ["Software P/N", "Version", *REQUIRED_COMMON_HEADERS]
    versions = [["P", v, "SD CT", based_on, "41000", "Someone", "", "", "", ""] for v, based_on in (("A", ""), ("B", "P-A"), ("C", "P-A"))]
    cells = [header, *versions, versions[1]]
    places = [5, 6, 7, 8, 7]  # one row was delivered twice
    rows = spark.createDataFrame(
        [("in/coded/a.xlsx", 0, "Registry", n, c) for n, c in zip(places, cells)],
        "file string, sheet_no int, sheet string, row_no long, cells array<string>",
    )
    lean = plan_lineage(rows, chain_fields_only=True)
    assert sorted(lean.registry.columns) == sorted(["id", "pos", *CHAIN_FIELDS])
    assert sorted(r["reference"] for r in lean.chains.collect()) == ["P-A", "P-A", "P-B", "P-C"]
    assert sorted(map(repr, lean.chains.collect())) == sorted(map(repr, plan_lineage(rows).chains.collect()))


def test_commits_are_made_from_two_readings_of_the_chains(spark):
    commits = commit_graph(_history(spark).chains)
    assert _plan(commits).count("LogicalRDD") == 2
    found = {(r["seq"], r["parent_seq"], r["reference"], r["branch"]) for r in commits.collect()}
    assert found == {(0, None, None, None), (1, 0, "R-A", "R-A"), (2, 1, "R-B", "R-A"), (3, 1, "R-C", "R-C")}


def test_versions_are_judged_once_for_contained_references(spark):
    kept = new_versions_substring(_history(spark).chains)
    assert "LogicalRDD" not in _plan(kept)
    assert {(r["reference"], r["fork_reference"]) for r in kept.collect()} == {("R-A", None), ("R-B", None), ("R-C", "R-A")}


def test_snapshots_are_cut_to_their_project_folder_once(spark):
    snapshot = _history(spark).snapshot
    assert "project_root" not in _plan(snapshot)
    assert [r["path"] for r in snapshot.collect()] == ["a.c"]


def test_a_family_s_files_are_listed_once_for_each_archive(spark):
    history = _history(spark)
    assert history.files.count() == 2
    assert [(r["root"], r["path"]) for r in history.family_files.collect()] == [("R-A", "a.c")]


def test_only_rows_that_have_not_ended_are_followed_further(spark, monkeypatch):
    stored, keep = [], lines.materialize
    monkeypatch.setattr(lines, "materialize", lambda df, name: stored.append(keep(df, name)) or stored[-1])
    links = spark.createDataFrame([("r", i, 0 if i < 90 else i - 1) for i in range(100)], "root string, seq long, at long")
    assert {(r["seq"], r["at"]) for r in lines.follow_links(links, ["root"]).collect()} == {(i, 0) for i in range(100)}
    counts = [table.count() for table in stored]
    assert counts[:2] == [100, 99] and max(counts[2:]) < 11


def test_jumps_lead_rows_to_their_roots(spark):
    parents = {i: i + 1 for i in range(20)} | {20: None, 30: 31, 31: 30, 32: 30}
    jumps = jump_tables(spark.createDataFrame(list(parents.items()), "pos long, parent_pos long"))
    asked = spark.createDataFrame([(0,), (7,), (20,), (32,)], "pos long")
    assert {(r["pos"], r["root_pos"]) for r in roots_of(asked, jumps).collect()} == {(0, 20), (7, 20), (20, 20)}


def test_commits_that_change_nothing_are_compared_by_digest(spark):
    child = spark.createDataFrame([("r", i, i - 1) for i in (1, 2, 3, 4)], "root string, seq long, parent_seq long")
    held = [("r", 1, "a", "x"), ("r", 2, "a", "x"), ("r", 3, "a", "y"), ("r", 4, "a", "y")]
    files = spark.createDataFrame(held, "root string, seq long, path string, blob_id string")
    changes = spark.createDataFrame([("r", 1), ("r", 4)], "root string, seq long")
    # 2 has its parent's files and no changes; 3 differs without a change
    assert {r["seq"] for r in _to_compare(child, files, changes).collect()} == {1, 3, 4}


def _registry(spark):
    header = ["Software P/N", "Version", *REQUIRED_COMMON_HEADERS]
    versions = [(p, v, based_on) for p in "PQ" for v, based_on in (("A", ""), ("B", f"{p}-A"), ("C", f"{p}-A"))]
    cells = [header, *([p, v, "SD CT", based_on, "41000", "Someone", "", "", "", ""] for p, v, based_on in versions)]
    rows = [("in/coded/a.xlsx", 0, "Registry", 5 + n, c) for n, c in enumerate([*cells, cells[-1]])]
    rows[-1] = rows[-2]  # delivered twice
    return spark.createDataFrame(rows, "file string, sheet_no int, sheet string, row_no long, cells array<string>")


def test_chains_without_ids_are_ranked_alike(spark):
    lean = plan_lineage(_registry(spark), chain_fields_only=True, with_ids=False)
    assert sorted(lean.registry.columns) == sorted(["pos", *CHAIN_FIELDS])
    want = plan_lineage(_registry(spark)).chains.drop("id")
    assert sorted(map(repr, lean.chains.collect())) == sorted(map(repr, want.collect())) != []


def test_only_chosen_chains_are_put_together(spark):
    plan = plan_lineage(_registry(spark))
    found = plan.chains_among(lambda chains: select_chains(chains, "Q-A"))
    assert "chains" not in vars(plan)
    assert sorted(map(repr, found.collect())) == sorted(map(repr, select_chains(plan.chains, "Q-A").collect())) != []


def test_snapshots_of_a_few_families_leave_other_archives_out(spark):
    history = _history(spark)
    files = history.archives.unionByName(history.archives.withColumn("path", F.lit("other.zip")))
    found = HistoryPlan(chains=history.chains, archives=files, held_only=True)
    assert {r["archive"] for r in found.snapshot.collect()} == {r["archive"] for r in history.snapshot.collect()}


def test_histories_need_each_chain_only_from_where_it_leaves_earlier_ones(spark):
    # a long trunk whose versions are each the root of a branch, so that all chains together repeat the trunk
    trunk = [(2 * i, f"T-{i}", f"T-{i - 1}" if i else None) for i in range(40)]
    branches = [(2 * i + 1, f"B-{i}", f"T-{i}") for i in range(40)]
    again = [(100, "T-3", "T-1"), (101, "X-1", "X-2"), (102, "X-2", "X-1"), (103, "Y", None), (104, None, "T-1")]
    rows = [(200 - n, r, b, "41000", "Someone", r, "T") for n, r, b in trunk + branches + again]
    registry = spark.createDataFrame(
        rows, "pos long, reference string, based_on string, creation_date string, author string, comments string, target string"
    )
    plan = LineagePlan(registry=registry)
    found = sorted(map(repr, commit_graph(plan.first_steps).collect()))
    assert "chains" not in vars(plan) and "walk" not in vars(plan)
    assert plan.first_steps.count() <= registry.count() + plan.chain_ends.count() < plan.chains.count() / 4
    assert plan.first_steps.exceptAll(plan.chains).isEmpty()
    assert found == sorted(map(repr, commit_graph(plan.chains).collect())) != []


def test_a_few_chains_and_the_roots_are_found_without_walking_all(spark, monkeypatch):
    walked, keep = [], lineage.materialize
    monkeypatch.setattr(lineage, "materialize", lambda df, name: walked.append(name) or keep(df, name))
    plan = plan_lineage(_registry(spark))
    assert {(r["root"], r["first_chain_no"]) for r in plan.roots.collect()} == {("P-A", 1), ("Q-A", 3)}
    assert "walk" not in walked and "chains" not in vars(plan)
    assert plan.chains_among(lambda chains: chains.where("chain_no = 3")).count() == 2
    assert "walk" in walked and "walk" not in vars(plan)
