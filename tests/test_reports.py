"""Stored tables and reports of a history against plain loops over its commits."""

from __future__ import annotations

import collections
import io
import tempfile
import zipfile

import pytest
from made_history import made_history, trees_of
from pyspark.sql import functions as F

from stemma.operators import attach, reports
from stemma.operators.snapshots import snapshot_digest
from stemma.plans import jobs
from stemma.sources import stores


@pytest.fixture(scope="module")
def history(spark):
    return made_history(spark, 5)


@pytest.fixture(scope="module")
def commits(history):
    return {(r["root"], r["seq"]): r for r in history.commits.collect()}


@pytest.fixture(scope="module")
def own(history):
    return {(r["root"], r["seq"]): r["archive"] for r in history.own_archive.collect()}


def rows(table, *columns):
    return collections.Counter(tuple(r) for r in (table.select(*columns) if columns else table).collect())


def test_exact_matches_are_named_after_the_reference(spark):
    paths = ["b/Sources K1.zip", "a/Sources K1.ZIP", "Sources K1-B.zip", "Sources K.zip.md5", "K2.zip", "x/Sources K3.zip/y.zip"]
    commits = spark.createDataFrame([("r", i, f"K{i}") for i in range(4)], "root string, seq long, reference string")
    got = attach.archive_match(commits, spark.createDataFrame([(p,) for p in paths], "path string"), "exact")
    assert rows(got) == {("r", 1, "K1", "a/Sources K1.ZIP"): 1, ("r", 2, "K2", None): 1, ("r", 3, "K3", None): 1}


@pytest.mark.parametrize("seed", [None, "seed.zip"])
def test_ancestors_lend_their_archives(history, commits, own, seed):
    want = {}
    for root, seq in commits:
        at = seq
        while at is not None and own.get((root, at)) is None:
            at = commits[root, at]["parent_seq"]
        archive = None if seq == 0 else seed if at is None else own[root, at]
        want[root, seq, archive, archive is not None and own[root, seq] is None] = 1
    assert rows(attach.archive_fill_ancestor(history.graph, history.own_archive, seed)) == want
    assert any(inherited for *_, inherited in want)


def test_digests_are_equal_for_equal_trees_alone(spark):
    trees = {"a": {"x": "1", "y": "2"}, "b": {"y": "2", "x": "1"}, "c": {"x": "2", "y": "1"}, "d": {"x": "1"}, "e": {}}
    kept = [(a, path, 10, blob) for a, tree in trees.items() for path, blob in tree.items()]
    readable = spark.createDataFrame([(a,) for a in trees], "archive string")
    found = snapshot_digest(spark.createDataFrame(kept, "archive string, path string, size long, blob_id string"), readable)
    got = {r["archive"]: r for r in found.collect()}
    assert {a: (r["file_count"], r["total_size"]) for a, r in got.items()} == {a: (len(t), 10 * len(t)) for a, t in trees.items()}
    assert got["a"]["digest"] == got["b"]["digest"] and len({r["digest"] for r in got.values()}) == 4
    assert rows(reports.identical_snapshots(found)) == {("a", "a", 2): 1, ("b", "a", 2): 1}


def test_stored_tables_are_read_back(spark, history):
    folder = tempfile.mkdtemp(prefix="stored-")
    stored = stores.write_history(history, folder)
    for name in ("commits", "refs", "files", "changes", "corrupt"):
        assert rows(getattr(stored, name)) == rows(getattr(history, name))
    chains = stores.write_chains(history.chains, f"{folder}/chains")
    assert rows(chains) == rows(history.chains.select(*chains.columns))
    label = history.chains.first()["chain_label"]
    assert rows(stores.chain_scan(spark, f"{folder}/chains", label)) == rows(
        history.chains.where(F.contains("chain_label", F.lit(label))).select(*chains.columns)
    )
    root = history.chains.first()["root"]
    assert rows(stores.read_chains(spark, f"{folder}/chains", root)) == rows(history.chains.where(F.col("root") == root).select(*chains.columns))
    with pytest.raises(FileNotFoundError):
        stores.read_stored(spark, f"{folder}/nothing")


def test_root_lists_keep_their_order(spark):
    roots = [(f'r{i * 7 % 90} "é", \n{i}', i) for i in range(90)]
    shuffled = spark.createDataFrame(roots, "root string, first_chain_no long").repartition(5)
    got = stores.write_root_list(shuffled, tempfile.mkdtemp(prefix="roots-") + "/list")
    assert [r["root"] for r in got.orderBy("line_no").collect()] == [r for r, _ in roots]
    assert [r["line_no"] for r in got.orderBy("line_no").collect()] == list(range(90))


def test_contents_are_stored_once(history):
    with_content = {}
    for r in history.archives.collect():
        with zipfile.ZipFile(io.BytesIO(r["content"])) as archive:
            with_content |= {(r["path"], n.removeprefix("project/")): archive.read(n) for n in archive.namelist()}
    contents = {r["blob_id"]: with_content[r["archive"], r["path"]] for r in history.kept.collect()}
    stored = stores.write_blob_store(history.archives, tempfile.mkdtemp(prefix="blobs-") + "/blobs")
    got = stored.collect()
    assert {r["blob_id"]: (r["size"], bytes(r["content"])) for r in got} == {b: (len(c), c) for b, c in contents.items()}
    assert len(got) == len(contents)
    held = collections.defaultdict(set)
    for r in history.kept.collect():
        held[r["blob_id"]].add((r["archive"], r["path"]))
    want = {(b, len(contents[b]), len({a for a, _ in h}), len({p for _, p in h})): 1 for b, h in held.items()}
    assert rows(reports.blob_store(history.kept)) == want


def test_family_reports_equal_loops_over_commits(history, commits, own):
    chains = collections.defaultdict(collections.Counter)
    for r in history.chains.collect():
        chains[r["root"]][r["chain_no"]] += 1
    versions = collections.defaultdict(list)
    for (root, seq), r in commits.items():
        if seq:
            versions[root].append(r)
    summary, coverage, authors = {}, {}, collections.defaultdict(list)
    for root, found in versions.items():
        times = [r["commit_time"] for r in found]
        owned = sum(own[root, r["seq"]] is not None for r in found)
        summary[root, len(chains[root]), len(found), len({r["branch"] for r in found}), max(chains[root].values()), min(times), max(times), owned] = 1
        coverage[root, owned, sum(r["archive_inherited"] for r in found), sum(r["archive"] is None for r in found)] = 1
        for r in found:
            authors[r["author_email"]].append(r)
    assert rows(reports.family_summary(history.chains, history.graph, history.own_archive)) == summary
    assert rows(reports.archive_coverage(history.filled)) == coverage
    assert rows(reports.author_activity(history.graph)) == {
        (a, len(c), len({r["root"] for r in c}), min(r["commit_time"] for r in c), max(r["commit_time"] for r in c)): 1 for a, c in authors.items()
    }
    used = set(own.values())
    unused = {(r["path"], r["length"]): 1 for r in history.archives.collect() if r["path"] not in used}
    assert rows(reports.unmatched_archives(history.readable, history.own_archive)) == unused


def test_file_reports_equal_loops_over_changes(history, commits):
    _, files = trees_of(history)
    changes = history.changes.collect()
    per_commit = {key: collections.Counter() for key in commits if key[1]}
    per_path = collections.defaultdict(list)
    for r in changes:
        per_commit[r["root"], r["seq"]][r["change"]] += 1
        per_path[r["root"], r["path"]].append(r)
    want = {(*key, n["A"], n["M"], n["D"], len(files[key])): 1 for key, n in per_commit.items()}
    assert rows(reports.changes_per_commit(history.graph, history.changes, history.filled, history.digests)) == want
    want = {}
    for (root, path), found in per_path.items():
        added = [r["seq"] for r in found if r["change"] == "A"]
        blobs = {r["new_blob_id"] for r in found} - {None}
        want[root, path, len(found), min(added), max(r["seq"] for r in found), len(blobs)] = 1
    assert rows(reports.file_history(history.changes)) == want
    largest = collections.defaultdict(dict)
    for (root, _), tree in files.items():
        for path, (blob, content) in tree.items():
            largest[root][blob] = (-len(content), blob, min(path, largest[root].get(blob, (0, "", path))[2]))
    want = {(root, i, blob, -size, path): 1 for root, held in largest.items() for i, (size, blob, path) in enumerate(sorted(held.values())[:3], 1)}
    assert rows(reports.largest_blobs_top_k(history.files, 3)) == want


def test_children_before_their_parents_are_found(history):
    back = history.graph.withColumn("commit_time", F.when(F.col("seq") % 5 == 3, 0).otherwise(F.col("commit_time")))
    times = {(r["root"], r["seq"]): r["commit_time"] for r in back.collect()}
    want = {}
    for r in history.graph.collect():
        key, parent = (r["root"], r["seq"]), (r["root"], r["parent_seq"])
        if r["seq"] and times[key] < times[parent]:
            want[(*key, r["parent_seq"], times[key], times[parent])] = 1
    assert rows(reports.commit_time_anomalies(back)) == want != {}


def test_broken_histories_are_reported(history):
    """Each law is broken on purpose in a copy of the tables."""
    good = {"chains": history.chains, "commits": history.graph, "refs": history.refs, "files": history.files, "changes": history.changes}
    assert reports.history_consistency_check(**good).count() == 0
    deep = history.chains.where("step = 1").first()
    moved = history.changes.where("change = 'A' and seq > 0").first()
    here = (F.col("root") == moved["root"]) & (F.col("seq") == moved["seq"])
    broken = {
        "step_link": {"chains": history.chains.withColumn("based_on", F.when((F.col("chain_no") == deep["chain_no"]) & (F.col("step") == 1), "odd").otherwise(F.col("based_on")))},
        "parent_order": {"commits": history.graph.withColumn("parent_seq", F.when(here, F.col("seq")).otherwise(F.col("parent_seq")))},
        "tag_count": {"refs": history.refs.unionByName(history.refs.where("ref_type = 'tag'").limit(1))},
        "replay": {"changes": history.changes.where(~(here & (F.col("path") == moved["path"])))},
    }
    for law, table in broken.items():
        found = {r["check"] for r in reports.history_consistency_check(**(good | table)).collect()}
        assert law in found and found <= {law, "replay"}


def test_staged_headers_keep_their_length(spark, tmp_path):
    cells = [f"c{i}" for i in range(9)] + ['a "b", c']
    sheet = [("x/coded/a.xls", 0, "s", i, cells if i == 5 else [""] * 10) for i in range(8)]
    frame = spark.createDataFrame(sheet, "file string, sheet_no int, sheet string, row_no long, cells array<string>")
    frame.write.parquet(str(tmp_path / "sheet_rows.parquet"))
    assert [tuple(r) for r in jobs.stage_workbooks_csv(spark, str(tmp_path)).collect()] == [("x/coded/a.xls", cells, 2)]
