"""Archive snapshots and their attachment to commits, against sequential versions."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pytest
from brute import read_rows

import brute
from stemma.plans.prepare import plan_lineage
from stemma.plans.rebuild import HistoryPlan
from stemma.sources.tables import read_table


@pytest.fixture(scope="module", params=["sample", "odd"])
def plan(request, spark, sample_dir, odd_dir):
    folder = sample_dir if request.param == "sample" else odd_dir
    lineage = plan_lineage(read_table(spark, folder, "sheet_rows"))
    history = HistoryPlan(chains=lineage.chains, archives=read_table(spark, folder, "source_archives"))
    return folder, history


def test_snapshot_paths_match_sequential_unzip(plan):
    folder, history = plan
    want = {}
    for r in read_rows(folder, "source_archives"):
        if ".zip" not in r["path"].lower():
            continue
        snap = brute.snapshot(r["content"])
        if snap is None:
            continue
        for path, (size, blob) in snap.items():
            want[(r["path"], path)] = (size, blob)
    got = {(r["archive"], r["path"]): (r["size"], r["blob_id"]) for r in history.snapshot.collect()}
    assert got == want


def test_project_roots_match_sequential_descent(plan):
    folder, history = plan
    want = {}
    for r in read_rows(folder, "source_archives"):
        if ".zip" not in r["path"].lower():
            continue
        members = brute.read_zip(r["content"])
        if members is not None:
            want[r["path"]] = brute.project_root(list(members))
    got = {r["archive"]: r["project_root"] for r in history.project_roots.collect()}
    assert got == want


def test_attachment_matches_sequential_replay(plan):
    _, history = plan
    commits = history.graph.collect()
    readable = sorted(r["path"] for r in history.readable.collect())
    kept: dict[str, dict[str, str]] = {}
    for r in history.kept.collect():
        kept.setdefault(r["archive"], {})[r["path"]] = r["blob_id"]

    own, filled = {}, {}
    by_root: dict[str, list] = {}
    for c in commits:
        by_root.setdefault(c["root"], []).append(c)
    for root, rows in by_root.items():
        last = None
        for c in sorted(rows, key=lambda c: c["seq"]):
            key = (root, c["seq"])
            if c["seq"] == 0:
                own[key], filled[key] = None, None
                continue
            own[key] = next((p for p in readable if c["reference"] in p), None)
            if own[key] is not None:
                last = own[key]
            filled[key] = own[key] if own[key] is not None else last

    got_own = {(r["root"], r["seq"]): r["archive"] for r in history.own_archive.collect()}
    assert got_own == {k: v for k, v in own.items() if k[1] > 0}
    got_fill = {(r["root"], r["seq"]): r["archive"] for r in history.filled.collect()}
    assert got_fill == filled

    files = {k: kept.get(a, {}) if a else {} for k, a in filled.items()}
    got_files = {}
    for r in history.files.collect():
        got_files.setdefault((r["root"], r["seq"]), {})[r["path"]] = r["blob_id"]
    assert got_files == {k: v for k, v in files.items() if v}

    want_changes = set()
    for c in commits:
        if c["parent_seq"] is None:
            continue
        mine, theirs = files[(c["root"], c["seq"])], files[(c["root"], c["parent_seq"])]
        for path in mine.keys() | theirs.keys():
            old, new = theirs.get(path), mine.get(path)
            if old != new:
                change = "A" if old is None else "D" if new is None else "M"
                want_changes.add((c["root"], c["seq"], path, change, old, new))
    got_changes = {
        (r["root"], r["seq"], r["path"], r["change"], r["old_blob_id"], r["new_blob_id"])
        for r in history.changes.collect()
    }
    assert got_changes == want_changes


def _zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members.items():
            z.writestr(name, data)
    return buf.getvalue()


def _archive_table(spark, archives: dict[str, dict[str, bytes]]):
    rows = []
    for path, members in archives.items():
        content = _zip(members)
        rows.append((path, dt.datetime(2020, 1, 1), len(content), content))
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length bigint, content binary")


def test_ignore_rules(spark, sample_dir):
    # Archive layouts made up for the test.
    archives = {
        "a.zip": {
            "proj/.gitignore": b"# build output\n*.o\n!keep.o\nbuild/\n/top.txt\ndocs/**/*.tmp\n\n",
            "proj/a.o": b"1",
            "proj/keep.o": b"2",
            "proj/src/b.o": b"3",
            "proj/src/c.c": b"4",
            "proj/build/out.bin": b"5",
            "proj/top.txt": b"6",
            "proj/src/top.txt": b"7",
            "proj/docs/x/y/z.tmp": b"8",
            "proj/docs/z.tmp": b"9",
            "proj/sub/.gitignore": b"*.log\n",
            "proj/sub/a.log": b"10",
            "proj/b.log": b"11",
            "proj/.git/HEAD": b"ref",
        },
        "b.zip": {"self/.gitignore": b".gitignore\nx?.txt\n", "self/xa.txt": b"1", "self/xab.txt": b"2"},
    }
    history = HistoryPlan(chains=None, archives=_archive_table(spark, archives))
    got = sorted((r["archive"], r["path"]) for r in history.kept.collect())
    assert got == [
        ("a.zip", ".gitignore"),
        ("a.zip", "b.log"),
        ("a.zip", "keep.o"),
        ("a.zip", "src/c.c"),
        ("a.zip", "src/top.txt"),
        ("a.zip", "sub/.gitignore"),
        ("b.zip", "xab.txt"),
    ]
