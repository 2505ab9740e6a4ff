"""Renames, tree ids, shared contents and branches against sequential code."""

from __future__ import annotations

import collections
import hashlib
import random

import pytest
from made_history import EXECUTABLE, made_history, trees_of

from stemma.operators import comparisons, git_trees
from stemma.sources.archives import git_blob_id

CHANGES = "root string, seq long, path string, change string, old_blob_id string, new_blob_id string"


@pytest.fixture(scope="module")
def history(spark):
    return made_history(spark, 2)


@pytest.fixture(scope="module")
def trees(history):
    return trees_of(history)


def renames(changes):
    """Greedy pairing, one rename after another."""
    sides = collections.defaultdict(lambda: ([], []))
    for root, seq, path, change, old, new in changes:
        if change != "M":
            sides[root, seq, old or new][change == "A"].append(path)
    found = set()
    for (root, seq, blob), (old, new) in sides.items():
        for same_name in (True, False):
            for path in sorted(old):
                other = next((p for p in sorted(new) if not same_name or p.split("/")[-1] == path.split("/")[-1]), None)
                if other is not None:
                    found.add((root, seq, path, other, blob))
                    old.remove(path)
                    new.remove(other)
    return found


def test_renames_equal_greedy_pairing(spark, history):
    draw = random.Random(3)
    rows = []
    for seq in range(60):
        for path in {draw.choice(["", "a/", "b/", "é/"]) + draw.choice(["x", "y", "X"]) for _ in range(8)}:
            blob = draw.choice("pq")
            change = draw.choice("AD")
            rows.append(("r", seq, path, change, None if change == "A" else blob, None if change == "D" else blob))
    rows += [("r", 99, f"{'old' if i % 2 else 'new'}/{i // 2}", "AD"[i % 2], "e" if i % 2 else None, None if i % 2 else "e") for i in range(800)]
    rows += [("r", 100, "m", "M", "p", "q")]
    got = comparisons.renamed_files(spark.createDataFrame(rows, CHANGES)).collect()
    assert set(map(tuple, got)) == renames(rows) and len(got) == len(renames(rows))
    made = [tuple(r) for r in history.changes.select("root", "seq", "path", "change", "old_blob_id", "new_blob_id").collect()]
    assert set(map(tuple, comparisons.renamed_files(history.changes).collect())) == renames(made) != set()


def tree_id(files: dict[str, tuple[str, str]]) -> str:
    """Git's id of a tree of ``path: (mode, blob id)``, folder by folder."""
    entries, folders = [], collections.defaultdict(dict)
    for path, (mode, blob) in files.items():
        top, slash, rest = path.partition("/")
        if slash:
            folders[top][rest] = (mode, blob)
        else:
            entries.append((top.encode(), mode, top, blob))
    entries += [(f"{name}/".encode(), "40000", name, tree_id(inner)) for name, inner in folders.items()]
    body = b"".join(f"{mode} {name}".encode() + b"\0" + bytes.fromhex(blob) for _, mode, name, blob in sorted(entries))
    return hashlib.sha1(b"tree %d\0" % len(body) + body).hexdigest()


def test_tree_ids_are_those_git_gives(spark):
    one, two, none = git_blob_id(b"one\n"), git_blob_id(b"two"), git_blob_id(b"")
    files = [("a/x.txt", one, None), ("a.b/c/run.sh", one, True), ("a-z", none, None), ("é b", two, None)]
    rows = [("first", *f) for f in files] + [("second", *f[:2], None) for f in files] + [("third", "x.txt", one, None)]
    got = git_trees.tree_ids(spark.createDataFrame(rows, "archive string, path string, blob_id string, executable boolean"))
    ids = {r["archive"]: r["tree_id"] for r in got.collect()}
    # written by git for the same files
    assert ids["first"] == "76e0347fede5253a57f8d3c8dda775f341850098"
    assert ids["second"] == tree_id({p: ("100644", b) for p, b, _ in files}) != ids["first"]
    assert ids["third"] == tree_id({"x.txt": ("100644", one)})


def test_commits_with_equal_files_have_equal_trees(history, trees):
    commits, files = trees
    got = {(r["root"], r["seq"]): r["tree_id"] for r in history.trees.collect()}
    assert got == {
        key: tree_id({p: ("100755" if p.endswith(EXECUTABLE) else "100644", blob) for p, (blob, _) in files[key].items()})
        for key in commits
    }
    assert got[next(iter(commits))[0], 0] == git_trees.EMPTY_TREE


@pytest.mark.parametrize("size", [1024, 3])
def test_shared_contents_equal_all_pairs_of_families(spark, monkeypatch, size):
    """One content is in every family; some families hold the same set."""
    monkeypatch.setattr(comparisons, "_PAIRED_IN_A_TASK", size)
    draw = random.Random(6)
    contents = {f"b{i}": draw.randrange(3) * 10 for i in range(30)} | {"everywhere": 7, "own": 5}
    kept, filled = [], []
    for i in range(25):
        for version in range(2):
            archive = f"{i}-{version}"
            blobs = ["everywhere", *draw.choices(list(contents)[:30], k=draw.choice([0, 1, 4]))]
            blobs += ["b1", "b2"] if i % 5 == 0 else ["own"] if i == 3 else []
            kept += [(archive, f"p{n}", b, contents[b]) for n, b in enumerate(blobs)]
            filled += [(f"r{i}", 2 * version + n, archive) for n in range(2)]
    filled += [("empty", 1, None)]
    frames = spark.createDataFrame(filled, "root string, seq long, archive string"), spark.createDataFrame(
        kept, "archive string, path string, blob_id string, size long"
    )
    held = collections.defaultdict(set)
    of_archive = {a: r for r, _, a in filled}
    for archive, _, blob, length in kept:
        if length:
            held[of_archive[archive]].add(blob)
    want = {}
    for a in held:
        for b in held:
            both = held[a] & held[b]
            if a < b and both:
                want[a, b] = (len(both), sum(contents[x] for x in both), len(both) / min(len(held[a]), len(held[b])))
    got = comparisons.shared_contents(*frames).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in got} == want and len(got) == len(want)


def test_divergence_equals_sets_of_reachable_commits(spark, history):
    for plan in (history, made_history(spark, 9)):
        commits = {(r["root"], r["seq"]): r for r in plan.graph.collect()}

        def reachable(root, seq):
            found = set()
            while seq is not None:
                found.add(seq)
                seq = commits[root, seq]["parent_seq"]
            return found

        heads = [r for r in plan.refs.collect() if r["ref_type"] == "head"]
        first = {}
        for (root, seq), r in commits.items():
            if r["branch"] is not None:
                first[root] = min(first.get(root, (r["chain_no"], r["branch"])), (r["chain_no"], r["branch"]))
        head_of = {(h["root"], h["name"]): h["seq"] for h in heads}
        want = {}
        for h in heads:
            own, main = reachable(h["root"], h["seq"]), reachable(h["root"], head_of[h["root"], first[h["root"]][1]])
            want[h["root"], h["name"]] = (max(own & main), len(own - main), len(main - own))
        got = comparisons.branch_divergence(plan.graph).collect()
        assert {tuple(r)[:2]: tuple(r)[2:] for r in got} == want and len(got) == len(want)
        assert any(w[1] > 1 for w in want.values())
