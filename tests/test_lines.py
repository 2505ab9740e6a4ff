"""Changed lines and blame against plain dynamic programming and a walk commit by commit."""

from __future__ import annotations

import random

import pytest
from made_history import made_history, trees_of

from stemma.functions import line_diff


def common(old: list, new: list) -> int:
    """Length of the longest common subsequence, cell by cell."""
    above = [0] * (len(new) + 1)
    for a in old:
        row = [0]
        for j, b in enumerate(new):
            row.append(above[j] + 1 if a == b else max(above[j + 1], row[-1]))
        above = row
    return above[-1]


def lines(content: bytes) -> list[bytes]:
    return content.splitlines(keepends=True) if b"\r" not in content else line_diff.split_lines(content)


def binary(content: bytes) -> bool:
    return 0 in content[:8000]


@pytest.mark.parametrize("cells, columns", [(1 << 26, 4096), (1, 3), (40, 7)])
def test_partners_are_a_longest_common_subsequence(monkeypatch, cells, columns):
    monkeypatch.setattr(line_diff, "_TABLE_BITS", cells)
    monkeypatch.setattr(line_diff, "_COLUMNS", columns)
    draw = random.Random(1)
    for _ in range(1500):
        kinds = draw.choice([2, 4, 30])
        old = [draw.randrange(kinds) for _ in range(draw.randint(0, 25))]
        new = [draw.randrange(kinds) for _ in range(draw.randint(0, 25))] if draw.random() < 0.5 else [x for x in old if draw.random() < 0.8]
        pairs = [(i, j) for j, i in enumerate(line_diff.partners(old, new)) if i >= 0]
        assert all(old[i] == new[j] for i, j in pairs)
        assert all(a < b for (a, _), (b, _) in zip(pairs, pairs[1:]))
        assert len(pairs) == common(old, new)


def test_line_feeds_belong_to_their_lines():
    assert line_diff.split_lines(b"") == []
    assert line_diff.split_lines(b"a\r\n\nb") == [b"a\r\n", b"\n", b"b"]
    assert line_diff.split_lines(b"\n") == [b"\n"]
    assert line_diff.line_ids(b"a\na")[0] != line_diff.line_ids(b"a\na")[1]


@pytest.fixture(scope="module")
def history(spark):
    return made_history(spark)


@pytest.fixture(scope="module")
def trees(history):
    return trees_of(history)


def test_line_counts_equal_a_comparison_of_each_change(history, trees):
    commits, files = trees
    got = {(r["root"], r["seq"], r["path"]): tuple(r)[3:] for r in history.lines.changed().collect()}
    want = {}
    for (root, seq), commit in commits.items():
        new, old = files[root, seq], files.get((root, commit["parent_seq"]), {})
        for path in new.keys() | old.keys():
            a, b = (tree[path][1] if path in tree else b"" for tree in (old, new))
            if a == b and path in old and path in new:
                continue
            change = "A" if path not in old else "D" if path not in new else "M"
            if binary(a) or binary(b):
                want[root, seq, path] = (change, True, None, None)
            else:
                both = common(lines(a), lines(b))
                want[root, seq, path] = (change, False, len(lines(b)) - both, len(lines(a)) - both)
    assert got == want
    assert {w[0] for w in want.values()} == {"A", "M", "D"} and any(w[1] for w in want.values())


def test_blame_equals_a_walk_from_commit_to_commit(history, trees):
    commits, files = trees
    want = {}
    heads = [r for r in history.refs.collect() if r["ref_type"] == "head"]
    for head in heads:
        for path, (_, content) in files[head["root"], head["seq"]].items():
            if binary(content):
                continue
            live = dict(enumerate(lines(content)))
            places = {i: i for i in live}
            seq = head["seq"]
            while places:
                here = files[head["root"], seq][path][1]
                parent = commits[head["root"], seq]["parent_seq"]
                above = files.get((head["root"], parent), {}).get(path, (None, b""))[1]
                above = b"" if binary(above) else above
                partner = line_diff.partners(line_diff.line_ids(above), line_diff.line_ids(here))
                for i, place in list(places.items()):
                    if partner[place] < 0:
                        text = live[i].removesuffix(b"\n")
                        want[head["root"], head["name"], path, i + 1] = (text, seq, commits[head["root"], seq]["reference"])
                        del places[i]
                    else:
                        places[i] = partner[place]
                seq = parent
    got = {tuple(r)[:4]: (bytes(r["line"]), r["seq"], r["reference"]) for r in history.blame.collect()}
    assert got == want
    assert len({w[1] for w in want.values()}) > 10


def test_no_archives_give_no_lines(spark, history):
    empty = made_history(spark)
    empty.archives = empty.archives.limit(0)
    assert empty.lines.changed().count() == 0
    assert empty.blame.count() == 0
