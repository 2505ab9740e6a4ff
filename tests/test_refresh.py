"""Stored histories after deliveries of archives, against one full build."""

from __future__ import annotations

import collections
import tempfile

import pytest
from made_history import made_history
from pyspark.sql import functions as F

from stemma.plans import refresh
from stemma.plans.rebuild import HistoryPlan

TABLES = ("commits", "refs", "files", "changes")


def rows(table):
    return collections.Counter(tuple(r) for r in table.select(*sorted(table.columns)).collect())


def stored(spark, out):
    return {name: rows(refresh.read_history(spark, out, name)) for name in TABLES}


@pytest.mark.parametrize("inherit, layers", [("replay", 8), ("ancestor", 2)])
def test_deliveries_equal_one_full_build(spark, monkeypatch, inherit, layers):
    monkeypatch.setattr(refresh, "_MOST_LAYERS", layers)
    whole = made_history(spark, 4, inherit=inherit)
    # a smaller path for a version that has an archive already, a copy of it, and a file that is no archive
    first = whole.archives.where(F.col("path").contains("V010") | F.col("path").contains("V020")).limit(1)
    extra = first.withColumn("path", F.concat(F.lit("a/"), "path"))
    broken = first.select(F.lit("zips/Sources V039 broken.zip").alias("path"), "modification_time", "length", F.lit(b"PK").alias("content"))
    files = whole.archives.unionByName(extra).unionByName(broken)
    whole = HistoryPlan(chains=whole.chains, archives=files, inherit=inherit)
    part = F.when(F.col("path").startswith("a/"), 2).otherwise(F.crc32("path") % 3)
    out = tempfile.mkdtemp(prefix="layers-")
    refresh.store_history(HistoryPlan(chains=whole.chains, archives=files.where(part == 0), inherit=inherit), out)
    before = {(r["root"], r["seq"]): r["archive"] for r in refresh.read_history(spark, out, "commits").collect()}
    reported = {}
    for n in (1, 2):
        for r in refresh.deliver_archives(spark, files.where(part == n), out, inherit).collect():
            reported[r["root"], r["seq"]] = r
            assert r["old_archive"] == before[r["root"], r["seq"]] != r["new_archive"]
            before[r["root"], r["seq"]] = r["new_archive"]
    want = {name: rows(getattr(whole, name)) for name in TABLES}
    assert stored(spark, out) == want
    assert {(r["root"], r["seq"]): r["archive"] for r in whole.commits.collect()} == before
    assert any(r["new_archive"].startswith("a/") for r in reported.values())

    trees = collections.defaultdict(dict)
    for r in whole.kept.collect():
        trees[r["archive"]][r["path"]] = r["blob_id"]
    for r in reported.values():
        old, new = trees[r["old_archive"]], trees[r["new_archive"]]
        assert r["files_changed"] == sum(old.get(p) != new.get(p) for p in old.keys() | new.keys())

    assert refresh.deliver_archives(spark, files, out, inherit).count() == 0
    assert stored(spark, out) == want
