"""What commits, branches and families of a history have in common."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stemma.context import materialize
from stemma.operators.lineage import lineage_ends
from stemma.operators.ranking import group_row_index

_PAIRED_IN_A_TASK = 1024


def renamed_files(changes: DataFrame) -> DataFrame:
    """``root, seq, old_path, new_path, blob_id``: files a commit moved without changing them.

    Of the removed and added paths with one content, those with the same file name pair
    first, then the rest, each time the smallest with the smallest. Paths are numbered by
    a distributed rank, since a commit can move any number of files with one content.
    """
    moved = changes.where(F.col("change") != "M").select(
        "root",
        "seq",
        F.coalesce("old_blob_id", "new_blob_id").alias("blob_id"),
        (F.col("change") == "A").alias("added"),
        "path",
        F.substring_index("path", "/", -1).alias("name"),
    )
    content = ["root", "seq", "blob_id"]

    def both_sides(rows: DataFrame, group: list[str]) -> DataFrame:
        sides = rows.groupBy(*group).agg(F.min("added").alias("__a"), F.max("added").alias("__b")).where("__a <> __b")
        return rows.join(sides.select(*group), group, "left_semi")

    def paired(rows: DataFrame, group: list[str]) -> DataFrame:
        ranked = materialize(group_row_index(rows, [*group, "added"], ["path"], "__n"), "ranked-paths")
        old = ranked.where("not added").withColumnRenamed("path", "old_path")
        new = ranked.where("added").withColumnRenamed("path", "new_path")
        return materialize(old.join(new, [*group, "__n"]).select(*content, "old_path", "new_path"), "renames")

    rows = materialize(both_sides(moved, content), "moved-paths")
    same_name = paired(both_sides(rows, [*content, "name"]), [*content, "name"])
    gone = same_name.select(*content, F.lit(False).alias("added"), F.col("old_path").alias("path")).unionByName(
        same_name.select(*content, F.lit(True).alias("added"), F.col("new_path").alias("path"))
    )
    rest = rows.join(gone, [*content, "added", "path"], "left_anti").drop("name")
    return same_name.unionByName(paired(both_sides(rest, content), content)).select(
        "root", "seq", "old_path", "new_path", "blob_id"
    )


def shared_contents(filled: DataFrame, kept: DataFrame) -> DataFrame:
    """``root_a, root_b, shared_blobs, shared_bytes, overlap`` of families that hold the same contents.

    Contents held by exactly the same families form a class, recognised by sums of hashes,
    and only classes are paired. So a pair of families meets once for each class they
    share, however many files are in it, and a class with very many families is dealt to
    many tasks.
    """
    used = filled.where(F.col("archive").isNotNull()).select("root", "archive").distinct()
    held = materialize(
        used.join(kept.where("size > 0").select("archive", "blob_id", "size").distinct(), "archive")
        .select("root", "blob_id", "size")
        .distinct(),
        "held-contents",
    )
    in_family = held.groupBy("root").agg(F.count("*").alias("n"))
    sums = [F.sum(F.xxhash64(F.lit(i), "root").cast("decimal(38,0)")).alias(f"__h{i}") for i in (1, 2)]
    holders = held.groupBy("blob_id", "size").agg(F.count("*").alias("families"), *sums).where("families > 1")
    classes = holders.groupBy("families", "__h1", "__h2").agg(
        F.min("blob_id").alias("blob_id"), F.count("*").alias("blobs"), F.sum("size").alias("bytes")
    )
    slots = F.ceil(F.col("families") / _PAIRED_IN_A_TASK).cast("int")
    members = materialize(
        classes.select("blob_id", "blobs", "bytes", slots.alias("slots")).join(held.select("blob_id", "root"), "blob_id"), "class-members"
    )
    one = members.select(
        "blob_id", F.pmod(F.xxhash64("root"), "slots").cast("int").alias("slot"), F.col("root").alias("root_a"), "blobs", "bytes"
    )
    other = members.select("blob_id", F.explode(F.sequence(F.lit(0), F.col("slots") - 1)).alias("slot"), F.col("root").alias("root_b"))
    pairs = (
        one.join(other, ["blob_id", "slot"])
        .where("root_a < root_b")
        .groupBy("root_a", "root_b")
        .agg(F.sum("blobs").alias("shared_blobs"), F.sum("bytes").alias("shared_bytes"))
    )
    fewer = F.least("__a", "__b")
    return (
        pairs.join(in_family.toDF("root_a", "__a"), "root_a")
        .join(in_family.toDF("root_b", "__b"), "root_b")
        .select("root_a", "root_b", "shared_blobs", "shared_bytes", (F.col("shared_blobs") / fewer).alias("overlap"))
    )


def branch_divergence(commits: DataFrame) -> DataFrame:
    """``root, branch, fork_seq, ahead, behind``: each branch against its family's first one.

    A branch's own commits follow one another, so going back from its head crosses whole
    branches: the walk is over forks, and its reach doubles in every round.
    """
    branches = materialize(
        commits.where(F.col("branch").isNotNull())
        .groupBy("root", "chain_no", "branch")
        .agg(
            F.min("seq").alias("first"),
            F.max("seq").alias("head"),
            F.min_by("parent_seq", "seq").alias("fork"),
        ),
        "branches",
    )
    # the first branch starts right after the initial commit, which has number 0
    first = branches.where("first = 1").select("root", F.col("head").alias("__last"))
    later = materialize(branches.where("first > 1").join(first, "root"), "later-branches")
    forked_from = commits.select("root", F.col("seq").alias("fork"), F.col("chain_no").alias("__from"))
    starts = branches.select("root", F.col("chain_no").alias("__from"), F.col("first").alias("__start"))
    on_first = F.col("fork") <= F.col("__last")
    edges = (
        later.join(forked_from, ["root", "fork"])
        .join(starts, ["root", "__from"], "left")
        .select(
            F.struct("root", "chain_no").alias("pos"),
            F.when(~on_first, F.struct("root", F.col("__from").alias("chain_no"))).alias("parent_pos"),
            F.when(~on_first, F.col("fork") - F.col("__start") + 1).alias("crossed"),
        )
    )
    tops = later.select(F.struct("root", "chain_no").alias("root_pos"), F.col("fork").alias("fork_seq"))
    ends = lineage_ends(edges, "crossed").join(tops, "root_pos").select("pos.root", "pos.chain_no", "crossed", "fork_seq")
    diverged = later.join(ends, ["root", "chain_no"]).select(
        "root",
        "branch",
        "fork_seq",
        (F.col("head") - F.col("first") + 1 + F.col("crossed")).alias("ahead"),
        (F.col("__last") - F.col("fork_seq")).alias("behind"),
    )
    none = F.lit(0).cast("bigint")
    return branches.where("first = 1").select(
        "root", "branch", F.col("head").alias("fork_seq"), none.alias("ahead"), none.alias("behind")
    ).unionByName(diverged)
