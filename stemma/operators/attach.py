"""Attaching source snapshots to commits: match, fill, files and changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stemma.context import materialize
from stemma.operators.ranking import fill_forward

# Sentinel standing for "no archive" in join keys (archive paths are never empty).
NO_ARCHIVE = ""

# References are told from other parts of a path by their first characters, unless these vary too much.
_BEGINNING = 2
_MOST_BEGINNINGS = 2000


def _cut(text, n: int):
    """Lambda for ``transform``: the substring of ``text`` of length ``n`` at a position."""
    return lambda i: F.substring(text, i, F.lit(n))


def _begins_with(text, beginnings: list[str], n: int):
    """Lambda for ``filter``: whether one of ``beginnings``, all ``n`` long, stands at a position."""
    return lambda i: F.substring(text, i, F.lit(n)).isin(beginnings)


def _substring_index(paths: DataFrame, beginnings: dict[int, list[str]]) -> DataFrame:
    """``sub, archive``: the smallest path containing each substring that may be a reference.

    ``beginnings`` has the first characters of the references of each length. Most places
    in a path begin none, so their substrings are never made.
    """
    p = F.col("path")
    parts = []
    for n, known in beginnings.items():
        starts = F.when(
            F.length(p) >= F.lit(n), F.sequence(F.lit(1), F.length(p) - F.lit(n) + 1)
        ).otherwise(F.array().cast("array<int>"))
        if len(known) <= _MOST_BEGINNINGS:
            starts = F.filter(starts, _begins_with(p, known, min(n, _BEGINNING)))
        parts.append(F.transform(starts, _cut(p, n)))
    subs = F.array_distinct(F.flatten(F.array(*parts))) if parts else F.array().cast("array<string>")
    return (
        paths.select("path", F.explode(subs).alias("sub"))
        .groupBy("sub")
        .agg(F.min("path").alias("archive"))
    )


def match_references_substring(references: DataFrame, paths: DataFrame) -> DataFrame:
    """``reference, archive``: smallest path containing each reference (case-sensitive).

    References are joined to every part of a path that is as long as some
    reference, so the work grows with the catalogue, not with its product with
    the references.
    """
    refs = references.select("reference").distinct()
    begun = refs.select(F.length("reference").alias("n"), F.substring("reference", 1, _BEGINNING).alias("begin"))
    # no more beginnings reach the driver than are used
    few = begun.where("n > 0").groupBy("n").agg(F.slice(F.array_sort(F.collect_set("begin")), 1, _MOST_BEGINNINGS + 1))
    index = _substring_index(paths, dict(sorted(few.collect())))
    found = refs.join(index, refs["reference"] == index["sub"]).select("reference", "archive")
    return refs.join(found, "reference", "left")


def exact_archive_key(path: str = "path"):
    """The reference an archive is named after: ``Sources <ref>.zip`` (any case extension)."""
    name = F.element_at(F.split(F.col(path), "/"), -1)
    return F.when(
        name.startswith("Sources ") & F.lower(name).endswith(".zip"),
        F.substring(name, F.lit(9), F.length(name) - F.lit(12)),
    )


def match_references_exact(references: DataFrame, paths: DataFrame) -> DataFrame:
    """``reference, archive``: smallest path named exactly ``Sources <reference>.zip``."""
    refs = references.select("reference").distinct()
    keyed = (
        paths.select(exact_archive_key("path").alias("reference"), "path")
        .where(F.col("reference").isNotNull())
        .groupBy("reference")
        .agg(F.min("path").alias("archive"))
    )
    return refs.join(keyed, "reference", "left")


def archive_match(commits: DataFrame, paths: DataFrame, match: str = "substring") -> DataFrame:
    """``root, seq, reference, archive``: each version's own archive, or null.

    ``paths`` are the catalogued archives that read as ZIP archives. The
    match runs once per distinct reference and is joined back to commits.
    """
    versions = commits.where(F.col("seq") > 0).select("root", "seq", "reference")
    if match == "exact":
        found = match_references_exact(versions, paths)
    else:
        found = match_references_substring(versions, paths)
    return versions.join(found, "reference", "left").select("root", "seq", "reference", "archive")


def archive_fill(commits: DataFrame, own: DataFrame, seed: str | None = None) -> DataFrame:
    """``root, seq, archive, archive_inherited``: own match, else last before in replay order.

    The fallback is the own match of the largest smaller ``seq`` in the same
    root, whatever its branch, else ``seed``. Seq 0 has no archive.
    """
    rows = commits.select("root", "seq").join(own.select("root", "seq", F.col("archive").alias("__own")), ["root", "seq"], "left")
    filled = fill_forward(rows, ["root"], "seq", "__own", "__fill")
    archive = F.when(F.col("seq") == 0, F.lit(None).cast("string")).otherwise(
        F.coalesce("__fill", F.lit(seed).cast("string"))
    )
    return filled.select(
        "root",
        "seq",
        archive.alias("archive"),
        (archive.isNotNull() & F.col("__own").isNull()).alias("archive_inherited"),
    )


def archive_fill_ancestor(commits: DataFrame, own: DataFrame, seed: str | None = None) -> DataFrame:
    """Like :func:`archive_fill`, but the fallback follows ``parent_seq`` links.

    Pointer jumping: every commit still without an archive looks at its
    current ancestor's state, taking its archive or jumping twice as far.
    O(log depth) rounds; a branch never inherits a sibling's archive.
    """
    state = commits.select("root", "seq", F.col("parent_seq").alias("anc")).join(
        own.select("root", "seq", F.col("archive").alias("found")), ["root", "seq"], "left"
    )
    state = materialize(state, "fill")
    while state.where(F.col("found").isNull() & F.col("anc").isNotNull()).limit(1).count() > 0:
        up = state.select(
            "root", F.col("seq").alias("anc"), F.col("anc").alias("__up_anc"), F.col("found").alias("__up_found")
        )
        state = materialize(
            state.join(up, ["root", "anc"], "left").select(
                "root",
                "seq",
                F.when(F.col("found").isNull(), F.col("__up_anc")).alias("anc"),
                F.coalesce("found", "__up_found").alias("found"),
            ),
            "fill",
        )
    own_cols = own.select("root", "seq", F.col("archive").alias("__own"))
    archive = F.when(F.col("seq") == 0, F.lit(None).cast("string")).otherwise(
        F.coalesce("found", F.lit(seed).cast("string"))
    )
    return state.join(own_cols, ["root", "seq"], "left").select(
        "root",
        "seq",
        archive.alias("archive"),
        (archive.isNotNull() & F.col("__own").isNull()).alias("archive_inherited"),
    )


def commit_files(filled: DataFrame, kept: DataFrame) -> DataFrame:
    """``root, seq, path, blob_id, size``: exactly the kept files of the commit's archive."""
    return (
        filled.where(F.col("archive").isNotNull())
        .select("root", "seq", "archive")
        .join(kept.select("archive", "path", "blob_id", "size"), "archive")
        .select("root", "seq", "path", "blob_id", "size")
    )


def changed_paths(pairs: DataFrame, kept: DataFrame) -> DataFrame:
    """``__old, __new, path, old_blob_id, new_blob_id`` where the files of two archives differ."""
    pairs = pairs.distinct()
    files = kept.select("archive", "path", "blob_id")
    old_side = pairs.join(files.toDF("__old", "path", "old_blob_id"), "__old")
    new_side = pairs.join(files.toDF("__new", "path", "new_blob_id"), "__new")
    return old_side.join(new_side, ["__old", "__new", "path"], "full").where(
        ~F.col("old_blob_id").eqNullSafe(F.col("new_blob_id"))
    )


def commit_changes(commits: DataFrame, filled: DataFrame, kept: DataFrame) -> DataFrame:
    """``root, seq, path, change, old_blob_id, new_blob_id`` against the parent commit.

    Changes depend only on the pair (parent archive, own archive), so they are
    computed once per distinct pair with a full outer join of the two file
    sets, then joined to the commits that have that pair. Commits whose
    archive equals their parent's have no change and cost nothing.
    """
    archive_of = filled.select("root", "seq", F.coalesce("archive", F.lit(NO_ARCHIVE)).alias("__a"))
    child = commits.where(F.col("parent_seq").isNotNull()).select("root", "seq", "parent_seq")
    pairs = (
        child.join(archive_of.withColumnRenamed("__a", "__new"), ["root", "seq"])
        .join(
            archive_of.select("root", F.col("seq").alias("parent_seq"), F.col("__a").alias("__old")),
            ["root", "parent_seq"],
        )
        .where(F.col("__old") != F.col("__new"))
        .select("root", "seq", "__old", "__new")
    )
    pairs = materialize(pairs, "archive-pairs")  # read for the comparison and for its result
    diff = changed_paths(pairs.select("__old", "__new"), kept)
    change = (
        F.when(F.col("old_blob_id").isNull(), F.lit("A"))
        .when(F.col("new_blob_id").isNull(), F.lit("D"))
        .otherwise(F.lit("M"))
    )
    return pairs.join(diff, ["__old", "__new"]).select(
        "root", "seq", "path", change.alias("change"), "old_blob_id", "new_blob_id"
    )
