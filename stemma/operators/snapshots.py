"""Source snapshots: project folder, kept files, ignore rules and digests.

All steps work on the member table of :func:`stemma.sources.archives.expand_archives`
and move only paths, sizes and blob ids (plus the text of ignore files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stemma.functions.ignore_rules import ignore_rule
from stemma.sources.archives import IGNORE_FILE


def _folders(members: DataFrame) -> DataFrame:
    """``archive, level, folder``: stored folders and every folder a member path implies."""
    trimmed = F.regexp_replace("entry_path", "/+$", "")
    parts = F.split(trimmed, "/")
    levels = F.when(F.col("is_dir"), F.size(parts)).otherwise(F.size(parts) - 1)
    return (
        members.select("archive", parts.alias("__parts"), levels.alias("__levels"))
        .where(F.col("__levels") > 0)
        .select(
            "archive",
            F.explode(F.sequence(F.lit(1), F.col("__levels"))).alias("level"),
            "__parts",
        )
        .select("archive", "level", F.array_join(F.slice("__parts", 1, F.col("level")), "/").alias("folder"))
        .distinct()
    )


def project_root(members: DataFrame) -> DataFrame:
    """``archive, project_root``: descend from the top while a folder has one subfolder.

    Files do not count; empty folders and ``.git`` do. The descent reaches
    level L exactly when levels 1..L each hold a single folder, so it stops
    one level above the first level with two or more folders (or at the
    deepest level). ``''`` is the top.
    """
    archives = members.select("archive").distinct()
    per_level = _folders(members).groupBy("archive", "level").agg(
        F.count("folder").alias("__n"), F.min("folder").alias("__only")
    )
    stop = per_level.groupBy("archive").agg(
        F.min(F.when(F.col("__n") >= 2, F.col("level"))).alias("__wide"),
        F.max("level").alias("__deepest"),
    )
    depth = F.coalesce(F.col("__wide") - 1, F.col("__deepest"))
    chosen = stop.select("archive", depth.alias("level")).join(per_level, ["archive", "level"])
    return archives.join(chosen.select("archive", F.col("__only").alias("project_root")), "archive", "left").select(
        "archive", F.coalesce("project_root", F.lit("")).alias("project_root")
    )


def snapshot_paths(members: DataFrame, roots: DataFrame | None = None) -> DataFrame:
    """``archive, path, size, blob_id`` of files under the project folder, relative to it.

    Members outside the project folder and any path with a ``.git``
    component are left out.
    """
    roots = project_root(members) if roots is None else roots
    files = members.where(~F.col("is_dir")).join(roots, "archive")
    root = F.col("project_root")
    under = (root == "") | F.col("entry_path").startswith(F.concat(root, F.lit("/")))
    rel = F.when(root == "", F.col("entry_path")).otherwise(
        F.substring(F.col("entry_path"), F.length(root) + 2, 1 << 30)
    )
    return (
        files.where(under)
        .select("archive", rel.alias("path"), "size", "blob_id", "content", "text")
        .where(~F.array_contains(F.split("path", "/"), ".git"))
    )


def _parent_folder(path: str = "path"):
    p = F.col(path)
    return F.when(F.instr(p, "/") > 0, F.regexp_extract(p, "^(.*)/[^/]*$", 1)).otherwise(F.lit(""))


def ignore_rules(snapshot: DataFrame) -> DataFrame:
    """``archive, rule_dir, rule_file, line_no, rule, negate, dir_only, regex``.

    One row per rule line of every ignore file in a snapshot; blank and
    comment lines are dropped.
    """
    files = snapshot.where(F.element_at(F.split("path", "/"), -1) == IGNORE_FILE).select(
        "archive",
        F.col("path").alias("rule_file"),
        _parent_folder("path").alias("rule_dir"),
        F.split("text", "\n").alias("__lines"),
    )
    lines = files.select(
        "archive", "rule_file", "rule_dir", F.posexplode("__lines").alias("line_no", "rule")
    ).withColumn("rule", F.regexp_replace("rule", "\r$", ""))
    parsed = lines.withColumn("__r", ignore_rule("rule")).where(F.col("__r.regex").isNotNull())
    return parsed.select(
        "archive",
        "rule_dir",
        "rule_file",
        "line_no",
        "rule",
        F.col("__r.negate").alias("negate"),
        F.col("__r.dir_only").alias("dir_only"),
        F.col("__r.regex").alias("regex"),
    )


def _folders_above(path: str):
    """Array of the folders above ``path``: ``''`` (the top), then deeper ones."""
    parts = F.split(F.col(path), "/")
    return F.transform(
        F.sequence(F.lit(0), F.size(parts) - 1),
        lambda k: F.array_join(F.slice(parts, 1, k), "/"),
    )


def ignore_decisions(snapshot: DataFrame, rules: DataFrame | None = None) -> DataFrame:
    """``archive, path, rule, rule_file`` for every file the ignore rules exclude.

    Candidates are each file and each folder of a snapshot with rules, each
    tested once against the rules of the ignore files in folders above it
    (an equi-join on ``(archive, folder)``). The last matching rule wins,
    deeper ignore files after shallower ones. A file is excluded when it is
    decided so, or when a folder above it is; then the outermost excluded
    folder's rule is reported, since nothing below it can be re-included.
    """
    rules = ignore_rules(snapshot) if rules is None else rules
    files = snapshot.join(rules.select("archive").distinct(), "archive", "left_semi").select("archive", "path")
    folders = (
        files.select("archive", F.explode(_folders_above("path")).alias("candidate"))
        .where(F.col("candidate") != "")
        .distinct()
        .withColumn("is_folder", F.lit(True))
    )
    candidates = files.select("archive", F.col("path").alias("candidate"), F.lit(False).alias("is_folder")).unionByName(folders)
    tested = candidates.select("*", F.explode(_folders_above("candidate")).alias("rule_dir"))
    matched = tested.join(rules, ["archive", "rule_dir"]).where(
        (~F.col("dir_only") | F.col("is_folder")) & F.expr(f"regexp_like({_REL_SQL}, regex)")
    )
    depth = F.when(F.col("rule_dir") == "", F.lit(0)).otherwise(F.size(F.split("rule_dir", "/")))
    winner = F.max_by(F.struct("negate", "rule", "rule_file"), F.struct(depth, F.col("line_no")))
    excluded = (
        matched.groupBy("archive", "candidate", "is_folder")
        .agg(winner.alias("__win"))
        .where(~F.col("__win.negate"))
        .select("archive", "candidate", "is_folder", _rule_of_win().alias("__rule"))
    )
    own = files.join(
        excluded.where(~F.col("is_folder")).select("archive", F.col("candidate").alias("path"), F.col("__rule").alias("__own")),
        ["archive", "path"],
    )
    below = (
        files.select("archive", "path", F.explode(_folders_above("path")).alias("candidate"))
        .join(excluded.where(F.col("is_folder")).drop("is_folder"), ["archive", "candidate"])
        .groupBy("archive", "path")
        .agg(F.min_by("__rule", F.length("candidate")).alias("__folder"))
    )
    chosen = F.coalesce("__folder", "__own")
    return own.join(below, ["archive", "path"], "full").select(
        "archive", "path", chosen["rule"].alias("rule"), chosen["rule_file"].alias("rule_file")
    )


def _rule_of_win():
    return F.struct(F.col("__win.rule").alias("rule"), F.col("__win.rule_file").alias("rule_file"))


# A candidate's path relative to the folder of the ignore file.
_REL_SQL = "CASE WHEN rule_dir = '' THEN candidate ELSE substring(candidate, length(rule_dir) + 2) END"


def ignore_filter(snapshot: DataFrame, rules: DataFrame | None = None) -> DataFrame:
    """``archive, path, size, blob_id``: snapshot files the snapshot's ignore rules keep."""
    dropped = ignore_decisions(snapshot, rules).select("archive", "path")
    return snapshot.join(dropped, ["archive", "path"], "left_anti").select("archive", "path", "size", "blob_id")


def ignored_files_report(snapshot: DataFrame, rules: DataFrame | None = None) -> DataFrame:
    """``archive, path, rule, rule_file`` of every file the ignore rules drop."""
    return ignore_decisions(snapshot, rules).select("archive", "path", "rule", "rule_file")


def _chunk_sum(h, start: int):
    return F.sum(F.conv(F.substring(h, start, 15), 16, 10).cast("decimal(38,0)"))


def snapshot_digest(kept: DataFrame, readable: DataFrame) -> DataFrame:
    """``archive, file_count, total_size, digest`` for every readable archive.

    The digest is an additive set hash: the per-file SHA-256 of
    ``path NUL blob_id`` split into four 60-bit numbers, each summed over the
    archive, with the file count. Equal file sets give equal digests; it is
    aggregated map-side, so no archive's file list is ever collected.
    """
    h = F.sha2(F.concat_ws("\u0000", "path", "blob_id"), 256)
    per_archive = kept.groupBy("archive").agg(
        F.count("*").alias("file_count"),
        F.sum("size").alias("total_size"),
        _chunk_sum(h, 1).alias("__a"),
        _chunk_sum(h, 16).alias("__b"),
        _chunk_sum(h, 31).alias("__c"),
        _chunk_sum(h, 46).alias("__d"),
    )
    digest = F.concat_ws(
        ":",
        F.col("file_count").cast("string"),
        *[F.col(c).cast("string") for c in ("__a", "__b", "__c", "__d")],
    )
    return readable.join(per_archive, "archive", "left").select(
        "archive",
        F.coalesce("file_count", F.lit(0)).cast("bigint").alias("file_count"),
        F.coalesce("total_size", F.lit(0)).cast("bigint").alias("total_size"),
        F.coalesce(digest, F.lit("0")).alias("digest"),
    )
