"""Reports and data-quality checks over the lineage and history tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stemma.context import materialize
from stemma.functions.dates import is_serial_number, parse_serial
from stemma.functions.references import loose_reference

# Serial days below this land one day before the spreadsheet's own date
# (the spreadsheet counts a 29 February 1900 that never existed).
FIRST_EXACT_SERIAL = 60


def orphan_versions(registry: DataFrame, dropped: DataFrame) -> DataFrame:
    """``id, reference, based_on, near_match, filtered_out`` of rows whose parent is missing.

    ``near_match``: some registry reference equals ``based_on`` after trimming
    white space and ignoring case. ``filtered_out``: a row with exactly that
    reference exists among the rows that the target filter ``dropped``.
    """
    refs = registry.where(F.col("reference").isNotNull()).select(F.col("reference").alias("__ref")).distinct()
    candidates = registry.where(F.col("based_on").isNotNull()).select("id", "reference", "based_on")
    orphans = candidates.join(refs, candidates["based_on"] == refs["__ref"], "left_anti")
    near = registry.where(F.col("reference").isNotNull()).select(loose_reference("reference").alias("__near")).distinct()
    dropped = dropped.where(F.col("reference").isNotNull()).select(F.col("reference").alias("__dropped")).distinct()
    return (
        orphans.withColumn("__n", loose_reference("based_on"))
        .join(near, F.col("__n") == F.col("__near"), "left")
        .join(dropped, F.col("based_on") == F.col("__dropped"), "left")
        .select(
            "id",
            "reference",
            "based_on",
            F.col("__near").isNotNull().alias("near_match"),
            F.col("__dropped").isNotNull().alias("filtered_out"),
        )
    )


def duplicate_references(registry: DataFrame) -> DataFrame:
    """``reference, row_count, variants, parent_pos`` for references on two or more rows."""
    variant = F.struct("based_on", "creation_date", "target", "author", "comments")
    return (
        registry.where(F.col("reference").isNotNull())
        .groupBy("reference")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(variant).alias("variants"),
            F.min("pos").alias("parent_pos"),
        )
        .where(F.col("row_count") >= 2)
    )


def unchained_versions(registry: DataFrame, chains: DataFrame, rejects: DataFrame, tips: DataFrame, edges: DataFrame) -> DataFrame:
    """``id, reference, reason`` for registry rows on no chain.

    ``rejected`` (null reference or cycle), ``alone`` (a tip without parent,
    whose only walk has one row) or ``shadowed`` (another row with the same
    reference and a smaller ``pos`` takes all its children).
    """
    on_chain = chains.select("pos").distinct()
    off = registry.join(on_chain, "pos", "left_anti").select("id", "pos", "reference")
    rejected = rejects.select("id", F.lit(True).alias("__rej"))
    lone_tips = tips.join(edges.where(F.col("parent_pos").isNull()), "pos").select("pos", F.lit(True).alias("__alone"))
    reason = (
        F.when(F.col("__rej"), F.lit("rejected"))
        .when(F.col("__alone"), F.lit("alone"))
        .otherwise(F.lit("shadowed"))
    )
    return (
        off.join(rejected, "id", "left")
        .join(lone_tips, "pos", "left")
        .select("id", "reference", reason.alias("reason"))
    )


def creation_date_quarantine(registry: DataFrame) -> DataFrame:
    """``id, reference, creation_date, problem`` for dates that make a wrong commit time."""
    d = F.col("creation_date")
    problem = (
        F.when(d.isNull(), F.lit("null"))
        .when(~is_serial_number(d), F.lit("not_a_number"))
        .when(parse_serial(d) < FIRST_EXACT_SERIAL, F.lit("below_60"))
    )
    return registry.select("id", "reference", "creation_date", problem.alias("problem")).where(
        F.col("problem").isNotNull()
    )


def lineage_depth_histogram(chains: DataFrame) -> DataFrame:
    """``length, chains``: how many chains have each length."""
    return (
        chains.groupBy("chain_no")
        .agg(F.count("*").alias("length"))
        .groupBy("length")
        .agg(F.count("*").alias("chains"))
    )


def latest_version_per_product(registry: DataFrame) -> DataFrame:
    """``kind, software_pn, latest_reference, latest_date, versions`` per coded product.

    ``registry`` must carry ``software_pn`` (kept key parts).
    """
    latest = F.min(F.struct("pos", "reference", "creation_date"))
    return (
        registry.where(F.col("kind").isin("coded", "ct_coded") & F.col("software_pn").isNotNull())
        .groupBy("kind", "software_pn")
        .agg(latest.alias("__l"), F.count("*").alias("versions"))
        .select(
            "kind",
            "software_pn",
            F.col("__l.reference").alias("latest_reference"),
            F.col("__l.creation_date").alias("latest_date"),
            "versions",
        )
    )


def family_summary(chains: DataFrame, commits: DataFrame, own: DataFrame) -> DataFrame:
    """``root, chains, versions, branches, max_depth, first_time, last_time, own_archives``."""
    per_chain = chains.groupBy("root", "chain_no").agg(F.count("*").alias("__len"))
    shape = per_chain.groupBy("root").agg(
        F.count("*").alias("chains"), F.max("__len").alias("max_depth")
    )
    versions = commits.where(F.col("seq") > 0)
    activity = versions.groupBy("root").agg(
        F.count("*").alias("versions"),
        F.count_distinct("branch").alias("branches"),
        F.min("commit_time").alias("first_time"),
        F.max("commit_time").alias("last_time"),
    )
    owned = own.groupBy("root").agg(F.count("archive").alias("own_archives"))
    roots = commits.select("root").distinct()
    return (
        roots.join(shape, "root", "left")
        .join(activity, "root", "left")
        .join(owned, "root", "left")
        .select(
            "root",
            F.coalesce("chains", F.lit(0)).cast("bigint").alias("chains"),
            F.coalesce("versions", F.lit(0)).cast("bigint").alias("versions"),
            F.coalesce("branches", F.lit(0)).cast("bigint").alias("branches"),
            F.coalesce("max_depth", F.lit(0)).cast("bigint").alias("max_depth"),
            "first_time",
            "last_time",
            F.coalesce("own_archives", F.lit(0)).cast("bigint").alias("own_archives"),
        )
    )


def archive_coverage(filled: DataFrame) -> DataFrame:
    """``root, own, inherited, none`` over commits with seq above 0."""
    versions = filled.where(F.col("seq") > 0)
    is_own = F.col("archive").isNotNull() & ~F.col("archive_inherited")
    return versions.groupBy("root").agg(
        F.count(F.when(is_own, 1)).alias("own"),
        F.count(F.when(F.col("archive_inherited"), 1)).alias("inherited"),
        F.count(F.when(F.col("archive").isNull(), 1)).alias("none"),
    )


def changes_per_commit(commits: DataFrame, changes: DataFrame, filled: DataFrame, digests: DataFrame) -> DataFrame:
    """``root, seq, added, modified, deleted, files`` for every commit above seq 0.

    ``files`` is the file count of the commit's archive (the digest table),
    which equals its number of commit files without building them.
    """
    counts = changes.groupBy("root", "seq").agg(
        F.count(F.when(F.col("change") == "A", 1)).alias("added"),
        F.count(F.when(F.col("change") == "M", 1)).alias("modified"),
        F.count(F.when(F.col("change") == "D", 1)).alias("deleted"),
    )
    sizes = filled.join(digests.select("archive", "file_count"), "archive", "left").select(
        "root", "seq", "file_count"
    )
    return (
        commits.where(F.col("seq") > 0)
        .select("root", "seq")
        .join(counts, ["root", "seq"], "left")
        .join(sizes, ["root", "seq"], "left")
        .select(
            "root",
            "seq",
            *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("added", "modified", "deleted")],
            F.coalesce("file_count", F.lit(0)).cast("bigint").alias("files"),
        )
    )


def file_history(changes: DataFrame) -> DataFrame:
    """``root, path, changes, first_added_seq, last_change_seq, distinct_blobs``."""
    return changes.groupBy("root", "path").agg(
        F.count("*").alias("changes"),
        F.min(F.when(F.col("change") == "A", F.col("seq"))).alias("first_added_seq"),
        F.max("seq").alias("last_change_seq"),
        F.count_distinct("new_blob_id").alias("distinct_blobs"),
    )


def blob_store(kept: DataFrame) -> DataFrame:
    """``blob_id, size, archives, paths``: each distinct content once."""
    return kept.groupBy("blob_id").agg(
        F.max("size").alias("size"),
        F.count_distinct("archive").alias("archives"),
        F.count_distinct("path").alias("paths"),
    )


def largest_blobs_top_k(files: DataFrame, k: int = 10) -> DataFrame:
    """``root, rank, blob_id, size, path``: each family's k largest distinct contents.

    Blobs are made distinct per root map-side first; the ``row_number() <= k``
    filter lets Spark keep at most k rows per root in each task before the
    shuffle, so a huge family costs no more than a small one.
    """
    distinct_blobs = files.groupBy("root", "blob_id").agg(
        F.max("size").alias("size"), F.min("path").alias("path")
    )
    order = Window.partitionBy("root").orderBy(F.col("size").desc(), F.col("blob_id").asc())
    return (
        distinct_blobs.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("root", F.col("rank").cast("bigint").alias("rank"), "blob_id", "size", "path")
    )


def identical_snapshots(digests: DataFrame) -> DataFrame:
    """``archive, first_archive, group_size`` for archives sharing their file set with another."""
    groups = digests.groupBy("digest").agg(
        F.min("archive").alias("first_archive"), F.count("*").alias("group_size")
    )
    return (
        digests.join(groups.where(F.col("group_size") >= 2), "digest")
        .select("archive", "first_archive", "group_size")
    )


def author_activity(commits: DataFrame) -> DataFrame:
    """``author_email, commits, roots, first_time, last_time`` over commits above seq 0."""
    return (
        commits.where(F.col("seq") > 0)
        .groupBy("author_email")
        .agg(
            F.count("*").alias("commits"),
            F.count_distinct("root").alias("roots"),
            F.min("commit_time").alias("first_time"),
            F.max("commit_time").alias("last_time"),
        )
    )


def commit_time_anomalies(commits: DataFrame) -> DataFrame:
    """``root, seq, parent_seq, commit_time, parent_time`` for commits older than their parent."""
    parents = commits.select(
        "root", F.col("seq").alias("parent_seq"), F.col("commit_time").alias("parent_time")
    )
    return (
        commits.where(F.col("seq") > 0)
        .join(parents, ["root", "parent_seq"])
        .where(F.col("commit_time") < F.col("parent_time"))
        .select("root", "seq", "parent_seq", "commit_time", "parent_time")
    )


def unmatched_archives(readable: DataFrame, own: DataFrame) -> DataFrame:
    """``path, length`` of readable archives that no commit uses as its own archive."""
    used = own.where(F.col("archive").isNotNull()).select(F.col("archive").alias("path")).distinct()
    return readable.join(used, "path", "left_anti").select("path", "length")


def _to_compare(child: DataFrame, files: DataFrame, changes: DataFrame) -> DataFrame:
    """The rows of ``child`` (``root, seq, parent_seq``) whose files must be compared path by path.

    Most commits change nothing, so they must hold exactly their parent's files. That is
    told from one digest for each commit; those with changes or another digest than their
    parent's are left.
    """
    digest = F.struct(
        F.count("*").alias("n"),
        F.sum(F.xxhash64("path", "blob_id").cast("decimal(20,0)")).alias("a"),
        F.sum(F.xxhash64("blob_id", "path").cast("decimal(20,0)")).alias("b"),
    )
    held = materialize(files.groupBy("root", "seq").agg(digest.alias("__held")), "file-digests")
    same = (
        child.join(held, ["root", "seq"], "left")
        .join(held.toDF("root", "parent_seq", "__parents"), ["root", "parent_seq"], "left")
        .where(F.col("__held").eqNullSafe(F.col("__parents")))
        .join(changes.select("root", "seq").distinct(), ["root", "seq"], "left_anti")
    )
    return materialize(child.join(same.select("root", "seq"), ["root", "seq"], "left_anti"), "compared-commits")


def history_consistency_check(chains: DataFrame, commits: DataFrame, refs: DataFrame, files: DataFrame, changes: DataFrame) -> DataFrame:
    """``root, seq, path, check``: violations of the laws a rebuilt history keeps.

    ``step_link``: a chain step whose ``based_on`` is not the previous step's
    reference. ``parent_order``: a parent not older than its child.
    ``tag_count``: a committed reference with other than one tag.
    ``replay``: a path where the parent's files with the commit's changes
    applied differ from the commit's files.
    """
    in_order = Window.partitionBy("chain_no").orderBy("step")
    step_link = (
        chains.select("root", "chain_no", "chain_label", "step", "reference", "based_on")
        .withColumns({"__before": F.lag("step").over(in_order), "__prev": F.lag("reference").over(in_order)})
        .where((F.col("__before") == F.col("step") - 1) & ~F.col("based_on").eqNullSafe(F.col("__prev")))
        .select("root", F.lit(None).cast("bigint").alias("seq"), F.col("chain_label").alias("path"), F.lit("step_link").alias("check"))
    )
    parent_order = commits.where(F.col("parent_seq") >= F.col("seq")).select(
        "root", "seq", F.lit(None).cast("string").alias("path"), F.lit("parent_order").alias("check")
    )
    tags = refs.where(F.col("ref_type") == "tag").groupBy("root", F.col("name").alias("reference")).agg(F.count("*").alias("__tags"))
    tag_count = (
        commits.where(F.col("seq") > 0)
        .groupBy("root", "reference")
        .agg(F.min("seq").alias("seq"))
        .join(tags, ["root", "reference"], "full")
        .where(F.coalesce("__tags", F.lit(0)) != 1)
        .select("root", "seq", F.col("reference").alias("path"), F.lit("tag_count").alias("check"))
    )
    child = _to_compare(commits.where(F.col("parent_seq").isNotNull()).select("root", "seq", "parent_seq"), files, changes)
    inherited = child.join(
        files.select("root", F.col("seq").alias("parent_seq"), "path", F.col("blob_id").alias("__base")),
        ["root", "parent_seq"],
    ).select("root", "seq", "path", "__base")
    applied = (
        inherited.join(changes.select("root", "seq", "path", "change", "new_blob_id"), ["root", "seq", "path"], "full")
        .select(
            "root",
            "seq",
            "path",
            F.when(F.col("change").isNull(), F.col("__base"))
            .when(F.col("change") == "D", F.lit(None).cast("string"))
            .otherwise(F.col("new_blob_id"))
            .alias("__expected"),
        )
        .where(F.col("__expected").isNotNull())
    )
    actual = files.join(child.select("root", "seq"), ["root", "seq"]).select("root", "seq", "path", F.col("blob_id").alias("__actual"))
    replay = (
        applied.join(actual, ["root", "seq", "path"], "full")
        .where(~F.col("__expected").eqNullSafe(F.col("__actual")))
        .select("root", "seq", "path", F.lit("replay").alias("check"))
    )
    return step_link.unionByName(parent_order).unionByName(tag_count).unionByName(replay)
