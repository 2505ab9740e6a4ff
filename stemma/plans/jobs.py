"""Named jobs over a folder of input tables.

Every function here takes ``(spark, source_dir)``, where ``source_dir`` holds
``sheet_rows.parquet`` (decoded registry workbooks), ``csv_exports.parquet``
(registry exports as CSV text) and ``source_archives.parquet`` (the archive
folder as a table), and returns a DataFrame. Jobs that store tables return
what was stored, read back. Those with a parameter ``out`` keep their tables
there: a rerun replaces what readers of ``out`` see. Without it, and in all other
jobs, the tables go to a fresh folder of the session's shared checkpoint storage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stemma.context import materialize, scratch_folder
from stemma.functions.commits import DEFAULT_EMAIL_DOMAIN, chain_label
from stemma.functions.dates import parse_serial, serial_to_epoch
from stemma.functions.references import coded_reference, study_reference
from stemma.operators import comparisons as C
from stemma.operators import history as H
from stemma.operators import lineage as L
from stemma.operators import registry as R
from stemma.operators import reports as P
from stemma.plans.builds import new_run_id, publish, read_published, remove_superseded, run_folder
from stemma.plans.prepare import LineagePlan, plan_lineage
from stemma.plans.rebuild import HistoryPlan, select_chains
from stemma.sources import archives as Z
from stemma.sources import sheets
from stemma.sources.tables import CSV_EXPORTS, SHEET_ROWS, SOURCE_ARCHIVES, WORKBOOKS, read_table

HOT_ROOT = "Z9990000-A"


def _sheet_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, SHEET_ROWS)


def _archives(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, SOURCE_ARCHIVES)


def _lineage(spark: SparkSession, source_dir: str, **kw) -> LineagePlan:
    return plan_lineage(_sheet_rows(spark, source_dir), **kw)


def _chains(spark: SparkSession, source_dir: str, with_ids: bool = False) -> DataFrame:
    return _lineage(spark, source_dir, chain_fields_only=True, with_ids=with_ids).chains


def _first_steps(spark: SparkSession, source_dir: str) -> DataFrame:
    return _lineage(spark, source_dir, chain_fields_only=True, with_ids=False).first_steps


def _history(spark: SparkSession, source_dir: str, chains: DataFrame | None = None, **kw) -> HistoryPlan:
    """The history of all families, from whole ``chains`` if the caller has use for them."""
    return HistoryPlan(chains=chains or _first_steps(spark, source_dir), archives=_archives(spark, source_dir), **kw)


def _replace(spark: SparkSession, out: str, write: Callable[[str], object]) -> None:
    """Let ``write`` fill a new folder below ``out``, then put it in the place of what is there."""
    run = new_run_id()
    write(run_folder(out, run))
    publish(spark, out, run)
    remove_superseded(spark, out)


def _union(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.union_registries(sheets.sheet_table(_sheet_rows(spark, source_dir)))


def _filtered_with_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.assign_ids(R.target_filter(_union(spark, source_dir)))


# Sheets and registry ------------------------------------------------------


def workbook_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cell texts of every row on the first sheet of each workbook file."""
    return sheets.decode_workbooks(read_table(spark, source_dir, WORKBOOKS), first_sheet_only=True)


def sheet_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Named registry fields of every first-sheet data row."""
    return sheets.sheet_table(_sheet_rows(spark, source_dir))


def workbook_header_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per workbook: kind, missing required header names, data rows, ok."""
    return sheets.workbook_header_check(_sheet_rows(spark, source_dir))


def union_registries(spark: SparkSession, source_dir: str) -> DataFrame:
    """All registry kinds in one table with a common reference column."""
    rows = _sheet_rows(spark, source_dir)
    R.validate_workbooks(rows)
    return R.union_registries(sheets.sheet_table(rows))


def coded_reference_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reference of every coded and CT coded row."""
    table = sheets.sheet_table(_sheet_rows(spark, source_dir))
    return table.where(F.col("kind").isin("coded", "ct_coded")).select(
        "file", "row_no", coded_reference().alias("reference")
    )


def study_reference_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reference of every study row."""
    table = sheets.sheet_table(_sheet_rows(spark, source_dir))
    return table.where(F.col("kind") == "study").select(
        "file", "row_no", study_reference().alias("reference")
    )


def drop_key_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows with their reference and without the key-part columns."""
    return R.drop_key_parts(sheets.sheet_table(_sheet_rows(spark, source_dir)))


def target_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows whose target matches the default platform pattern."""
    return R.target_filter(_union(spark, source_dir)).select("file", "row_no", "kind", "reference", "target")


def row_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense source-order id of every kept row."""
    return _filtered_with_ids(spark, source_dir).select("file", "row_no", "id")


def recency_sort(spark: SparkSession, source_dir: str) -> DataFrame:
    """Position of every registry row, most recent date text first."""
    return R.recency_sort(_filtered_with_ids(spark, source_dir)).select("id", "pos", "creation_date")


def recency_sort_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    """Position of every registry row, largest serial date first."""
    ranked = R.recency_sort(_filtered_with_ids(spark, source_dir), numeric=True)
    return ranked.select("id", "pos", parse_serial("creation_date").alias("serial"))


def parse_serial_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Serial day number of every registry row's creation date."""
    return _filtered_with_ids(spark, source_dir).select(
        "id", "creation_date", parse_serial("creation_date").alias("serial")
    )


def serial_to_epoch_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Commit time of every registry row's creation date."""
    serial = parse_serial("creation_date")
    return _filtered_with_ids(spark, source_dir).select(
        "id", serial.alias("serial"), serial_to_epoch(serial).alias("commit_time")
    )


# Lineage ------------------------------------------------------------------


def prepare_lineage(
    spark: SparkSession, source_dir: str, out: str | None = None, pattern: str = R.DEFAULT_TARGET_PATTERN
) -> DataFrame:
    """Chains of every product; the registry, relation, roots and rejects are stored too."""
    from stemma.sources.stores import write_lineage

    plan = _lineage(spark, source_dir, pattern=pattern)
    out = out or scratch_folder(spark, "prepare_lineage")
    _replace(spark, out, lambda folder: write_lineage(plan, folder))
    return read_published(spark, out, "chains")


def republish_for_target(
    spark: SparkSession, source_dir: str, place: str | None = None, first: str = "SD CT", second: str = "OTHER"
) -> DataFrame:
    """Lineage tables for one target platform, put in the place of those for another."""
    place = place or scratch_folder(spark, "republish_for_target")
    prepare_lineage(spark, source_dir, place, first)
    return prepare_lineage(spark, source_dir, place, second)


def chain_tips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registry rows where a chain starts."""
    return _lineage(spark, source_dir).tips


def parent_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parent row of every registry row with a reference."""
    return _lineage(spark, source_dir).edges


def ancestor_walk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every row from each tip up to its root."""
    return _lineage(spark, source_dir).walk


def root_first_chains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Walks of two or more rows, root first."""
    return _lineage(spark, source_dir).chain_rows


def chain_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chain numbers in tip order."""
    return _lineage(spark, source_dir).chain_numbers


def chain_label_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Label of every chain."""
    chains = _chains(spark, source_dir)
    return chains.where(F.col("step") == 0).select("chain_no", "root", chain_label("root", "chain_no").alias("chain_label"))


def children_by_parent(spark: SparkSession, source_dir: str) -> DataFrame:
    """References of the rows based on each value."""
    return _lineage(spark, source_dir).relation


def distinct_roots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each root once with its first chain."""
    return _lineage(spark, source_dir).roots


def lineage_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows with a null reference or a looping lineage."""
    return _lineage(spark, source_dir).rejects


def link_registry_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Root, depth and source changes of every version of decoded sheets, CSV exports and workbook files."""
    from stemma.plans.combined import link_sources
    from stemma.sources.csv_text import csv_scan as scan

    exports = scan(_exports(spark, source_dir)).withColumnsRenamed({"path": "file", "record_no": "row_no"})
    # decoded once, since headers and rows are read apart
    decoded = materialize(workbook_scan(spark, source_dir), "workbook-rows")
    sources = {"sheet": sheet_table(spark, source_dir), "csv": exports, "workbook": sheets.sheet_table(decoded)}
    return link_sources(sources, scratch_folder(spark, "link_registry_sources"))


def orphan_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows whose based-on value names no registry row, with hints."""
    rows = _sheet_rows(spark, source_dir)
    plan = plan_lineage(rows)
    return P.orphan_versions(plan.registry, R.target_rejects(R.union_registries(sheets.sheet_table(rows))))


def repair_orphan_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parents found again for versions that misspelt them; the repaired registry, its chains
    and its rejects are stored."""
    from stemma.sources.stores import write_chains, write_table

    out = scratch_folder(spark, "repair_orphan_links")
    registry = write_table(R.repair_orphans(_lineage(spark, source_dir).registry), f"{out}/registry")
    plan = LineagePlan(registry=registry.drop("delivered_based_on"))
    write_chains(plan.chains, f"{out}/chains")
    write_table(plan.rejects, f"{out}/rejects")
    repaired = registry.where("delivered_based_on is not null")
    roots = registry.select(F.col("pos").alias("root_pos"), F.col("reference").alias("root"))
    # the jumps that the chains were built with lead the few repaired rows to their roots
    ends = L.roots_of(repaired.where("reference is not null"), plan.jumps).join(roots, "root_pos").select("pos", "root")
    return (
        repaired.join(ends, "pos", "left")
        .select(
            "id",
            "reference",
            F.col("delivered_based_on").alias("based_on"),
            F.col("based_on").alias("repaired_based_on"),
            "root",
        )
    )


def duplicate_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """References held by two or more registry rows."""
    return P.duplicate_references(_lineage(spark, source_dir).registry)


def unchained_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Why each registry row on no chain is left out."""
    plan = _lineage(spark, source_dir)
    return P.unchained_versions(plan.registry, plan.chains, plan.rejects, plan.tips, plan.edges)


def creation_date_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registry rows whose creation date cannot become a correct commit time (stored)."""
    from stemma.sources.stores import write_table

    quarantined = P.creation_date_quarantine(_lineage(spark, source_dir).registry)
    return write_table(quarantined, scratch_folder(spark, "creation_date_quarantine"))


def version_ancestry_closure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every ancestor and descendant pair with its distance."""
    return _lineage(spark, source_dir).closure()


def descendants_of_reference(spark: SparkSession, source_dir: str, reference: str = HOT_ROOT) -> DataFrame:
    """Every version derived from a reference (default: the hot product's root)."""
    return _lineage(spark, source_dir).descendants_of(reference)


def lineage_depth_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of chains of each length."""
    return P.lineage_depth_histogram(_chains(spark, source_dir))


def latest_version_per_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Most recent version and version count of every coded product."""
    return P.latest_version_per_product(_lineage(spark, source_dir, keep_key_parts=True).registry)


# History ------------------------------------------------------------------


def new_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Versions each family commits."""
    return H.new_versions(_first_steps(spark, source_dir))


def new_versions_substring(spark: SparkSession, source_dir: str) -> DataFrame:
    """Versions committed under the containment visited test."""
    return H.new_versions_substring(_chains(spark, source_dir))


def _fields(spark: SparkSession, source_dir: str, normalize: bool = False) -> DataFrame:
    chains = _first_steps(spark, source_dir)
    return H.commit_defaults(H.version_fields(chains, H.new_versions(chains)), normalize)


def commit_defaults(spark: SparkSession, source_dir: str) -> DataFrame:
    """Commit metadata with placeholders for missing values."""
    return _fields(spark, source_dir).select("root", "reference", "chain_no", "date_text", "author_name", "comment")


def commit_defaults_normalized(spark: SparkSession, source_dir: str, domain: str = DEFAULT_EMAIL_DOMAIN) -> DataFrame:
    """Commit metadata with the first-chain rules on every chain."""
    fields = H.with_author_email(_fields(spark, source_dir, normalize=True), domain, normalize=True)
    return fields.select("root", "reference", "comment", "author_email")


def commit_message_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Message of every commit."""
    from stemma.functions.commits import commit_message

    return _fields(spark, source_dir).select("root", "reference", commit_message("reference", "comment").alias("message"))


def author_email_job(spark: SparkSession, source_dir: str, domain: str = DEFAULT_EMAIL_DOMAIN) -> DataFrame:
    """Author email of every commit."""
    return H.with_author_email(_fields(spark, source_dir), domain).select("root", "reference", "author_email")


def branch_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Branch name and fork version of every chain with a new version."""
    chains = _first_steps(spark, source_dir)
    return H.branch_points(chains, H.new_versions(chains))


def initial_commit(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 'First init' commit of every family."""
    return H.initial_commits(_first_steps(spark, source_dir)).select(
        "root", "seq", "parent_seq", "message", "author_name", "author_email", "commit_time"
    )


def commit_graph(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every family's commits."""
    return H.commit_graph(_first_steps(spark, source_dir))


def history_refs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tags, heads and default branch of every family."""
    return H.history_refs(H.commit_graph(_first_steps(spark, source_dir)))


# Archives -----------------------------------------------------------------


def archive_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Files of the archive folder whose path names a ZIP archive."""
    return Z.archive_catalog(_archives(spark, source_dir))


def archive_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every member of every readable archive, with its bytes."""
    return Z.archive_entries(Z.expand_archives(_archives(spark, source_dir), keep_content=True))


def corrupt_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalogued files that do not read as ZIP archives (stored as a quarantine table)."""
    from stemma.sources.stores import write_table

    files = _archives(spark, source_dir)
    bad = Z.corrupt_archives(files, Z.expand_archives(files))
    return write_table(bad, scratch_folder(spark, "corrupt_archives"))


def _snapshots(spark: SparkSession, source_dir: str) -> HistoryPlan:
    empty = spark.createDataFrame([], "chain_no bigint, step bigint, root string, reference string")
    return HistoryPlan(chains=empty, archives=_archives(spark, source_dir))


def project_root(spark: SparkSession, source_dir: str) -> DataFrame:
    """Project folder of every archive."""
    return _snapshots(spark, source_dir).project_roots


def snapshot_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Files of each archive's project folder, relative to it."""
    return _snapshots(spark, source_dir).snapshot.drop("content", "text")


def ignore_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshot files the snapshot's own ignore rules keep."""
    return _snapshots(spark, source_dir).kept


def ignored_files_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshot files the ignore rules drop, with the deciding rule."""
    from stemma.operators.snapshots import ignored_files_report as report

    plan = _snapshots(spark, source_dir)
    return report(plan.snapshot, plan.rules)


def snapshot_digest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Content digest of every readable archive."""
    return _snapshots(spark, source_dir).digests


def identical_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archives whose kept file trees are identical."""
    return P.identical_snapshots(_snapshots(spark, source_dir).digests)


def blob_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct file content once (contents stored once too)."""
    from stemma.sources.stores import write_blob_store

    plan = _snapshots(spark, source_dir)
    write_blob_store(plan.archives, scratch_folder(spark, "blob_store"), plan.expanded, plan.kept)
    return P.blob_store(plan.kept)


def archive_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Own archive of every committed version (path contains the reference)."""
    return _history(spark, source_dir).own_archive


def archive_match_exact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Own archive of every committed version (exact file name)."""
    return _history(spark, source_dir, match="exact").own_archive


def archive_fill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive of every commit, inherited in replay order when it has none."""
    return _history(spark, source_dir).filled


def archive_fill_ancestor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive of every commit, inherited from the nearest ancestor when it has none."""
    return _history(spark, source_dir, inherit="ancestor").filled


def commit_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Files each commit holds."""
    return _history(spark, source_dir).files


def commit_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paths each commit adds, modifies or deletes."""
    return _history(spark, source_dir).changes


def renamed_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Files that a commit moved or renamed without changing them."""
    return C.renamed_files(materialize(_history(spark, source_dir).changes, "changes"))


def family_tree_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Git's tree id of every commit's files."""
    return _history(spark, source_dir).trees


def shared_family_contents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of families that hold identical files, and how much of each other they hold."""
    plan = _history(spark, source_dir)
    return C.shared_contents(plan.filled, plan.kept)


def branch_divergence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each branch parts from its family's first branch, and the versions each has alone."""
    return C.branch_divergence(materialize(H.commit_graph(_first_steps(spark, source_dir)), "commits"))


def line_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines each commit adds to and removes from every file it changes."""
    return _history(spark, source_dir).lines.changed()


def line_blame(spark: SparkSession, source_dir: str) -> DataFrame:
    """The version that introduced each line of every branch's latest files."""
    return _history(spark, source_dir).blame


def unmatched_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readable archives no committed version uses as its own."""
    plan = _history(spark, source_dir)
    return P.unmatched_archives(plan.readable, plan.own_archive)


# Rebuilt history and reports ------------------------------------------------


def rebuild_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Commits of every family; refs, files, changes and corrupt archives are stored too."""
    from stemma.sources.stores import write_history

    plan = _history(spark, source_dir)
    return write_history(plan, scratch_folder(spark, "rebuild_history")).commits


def refresh_history_with_new_archives(spark: SparkSession, source_dir: str, cut: str = "2015-01-01 00:00:00") -> DataFrame:
    """Commits whose archive changes when archive files changed at ``cut`` (UTC) or later are
    delivered after the others; the stored history follows."""
    from stemma.plans.refresh import deliver_archives, store_history

    plan = _history(spark, source_dir)
    files = plan.archives
    early = F.coalesce(F.unix_timestamp("modification_time") < F.unix_timestamp(F.to_timestamp(F.lit(f"{cut}+00:00"))), F.lit(False))
    plan.archives = files.where(early)
    out = scratch_folder(spark, "refresh_history_with_new_archives")
    store_history(plan, out)
    return deliver_archives(spark, files.where(~early), out)


def replay_family(spark: SparkSession, source_dir: str, selector: str = HOT_ROOT, seed: str | None = None) -> DataFrame:
    """History of the families whose chain labels contain ``selector``, from a seed archive.

    Without an explicit seed, the smallest readable archive path that
    contains the selector is used.
    """
    from stemma.sources.stores import write_history

    archives = _archives(spark, source_dir)
    lineage = _lineage(spark, source_dir, chain_fields_only=True, with_ids=False)
    chains = lineage.chains_among(lambda chains: select_chains(chains, selector))
    history = HistoryPlan(chains=chains, archives=archives, seed=seed, held_only=True)
    if seed is None:
        history.seed = history.readable.where(F.col("path").contains(selector)).agg(F.min("path")).first()[0]
    return write_history(history, scratch_folder(spark, "replay_family")).commits


def family_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chains, versions, branches, depth, time span and archive coverage per family."""
    plan = _history(spark, source_dir, _chains(spark, source_dir))
    return P.family_summary(plan.chains, plan.graph, plan.own_archive)


def archive_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Commits with their own, an inherited or no archive, per family."""
    return P.archive_coverage(_history(spark, source_dir).filled)


def changes_per_commit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Added, modified and deleted counts and file count of every commit."""
    plan = _history(spark, source_dir)
    return P.changes_per_commit(plan.graph, plan.changes, plan.filled, plan.digests)


def file_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each path of a family changed over its history."""
    return P.file_history(_history(spark, source_dir).changes)


def largest_blobs_top_k(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """Each family's k largest file contents."""
    return P.largest_blobs_top_k(_history(spark, source_dir).family_files, k)


def author_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Commits, families and time span of every author email."""
    return P.author_activity(H.commit_graph(_first_steps(spark, source_dir)))


def commit_time_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Commits dated before their parent commit."""
    return P.commit_time_anomalies(H.commit_graph(_first_steps(spark, source_dir)))


def history_consistency_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations of the laws a rebuilt history keeps; empty for a correct build."""
    plan = _history(spark, source_dir, _chains(spark, source_dir))
    files = materialize(plan.files, "files")  # read for the digests and for both sides of the comparison
    return P.history_consistency_check(plan.chains, plan.graph, plan.refs, files, plan.changes)


# CSV exports and staged files ----------------------------------------------


def _exports(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, CSV_EXPORTS)


def csv_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every record of every CSV registry export, by header name.

    Columns after ``expedition_date``, whatever their names, get the type that all
    their values have.
    """
    from stemma.sources.csv_text import CSV_SCAN_COLUMNS, csv_scan as scan, further_columns, with_inferred_types

    exports = _exports(spark, source_dir)
    records = scan(exports, further=further_columns(exports))
    return with_inferred_types(records, [c for c in records.columns if c not in CSV_SCAN_COLUMNS])


def csv_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inferred type and fill of every column of the CSV registry exports."""
    from stemma.sources.csv_text import column_profile

    return column_profile(_exports(spark, source_dir))


def registry_from_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sorted, filtered registry built from CSV exports."""
    from stemma.sources.csv_text import csv_scan as scan

    table = scan(_exports(spark, source_dir)).withColumnRenamed("path", "file").withColumnRenamed("record_no", "row_no")
    built = R.build_registry(table)
    return built.select(
        "id", "pos", F.col("file").alias("path"), F.col("row_no").alias("record_no"), "kind", "reference",
        "based_on", "creation_date", "target", "author", "comments", "study_number",
    )


def csv_sink(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sheet tables written as one CSV file per workbook, read back."""
    from stemma.sources.csv_files import read_sheet_csv, write_sheet_csv

    out = scratch_folder(spark, "csv_sink")
    write_sheet_csv(sheets.sheet_table(_sheet_rows(spark, source_dir)), out)
    return read_sheet_csv(spark, out)


def stage_workbooks_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """First sheets staged as CSV files (header and data rows, 18 columns), summarised from the files."""
    from stemma.sources.csv_files import read_staged_workbooks, write_staged_workbooks

    out = scratch_folder(spark, "stage_workbooks_csv")
    write_staged_workbooks(_sheet_rows(spark, source_dir), out)
    return read_staged_workbooks(spark, out)


# Stored tables ------------------------------------------------------------


def parquet_sink(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """The sorted registry and the relation table stored; the registry read back."""
    from stemma.plans.prepare import REGISTRY_COLUMNS
    from stemma.sources.stores import write_registry_and_relation

    plan = _lineage(spark, source_dir)
    out = out or scratch_folder(spark, "parquet_sink")
    _replace(spark, out, lambda folder: write_registry_and_relation(plan, folder))
    return read_published(spark, out, "registry").select(*REGISTRY_COLUMNS)


def chain_sink(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Chains stored grouped by root; all of them read back."""
    from stemma.sources.stores import write_chains

    chains = _chains(spark, source_dir, with_ids=True)
    out = out or scratch_folder(spark, "chain_sink")
    _replace(spark, out, lambda folder: write_chains(chains, f"{folder}/chains"))
    return read_published(spark, out, "chains")


def chain_scan(spark: SparkSession, source_dir: str, text: str = HOT_ROOT) -> DataFrame:
    """Stored chains whose label contains ``text``."""
    from stemma.sources.stores import chain_scan as scan
    from stemma.sources.stores import write_chains

    out = scratch_folder(spark, "chain_scan")
    write_chains(_chains(spark, source_dir, with_ids=True), out)
    return scan(spark, out, text)


def root_list_sink(spark: SparkSession, source_dir: str) -> DataFrame:
    """The root list file, read back line by line."""
    from stemma.sources.stores import write_root_list

    return write_root_list(_lineage(spark, source_dir).roots, scratch_folder(spark, "root_list_sink"))


# Streams --------------------------------------------------------------------


def stream_registry_ingest(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Workbook rows ingested as a stream; the registry kept once all have arrived."""
    from stemma.sources.tables import table_path
    from stemma.streaming.ingest import publish_registry, read_ingested_registry, start_registry_ingest, stream_table

    out = scratch_folder(spark, "stream_registry_ingest")
    rows = stream_table(spark, table_path(source_dir, SHEET_ROWS), files_per_batch)
    start_registry_ingest(rows, out).awaitTermination()
    publish_registry(spark, out)
    return read_ingested_registry(spark, out)


def stream_archive_digests(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Archives expanded as a stream into one content id per file member."""
    from stemma.sources.tables import table_path
    from stemma.streaming.ingest import read_archive_digests, start_archive_digests, stream_table

    out = scratch_folder(spark, "stream_archive_digests")
    files = stream_table(spark, table_path(source_dir, SOURCE_ARCHIVES), files_per_batch)
    start_archive_digests(files, out).awaitTermination()
    return read_archive_digests(spark, out)


# Published builds -----------------------------------------------------------


def middle_workbook(sheet_rows: DataFrame) -> str:
    """The workbook file in the middle of all file names in sorted order."""
    from stemma.operators.ranking import global_row_index

    files = global_row_index(sheet_rows.select("file").distinct(), ["file"], "n")
    total = files.count()
    return files.where(F.col("n") == total // 2).first()["file"]


def refresh_with_new_exports(spark: SparkSession, source_dir: str, cut: str | None = None) -> DataFrame:
    """Lineage built from an earlier delivery, then refreshed after the later one.

    Workbooks whose file sorts before ``cut`` (by default the middle file
    name) arrive first and their tables are published; the rest arrive
    later and the published tables are replaced by the lineage over both.
    """
    from stemma.plans.builds import deliver_workbooks

    rows = _sheet_rows(spark, source_dir)
    cut = cut if cut is not None else middle_workbook(rows)
    out = scratch_folder(spark, "refresh_with_new_exports")
    deliver_workbooks(spark, rows.where(F.col("file") < cut), out, "earlier")
    deliver_workbooks(spark, rows.where(F.col("file") >= cut), out, "later")
    return read_published(spark, out, "chains")
