"""Stored outputs: registry, relation, chains, root list, history tables.

Every table is written to a new location: writers refuse a path that
already holds data, so nothing stored earlier is ever deleted or changed.
Spark's committer marks a finished write with a ``_SUCCESS`` file, and
:func:`read_stored` refuses a table without it, so a write stopped half-way
is never read. Replacing a set of tables is done by writing them into a fresh
run folder and publishing it (see :mod:`stemma.plans.builds`).

Chains are stored partitioned by a hash bucket of the root and sorted by
``root, chain_no, step`` inside each bucket, so reading one root lists one
bucket folder and skips row groups by their ``root`` statistics. ``root``
stays a data column, so roots that look numeric (``007``) keep their text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stemma.context import default_partitions, materialize
from stemma.operators.lineage import CHAIN_COLUMNS
from stemma.operators.ranking import global_row_index

ROOT_BUCKETS = 256


def _fs_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def complete_attempts(spark: SparkSession, folder: str) -> dict[str, str]:
    """For every key folder under ``folder``, the path of its first finished attempt.

    Data that must land exactly once (a delivery, a stream batch) is written
    to ``<folder>/<key>/<attempt>``; a stopped write leaves an attempt without
    ``_SUCCESS``, which is never read, and a retry writes a new attempt.
    Only folder names are listed, on the driver.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found: dict[str, str] = {}
    if not fs.exists(hpath):
        return found
    for key in fs.listStatus(hpath):
        if not key.isDirectory():
            continue
        attempts = sorted(a.getPath().toString() for a in fs.listStatus(key.getPath()) if a.isDirectory())
        for attempt in attempts:
            if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{attempt}/_SUCCESS")):
                found[key.getPath().getName()] = attempt
                break
    return found


def is_stored(spark: SparkSession, path: str) -> bool:
    """Whether a table's write has finished there."""
    return _fs_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored Parquet table; fail if its write did not finish."""
    if not _fs_exists(spark, f"{path.rstrip('/')}/_SUCCESS"):
        raise FileNotFoundError(f"no finished table at {path}")
    return spark.read.parquet(path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` as a new table at ``path`` and return it read back."""
    df.write.mode("errorifexists").parquet(path)
    return read_stored(df.sparkSession, path)


def root_bucket(root: str = "root", buckets: int = ROOT_BUCKETS):
    """Storage bucket of a root: ``pmod(xxhash64(root), buckets)``."""
    return F.pmod(F.xxhash64(F.col(root)), F.lit(buckets)).cast("int")


def write_chains(chains: DataFrame, path: str, buckets: int = ROOT_BUCKETS) -> DataFrame:
    """Store chains grouped by root bucket, ordered by root, chain and step.

    Range partitioning on ``(bucket, root, chain_no, step)`` spreads a huge
    family over several tasks while each file stays sorted.
    """
    spark = chains.sparkSession
    order = ["root_bucket", "root", "chain_no", "step"]
    (
        chains.withColumn("root_bucket", root_bucket("root", buckets))
        .repartitionByRange(default_partitions(spark), *order)
        .sortWithinPartitions(*order)
        .write.mode("errorifexists")
        .partitionBy("root_bucket")
        .parquet(path)
    )
    return read_chains(spark, path)


def read_chains(spark: SparkSession, path: str, root: str | None = None, buckets: int = ROOT_BUCKETS) -> DataFrame:
    """Stored chains, all roots, or only those of ``root`` (one bucket folder is read)."""
    stored = read_stored(spark, path)
    if root is not None:
        bucket = spark.range(1).select(root_bucket_of_literal(root, buckets)).first()[0]
        stored = stored.where((F.col("root_bucket") == bucket) & (F.col("root") == root))
    return stored.select(*CHAIN_COLUMNS)


def root_bucket_of_literal(root: str, buckets: int = ROOT_BUCKETS):
    return F.pmod(F.xxhash64(F.lit(root)), F.lit(buckets)).cast("int")


def chain_scan(spark: SparkSession, path: str, text: str) -> DataFrame:
    """Stored chain rows whose ``chain_label`` contains ``text`` (case-sensitive)."""
    return read_chains(spark, path).where(F.col("chain_label").contains(text))


_CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_root_list(roots: DataFrame, path: str) -> DataFrame:
    """One-column CSV of roots without header, in first-seen order; returns it read back.

    Sorting and writing are spread over tasks: each part file holds a range of the
    order, and the part files in the order of their names are the list.
    """
    spark = roots.sparkSession
    (
        roots.repartitionByRange(default_partitions(spark), "first_chain_no")
        .sortWithinPartitions("first_chain_no")
        .select("root")
        .write.mode("errorifexists")
        .options(**_CSV_OPTIONS)
        .csv(path)
    )
    return read_root_list(spark, path)


def read_root_list(spark: SparkSession, path: str) -> DataFrame:
    """``line_no, root`` of a stored root list."""
    read_stored_marker(spark, path)
    lines = (
        spark.read.options(**_CSV_OPTIONS)
        .option("multiLine", "true")  # also keeps each file in one task, in its order
        .schema(T.StructType([T.StructField("root", T.StringType())]))
        .csv(path)
        .select("root", F.col("_metadata.file_name").alias("__file"), F.monotonically_increasing_id().alias("__order"))
    )
    return global_row_index(lines, ["__file", "__order"], "line_no").select("line_no", "root")


def read_stored_marker(spark: SparkSession, path: str) -> None:
    if not _fs_exists(spark, f"{path.rstrip('/')}/_SUCCESS"):
        raise FileNotFoundError(f"no finished table at {path}")


@dataclass
class StoredLineage:
    registry: DataFrame
    relation: DataFrame
    chains: DataFrame
    roots: DataFrame
    rejects: DataFrame


def write_registry_and_relation(plan, out: str) -> tuple[DataFrame, DataFrame]:
    """Store the registry sorted by ``pos`` (all columns) and the relation table."""
    base = out.rstrip("/")
    spark = plan.registry.sparkSession
    registry = plan.registry.drop("source_rank")
    registry = registry.repartitionByRange(default_partitions(spark), "pos").sortWithinPartitions("pos")
    return (
        write_table(registry, f"{base}/registry"),
        write_table(plan.relation, f"{base}/relation"),
    )


def write_lineage(plan, out: str) -> StoredLineage:
    """Store the registry (sorted by ``pos``), relation, chains, root list and rejects."""
    base = out.rstrip("/")
    registry, relation = write_registry_and_relation(plan, base)
    return StoredLineage(
        registry=registry,
        relation=relation,
        chains=write_chains(plan.chains, f"{base}/chains"),
        roots=write_root_list(plan.roots, f"{base}/roots"),
        rejects=write_table(plan.rejects, f"{base}/rejects"),
    )


@dataclass
class StoredHistory:
    commits: DataFrame
    refs: DataFrame
    files: DataFrame
    changes: DataFrame
    corrupt: DataFrame


def write_history(plan, out: str) -> StoredHistory:
    """Store commits, refs, files (with blob ids), changes and the corrupt-archive list."""
    base = out.rstrip("/")
    return StoredHistory(
        commits=write_table(plan.commits, f"{base}/commits"),
        refs=write_table(plan.refs, f"{base}/refs"),
        files=write_table(plan.files, f"{base}/files"),
        changes=write_table(plan.changes, f"{base}/changes"),
        corrupt=write_table(plan.corrupt, f"{base}/corrupt_archives"),
    )


def write_blob_store(archives: DataFrame, path: str, expanded: DataFrame | None = None, kept: DataFrame | None = None) -> DataFrame:
    """Store each distinct kept file content once: ``blob_id, size, content``.

    ``expanded`` and ``kept`` are the archives' members and kept files, if the caller has stored them.
    """
    from stemma.operators.snapshots import ignore_filter, project_root, snapshot_paths
    from stemma.sources.archives import expand_archives, members, read_blobs

    if expanded is None:
        expanded = materialize(expand_archives(archives), "members")
    if kept is None:
        files = members(expanded)
        kept = ignore_filter(snapshot_paths(files, project_root(files)))
    blobs = read_blobs(archives, expanded, kept, lambda data: (len(data), data), "size long, content binary")
    return write_table(blobs, path)
