"""Streaming ingest of workbook rows and source archives.

Both jobs read their input table as a Structured Streaming file source, so
new files dropped into the input folder are picked up as they arrive, and
keep their progress in a checkpoint folder so that a restarted stream
resumes where it stopped.

* :func:`start_registry_ingest` lands every micro-batch of workbook rows
  once, keyed by batch id (a batch replayed after a restart finds itself
  already landed, so rows are never repeated). :func:`publish_registry` builds
  the filtered, sorted registry from everything landed so far. ``id`` and ``pos``
  are global ranks, so one new row can shift every later position: the registry
  is recomputed as a whole, once for many batches. Rows of a workbook may arrive in
  any order; its header row may come after its data rows.
* :func:`start_archive_digests` expands each arriving archive into one row
  per file member with its Git blob id, written by the exactly-once file
  sink.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stemma.context import default_partitions
from stemma.operators.registry import DEFAULT_TARGET_PATTERN, build_registry
from stemma.plans.prepare import REGISTRY_COLUMNS
from stemma.sources import archives as Z
from stemma.sources.sheets import sheet_table
from stemma.plans.builds import new_run_id, publish, read_published, run_folder
from stemma.sources.stores import complete_attempts, write_table


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_table(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """A streaming DataFrame over the Parquet table at ``path``.

    ``path`` is a folder of Parquet files (new files are picked up as they
    arrive) or a single Parquet file, streamed from its folder through a
    file-name filter. The schema is taken from the files already present.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if _is_dir(spark, path):
        return reader.parquet(path)
    folder, name = os.path.split(path.rstrip("/"))
    return reader.option("pathGlobFilter", name).parquet(folder)


def _lander(out: str):
    landing = f"{out}/landing"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        key = f"{batch_id:012d}"
        if key not in complete_attempts(batch.sparkSession, landing):
            batch.write.parquet(f"{landing}/{key}/{new_run_id()}")

    return on_batch


def publish_registry(spark: SparkSession, out: str, pattern: str = DEFAULT_TARGET_PATTERN) -> None:
    """Build the filtered, sorted registry from all rows landed at ``out`` and publish it.

    Call it when a stream has stopped, or at intervals while it runs. After a
    stop before or during this step, calling it again misses nothing.
    """
    base = out.rstrip("/")
    landed = spark.read.parquet(*sorted(complete_attempts(spark, f"{base}/landing").values()))
    registry = build_registry(sheet_table(landed), pattern).select(*REGISTRY_COLUMNS)
    run_id = new_run_id()
    write_table(registry.repartitionByRange("pos").sortWithinPartitions("pos"), f"{run_folder(base, run_id)}/registry")
    publish(spark, base, run_id)


def start_registry_ingest(
    rows: DataFrame,
    out: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start ingesting the streaming workbook rows ``rows`` into ``out``.

    ``out`` receives ``landing`` (rows by batch) and ``_progress`` (the stream
    checkpoint); ``publish_registry`` makes the registry of them. With
    ``available_now`` the query processes what has arrived and stops;
    otherwise it keeps running until stopped.
    """
    base = out.rstrip("/")
    writer = (
        rows.writeStream.foreachBatch(_lander(base))
        .option("checkpointLocation", f"{base}/_progress/registry")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_ingested_registry(spark: SparkSession, out: str) -> DataFrame:
    """The registry last published at ``out``."""
    return read_published(spark, out, "registry").select(*REGISTRY_COLUMNS)


ARCHIVE_DIGEST_COLUMNS = ["archive", "entry_path", "size", "blob_id"]


def archive_digest_rows(archive_files: DataFrame) -> DataFrame:
    """``archive, entry_path, size, blob_id`` of every file member of every readable archive.

    Archives are dealt out first: those of one batch may lie in a single file, which
    one task would expand alone.
    """
    n = default_partitions(archive_files.sparkSession)
    expanded = Z.expand_archives(archive_files.repartition(n, "path"))
    return (
        Z.members(expanded)
        .where(~F.col("is_dir"))
        .select(*ARCHIVE_DIGEST_COLUMNS)
    )


def start_archive_digests(archive_files: DataFrame, out: str, available_now: bool = True) -> StreamingQuery:
    """Start expanding the streaming archive table ``archive_files`` into ``out``.

    The file sink commits each batch's files in its own log, so a restart
    neither loses nor repeats members.
    """
    base = out.rstrip("/")
    writer = (
        archive_digest_rows(archive_files)
        .writeStream.format("parquet")
        .option("path", f"{base}/digests")
        .option("checkpointLocation", f"{base}/_progress/digests")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_archive_digests(spark: SparkSession, out: str) -> DataFrame:
    """The members an archive digest stream has committed at ``out``."""
    return spark.read.parquet(f"{out.rstrip('/')}/digests").select(*ARCHIVE_DIGEST_COLUMNS)
