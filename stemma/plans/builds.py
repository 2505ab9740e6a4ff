"""Restartable, published builds of the lineage and history tables.

A build writes every table into a new run folder below its output folder
(``<out>/runs/<run id>/...``) and, only once every table is complete, adds a
marker ``<out>/published/<run id>``. Readers take the newest published run.
So a build stopped at any point publishes nothing: its run folder is never
read, and a rerun writes a complete new one. Nothing stored by an earlier
run is modified, so readers of the previous build are never disturbed
mid-read. :func:`remove_superseded` deletes older runs, but only those that this
very process wrote; folders of earlier processes are left to whoever operates
the storage, and no reader here looks at them.

Run ids start with the UTC time in microseconds, so they sort in the order
builds started.

:func:`deliver_workbooks` adds a delivery of workbook rows to a landing area
(``<out>/landing/<delivery>/<attempt>``) and rebuilds the lineage over everything landed.
``id``, ``pos`` and ``chain_no`` are global ranks, so a new workbook can
renumber every table: the rebuild is complete, not a patch, and yields the
same tables as one build over all deliveries.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stemma.plans.prepare import plan_lineage
from stemma.plans.rebuild import HistoryPlan
from stemma.sources.stores import complete_attempts, read_chains, read_stored, write_history, write_lineage


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


_own_runs: set[str] = set()


def new_run_id() -> str:
    run_id = f"{int(time.time() * 1_000_000):017d}-{uuid.uuid4().hex[:8]}"
    _own_runs.add(run_id)
    return run_id


def run_folder(out: str, run_id: str) -> str:
    return f"{out.rstrip('/')}/runs/{run_id}"


def publish(spark: SparkSession, out: str, run_id: str) -> None:
    """Mark run ``run_id`` of ``out`` as complete (an atomic file creation)."""
    hpath, fs = _fs(spark, f"{out.rstrip('/')}/published/{run_id}")
    fs.create(hpath, False).close()


def published_runs(spark: SparkSession, out: str) -> list[str]:
    """Ids of the published runs of ``out``, oldest first."""
    hpath, fs = _fs(spark, f"{out.rstrip('/')}/published")
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


def remove_superseded(spark: SparkSession, out: str) -> None:
    """Delete all but the newest published run of ``out``, as far as this process wrote them."""
    for run_id in published_runs(spark, out)[:-1]:
        if run_id in _own_runs:
            # the marker first: a run without its tables must not look published
            for path in (f"{out.rstrip('/')}/published/{run_id}", run_folder(out, run_id)):
                hpath, fs = _fs(spark, path)
                fs.delete(hpath, True)


def current_run(spark: SparkSession, out: str) -> str:
    """The folder of the newest published run of ``out``."""
    runs = published_runs(spark, out)
    if not runs:
        raise FileNotFoundError(f"no published build at {out}")
    return run_folder(out, runs[-1])


def read_published(spark: SparkSession, out: str, table: str) -> DataFrame:
    """Table ``table`` of the newest published build of ``out``."""
    run = current_run(spark, out)
    if table == "chains":
        return read_chains(spark, f"{run}/chains")
    if table == "roots":
        from stemma.sources.stores import read_root_list

        return read_root_list(spark, f"{run}/roots")
    return read_stored(spark, f"{run}/{table}")


@dataclass
class Build:
    out: str
    run_id: str

    @property
    def folder(self) -> str:
        return run_folder(self.out, self.run_id)


def build_all(
    spark: SparkSession,
    sheet_rows: DataFrame,
    archives: DataFrame | None,
    out: str,
    **history_options,
) -> Build:
    """Write and publish the lineage tables and, given ``archives``, the history tables.

    ``history_options`` are passed to :class:`HistoryPlan` (seed, match,
    inherit, domain, normalize).
    """
    build = Build(out, new_run_id())
    lineage = plan_lineage(sheet_rows)
    write_lineage(lineage, build.folder)
    if archives is not None:
        history = HistoryPlan(chains=lineage.first_steps, archives=archives, **history_options)
        write_history(history, build.folder)
    publish(spark, out, build.run_id)
    return build


def deliver_workbooks(spark: SparkSession, rows: DataFrame, out: str, delivery: str) -> Build:
    """Land delivery ``delivery`` of workbook rows and publish the lineage over all deliveries.

    Delivering the same name again (say, after a stop) lands nothing new, so
    retries never double rows; a stopped landing write leaves an incomplete
    attempt that is never read.
    """
    landing = f"{out.rstrip('/')}/landing"
    if delivery not in complete_attempts(spark, landing):
        rows.write.parquet(f"{landing}/{delivery}/{new_run_id()}")
    landed = spark.read.parquet(*sorted(complete_attempts(spark, landing).values()))
    return build_all(spark, landed, None, out)
