"""Shared storage for intermediate results.

Iterative jobs (pointer doubling, global ranking) cut their lineage by writing
to reliable storage: the folder the cluster names in ``spark.checkpoint.dir``,
or, where that is not set, a folder below the session's warehouse, which the
executors share as well.
"""

from __future__ import annotations

import itertools
import threading
import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession

_lock = threading.Lock()
_counter = itertools.count()
_run_folders: dict[int, str] = {}
_stored: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def _configured_dir(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def checkpoint_root(spark: SparkSession) -> str:
    """The reliable checkpoint folder of this Spark context, set up if needed."""
    with _lock:
        found = _configured_dir(spark)
        if found:
            return found
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        spark.sparkContext.setCheckpointDir(f"{warehouse}/_checkpoints")
        return spark.sparkContext.getCheckpointDir()


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the checkpoint root for one intermediate table."""
    root = checkpoint_root(spark)
    key = id(spark.sparkContext._jsc)
    with _lock:
        base = _run_folders.get(key)
        if base is None:
            base = f"{root.rstrip('/')}/stemma-{uuid.uuid4().hex[:12]}"
            _run_folders[key] = base
        n = next(_counter)
    return f"{base}/{name}-{n:05d}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to shared storage and read it back.

    This cuts the logical plan (so iterative jobs do not grow it without
    bound), survives the loss of executors, and gives the optimizer real
    size statistics instead of compounded estimates.
    """
    path = scratch_folder(df.sparkSession, name)
    df.write.parquet(path)
    table = df.sparkSession.read.parquet(path)
    with _lock:
        _stored[table] = path
    return table


def release(*tables: DataFrame) -> None:
    """Delete what ``materialize`` wrote for these tables.

    For large tables that only fed others, once those are stored themselves.
    Tables that ``materialize`` did not return are left alone.
    """
    for table in tables:
        with _lock:
            path = _stored.pop(table, None)
        if path:
            sc = table.sparkSession.sparkContext
            folder = sc._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(sc._jsc.hadoopConfiguration()).delete(folder, True)


def default_partitions(spark: SparkSession) -> int:
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
