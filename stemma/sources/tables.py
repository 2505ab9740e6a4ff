"""Input tables stored as Parquet in one folder, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SHEET_ROWS = "sheet_rows"
CSV_EXPORTS = "csv_exports"
SOURCE_ARCHIVES = "source_archives"
WORKBOOKS = "workbooks"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(table_path(folder, name))
