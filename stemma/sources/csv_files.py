"""Writing registry sheets as CSV files, one per workbook, and reading them back.

Files are written with Spark's CSV writer, partitioned by workbook (all rows
of a workbook are hash-partitioned to one task, so each workbook becomes one
file), with RFC 4180 quoting and no trimming of white space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stemma.sources.csv_text import csv_headers, csv_records
from stemma.sources.sheets import FIELD_COLUMNS, kind_of, staged_sheet

CSV_WRITE_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_READ_OPTIONS = {**CSV_WRITE_OPTIONS, "multiLine": "true"}


def write_sheet_csv(table: DataFrame, path: str) -> None:
    """One CSV file with a header line per workbook of a sheet table, records by ``row_no``.

    Null fields are written empty and empty text as ``""``, so both survive.
    """
    columns = ["row_no", *FIELD_COLUMNS]
    (
        table.select("file", *columns)
        .repartition("file")
        .sortWithinPartitions("file", "row_no")
        .write.mode("errorifexists")
        .partitionBy("file")
        .options(**CSV_WRITE_OPTIONS)
        .option("header", "true")
        .csv(path)
    )


def read_sheet_csv(spark: SparkSession, path: str) -> DataFrame:
    """The stored sheet tables: ``file, row_no, kind`` and the registry fields."""
    schema = T.StructType(
        [T.StructField("row_no", T.LongType())]
        + [T.StructField(c, T.StringType()) for c in FIELD_COLUMNS]
        + [T.StructField("file", T.StringType())]
    )
    stored = spark.read.options(**CSV_READ_OPTIONS).option("header", "true").schema(schema).csv(path)
    return stored.select("file", "row_no", kind_of("file").alias("kind"), *FIELD_COLUMNS)


def _csv_line(cells: str) -> Column:
    """A CSV record of cell texts, quoted where they need it."""

    def field(text: Column) -> Column:
        quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
        return F.when(text.rlike('[",\\r\\n]'), quoted).otherwise(text)

    return F.array_join(F.transform(cells, field), ",")


def write_staged_workbooks(sheet_rows: DataFrame, path: str) -> None:
    """Header and data rows of each first sheet, first 18 cells, as one CSV per workbook.

    Cells are written unchanged, as many as a row has; blank cells become empty fields.
    """
    (
        staged_sheet(sheet_rows)
        .repartition("file")
        .sortWithinPartitions("file", "row_no")
        .select("file", _csv_line("cells").alias("value"))
        .write.mode("errorifexists")
        .partitionBy("file")
        .text(path)
    )


def read_staged_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """``file, header, data_rows`` of every staged workbook, read back as text."""
    files = (
        spark.read.text(path, wholetext=True)
        .select("file", F.col("value").alias("content"), F.col("_metadata.file_path").alias("path"))
    )
    headers = csv_headers(files).join(files.select("path", "file"), "path")
    counts = csv_records(files).groupBy("path").agg(F.count("*").alias("data_rows"))
    return headers.join(counts, "path", "left").select(
        "file", "header", F.coalesce("data_rows", F.lit(0)).cast("bigint").alias("data_rows")
    )
