"""Decoded workbook rows → named registry fields.

A decoded workbook arrives as one row per sheet row: ``file, sheet_no, sheet,
row_no, cells``. On the first sheet, rows 0-4 are a banner, row 5 is the
header and data rows follow. Only the first 18 columns are read.

Header names are resolved per file, so files whose columns are in another
order, or that lack a column, are read correctly: each output column takes the
cell at the position of its header name in that file.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stemma.context import materialize
from stemma.sources.xlsx import read_workbook
from stemma.workers import ship_by_value

HEADER_ROW = 5
MAX_COLS = 18

# Header names with a column name of their own; any other header name becomes
# its lower-cased text with spaces replaced by underscores.
NAMED_HEADERS = {
    "Software P/N": "software_pn",
    "Préf": "prefix",
    "Number": "number",
    "Based On": "based_on",
    "Creation Date": "creation_date",
    "Archive Date": "archive_date",
    "Study Number": "study_number",
    "Expedition Date": "expedition_date",
}

# Registry fields produced for every file, in output order.
FIELD_COLUMNS = [
    "software_pn",
    "version",
    "prefix",
    "number",
    "target",
    "based_on",
    "creation_date",
    "author",
    "comments",
    "archive_date",
    "study_number",
    "expedition_date",
    "status",
    "platform",
    "language",
    "checksum",
    "supplier_code",
    "change_request",
    "validated_by",
    "remarks",
]

# Key-part columns of each registry kind, and the kinds' order in the union.
KEY_PARTS = {
    "coded": ["software_pn", "version"],
    "ct_coded": ["software_pn", "version"],
    "study": ["prefix", "number"],
}
KIND_RANK = {"coded": 0, "ct_coded": 1, "study": 2}

# Header names every workbook must have, per kind.
REQUIRED_KEY_HEADERS = {
    "coded": ["Software P/N", "Version"],
    "ct_coded": ["Software P/N", "Version"],
    "study": ["Préf", "Number"],
}
REQUIRED_COMMON_HEADERS = [
    "Target",
    "Based On",
    "Creation Date",
    "Author",
    "Comments",
    "Archive Date",
    "Study Number",
    "Expedition Date",
]


def kind_of(path: str | Column = "file") -> Column:
    """Registry kind of a file: the name of its parent folder."""
    p = F.col(path) if isinstance(path, str) else path
    return F.try_element_at(F.split(p, "/"), F.lit(-2))


def kind_rank(kind: str | Column = "kind") -> Column:
    k = F.col(kind) if isinstance(kind, str) else kind
    expr = None
    for name, rank in KIND_RANK.items():
        expr = (F.when(k == name, F.lit(rank)) if expr is None else expr.when(k == name, F.lit(rank)))
    return expr.cast("int")


def column_name_of_header(header: Column) -> Column:
    """The column a header name maps to."""
    expr = None
    for text, name in NAMED_HEADERS.items():
        expr = F.when(header == text, F.lit(name)) if expr is None else expr.when(header == text, F.lit(name))
    return expr.otherwise(F.lower(F.replace(header, F.lit(" "), F.lit("_"))))


def first_sheet(sheet_rows: DataFrame) -> DataFrame:
    """Rows of each workbook's first sheet, one per (file, row_no)."""
    return sheet_rows.where(F.col("sheet_no") == 0)


def header_rows(sheet_rows: DataFrame) -> DataFrame:
    """``file, header``: the first 18 cells of each file's header row."""
    return (
        first_sheet(sheet_rows)
        .where(F.col("row_no") == HEADER_ROW)
        .select("file", F.slice("cells", 1, MAX_COLS).alias("header"))
        .dropDuplicates(["file"])
    )


def header_positions(headers: DataFrame) -> DataFrame:
    """``file`` plus, per registry field, the 1-based cell position (0 if absent)."""
    names = F.transform("header", column_name_of_header)
    return headers.select(
        "file",
        *[F.array_position(names, F.lit(c)).cast("int").alias(f"__p_{c}") for c in FIELD_COLUMNS],
    )


def sheet_table(sheet_rows: DataFrame, headers: DataFrame | None = None, distinct: bool = True) -> DataFrame:
    """Named registry fields of every first-sheet data row.

    One row per data row (``row_no`` above the header row); ``kind`` is the
    file's parent folder. A blank cell is null; other text is kept exactly.
    A column whose name is absent from a file's header is null for that file.
    ``headers`` are the :func:`header_rows`, if the caller has stored them. Without
    ``distinct``, rows that were delivered twice are left to the caller.
    """
    data = first_sheet(sheet_rows).where(F.col("row_no") > HEADER_ROW).select("file", "row_no", "cells")
    if distinct:
        # repeats are rare, so rows are dealt out before they are compared, and while they are one column
        data = data.repartition("file", "row_no").dropDuplicates(["file", "row_no"])
    # stored, so that Spark can split the rows of a hot workbook when it joins them
    positions = materialize(header_positions(header_rows(sheet_rows) if headers is None else headers), "headers")
    joined = data.join(positions, "file", "left")
    fields = []
    for c in FIELD_COLUMNS:
        pos = F.col(f"__p_{c}")
        cell = F.when(pos > 0, F.get(F.col("cells"), pos - 1))
        fields.append(F.nullif(cell, F.lit("")).alias(c))
    return joined.select("file", "row_no", kind_of("file").alias("kind"), *fields)


def workbook_header_check(sheet_rows: DataFrame, count_rows: bool = True, headers: DataFrame | None = None) -> DataFrame:
    """One row per workbook: its kind, the required header names it lacks, its data rows, ok."""
    files = sheet_rows.select("file").distinct().withColumn("kind", kind_of("file"))
    headers = header_rows(sheet_rows) if headers is None else headers
    if count_rows:
        data_rows = (
            first_sheet(sheet_rows)
            .where(F.col("row_no") > HEADER_ROW)
            .groupBy("file")
            .agg(F.count_distinct("row_no").alias("data_rows"))
        )
    else:
        data_rows = files.select("file", F.lit(None).cast("bigint").alias("data_rows"))
    key_names = F.when(F.col("kind").isin("coded", "ct_coded"), F.array(*[F.lit(h) for h in REQUIRED_KEY_HEADERS["coded"]]))
    key_names = key_names.when(F.col("kind") == "study", F.array(*[F.lit(h) for h in REQUIRED_KEY_HEADERS["study"]]))
    required = F.concat(
        F.coalesce(key_names, F.array().cast("array<string>")),
        F.array(*[F.lit(h) for h in REQUIRED_COMMON_HEADERS]),
    )
    header = F.coalesce(F.col("header"), F.array().cast("array<string>"))
    missing = F.filter(required, lambda name: ~F.array_contains(header, name))
    return (
        files.join(headers, "file", "left")
        .join(data_rows, "file", "left")
        .select(
            "file",
            "kind",
            missing.alias("missing"),
            F.coalesce("data_rows", F.lit(0)).cast("bigint").alias("data_rows"),
        )
        .withColumn(
            "ok",
            F.coalesce(F.col("kind").isin(*KIND_RANK), F.lit(False)) & (F.size("missing") == 0),
        )
    )


def staged_sheet(sheet_rows: DataFrame) -> DataFrame:
    """Header and data rows of each first sheet, first 18 cells, for CSV staging."""
    return (
        first_sheet(sheet_rows)
        .where(F.col("row_no") >= HEADER_ROW)
        .select("file", "row_no", F.slice("cells", 1, MAX_COLS).alias("cells"))
        .dropDuplicates(["file", "row_no"])
    )


WORKBOOK_ROW_SCHEMA = T.StructType(
    [
        T.StructField("file", T.StringType(), False),
        T.StructField("sheet_no", T.IntegerType(), False),
        T.StructField("sheet", T.StringType(), True),
        T.StructField("row_no", T.LongType(), False),
        T.StructField("cells", T.ArrayType(T.StringType(), False), False),
    ]
)

Decoder = Callable[[bytes], Iterable[tuple[str, Iterable[list[str]]]]]


def workbook_scan(spark: SparkSession, path: str, decoder: Decoder = read_workbook, glob: str = "*.xls*") -> DataFrame:
    """Rows of cell texts of every workbook file below a folder (see :func:`decode_workbooks`)."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .load(path)
    )
    return decode_workbooks(files, decoder)


def decode_workbooks(files: DataFrame, decoder: Decoder = read_workbook, first_sheet_only: bool = False, batch_cells: int = 1 << 18) -> DataFrame:
    """Decode workbook files (``path, content``) into rows of cell texts, in parallel.

    ``decoder`` turns one workbook's bytes into ``(sheet_name, rows)`` pairs in
    sheet order, each row a list of cell texts; by default it reads ``.xlsx``
    files. Each file is decoded by one task, and rows leave it as they are read.
    """

    def decode(batches: Iterator) -> Iterator:
        import pyarrow as pa

        def sent(rows: list[tuple]) -> pa.RecordBatch:
            schema = _arrow_row_schema()
            return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

        out, held = [], 0
        for batch in batches:
            for file, content in zip(batch.column("file"), batch.column("content")):
                sheets = decoder(content.as_py())
                for sheet_no, (sheet, rows) in enumerate(islice(sheets, 1) if first_sheet_only else sheets):
                    for row_no, cells in enumerate(rows):
                        out.append((file.as_py(), sheet_no, sheet, row_no, ["" if c is None else str(c) for c in cells]))
                        held += len(cells)
                        if held >= batch_cells:
                            yield sent(out)
                            out, held = [], 0
        if out:
            yield sent(out)

    return files.select(F.col("path").alias("file"), "content").mapInArrow(decode, WORKBOOK_ROW_SCHEMA)


def _arrow_row_schema():
    import pyarrow as pa

    return pa.schema(
        [
            ("file", pa.string()),
            ("sheet_no", pa.int32()),
            ("sheet", pa.string()),
            ("row_no", pa.int64()),
            ("cells", pa.list_(pa.string())),
        ]
    )


ship_by_value(__name__)
