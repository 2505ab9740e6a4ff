"""Registry exports as CSV text.

Exports arrive as whole files (``path, content``; for files on disk
``spark.read.text(folder, wholetext=True)`` gives the same shape, see
:func:`read_text_files`). Each file has its own header line, and files of one
kind may order or omit columns differently, so a single ``spark.read.csv``
schema does not fit. Instead every file's text is split into records and
fields with JVM regular expressions (RFC 4180 quoting: quoted fields may
hold commas, doubled quotes and line breaks; LF or CRLF ends a record), and
each output column takes the field at its header name's position in that
file. Header and records live in the same row, so no join is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stemma.functions.dates import SERIAL_NUMBER_PATTERN
from stemma.sources.sheets import FIELD_COLUMNS, column_name_of_header, kind_of

# One field: quoted (doubled quotes inside) or unquoted. Possessive
# quantifiers keep long fields from deep regex backtracking.
FIELD_PATTERN = '(?:"[^"]*+(?:""[^"]*+)*+"|[^,"\\r\\n]*+)'
# One record and its line end (or the end of the text).
RECORD_PATTERN = "(" + FIELD_PATTERN + "(?:," + FIELD_PATTERN + ")*+)(?:\\r?\\n|\\z)"
# A field with the comma before it; a record gets one in front, so that an empty
# first field counts.
FIELD_IN_RECORD = ",(" + FIELD_PATTERN + ")"

# Columns read as integers; every other column stays text exactly as written.
INTEGER_COLUMNS = ["prefix", "number"]

CSV_SCAN_COLUMNS = [
    "path",
    "record_no",
    "kind",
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
]


def read_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """``path, content``: every file below ``folder`` as one row of text."""
    return (
        spark.read.option("recursiveFileLookup", "true")
        .text(folder, wholetext=True)
        .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("content"))
    )


def unquote(field: Column) -> Column:
    """Field text without its quotes (doubled quotes made single); empty is null."""
    quoted = field.startswith('"')
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - F.lit(2)), F.lit('""'), F.lit('"'))
    value = F.when(quoted, inner).otherwise(field)
    return F.nullif(value, F.lit(""))


def split_fields(record: Column) -> Column:
    """Array of a record's field texts (null for empty fields)."""
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_IN_RECORD), 1), unquote)


def csv_records(files: DataFrame) -> DataFrame:
    """``path, header, record_no, fields``: every data record of every file, from 0."""
    records = F.filter(F.regexp_extract_all("content", F.lit(RECORD_PATTERN), 1), lambda r: r != "")
    with_records = files.select("path", records.alias("__recs"))
    return with_records.select(
        "path",
        split_fields(F.element_at("__recs", 1)).alias("header"),
        F.posexplode(F.slice("__recs", 2, F.greatest(F.size("__recs") - 1, F.lit(0)))).alias("record_no", "__rec"),
    ).select("path", "header", F.col("record_no").cast("bigint").alias("record_no"), split_fields(F.col("__rec")).alias("fields"))


def csv_headers(files: DataFrame) -> DataFrame:
    """``path, header``: the header fields of every file (blank names as ``''``)."""
    first = F.regexp_extract(F.col("content"), RECORD_PATTERN, 1)
    return files.select(
        "path", F.transform(split_fields(first), lambda h: F.coalesce(h, F.lit(""))).alias("header")
    )


def further_columns(files: DataFrame) -> list[str]:
    """Columns for header names of the files that are no registry fields, in sorted order.

    Names are collected, not records: one for each different header.
    """
    taken = {*FIELD_COLUMNS, ""}
    names = csv_headers(files).select(F.explode(F.transform("header", column_name_of_header)).alias("name")).distinct()
    return sorted(r["name"] for r in names.collect() if r["name"] not in taken)


def csv_scan(files: DataFrame, text_columns: list[str] | None = None, further: Sequence[str] = ()) -> DataFrame:
    """Registry fields of every record of every export file, and ``further`` columns.

    ``kind`` is the file's parent folder. ``prefix`` and ``number`` are read
    as 64-bit integers (text that is not an integer fails the job); all other
    columns are kept as the exact text written, so ``007`` and ``' 44000 '``
    stay. A column missing from a file's header is null there; a header-only
    file gives no rows. A further column named like one of the first three gets
    an underscore at its end.
    """
    integers = [c for c in INTEGER_COLUMNS if not text_columns or c not in text_columns]
    rows = csv_records(files)
    names = F.transform("header", lambda h: column_name_of_header(F.coalesce(h, F.lit(""))))
    fields = []
    for c in [*FIELD_COLUMNS, *further]:
        pos = F.array_position(names, F.lit(c))
        value = F.when(pos > 0, F.get(F.col("fields"), (pos - 1).cast("int")))
        name = f"{c}_" if c in ("path", "record_no", "kind") else c
        fields.append((value.cast("bigint") if c in integers else value).alias(name))
    return rows.select("path", "record_no", kind_of("path").alias("kind"), *fields)


def with_inferred_types(records: DataFrame, columns: list[str]) -> DataFrame:
    """Text columns as integers or decimals where every value reads as one.

    A column stays text if one value would print differently, such as ``007``,
    or if it has no values.
    """
    kinds = ["bigint", "double"]

    def same(c: str, kind: str) -> Column:
        again = F.col(c).try_cast(kind).cast("string")
        return F.bool_and(F.when(F.col(c).isNotNull(), F.coalesce(again == F.col(c), F.lit(False))))

    fits = records.agg(*(same(c, kind).alias(f"{c} {kind}") for c in columns for kind in kinds)).first()
    chosen = {c: next((kind for kind in kinds if fits[f"{c} {kind}"]), "string") for c in columns}
    return records.withColumns({c: F.col(c).cast(kind) for c, kind in chosen.items()})


# Columns that stay text whatever their values look like.
TEXT_HEADERS = ["Creation Date", "Archive Date", "Study Number", "Expedition Date"]


def column_profile(files: DataFrame) -> DataFrame:
    """``kind, column_name, inferred_type, records, filled, distinct_values`` of all exports.

    One row for each registry kind and header name, names taken exactly; of names that
    a header repeats, the first column counts. The type is the first of ``bigint``,
    ``double`` and ``boolean`` that fits every value, else ``string``. Values are counted
    once each before a column's facts are added up, so no column has to fit one task,
    and facts of parts combine in any order.
    """
    kinds = files.select(kind_of("path").alias("kind"), "path")
    named = csv_headers(files).join(kinds, "path").select("kind", F.explode(F.array_distinct("header")).alias("column_name"))
    records = csv_records(files).select(
        kind_of("path").alias("kind"), F.transform("header", lambda h: F.coalesce(h, F.lit(""))).alias("header"), "fields"
    )
    cells = F.transform(
        F.array_distinct("header"),
        lambda name: F.struct(
            name.alias("column_name"), F.get("fields", (F.array_position("header", name) - 1).cast("int")).alias("value")
        ),
    )
    value = F.col("value")
    number = value.rlike(SERIAL_NUMBER_PATTERN)
    whole = value.rlike(r"\A-?[0-9]+\z") & value.try_cast("bigint").isNotNull()
    values = (
        records.select("kind", F.inline(cells))
        .where("value is not null")
        .groupBy("kind", "column_name", "value")
        .agg(F.count("*").alias("n"))
        .groupBy("kind", "column_name")
        .agg(
            F.sum("n").alias("filled"),
            F.count("*").alias("distinct_values"),
            F.bool_and(whole).alias("whole"),
            F.bool_and(number).alias("number"),
            F.bool_and(F.lower(value).isin("true", "false")).alias("boolean"),
        )
    )
    inferred = (
        F.when(F.col("column_name").isin(TEXT_HEADERS), "string")
        .when(F.col("whole"), "bigint")
        .when(F.col("number"), "double")
        .when(F.col("boolean"), "boolean")
        .otherwise("string")
    )
    totals = records.groupBy("kind").agg(F.count("*").alias("records"))
    return (
        named.distinct()
        .join(values, ["kind", "column_name"], "left")
        .join(totals, "kind", "left")
        .select(
            "kind",
            "column_name",
            inferred.alias("inferred_type"),
            *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("records", "filled", "distinct_values")),
        )
    )
