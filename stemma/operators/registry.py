"""The merged version registry.

Rows of the three registry kinds (coded, CT coded, study) are combined into
one table with a common ``reference`` column, filtered by target platform,
numbered in source order (``id``) and ranked from most recent to oldest
(``pos``). Both numberings are global ranks computed without a
single-partition window (see :mod:`stemma.operators.ranking`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stemma.functions.dates import parse_serial
from stemma.functions.references import coded_reference, loose_reference, study_reference
from stemma.operators.ranking import global_row_index
from stemma.sources.sheets import (
    FIELD_COLUMNS,
    KEY_PARTS,
    KIND_RANK,
    column_name_of_header,
    header_rows,
    kind_of,
    kind_rank,
    workbook_header_check,
)

DEFAULT_TARGET_PATTERN = "SD CT"

ALL_KEY_PARTS = ["software_pn", "version", "prefix", "number"]
# Registry fields that remain once the key parts are replaced by the reference.
COMMON_FIELDS = [c for c in FIELD_COLUMNS if c not in ALL_KEY_PARTS]
# Where a row stands in the delivered registries.
SOURCE_ORDER = ["source_rank", "file", "row_no"]
# Registry fields that chains and commits are made from.
CHAIN_FIELDS = ["reference", "based_on", "creation_date", "target", "author", "comments"]


def reference_of(kind: str | Column = "kind") -> Column:
    """Reference by kind: part number and version for coded kinds, arithmetic for study."""
    k = F.col(kind) if isinstance(kind, str) else kind
    return F.when(k.isin("coded", "ct_coded"), coded_reference()).when(k == "study", study_reference())


def kind_disagreements(headers: DataFrame) -> DataFrame:
    """``problem``: one row per non-key column name that some registry kind lacks."""
    names = F.transform("header", column_name_of_header)
    per_kind = (
        headers.select(kind_of("file").alias("kind"), F.explode(names).alias("name"))
        .where(F.col("kind").isin(*KIND_RANK))
    )
    key_part = F.lit(False)
    for kind, parts in KEY_PARTS.items():
        key_part = key_part | ((F.col("kind") == kind) & F.col("name").isin(*parts))
    non_key = per_kind.where(~key_part).select("kind", "name").distinct()
    kinds = non_key.select("kind").distinct().count()
    return (
        non_key.groupBy("name")
        .agg(F.count("kind").alias("__has"))
        .where(F.col("__has") != F.lit(kinds))
        .select(F.concat(F.lit("registry kinds disagree on column "), F.col("name")).alias("problem"))
    )


def validate_workbooks(sheet_rows: DataFrame, headers: DataFrame | None = None) -> None:
    """Fail before ingest on a workbook that is not ok or on kinds that disagree.

    A workbook is not ok when its kind folder is unknown or its header lacks
    a required name. Both checks read headers only and run as one job.
    """
    headers = header_rows(sheet_rows) if headers is None else headers
    bad_books = workbook_header_check(sheet_rows, count_rows=False, headers=headers).where(~F.col("ok")).select(
        F.concat(
            F.lit("workbook "), F.col("file"), F.lit(" (kind "), F.coalesce("kind", F.lit("?")),
            F.lit(") lacks "), F.array_join("missing", ", "),
        ).alias("problem")
    )
    found = bad_books.unionByName(kind_disagreements(headers))
    shown = [r["problem"] for r in found.limit(10).collect()]
    if shown:
        raise ValueError(f"{found.count()} problems, of which {len(shown)} are shown: " + "; ".join(shown))


def union_registries(table: DataFrame, keep_key_parts: bool = False) -> DataFrame:
    """All kinds in one table: ``source_rank``, file, row_no, kind, reference and the fields.

    ``table`` is the output of :func:`stemma.sources.sheets.sheet_table`. The
    key parts are dropped unless ``keep_key_parts``; repeated records stay.
    """
    keys = ALL_KEY_PARTS if keep_key_parts else []
    return table.select(
        kind_rank("kind").alias("source_rank"),
        "file",
        "row_no",
        "kind",
        reference_of("kind").alias("reference"),
        *COMMON_FIELDS,
        *keys,
    )


def drop_key_parts(table: DataFrame) -> DataFrame:
    """Rows with their reference, without the key-part columns of any kind."""
    return table.select(
        "file", "row_no", "kind", reference_of("kind").alias("reference"), *COMMON_FIELDS
    )


def target_filter(df: DataFrame, pattern: str = DEFAULT_TARGET_PATTERN) -> DataFrame:
    """Rows whose ``target`` contains a match of the regular expression; null drops."""
    return df.where(F.col("target").rlike(pattern))


def target_rejects(df: DataFrame, pattern: str = DEFAULT_TARGET_PATTERN) -> DataFrame:
    """The rows that ``target_filter`` drops."""
    return df.where(~F.coalesce(F.col("target").rlike(pattern), F.lit(False)))


def assign_ids(df: DataFrame, distinct: bool = False) -> DataFrame:
    """``id``: dense from 0 in source order (kind rank, file, row number).

    With ``distinct``, a row that was delivered twice is kept once.
    """
    return global_row_index(df, SOURCE_ORDER, "id", distinct=distinct)


def recency_order(numeric: bool = False) -> list[Column]:
    """Most recent first. By the date text (code point order) or its serial value."""
    if numeric:
        return [
            F.col("creation_date").isNull().asc(),
            parse_serial("creation_date").desc(),
            F.col("id").asc(),
        ]
    return [F.col("creation_date").desc_nulls_last(), F.col("id").asc()]


def recency_sort(df: DataFrame, numeric: bool = False) -> DataFrame:
    """``pos``: dense from 0, most recent creation date first, ties by ``id``."""
    return global_row_index(df, recency_order(numeric), "pos")


def build_registry(
    table: DataFrame,
    pattern: str = DEFAULT_TARGET_PATTERN,
    keep_key_parts: bool = False,
    numeric_dates: bool = False,
    distinct: bool = False,
    chain_fields_only: bool = False,
    with_ids: bool = True,
) -> DataFrame:
    """Filtered registry with ``id`` and ``pos`` from a sheet table (or CSV scan).

    ``distinct`` keeps a row that was delivered twice once. With ``chain_fields_only``,
    the other fields are not carried through the two sorts. Without ``with_ids`` it takes
    one sort, as rows of one date then follow each other by source order itself.
    """
    kept = target_filter(union_registries(table, keep_key_parts), pattern)
    if not chain_fields_only:
        return recency_sort(assign_ids(kept, distinct), numeric_dates)
    kept = kept.select(*SOURCE_ORDER, *CHAIN_FIELDS)
    if not with_ids:
        order = [*recency_order(numeric_dates)[:-1], *SOURCE_ORDER]  # in place of the id, which follows it
        copies = ["creation_date", *SOURCE_ORDER] if distinct else False
        return global_row_index(kept, order, "pos", distinct=copies).select("pos", *CHAIN_FIELDS)
    numbered = assign_ids(kept, distinct)
    return recency_sort(numbered.select("id", *CHAIN_FIELDS), numeric_dates)


def repair_orphans(registry: DataFrame) -> DataFrame:
    """The registry with ``delivered_based_on``, set where ``based_on`` was repaired.

    A ``based_on`` that names no row becomes the one reference that equals it but for
    letter case and outer white space. Where several references do, it stays. Repaired
    values name a row, so a second run finds nothing to repair.
    """
    known = registry.where(F.col("reference").isNotNull()).select("reference").distinct()
    index = (
        known.groupBy(loose_reference("reference").alias("__loose"))
        .agg(F.count("*").alias("__n"), F.min("reference").alias("__repaired"))
        .where("__n = 1")
        .drop("__n")
    )
    wanted = registry.where(F.col("based_on").isNotNull()).select("based_on").distinct()
    repairs = (
        wanted.join(known, wanted["based_on"] == known["reference"], "left_anti")
        .join(index, loose_reference("based_on") == F.col("__loose"))
        .select("based_on", "__repaired")
    )
    return (
        registry.join(repairs, "based_on", "left")
        .withColumn("delivered_based_on", F.when(F.col("__repaired").isNotNull(), F.col("based_on")))
        .withColumn("based_on", F.coalesce("__repaired", "based_on"))
        .select(*registry.columns, "delivered_based_on")
    )
