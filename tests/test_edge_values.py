"""Values at the edge of what the registry, export and ignore-file rules accept."""

from __future__ import annotations

from pyspark.sql import functions as F

from stemma.functions.dates import parse_serial
from stemma.functions.ignore_rules import _bracket
from stemma.operators.attach import match_references_substring
from stemma.sources.csv_text import split_fields, with_inferred_types
from stemma.sources.sheets import workbook_header_check


def test_serial_dates_allow_no_line_break(spark):
    rows = spark.createDataFrame([("44000",), ("44000\n",), ("4e4",), (" 1",)], "creation_date string")
    assert [r[0] for r in rows.select(parse_serial()).collect()] == [44000.0, 0.0, 40000.0, 0.0]


def test_empty_first_field_keeps_its_place(spark):
    rows = spark.createDataFrame([(",B,SD CT",), ("a,,",), ('"x,""y""",,z',)], "record string")
    got = [r[0] for r in rows.select(split_fields(F.col("record"))).collect()]
    assert got == [[None, "B", "SD CT"], ["a", None, None], ['x,"y"', None, "z"]]


def test_types_are_inferred_only_where_the_text_stays_the_same(spark):
    rows = spark.createDataFrame([("1", "1.5", "007", None), (None, "2.0", "8", None)], "a string, b string, c string, d string")
    got = with_inferred_types(rows, rows.columns)
    assert [t for _, t in got.dtypes] == ["bigint", "double", "string", "string"]
    assert [tuple(r) for r in got.collect()] == [(1, 1.5, "007", None), (None, 2.0, "8", None)]


def test_workbook_without_a_kind_folder_is_not_ok(spark):
    rows = spark.createDataFrame([("loose.xls", 0, "S", 5, ["Target"])], "file string, sheet_no int, sheet string, row_no long, cells array<string>")
    assert [r["ok"] for r in workbook_header_check(rows).collect()] == [False]


def test_named_classes_in_ignore_rules(spark):
    found, end = _bracket("[[:digit:]x]y", 0)
    assert end == 12
    rows = spark.createDataFrame([("5",), ("x",), (":",), ("d",)], "c string")
    assert [r[0] for r in rows.select(F.col("c").rlike(f"^{found}$")).collect()] == [True, True, False, False]


def test_archive_match_takes_the_smallest_path_holding_the_reference(spark):
    paths = ["a/Sources K12-B.zip", "b/Sources K12.zip", "a/Sources k12.zip"]
    references = ["K12", "K12-B", "K1", "none", None]
    found = match_references_substring(
        spark.createDataFrame([(r,) for r in references], "reference string"),
        spark.createDataFrame([(p,) for p in paths], "path string"),
    )
    want = {r: min((p for p in paths if r and r in p), default=None) for r in references}
    assert {r["reference"]: r["archive"] for r in found.collect()} == want
