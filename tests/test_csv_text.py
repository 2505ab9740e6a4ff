"""CSV exports: columns found in the headers, and what their values are like."""

from __future__ import annotations

import collections
import csv
import io
import os
import re

import brute
import pytest

from stemma.plans import jobs
from stemma.sources import csv_text

COLUMNS = "path string, content string"


def records_of(content: str) -> tuple[list[str], list[list[str]]]:
    header, *records = [r for r in csv.reader(io.StringIO(content, newline="")) if r]
    return header, records


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_scan_equals_a_csv_reader(spark, data_root, name):
    folder = os.path.join(data_root, name)
    want = {}
    for file in brute.read_rows(folder, "csv_exports"):
        header, records = records_of(file["content"])
        for i, record in enumerate(records):
            row = {brute.column_of(h): v or None for h, v in zip(header, record)}
            row |= {c: int(row[c]) for c in ("prefix", "number") if row.get(c)}
            want[file["path"], i] = {"kind": file["path"].split("/")[-2]} | row
    columns = csv_text.CSV_SCAN_COLUMNS[2:]
    got = {(r["path"], r["record_no"]): {c: r[c] for c in columns} for r in jobs.csv_scan(spark, folder).collect()}
    assert got == {key: {c: row.get(c) for c in columns} for key, row in want.items()}


def test_columns_with_new_names_come_through(spark):
    files = [
        ("a/coded/1.csv", 'Software P/N,Extra Weight,"Odd, one",Path\nP1,1.5,007,x\nP2,2,8,\n'),
        ("a/study/2.csv", "Number,extra weight,Préf\r\n7,3,1\r\n"),
        ("a/study/3.csv", "Number,Late\r\n"),
    ]
    frame = spark.createDataFrame(files, COLUMNS)
    assert csv_text.further_columns(frame) == ["extra_weight", "late", "odd,_one", "path"]
    found = csv_text.csv_scan(frame, further=csv_text.further_columns(frame))
    assert {r["path_"] for r in found.collect()} == {"x", None}
    typed = csv_text.with_inferred_types(found, ["extra_weight", "late", "odd,_one"])
    got = {(r["path"][-5], r["record_no"]): (r["extra_weight"], r["odd,_one"], r["number"]) for r in typed.collect()}
    assert {k: v[1:] for k, v in got.items()} == {("1", 0): ("007", None), ("1", 1): ("8", None), ("2", 0): (None, 7)}
    assert [float(v[0]) for _, v in sorted(got.items())] == [1.5, 2, 3]


def profile(files: list[tuple[str, str]]) -> dict:
    records, values = collections.Counter(), collections.defaultdict(list)
    for path, content in files:
        header, rows = records_of(content)
        kind = path.split("/")[-2]
        records[kind] += len(rows)
        for i, name in enumerate(header):
            values[kind, name] += [r[i] for r in rows if i < len(r) and r[i]] if header.index(name) == i else []
    fits = [
        ("bigint", lambda v: re.fullmatch("-?[0-9]+", v) and -(2**63) <= int(v) < 2**63),
        ("double", lambda v: re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", v)),
        ("boolean", lambda v: v.lower() in ("true", "false")),
    ]
    out = {}
    for (kind, name), found in values.items():
        kept_text = name in ("Creation Date", "Archive Date", "Study Number", "Expedition Date") or not found
        inferred = "string" if kept_text else next((t for t, fit in fits if all(map(fit, found))), "string")
        out[kind, name] = (inferred, records[kind], len(found), len(set(found)))
    return out


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_profile_equals_a_look_at_all_values(spark, data_root, name):
    files = [(r["path"], r["content"]) for r in brute.read_rows(os.path.join(data_root, name), "csv_exports")]
    got = jobs.csv_column_profile(spark, os.path.join(data_root, name)).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in got} == profile(files)


def test_one_late_text_makes_a_column_text(spark):
    many = "".join(f"{i},{i}.5,TRUE,{i}, {i},{10**19}\n" for i in range(500))
    files = [
        ("x/coded/1.csv", "n,d,b,Study Number,spaced,wide\n" + many),
        ("x/coded/2.csv", "b,n,late,late\nfalse,-3,a,b\nFalse,,,\n"),
        ("x/coded/3.csv", "only header\n"),
        ("x/study/4.csv", "n\n" + "1\n" * 300 + '"1 apple"\n'),
    ]
    got = csv_text.column_profile(spark.createDataFrame(files, COLUMNS)).collect()
    found = {tuple(r)[:2]: tuple(r)[2:] for r in got}
    assert found == profile(files)
    types = {key: row[0] for key, row in found.items()}
    assert types["coded", "n"] == "bigint" and types["study", "n"] == types["coded", "spaced"] == "string"
    assert types["coded", "d"] == types["coded", "wide"] == "double" and types["coded", "b"] == "boolean"
    assert found["coded", "only header"] == ("string", 502, 0, 0)
