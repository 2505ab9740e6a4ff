"""Workbook files, and one registry from all forms of delivery."""

from __future__ import annotations

import csv
import io
import os
import tempfile
import zipfile

import brute
import pytest

from stemma.operators.lineage import lineage_ends
from stemma.plans import jobs
from stemma.sources.sheets import decode_workbooks, workbook_scan
from stemma.sources.xlsx import read_workbook


def test_workbook_scan_decodes_every_sheet_row(spark):
    def tab_decoder(content: bytes):
        """A stand-in codec made up for the test: sheets split by form feeds,
        rows by newlines, cells by tabs, the first line of a sheet its name."""
        for block in content.decode("utf-8").split("\f"):
            name, *lines = block.split("\n")
            yield name, [line.split("\t") for line in lines]

    folder = tempfile.mkdtemp(prefix="workbooks-")
    os.makedirs(os.path.join(folder, "coded"))
    books = {
        "coded/a.xls": "Main\nx\ty\nA-1\tSD CT\n\fLegend\nk\tv",
        "coded/b.xlsx": "Only\n\t\nB-2\t",
    }
    for name, text in books.items():
        with open(os.path.join(folder, name), "wb") as f:
            f.write(text.encode("utf-8"))
    with open(os.path.join(folder, "coded", "notes.txt"), "wb") as f:
        f.write(b"not a workbook")

    rows = workbook_scan(spark, folder, tab_decoder).collect()
    got = sorted((r["file"].rsplit("/", 2)[-2] + "/" + r["file"].rsplit("/", 1)[-1], r["sheet_no"], r["sheet"], r["row_no"], list(r["cells"])) for r in rows)
    assert got == [
        ("coded/a.xls", 0, "Main", 0, ["x", "y"]),
        ("coded/a.xls", 0, "Main", 1, ["A-1", "SD CT"]),
        ("coded/a.xls", 0, "Main", 2, [""]),
        ("coded/a.xls", 1, "Legend", 0, ["k", "v"]),
        ("coded/b.xlsx", 0, "Only", 0, ["", ""]),
        ("coded/b.xlsx", 0, "Only", 1, ["B-2", ""]),
    ]


MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def workbook(sheets: dict[str, str], shared: str = "") -> bytes:
    """An .xlsx file, made up for the test. The part of the first sheet is numbered last."""
    buffer = io.BytesIO()
    parts = {name: f"worksheets/sheet{len(sheets) - i}.xml" for i, name in enumerate(sheets)}
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr("_rels/.rels", f'<Relationships><Relationship Id="a" Type="{LINKS}/officeDocument" Target="/xl/book.xml"/></Relationships>')
        tabs = "".join(f'<sheet name="{name}" r:id="r{i}"/>' for i, name in enumerate(parts))
        archive.writestr("xl/book.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{LINKS}"><sheets>{tabs}</sheets></workbook>')
        rels = "".join(f'<Relationship Id="r{i}" Type="{LINKS}/worksheet" Target="{part}"/>' for i, part in enumerate(parts.values()))
        rels += f'<Relationship Id="s" Type="{LINKS}/sharedStrings" Target="strings.xml"/>'
        archive.writestr("xl/_rels/book.xml.rels", f"<Relationships>{rels}</Relationships>")
        archive.writestr("xl/strings.xml", f'<sst xmlns="{MAIN}">{shared}</sst>')
        for name, rows in sheets.items():
            archive.writestr(f"xl/{parts[name]}", f'<worksheet xmlns="{MAIN}"><sheetData>{rows}</sheetData></worksheet>')
    return buffer.getvalue()


def test_xlsx_cells_are_texts_of_the_used_range(spark):
    shared = "<si><t xml:space='preserve'> a </t></si><si><r><t>b</t></r><r><rPr><b/></rPr><t>old</t></r><rPh><t>x</t></rPh></si>"
    rows = (
        '<row r="2"/><row r="3"><c r="C3" t="s"><v>0</v></c><c r="D3"><v>4.3090989583330003E4</v></c></row>'
        '<row r="5"><c r="B5" t="inlineStr"><is><t>l1_x000D_\nl2 &amp; é</t></is></c><c t="s"><v>1</v></c><c r="E5"/></row>'
        '<row><c r="B6"><v>12345678901234567</v></c><c><v>7.0</v></c><c t="b"><v>1</v></c></row>'
    )
    files = [("x/coded/a.xlsx", workbook({"Main": rows, "Legend": "<row><c><v>1</v></c></row>"}, shared)), ("b.xlsx", workbook({"Empty": ""}))]
    frame = spark.createDataFrame(files, "path string, content binary")
    got = {(r["sheet"], r["row_no"]): list(r["cells"]) for r in decode_workbooks(frame, batch_cells=4).collect()}
    assert got == {
        ("Main", 0): ["", " a ", "43090.98958333"],
        ("Main", 1): ["", "", ""],
        ("Main", 2): ["l1\r\nl2 & é", "bold", ""],
        ("Main", 3): ["12345678901234568", "7", "true"],
        ("Legend", 0): ["1"],
    }
    assert decode_workbooks(frame, first_sheet_only=True).where("sheet = 'Legend'").count() == 0
    assert decode_workbooks(frame.limit(0)).count() == 0


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_linked_sources_equal_a_walk_over_all_deliveries(spark, data_root, name):
    folder = os.path.join(data_root, name)
    rows = []
    for r in brute.sheet_table(brute.read_rows(folder, "sheet_rows")):
        rows.append((r, 0, "sheet"))
    for export in brute.read_rows(folder, "csv_exports"):
        header, *records = [r for r in csv.reader(io.StringIO(export["content"], newline="")) if r]
        for i, record in enumerate(records):
            named = {brute.column_of(h): v or None for h, v in zip(header, record)}
            rows.append((named | {"file": export["path"], "row_no": i, "kind": export["path"].split("/")[-2]}, 1, "csv"))
    decoded = []
    for book in brute.read_rows(folder, "workbooks"):
        _, cells = next(iter(read_workbook(book["content"])))
        decoded += [{"file": book["path"], "sheet_no": 0, "row_no": i, "cells": c} for i, c in enumerate(cells)]
    rows += [(r, 2, "workbook") for r in brute.sheet_table(decoded)]
    kept = [(r, rank, source) for r, rank, source in rows if "SD CT" in (r.get("target") or "")]
    kept.sort(key=lambda x: (brute.KIND_RANK[x[0]["kind"]], x[1], x[0]["file"], x[0]["row_no"]))
    kept.sort(key=lambda x: x[0]["creation_date"] or "", reverse=True)
    kept.sort(key=lambda x: x[0]["creation_date"] is None)
    references = [brute.reference(r) for r, _, _ in kept]
    held = {}
    for i, reference in enumerate(references):
        held.setdefault(reference, []).append(i)

    def parent(i):
        based_on = kept[i][0]["based_on"]
        return next((j for j in held.get(based_on, []) if j != i), None) if based_on is not None else None

    want = {}
    for i, (row, _, source) in enumerate(kept):
        at, seen, crossings = i, {i}, 0
        while at is not None and references[i] is not None and (above := parent(at)) is not None:
            crossings += kept[above][2] != kept[at][2]
            at = above if above not in seen else None
            seen.add(above)
        known = references[i] is not None and at is not None
        want[source, row["file"], row["row_no"]] = (
            references[i],
            *((references[at], len(seen) - 1, crossings) if known else (None, None, None)),
        )
    got = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.link_registry_sources(spark, folder).collect()}
    assert got == want
    assert {w[3] for w in want.values()} >= {0, 1}


def test_sums_on_the_way_to_the_root(spark):
    """A deep line, a lone row, a cycle and a row that leads into it."""
    rows = [(i, i - 1 if i else None, i % 3) for i in range(70)] + [(100, None, 5), (101, 102, 1), (102, 101, 1), (103, 102, 1)]
    ends = lineage_ends(spark.createDataFrame(rows, "pos long, parent_pos long, weight int"), "weight")
    got = {r["pos"]: tuple(r)[1:] for r in ends.collect()}
    assert got == {i: (0, i, sum(j % 3 for j in range(1, i + 1))) for i in range(70)} | {100: (100, 0, 0)}
