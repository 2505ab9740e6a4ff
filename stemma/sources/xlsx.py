"""Office Open XML workbooks (``.xlsx``) as rows of cell texts.

A workbook is a ZIP archive of XML parts. Sheets are read element by element and
handed on row by row, so a large sheet is never held as a whole; only the texts
that its cells share are.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from decimal import Decimal
from xml.etree.ElementTree import Element, iterparse

from stemma.workers import ship_by_value

_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")


def _local(name: str) -> str:
    return name.rpartition("}")[2]


def _elements(archive: zipfile.ZipFile, part: str, *names: str) -> Iterator[Element]:
    """Finished elements with one of the names. Each is emptied once it has been used."""
    with archive.open(part) as source:
        parents: list[Element] = []
        for event, element in iterparse(source, ("start", "end")):
            if event == "start":
                parents.append(element)
                continue
            parents.pop()
            if _local(element.tag) in names:
                yield element
                element.clear()
                if parents:
                    parents[-1].remove(element)


def _text(element: Element) -> str:
    """The text of a string item, all its formatted runs joined, without phonetic hints."""
    parts = []
    for child in element:
        name = _local(child.tag)
        if name == "t":
            parts.append(child.text or "")
        elif name == "r":
            parts += [t.text or "" for t in child if _local(t.tag) == "t"]
    return _ESCAPED.sub(lambda m: chr(int(m[1], 16)), "".join(parts))


def number_text(stored: str) -> str:
    """A number as the shortest text that reads back as it: no exponent, no empty fraction."""
    text = format(Decimal(repr(float(stored))), "f")
    return text.rstrip("0").rstrip(".") if "." in text else text


def _column(place: str) -> int:
    """The column of a cell such as ``AB12``, from 0."""
    n = 0
    for letter in place.rstrip("0123456789"):
        n = n * 26 + ord(letter) - 64
    return n - 1


def _cell(cell: Element, shared: list[str]) -> str:
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        return "".join(_text(child) for child in cell if _local(child.tag) == "is")
    value = next((child.text or "" for child in cell if _local(child.tag) == "v"), "")
    if kind == "s":
        return shared[int(value)] if value else ""
    if kind == "b":
        return "true" if value == "1" else "false"
    if kind == "n" and value:
        return number_text(value)
    return value


def _used_rows(archive: zipfile.ZipFile, part: str, shared: list[str]) -> Iterator[tuple[int, dict[int, str]]]:
    """Row number and filled cells by column, for rows that have any."""
    row_no = -1
    for row in _elements(archive, part, "row"):
        row_no = int(row.get("r", row_no + 2)) - 1
        cells, column = {}, -1
        for cell in row:
            if _local(cell.tag) == "c":
                column = _column(cell.get("r")) if cell.get("r") else column + 1
                text = _cell(cell, shared)
                if text:
                    cells[column] = text
        if cells:
            yield row_no, cells


def _sheet_rows(archive: zipfile.ZipFile, part: str, shared: list[str]) -> Iterator[list[str]]:
    """All rows of the used range: from the first filled row and column to the last ones."""
    first = last = None
    for _, cells in _used_rows(archive, part, shared):
        first = min(cells) if first is None else min(first, *cells)
        last = max(cells) if last is None else max(last, *cells)
    expected = None
    for row_no, cells in _used_rows(archive, part, shared):
        for _ in range(row_no - expected if expected is not None else 0):
            yield [""] * (last - first + 1)
        yield [cells.get(column, "") for column in range(first, last + 1)]
        expected = row_no + 1


def read_workbook(content: bytes) -> Iterator[tuple[str, Iterator[list[str]]]]:
    """``(sheet name, rows)`` of every sheet, in the order of the workbook's tabs.

    Rows count from the first used cell and all have the same length; blank cells are
    ``""``. Dates are numbers of days, as they are stored.
    """
    archive = zipfile.ZipFile(io.BytesIO(content))  # left open: rows may be read after this function's end
    parts = set(archive.namelist())

    def related(part: str) -> dict[str, tuple[str, str]]:
        folder, name = posixpath.split(part)
        links = posixpath.join(folder, "_rels", name + ".rels")
        return {
            e.get("Id", ""): (e.get("Type", "").rpartition("/")[2], posixpath.normpath(posixpath.join("/", folder, e.get("Target", ""))).lstrip("/"))
            for e in (_elements(archive, links, "Relationship") if links in parts else ())
        }

    book = next((target for kind, target in related("").values() if kind == "officeDocument"), "xl/workbook.xml")
    links = related(book)
    shared = [
        _text(item) for kind, target in links.values() if kind == "sharedStrings" for item in _elements(archive, target, "si")
    ]
    sheets = [
        (sheet.get("name", ""), next(v for k, v in sheet.attrib.items() if k.startswith("{") and _local(k) == "id"))
        for sheet in _elements(archive, book, "sheet")
    ]
    for name, link in sheets:
        kind, target = links[link]
        yield name, _sheet_rows(archive, target, shared) if kind == "worksheet" else iter(())


ship_by_value(__name__)
