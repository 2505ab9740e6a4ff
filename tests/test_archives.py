"""Opening archives in tasks."""

from __future__ import annotations

import io
import warnings
import zipfile

import pyarrow as pa

from stemma.sources.archives import _expander


def _archive(members):
    file = io.BytesIO()
    with warnings.catch_warnings(), zipfile.ZipFile(file, "w") as archive:
        warnings.simplefilter("ignore")  # about the repeated name
        for name, data in members:
            archive.writestr(name, data)
    return file.getvalue()


def _expanded(contents, **options):
    files = pa.RecordBatch.from_pydict({"path": [str(i) for i in range(len(contents))], "content": contents})
    return list(_expander(True, **options)([files]))


def test_archive_larger_than_a_batch_keeps_all_members():
    members = [(f"src/{i}.c", bytes([65 + i]) * 100) for i in range(20)]
    batches = _expanded([_archive(members)], batch_bytes=250)
    rows = [row for batch in batches for row in batch.to_pylist()]
    assert max(sum(len(c or b"") for c in batch.column("content").to_pylist()) for batch in batches) <= 300
    assert [(r["entry_path"], r["content"]) for r in rows[1:]] == members


def test_last_of_repeated_names_counts():
    (batch,) = _expanded([_archive([("a", b"old"), ("b/", b""), ("a", b"new")])])
    got = [(r["entry_path"], r["is_dir"], r["size"], r["content"]) for r in batch.to_pylist()]
    assert got == [(None, None, None, None), ("a", False, 3, b"new"), ("b/", True, 0, b"")]


def test_damaged_and_missing_contents_are_unreadable():
    damaged = _archive([("a", b"made-up text")]).replace(b"made-up", b"changed")
    (batch,) = _expanded([damaged, None, b"no archive"])
    assert batch.column("readable").to_pylist() == [False] * 3
