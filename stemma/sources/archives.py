"""The archive folder: catalogue, readability and member expansion.

Archives are read as a table of ``path, modification_time, length, content``
(the shape Spark's ``binaryFile`` source produces for a folder, see
:func:`read_archive_folder`). Each archive is opened by exactly one task in a
``mapInArrow`` pass that yields one status row per archive and one row per
member. Members are hashed right there (Git blob ids, SHA-1 of
``"blob <size>\\0" + bytes``), so later shuffles move ids and sizes, not
bytes; content is only carried when asked for, and ignore files as text.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stemma.workers import ship_by_value

IGNORE_FILE = ".gitignore"

MEMBER_SCHEMA = T.StructType(
    [
        T.StructField("archive", T.StringType(), False),
        T.StructField("readable", T.BooleanType(), False),
        T.StructField("entry_path", T.StringType(), True),
        T.StructField("is_dir", T.BooleanType(), True),
        T.StructField("size", T.LongType(), True),
        T.StructField("blob_id", T.StringType(), True),
        T.StructField("content", T.BinaryType(), True),
        T.StructField("text", T.StringType(), True),
        T.StructField("executable", T.BooleanType(), True),
    ]
)


def read_archive_folder(spark: SparkSession, folder: str) -> DataFrame:
    """All files below ``folder`` as ``path, modification_time, length, content``.

    Paths are made relative to ``folder``. Spark's file listing skips names
    starting with ``_`` or ``.``, and a single file is capped at 2 GiB.
    """
    plain = folder.rstrip("/").split("://", 1)[-1]
    relative = F.regexp_extract(F.col("path"), "^.*?\\Q" + plain + "\\E/(.*)$", 1)
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select(
            relative.alias("path"),
            F.col("modificationTime").alias("modification_time"),
            "length",
            "content",
        )
    )


def archive_catalog(files: DataFrame) -> DataFrame:
    """``path, length, modification_time`` of files whose path names a ZIP archive.

    A path qualifies when it contains ``.zip`` in any letter case; whether the
    file reads as an archive does not matter here.
    """
    return files.where(F.lower(F.col("path")).contains(".zip")).select(
        "path", "length", "modification_time"
    )


def _catalogued_bytes(files: DataFrame) -> DataFrame:
    return files.where(F.lower(F.col("path")).contains(".zip")).select("path", "content")


def _arrow_member_schema():
    import pyarrow as pa

    return pa.schema(
        [
            ("archive", pa.string()),
            ("readable", pa.bool_()),
            ("entry_path", pa.string()),
            ("is_dir", pa.bool_()),
            ("size", pa.int64()),
            ("blob_id", pa.string()),
            ("content", pa.binary()),
            ("text", pa.string()),
            ("executable", pa.bool_()),
        ]
    )


def git_blob_id(data: bytes) -> str:
    """Git's id of a file content: SHA-1 of ``blob <size>``, NUL, then the bytes."""
    import hashlib

    h = hashlib.sha1(b"blob %d\x00" % len(data))
    h.update(data)
    return h.hexdigest()


def open_archive(content: bytes) -> zipfile.ZipFile | None:
    """The archive, or None if it is unreadable.

    An archive is readable when it opens and every member reads back with a
    matching checksum. Members are checked piece by piece, so that no archive
    is held uncompressed.
    """
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        for info in archive.infolist():
            with archive.open(info) as member:
                while member.read(1 << 20):
                    pass
        return archive
    except Exception:
        return None


def read_members(archive: zipfile.ZipFile) -> Iterator[tuple[zipfile.ZipInfo, bytes]]:
    """Description and bytes of one member after another.

    Of members with the same name the last one counts, as it would be the one
    left after unpacking to disk.
    """
    for info in {info.filename: info for info in archive.infolist()}.values():
        yield info, archive.read(info)


def checked_members(content: bytes, held_bytes: int = 16 << 20) -> Iterable[tuple[zipfile.ZipInfo, bytes]] | None:
    """What :func:`read_members` gives, or None for an unreadable archive.

    Members that take up to ``held_bytes`` together are unpacked once, for the check
    and for the caller. A larger archive is checked first and then read again.
    """
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        if sum(info.file_size for info in archive.infolist()) <= held_bytes:
            return {info.filename: (info, archive.read(info)) for info in archive.infolist()}.values()
    except Exception:
        return None
    archive = open_archive(content)
    return read_members(archive) if archive else None


def _member_rows(path: str, content: bytes, keep_content: bool) -> Iterator[dict]:
    found = checked_members(content)
    yield {"archive": path, "readable": found is not None}
    for info, data in found or ():
        name = info.filename
        is_dir = name.endswith("/")
        is_ignore = not is_dir and name.rsplit("/", 1)[-1] == IGNORE_FILE
        yield {
            "archive": path,
            "readable": True,
            "entry_path": name,
            "is_dir": is_dir,
            "size": len(data),
            "blob_id": None if is_dir else git_blob_id(data),
            "content": data if keep_content else None,
            "text": data.decode("utf-8-sig", errors="replace") if is_ignore else None,
            # the upper half holds Unix permissions, where the archive was made with any
            "executable": not is_dir and bool(info.external_attr >> 16 & 0o100),
        }


def _expander(keep_content: bool, batch_bytes: int = 64 << 20):
    """Rows leave the task whenever their contents reach ``batch_bytes``."""

    def expand(batches: Iterator) -> Iterator:
        import pyarrow as pa

        schema = _arrow_member_schema()
        rows, held = [], 0
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                for row in _member_rows(path.as_py(), content.as_py() or b"", keep_content):
                    rows.append(row)
                    held += len(row.get("content") or row.get("text") or "")
                    if held >= batch_bytes or len(rows) >= 10_000:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return expand


def expand_archives(files: DataFrame, keep_content: bool = False) -> DataFrame:
    """Open every catalogued archive once.

    Yields one status row per archive (``entry_path`` null, ``readable`` set)
    and, for readable archives, one row per member with ``is_dir``, ``size``,
    ``blob_id`` (files only), ``content`` (with ``keep_content``),
    ``text``, the decoded text of ignore files (invalid UTF-8 replaced), and
    ``executable``, whether the owner may execute the file.
    """
    return _catalogued_bytes(files).mapInArrow(_expander(keep_content), MEMBER_SCHEMA)


def _blob_reader(shape: Callable[[bytes], tuple], columns: list[str], kinds: list, batch_bytes: int = 32 << 20):
    """Reads chosen members and sends on what ``shape`` makes of their bytes."""

    def sent(rows: list[tuple]):
        import pyarrow as pa

        return pa.record_batch([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)], columns)

    def read(batches: Iterator) -> Iterator:
        rows, held = [], 0
        for batch in batches:
            for content, chosen in zip(batch.column("content"), batch.column("chosen")):
                archive = zipfile.ZipFile(io.BytesIO(content.as_py()))
                for member in chosen.as_py():
                    data = archive.read(member["entry_path"])
                    rows.append((member["blob_id"], *shape(data)))
                    held += len(data)
                    if held >= batch_bytes or len(rows) >= 1000:
                        yield sent(rows)
                        rows, held = [], 0
        if rows:
            yield sent(rows)

    return read


def read_blobs(
    files: DataFrame, expanded: DataFrame, wanted: DataFrame, shape: Callable[[bytes], tuple] = lambda data: (data,), fields: str = "content binary"
) -> DataFrame:
    """``blob_id`` and ``fields`` for every content that ``wanted`` (``blob_id``) asks for.

    One member is chosen for each content, so every content is read once however
    many archives hold it. ``shape`` turns its bytes into the values of ``fields``
    in the reading task, so that only these leave it.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    schema = T.StructType.fromDDL(f"blob_id string, {fields}")
    arrow = to_arrow_schema(schema)
    place = F.min(F.struct("archive", "entry_path")).alias("__at")
    chosen = (
        members(expanded)
        .where(~F.col("is_dir"))
        .join(wanted.where(F.col("blob_id").isNotNull()).select("blob_id").distinct(), "blob_id", "left_semi")
        .groupBy("blob_id")
        .agg(place)
        .groupBy(F.col("__at.archive").alias("path"))
        .agg(F.collect_list(F.struct(F.col("__at.entry_path").alias("entry_path"), "blob_id")).alias("chosen"))
    )
    found = files.select("path", "content").join(chosen, "path").select("content", "chosen")
    return found.mapInArrow(_blob_reader(shape, arrow.names, arrow.types), schema)


def archive_status(expanded: DataFrame) -> DataFrame:
    """``archive, readable``: one row per catalogued archive."""
    return expanded.where(F.col("entry_path").isNull()).select("archive", "readable")


def members(expanded: DataFrame) -> DataFrame:
    """Member rows of readable archives."""
    return expanded.where(F.col("entry_path").isNotNull()).drop("readable")


def archive_entries(expanded: DataFrame) -> DataFrame:
    """``archive, entry_path, is_dir, size, content`` of every member of a readable archive."""
    return members(expanded).select(
        "archive",
        "entry_path",
        "is_dir",
        "size",
        F.when(F.col("is_dir"), F.lit(b"")).otherwise(F.col("content")).alias("content"),
    )


def corrupt_archives(files: DataFrame, expanded: DataFrame) -> DataFrame:
    """``path, length`` of catalogued files that do not read as ZIP archives."""
    bad = archive_status(expanded).where(~F.col("readable")).select(F.col("archive").alias("path"))
    return archive_catalog(files).join(bad, "path").select("path", "length")


def readable_catalog(files: DataFrame, expanded: DataFrame) -> DataFrame:
    """``path, length``: catalogued files that read as ZIP archives."""
    good = archive_status(expanded).where(F.col("readable")).select(F.col("archive").alias("path"))
    return archive_catalog(files).join(good, "path").select("path", "length")


ship_by_value(__name__)
