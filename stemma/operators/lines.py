"""Lines of the files in a history: how many a commit changes, and who wrote each.

Contents are read once and leave the reading task as one number for each line, so
comparing two versions of a file never moves their text. Versions are compared
once for each pair of contents, however many commits have that pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stemma.context import materialize
from stemma.functions.line_diff import is_binary, line_ids, partners, split_lines
from stemma.sources.archives import read_blobs
from stemma.workers import ship_by_value

_BATCH_LINES = 1 << 20


def _numbered_lines(data: bytes) -> tuple:
    return (None,) if is_binary(data) else (line_ids(data),)


def _text_lines(data: bytes) -> tuple:
    return (None,) if is_binary(data) else ([line.removesuffix(b"\n") for line in split_lines(data)],)


def _aligned(batches: Iterator) -> Iterator:
    """The partners of each pair's new lines; texts without a partner list are binary."""
    import pyarrow as pa

    names = ["old_blob_id", "new_blob_id", "partners"]

    def sent(rows):
        kinds = [pa.string(), pa.string(), pa.list_(pa.int32())]
        return pa.record_batch([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)], names)

    for batch in batches:
        rows, held = [], 0
        for old_id, new_id, old, new in zip(*(batch.column(i) for i in range(4))):
            found = partners(old.as_py(), new.as_py())
            rows.append((old_id.as_py(), new_id.as_py(), found))
            held += len(found)
            if held >= _BATCH_LINES:
                yield sent(rows)
                rows, held = [], 0
        if rows:
            yield sent(rows)


class FileLines:
    """Lines of all contents that ``changes`` names, and the partners between versions."""

    def __init__(self, changes: DataFrame, archives: DataFrame, expanded: DataFrame) -> None:
        self.changes, self.archives, self.expanded = changes, archives, expanded
        ids = [changes.select(F.col(c).alias("blob_id")) for c in ("old_blob_id", "new_blob_id")]
        wanted = ids[0].unionByName(ids[1])
        read = read_blobs(archives, expanded, wanted, _numbered_lines, "lines array<bigint>")
        #: ``blob_id, lines``; ``lines`` is null for binary contents
        self.lines = materialize(read, "lines")
        pairs = changes.where(F.col("old_blob_id").isNotNull() & F.col("new_blob_id").isNotNull())
        compared = (
            pairs.select("old_blob_id", "new_blob_id")
            .distinct()
            .join(self.lines.where("lines is not null").toDF("old_blob_id", "old"), "old_blob_id")
            .join(self.lines.where("lines is not null").toDF("new_blob_id", "new"), "new_blob_id")
            .select("old_blob_id", "new_blob_id", "old", "new")
        )
        #: ``old_blob_id, new_blob_id, partners`` for texts: the old place of each new line, or -1
        self.partners = materialize(
            compared.mapInArrow(_aligned, "old_blob_id string, new_blob_id string, partners array<int>"), "partners"
        )

    def changed(self) -> DataFrame:
        """``root, seq, path, change, is_binary, lines_added, lines_removed`` of every change.

        Counts are null when the old or the new content is binary.
        """
        sizes = self.lines.select("blob_id", F.size("lines").cast("bigint").alias("n"), F.col("lines").isNull().alias("binary"))
        common = self.partners.select(
            "old_blob_id", "new_blob_id", F.size(F.filter("partners", lambda p: p >= 0)).cast("bigint").alias("common")
        )
        old = sizes.toDF("old_blob_id", "old_lines", "old_binary")
        new = sizes.toDF("new_blob_id", "new_lines", "new_binary")
        binary = F.coalesce("old_binary", F.lit(False)) | F.coalesce("new_binary", F.lit(False))

        def alone(lines: str):
            return F.when(~binary, F.coalesce(lines, F.lit(0)) - F.coalesce("common", F.lit(0))).cast("bigint")

        # one row for each pair of contents, then joined to the many changes that have it
        counted = materialize(
            self.changes.select("old_blob_id", "new_blob_id")
            .distinct()
            .join(old, "old_blob_id", "left")
            .join(new, "new_blob_id", "left")
            .join(common, ["old_blob_id", "new_blob_id"], "left")
            .select(
                F.coalesce("old_blob_id", F.lit("")).alias("__old"),
                F.coalesce("new_blob_id", F.lit("")).alias("__new"),
                binary.alias("is_binary"),
                alone("new_lines").alias("lines_added"),
                alone("old_lines").alias("lines_removed"),
            ),
            "line-counts",
        )
        keyed = self.changes.withColumns(
            {"__old": F.coalesce("old_blob_id", F.lit("")), "__new": F.coalesce("new_blob_id", F.lit(""))}
        )
        return keyed.join(counted, ["__old", "__new"]).select(
            "root", "seq", "path", "change", "is_binary", "lines_added", "lines_removed"
        )

    def blame(self, commits: DataFrame, filled: DataFrame, kept: DataFrame, heads: DataFrame) -> DataFrame:
        """``root, branch, path, line_no, line, seq, reference``: who wrote each line of every head's files.

        A file's version is the commit that last changed it. Each version maps its lines
        to those of the version before it, and maps are joined with the maps they lead to,
        so a version's reach doubles in every round however long its history is. Maps hold
        places and commit numbers only. ``heads`` has ``root, branch, seq``.
        """
        at = snapshot_commits(commits, filled)
        held = materialize(
            filled.join(at.where(F.col("seq") == F.col("at")).select("root", "seq"), ["root", "seq"])
            .join(kept.select("archive", "path", "blob_id"), "archive")
            .select("root", "path", "seq", "blob_id"),
            "held-files",
        )
        before = commits.select("root", "seq", F.col("parent_seq").alias("__parent")).join(
            at.toDF("root", "__parent", "__before"), ["root", "__parent"]
        )
        before = materialize(before.select("root", "seq", F.col("__before").alias("before")), "before")
        written = self.changes.where(F.col("new_blob_id").isNotNull()).select(
            "root", "path", "seq", "old_blob_id", "new_blob_id"
        )
        links = (
            held.join(written.select("root", "path", "seq", F.lit(True).alias("__new")), ["root", "path", "seq"], "left")
            .join(before, ["root", "seq"], "left")
            .select("root", "path", "seq", F.when(F.col("__new"), F.col("seq")).otherwise(F.col("before")).alias("at"))
        )
        version = follow_links(links, ["root", "path"])
        maps = self._line_maps(written, before, version)

        tops = (
            heads.join(at, ["root", "seq"])
            .select("root", "branch", F.col("at").alias("seq"))
            .join(held, ["root", "seq"])
            .join(version, ["root", "path", "seq"])
            .select("root", "branch", "path", "blob_id", F.col("at").alias("seq"))
        )
        tops = materialize(tops, "head-files")
        text = read_blobs(self.archives, self.expanded, tops, _text_lines, "text array<binary>").where("text is not null")
        used = maps.join(tops.select("root", "path", "seq").distinct(), ["root", "path", "seq"], "left_semi")
        # the few commits that a file's lines come from, named before lines become rows
        names = (
            used.select("root", "path", "seq", F.explode(F.array_distinct("lines")).alias("__by"))
            .join(commits.select("root", F.col("seq").alias("__by"), "reference"), ["root", "__by"])
            .groupBy("root", "path", "seq")
            .agg(F.map_from_entries(F.collect_list(F.struct("__by", "reference"))).alias("names"))
        )
        blamed = used.drop("before").join(names, ["root", "path", "seq"])
        rows = (
            tops.join(blamed, ["root", "path", "seq"])
            .join(text, "blob_id")
            .select("root", "branch", "path", "names", F.posexplode(F.arrays_zip("text", "lines")).alias("n", "row"))
        )
        return rows.select(
            "root",
            "branch",
            "path",
            (F.col("n") + 1).cast("bigint").alias("line_no"),
            F.col("row.text").alias("line"),
            F.col("row.lines").alias("seq"),
            F.element_at("names", F.col("row.lines")).alias("reference"),
        )

    def _line_maps(self, written: DataFrame, before: DataFrame, version: DataFrame) -> DataFrame:
        """``root, path, seq, lines``: the commit that introduced each line of every text version.

        Until a line's commit is known, it holds -1 less its place in the version ``before``.
        """
        earlier = version.toDF("root", "path", "before", "__version")
        own = F.transform("lines", lambda _: F.col("seq"))
        led = F.transform("partners", lambda p: F.when(p < 0, F.col("seq")).otherwise(-1 - p.cast("bigint")))
        maps = (
            written.join(before, ["root", "seq"])
            .join(earlier, ["root", "path", "before"], "left")
            .join(self.lines.where("lines is not null").withColumnRenamed("blob_id", "new_blob_id"), "new_blob_id")
            .join(self.partners, ["old_blob_id", "new_blob_id"], "left")
            .select("root", "path", "seq", F.col("__version").alias("before"), F.coalesce(led, own).alias("lines"))
        )

        def open_lines(table: DataFrame) -> DataFrame:
            """Versions whose lines are all known need none before them."""
            return table.withColumn("before", F.when(F.exists("lines", lambda x: x < 0), F.col("before")))

        maps = materialize(open_lines(maps), "line-maps")
        while maps.where("before is not null").limit(1).count():
            ahead = maps.toDF("root", "path", "before", "__before", "__lines")
            led = F.transform("lines", lambda x: F.when(x < 0, F.get("__lines", (-1 - x).cast("int"))).otherwise(x))
            done = maps.where("before is null")
            moved = maps.where("before is not null").join(ahead, ["root", "path", "before"]).select(
                "root", "path", "seq", F.col("__before").alias("before"), led.alias("lines")
            )
            maps = materialize(done.unionByName(open_lines(moved)), "line-maps")
        return maps


def follow_links(links: DataFrame, group: list[str]) -> DataFrame:
    """``group, seq, at``: where each row ends when ``at`` is followed to a row that names itself.

    Every round follows twice as many links as the one before it, and only for rows that
    have not ended yet.
    """
    first = materialize(links.select(*group, "seq", "at", (F.col("at") == F.col("seq")).alias("__ended")), "links")
    ended, going = [first.where("__ended")], first.where("not __ended")
    while going.limit(1).count():
        ahead = reduce(DataFrame.unionByName, ended, going).toDF(*group, "at", "__at", "__ends")
        moved = going.join(ahead, [*group, "at"]).select(
            *group, "seq", F.col("__at").alias("at"), F.col("__ends").alias("__ended")
        )
        moved = materialize(moved, "links")
        ended.append(moved.where("__ended"))
        going = moved.where("not __ended")
    return reduce(DataFrame.unionByName, ended).drop("__ended")


def snapshot_commits(commits: DataFrame, filled: DataFrame) -> DataFrame:
    """``root, seq, at``: the nearest commit, itself or above, whose archive isn't its parent's."""
    archive = filled.select("root", "seq", "archive")
    parent = archive.toDF("root", "parent_seq", "__archive")
    same = F.col("parent_seq").isNotNull() & F.col("archive").eqNullSafe(F.col("__archive"))
    return follow_links(
        commits.select("root", "seq", "parent_seq")
        .join(archive, ["root", "seq"])
        .join(parent, ["root", "parent_seq"], "left")
        .select("root", "seq", F.when(same, F.col("parent_seq")).otherwise(F.col("seq")).alias("at")),
        ["root"],
    )


ship_by_value(__name__)
