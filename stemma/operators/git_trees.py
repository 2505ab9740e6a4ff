"""Git's tree ids for the files of archives.

A tree lists the files and folders of one folder, each with its mode, name and id,
and its own id is a hash of that list. So ids are built from the deepest folders up,
all archives at once, and every folder is one small value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stemma.context import materialize

EMPTY_TREE = "4b825dc642cb6eb9a060e54bf8d69288fbee4904"
FILE_MODE, EXECUTABLE_MODE, FOLDER_MODE = "100644", "100755", "40000"


def _folder(path: str):
    """The folder that holds a path; ``''`` is the top."""
    return F.when(F.contains(path, F.lit("/")), F.regexp_replace(path, "/[^/]*$", "")).otherwise("")


def tree_ids(files: DataFrame) -> DataFrame:
    """``archive, tree_id`` of archives with files; ``files`` has ``archive, path, blob_id, executable``."""
    rows = materialize(
        files.select(
            "archive",
            _folder(F.col("path")).alias("folder"),
            (F.size(F.split("path", "/")) - 1).alias("depth"),
            F.substring_index("path", "/", -1).alias("name"),
            F.when(F.col("executable"), EXECUTABLE_MODE).otherwise(FILE_MODE).alias("mode"),
            F.col("blob_id").alias("id"),
        ),
        "tree-entries",
    )
    deepest = rows.agg(F.max("depth")).first()[0]
    if deepest is None:
        return files.sparkSession.createDataFrame([], "archive string, tree_id string")
    # Git compares a folder's name as if it ended in a slash
    in_order = F.concat(F.encode("name", "utf-8"), F.when(F.col("mode") == FOLDER_MODE, F.lit(b"/")).otherwise(F.lit(b"")))
    line = F.concat(F.hex(F.encode(F.concat("mode", F.lit(" "), "name"), "utf-8")), F.lit("00"), F.col("id"))
    folders = None
    for depth in range(deepest, -1, -1):
        level = rows.where(F.col("depth") == depth)
        if folders is not None:
            level = level.unionByName(folders)
        lines = F.sort_array(F.collect_list(F.struct(in_order.alias("order"), line.alias("line"))))
        body = level.groupBy("archive", "folder").agg(F.unhex(F.array_join(F.transform(lines, lambda e: e["line"]), "")).alias("body"))
        head = F.encode(F.concat(F.lit("tree "), F.octet_length("body").cast("string")), "utf-8")
        folders = materialize(
            body.select(
                "archive",
                _folder(F.col("folder")).alias("folder"),
                F.lit(depth - 1).alias("depth"),
                F.substring_index("folder", "/", -1).alias("name"),
                F.lit(FOLDER_MODE).alias("mode"),
                F.sha1(F.concat(head, F.lit(b"\x00"), "body")).alias("id"),
            ),
            "trees",
        )
    return folders.select("archive", F.col("id").alias("tree_id"))


def commit_trees(filled: DataFrame, trees: DataFrame) -> DataFrame:
    """``root, seq, tree_id`` of every commit; without files it is Git's empty tree."""
    return filled.join(trees, "archive", "left").select("root", "seq", F.coalesce("tree_id", F.lit(EMPTY_TREE)).alias("tree_id"))
