"""A small branching history with source archives, made up for the tests.

Versions form random trees. Most have an archive whose files follow from the
parent's: lines are edited, files added, removed, moved and copied. Some contents
are binary or empty, and some lines repeat a lot.
"""

from __future__ import annotations

import io
import random
import zipfile

from pyspark.sql import SparkSession

from stemma.plans.prepare import LineagePlan
from stemma.plans.rebuild import HistoryPlan

EXECUTABLE = "run.sh"


def edited(draw: random.Random, files: dict[str, bytes]) -> dict[str, bytes]:
    files = dict(files)
    for path in list(files):
        chance = draw.random()
        lines = files[path].split(b"\n")
        if chance < 0.4:
            for _ in range(draw.randint(1, 4)):
                place = draw.randrange(len(lines) + 1)
                lines[place : place + draw.randint(0, 2)] = [draw.choice([b"", b"}", b"x%d" % draw.randrange(99)])] * draw.randint(0, 2)
            files[path] = b"\n".join(lines)
        elif chance < 0.5:
            folder = draw.choice(["", "src/", "lib/deep/"])
            files[folder + draw.choice([path.rsplit("/", 1)[-1], f"f{draw.randrange(9)}.c"])] = files.pop(path)
        elif chance < 0.56:
            del files[path]
    for _ in range(draw.choice([0, 0, 1, 2])):
        content = draw.choice([b"", b"\x00\x01", b"one\ntwo\n", b"}\n" * 5 + b"end", b"\n".join(b"%d" % draw.randrange(9) for _ in range(30))])
        files[draw.choice(["", "src/", "lib/deep/"]) + draw.choice([f"f{draw.randrange(9)}.c", EXECUTABLE, "é.txt"])] = content
    return files


def zipped(files: dict[str, bytes]) -> bytes:
    """An archive with the files in one project folder; ``run.sh`` may be executed by its owner."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        # two folders of the project, so that the project folder itself is found
        for folder in ("project/", "project/a/", "project/b/"):
            archive.writestr(folder, b"")
        for path, content in files.items():
            info = zipfile.ZipInfo("project/" + path)
            info.external_attr = (0o100744 if path.endswith(EXECUTABLE) else 0o100644) << 16
            archive.writestr(info, content)
    return buffer.getvalue()


def made_rows(seed: int, roots: int = 3, versions: int = 40) -> tuple[list[tuple], list[tuple]]:
    """Registry rows, newest first, and archive files."""
    draw = random.Random(seed)
    registry, archives, trees = [], [], []
    for i in range(versions):
        parent = None if i < roots else draw.choice([i - 1, i - 1, draw.randrange(i)])
        files = edited(draw, trees[parent] if parent is not None else {"a.c": b"int a;\n{\n}\n", "b.c": b"b"})
        trees.append(files)
        reference, based_on = f"V{i:03d}", None if parent is None else f"V{parent:03d}"
        registry.append((i, versions - i, reference, based_on, str(40_000 + i), "An Author", f"change {i}", "SD CT"))
        if draw.random() < 0.8:
            archives.append((f"zips/Sources {reference}.zip", zipped(files)))
    return registry, archives


def made_history(spark: SparkSession, seed: int = 1, **kw) -> HistoryPlan:
    registry, archives = made_rows(seed)
    columns = "id long, pos long, reference string, based_on string, creation_date string, author string, comments string, target string"
    lineage = LineagePlan(registry=spark.createDataFrame(registry, columns))
    files = spark.createDataFrame(
        [(path, None, len(content), content) for path, content in archives],
        "path string, modification_time timestamp, length long, content binary",
    )
    return HistoryPlan(chains=lineage.chains, archives=files, **kw)


def trees_of(history: HistoryPlan) -> tuple[dict, dict]:
    """The commits by ``(root, seq)`` and the files of each, as ``path: (blob_id, content)``."""
    contents = {}
    for row in history.archives.collect():
        with zipfile.ZipFile(io.BytesIO(row["content"])) as archive:
            contents[row["path"]] = {n.removeprefix("project/"): archive.read(n) for n in archive.namelist()}
    commits = {(r["root"], r["seq"]): r for r in history.commits.collect()}
    kept: dict = {}
    for r in history.kept.collect():
        kept.setdefault(r["archive"], {})[r["path"]] = (r["blob_id"], contents[r["archive"]][r["path"]])
    return commits, {key: kept.get(r["archive"], {}) for key, r in commits.items()}
