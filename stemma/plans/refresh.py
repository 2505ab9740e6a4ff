"""Stored histories that follow later deliveries of source archives.

A history is stored in layers below its output folder. The first layer is a full
build. A delivery adds a layer with the rows of those commits alone whose archive it
changes, and a list of the commits whose earlier rows no longer count. Readers put
the layers together; once there are many, the next delivery writes all tables anew.

What a delivery costs follows from what it holds: only its own archives are
opened, and only families that gain a match are filled again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stemma.context import materialize
from stemma.operators import attach as A
from stemma.plans.builds import new_run_id, publish, published_runs, run_folder
from stemma.plans.rebuild import HISTORY_COLUMNS, HistoryPlan
from stemma.sources.archives import archive_status
from stemma.sources.stores import is_stored, read_stored, write_table

# Tables with rows of single commits, by the list that says which rows a layer replaces.
_OF_COMMITS = {"commits": "replaced", "files": "replaced", "changes": "replaced_changes"}
# Tables that only grow: the files each archive holds, and the archives seen so far.
_GROWING = ("snapshots", "catalog")
_MOST_LAYERS = 8


def _layers(spark: SparkSession, out: str) -> list[str]:
    """Folders of the newest full build and the deliveries after it."""
    layers: list[str] = []
    for run in reversed(published_runs(spark, out)):
        layers.insert(0, run_folder(out, run))
        if not is_stored(spark, f"{layers[0]}/replaced"):
            break
    return layers


def read_history(spark: SparkSession, out: str, table: str) -> DataFrame:
    """``commits``, ``refs``, ``files``, ``changes``, ``snapshots`` or ``catalog`` as of the last delivery."""
    first, *later = _layers(spark, out)
    found = read_stored(spark, f"{first}/{table}")
    for layer in later if table != "refs" else ():
        if table in _OF_COMMITS:
            found = found.join(read_stored(spark, f"{layer}/{_OF_COMMITS[table]}"), ["root", "seq"], "left_anti")
        found = found.unionByName(read_stored(spark, f"{layer}/{table}"))
    return found


def _store(spark: SparkSession, out: str, tables: dict[str, DataFrame]) -> None:
    run = new_run_id()
    for name, table in tables.items():
        write_table(table, f"{run_folder(out, run)}/{name}")
    publish(spark, out, run)


def store_history(plan: HistoryPlan, out: str) -> None:
    """Store the full history of a plan as the first layer of ``out``."""
    tables = {name: getattr(plan, name) for name in ("commits", "refs", "files", "changes")}
    _store(plan.chains.sparkSession, out, tables | {"snapshots": plan.kept, "catalog": archive_status(plan.expanded)})


def deliver_archives(spark: SparkSession, files: DataFrame, out: str, inherit: str = "replay") -> DataFrame:
    """Bring the history stored at ``out`` up to date after the archive files of a delivery.

    Returns ``root, seq, reference, old_archive, new_archive, files_changed`` for every
    commit whose archive changed; ``files_changed`` counts the paths in which the two
    archives differ. Files whose path was delivered before are left out, so delivering
    again changes nothing. ``inherit`` must be that of the stored history.
    """
    catalog = read_history(spark, out, "catalog").select(F.col("archive").alias("path"))
    commits = read_history(spark, out, "commits")
    new = HistoryPlan(chains=commits, archives=files.join(catalog, "path", "left_anti"))

    own = F.when(~F.col("archive_inherited"), F.col("archive"))
    found = A.archive_match(commits, new.readable.select("path")).select("root", "seq", F.col("archive").alias("__new"))
    matches = commits.select("root", "seq", own.alias("__own")).join(found, ["root", "seq"], "left")
    matches = materialize(matches.withColumn("archive", F.least("__own", "__new")), "matches")
    gained = matches.where(~F.col("archive").eqNullSafe(F.col("__own"))).select("root").distinct()

    families = commits.join(gained, "root", "left_semi")
    fill = A.archive_fill_ancestor if inherit == "ancestor" else A.archive_fill
    filled = fill(families, matches.join(gained, "root", "left_semi").select("root", "seq", "archive"))
    before = F.struct("archive", "archive_inherited")
    after = filled.select("root", "seq", F.struct("archive", "archive_inherited").alias("__after"))
    moved = materialize(
        families.join(after, ["root", "seq"]).where(~before.eqNullSafe(F.col("__after"))).select("*"), "moved-commits"
    )

    snapshots = read_history(spark, out, "snapshots").unionByName(new.kept)
    now = moved.withColumns({"archive": F.col("__after.archive"), "archive_inherited": F.col("__after.archive_inherited")})
    changed = moved.where(~F.col("archive").eqNullSafe(F.col("__after.archive"))).select(
        "root",
        "seq",
        "reference",
        F.coalesce("archive", F.lit(A.NO_ARCHIVE)).alias("__old"),
        F.coalesce("__after.archive", F.lit(A.NO_ARCHIVE)).alias("__new"),
    )
    differing = A.changed_paths(changed.select("__old", "__new"), snapshots).groupBy("__old", "__new").agg(
        F.count("*").alias("files_changed")
    )
    report = materialize(
        changed.join(differing, ["__old", "__new"], "left").select(
            "root",
            "seq",
            "reference",
            F.nullif("__old", F.lit(A.NO_ARCHIVE)).alias("old_archive"),
            F.nullif("__new", F.lit(A.NO_ARCHIVE)).alias("new_archive"),
            F.coalesce("files_changed", F.lit(0)).alias("files_changed"),
        ),
        "changed-archives",
    )

    # a commit's changes depend on its parent's archive too
    keys = now.select("root", "seq")
    children = commits.join(keys.withColumnRenamed("seq", "parent_seq"), ["root", "parent_seq"], "left_semi").select("root", "seq")
    touched = materialize(keys.unionByName(children).distinct(), "touched-commits")
    current = commits.join(keys, ["root", "seq"], "left_anti").unionByName(now.select(*HISTORY_COLUMNS))
    state = current.select("root", "seq", "archive")
    changes = A.commit_changes(commits.join(touched, ["root", "seq"], "left_semi"), state, snapshots)

    status = materialize(archive_status(new.expanded), "new-catalog")
    if status.limit(1).count():
        layer = {
            "replaced": keys,
            "replaced_changes": touched,
            "commits": now.select(*HISTORY_COLUMNS),
            "files": A.commit_files(now, new.kept),
            "changes": changes,
            "snapshots": new.kept,
            "catalog": status,
        }
        _store(spark, out, layer)
    if len(_layers(spark, out)) > _MOST_LAYERS:
        _store(spark, out, {name: read_history(spark, out, name) for name in ("refs", *_OF_COMMITS, *_GROWING)})
    return report
