"""History rebuild: chains and source archives → commits, refs, files, changes.

``HistoryPlan`` replays every family of a chains table at once. The archive
folder is expanded a single time into shared storage (member ids and sizes,
plus ignore-file text); every later step reads that table.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stemma.context import materialize
from stemma.functions.commits import DEFAULT_EMAIL_DOMAIN
from stemma.operators import attach as A
from stemma.operators import history as H
from stemma.operators import snapshots as S
from stemma.operators.git_trees import commit_trees, tree_ids
from stemma.operators.lines import FileLines
from stemma.sources import archives as Z

HISTORY_COLUMNS = H.COMMIT_COLUMNS + ["archive", "archive_inherited"]


@dataclass
class HistoryPlan:
    """All history tables of a chains table and an archive folder table.

    ``archives`` has ``path, modification_time, length, content``.
    ``match`` is ``substring`` (a path containing the reference) or
    ``exact``; ``inherit`` is ``replay`` (last archive in replay order,
    across branches) or ``ancestor`` (nearest ancestor commit's archive).
    With ``held_only``, snapshots are made only of archives that some commit
    holds, for histories of a few families.
    """

    chains: DataFrame
    archives: DataFrame
    domain: str = DEFAULT_EMAIL_DOMAIN
    seed: str | None = None
    match: str = "substring"
    inherit: str = "replay"
    normalize: bool = False
    held_only: bool = False

    @cached_property
    def versions(self) -> DataFrame:
        return H.new_versions(self.chains)

    @cached_property
    def graph(self) -> DataFrame:
        return materialize(H.commit_graph(self.chains, self.domain, self.normalize), "commits")

    @cached_property
    def expanded(self) -> DataFrame:
        return materialize(Z.expand_archives(self.archives), "members")

    @cached_property
    def members(self) -> DataFrame:
        found = Z.members(self.expanded)
        if self.held_only:
            return found.join(self.filled.select("archive").distinct(), "archive", "left_semi")
        return found

    @cached_property
    def readable(self) -> DataFrame:
        return Z.readable_catalog(self.archives, self.expanded)

    @cached_property
    def corrupt(self) -> DataFrame:
        return Z.corrupt_archives(self.archives, self.expanded)

    @cached_property
    def project_roots(self) -> DataFrame:
        return materialize(S.project_root(self.members), "project-roots")

    @cached_property
    def snapshot(self) -> DataFrame:
        return materialize(S.snapshot_paths(self.members, self.project_roots).drop("content"), "snapshot")

    @cached_property
    def rules(self) -> DataFrame:
        return materialize(S.ignore_rules(self.snapshot), "ignore-rules")

    @cached_property
    def kept(self) -> DataFrame:
        return materialize(S.ignore_filter(self.snapshot, self.rules), "kept")

    @cached_property
    def digests(self) -> DataFrame:
        return S.snapshot_digest(self.kept, self.readable.select(F.col("path").alias("archive")))

    @cached_property
    def own_archive(self) -> DataFrame:
        return materialize(A.archive_match(self.graph, self.readable.select("path"), self.match), "own-archives")

    @cached_property
    def filled(self) -> DataFrame:
        fill = A.archive_fill_ancestor if self.inherit == "ancestor" else A.archive_fill
        return materialize(fill(self.graph, self.own_archive, self.seed), "filled")

    @cached_property
    def commits(self) -> DataFrame:
        return self.graph.join(self.filled, ["root", "seq"]).select(*HISTORY_COLUMNS)

    @cached_property
    def refs(self) -> DataFrame:
        return H.history_refs(self.graph)

    @cached_property
    def files(self) -> DataFrame:
        return A.commit_files(self.filled, self.kept)

    @cached_property
    def family_files(self) -> DataFrame:
        """Like ``files``, but an archive that many commits of a family hold counts once."""
        return A.commit_files(self.filled.dropDuplicates(["root", "archive"]), self.kept)

    @cached_property
    def changes(self) -> DataFrame:
        return A.commit_changes(self.graph, self.filled, self.kept)

    @cached_property
    def trees(self) -> DataFrame:
        """Git's tree id of every commit."""
        runnable = S.snapshot_paths(self.members.where("executable"), self.project_roots)
        files = self.kept.join(runnable.select("archive", "path", F.lit(True).alias("executable")), ["archive", "path"], "left")
        return commit_trees(self.filled, tree_ids(files))

    @cached_property
    def lines(self) -> FileLines:
        return FileLines(materialize(self.changes, "changes"), self.archives, self.expanded)

    @cached_property
    def blame(self) -> DataFrame:
        heads = self.refs.where(F.col("ref_type") == "head").select("root", F.col("name").alias("branch"), "seq")
        return self.lines.blame(self.graph, self.filled, self.kept, heads)


def select_chains(chains: DataFrame, selector: str) -> DataFrame:
    """Chains whose label contains ``selector`` (case-sensitive); each root stays its own family."""
    return chains.where(F.col("chain_label").contains(selector))
