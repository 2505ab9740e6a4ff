"""Replaying chains as a branching commit history, for all families at once.

A family is all chains that share a root reference. Replaying its chains in
``chain_no`` order keeps a visited set, a current branch and a fork point;
ordering rows by ``(chain_no, step)`` turns that sequential state into
relational questions:

- a version is new when it is the first row of its ``(root, reference)``
  (an aggregate, so a hot family is combined map-side);
- commits are numbered per family by a distributed global rank;
- the kept rows of one chain get consecutive ``seq`` values, so a commit's
  parent is ``seq - 1`` unless it opens its chain, in which case it forks
  from the commit of the version just before it in that chain.

All but :func:`new_versions_substring` give the same result for whole chains and for
their :attr:`~stemma.plans.prepare.LineagePlan.first_steps`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stemma.context import materialize
from stemma.functions.commits import (
    DEFAULT_BRANCH,
    DEFAULT_EMAIL_DOMAIN,
    INITIAL_MESSAGE,
    author_email,
    commit_message,
    default_author,
    default_comment,
)
from stemma.functions.dates import parse_serial, serial_to_epoch
from stemma.operators.ranking import group_row_index

COMMIT_COLUMNS = [
    "root",
    "seq",
    "parent_seq",
    "chain_no",
    "reference",
    "branch",
    "message",
    "author_name",
    "author_email",
    "commit_time",
]


# A chain's steps fit these bits, and the numbers of all chains the others.
_STEP_BITS = 31


def first_chain_of_root(chains: DataFrame) -> DataFrame:
    """``root, first_chain_no``, stored: Spark can split a hot root's rows where they are
    joined to a table, but not where they are joined to an aggregate."""
    return materialize(chains.groupBy("root").agg(F.min("chain_no").alias("first_chain_no")), "first-chains")


def _place() -> Column:
    """A row's chain number and step as one number, which Spark aggregates without sorting the rows."""
    return F.shiftleft(F.col("chain_no").cast("bigint"), _STEP_BITS) + F.col("step")


def new_versions(chains: DataFrame) -> DataFrame:
    """``root, chain_no, step, reference, pos``: first row of each ``(root, reference)``.

    Rows are ordered by ``(chain_no, step)`` within a root, so the first chain
    is kept whole and a later chain keeps only versions after it leaves the
    earlier ones.
    """
    found = chains.groupBy("root", "reference").agg(F.min(_place()).alias("__at"), F.min_by("pos", _place()).alias("pos"))
    return found.select(
        "root",
        F.shiftright("__at", _STEP_BITS).alias("chain_no"),
        F.col("__at").bitwiseAND(F.lit((1 << _STEP_BITS) - 1)).alias("step"),
        "reference",
        "pos",
    )


def _cut(text, n: int):
    """Lambda for ``transform``: the substring of ``text`` of length ``n`` at a position."""
    return lambda i: F.substring(text, i, F.lit(n))


def _substrings(text: str, lengths: list[int]):
    """Column of all substrings of ``text`` whose length is in ``lengths``."""
    t = F.col(text)
    parts = []
    for n in lengths:
        starts = F.when(
            F.length(t) >= F.lit(n), F.sequence(F.lit(1), F.length(t) - F.lit(n) + 1)
        ).otherwise(F.array().cast("array<int>"))
        parts.append(F.transform(starts, _cut(t, n)))
    return F.array_distinct(F.flatten(F.array(*parts))) if parts else F.array().cast("array<string>")


def new_versions_substring(chains: DataFrame) -> DataFrame:
    """New versions with the containment test of the original replay.

    In a root's first chain a row is skipped when an earlier row has the same
    reference. In later chains it is skipped when some earlier row's
    reference *contains* it. ``fork_reference`` is set on a later chain's
    first kept row when the step before it was skipped: the equal earlier
    reference if any, else the earliest earlier reference containing it.

    Containment is found without comparing pairs: every distinct reference
    of a root emits its substrings (only of lengths some reference has), and
    the earliest occurrence per ``(root, substring)`` is an aggregate.
    """
    lengths = sorted(
        r[0] for r in chains.select(F.length("reference").alias("n")).distinct().collect() if r[0]
    )
    firsts = materialize(chains.groupBy("root", "reference").agg(F.min(_place()).alias("__eq")), "first-places")
    contained = (
        firsts.select("root", "reference", "__eq", F.explode(_substrings("reference", lengths)).alias("__sub"))
        .groupBy("root", "__sub")
        .agg(F.min(F.struct(F.col("__eq").alias("occ"), F.col("reference").alias("ref"))).alias("__by"))
    )
    first_chain = first_chain_of_root(chains)
    rows = (
        chains.select("root", "chain_no", "step", "reference", "pos")
        .join(first_chain, "root")
        .join(firsts, ["root", "reference"])
        .join(contained.withColumnRenamed("__sub", "reference"), ["root", "reference"], "left")
    )
    here = _place()
    on_first = F.col("chain_no") == F.col("first_chain_no")
    skipped = F.when(on_first, F.col("__eq") < here).otherwise(F.col("__by.occ") < here)
    fork_if_skipped = F.when(F.col("__eq") < here, F.col("reference")).otherwise(F.col("__by.ref"))
    judged = rows.select(
        "root", "chain_no", "step", "reference", "pos", on_first.alias("__on_first"),
        skipped.alias("__skipped"), fork_if_skipped.alias("__fork"),
    )
    judged = materialize(judged, "judged-versions")  # read for the kept rows, their chains and their forks
    kept = judged.where(~F.col("__skipped"))
    opener = kept.where(~F.col("__on_first")).groupBy("root", "chain_no").agg(F.min("step").alias("__open"))
    before = judged.select(
        "root", "chain_no", (F.col("step") + 1).alias("__open"),
        F.when(F.col("__skipped"), F.col("__fork")).alias("fork_reference"),
    )
    forks = opener.join(before, ["root", "chain_no", "__open"], "left")
    return (
        kept.join(forks, ["root", "chain_no"], "left")
        .select(
            "root", "chain_no", "step", "reference", "pos",
            F.when(F.col("step") == F.col("__open"), F.col("fork_reference")).alias("fork_reference"),
        )
    )


def _chain_openings(chains: DataFrame, versions: DataFrame, first_chain: DataFrame) -> DataFrame:
    """``root, chain_no, first_step, on_first_chain, branch, fork_reference`` for each chain with a new version."""
    first_new = versions.groupBy("root", "chain_no").agg(
        F.min("step").alias("first_step"), F.min_by("reference", "step").alias("__opener")
    )
    previous = chains.select(
        "chain_no", (F.col("step") + 1).alias("first_step"), F.col("reference").alias("__previous")
    )
    on_first = F.col("chain_no") == F.col("first_chain_no")
    return (
        first_new.join(first_chain, "root")
        .join(previous, ["chain_no", "first_step"], "left")
        .select(
            "root",
            "chain_no",
            "first_step",
            on_first.alias("on_first_chain"),
            F.when(on_first, F.col("root")).otherwise(F.col("__opener")).alias("branch"),
            F.when(on_first, F.lit(None).cast("string")).otherwise(F.col("__previous")).alias("fork_reference"),
        )
    )


def branch_points(chains: DataFrame, versions: DataFrame) -> DataFrame:
    """``root, chain_no, branch, fork_reference`` for each chain with a new version.

    The first chain's branch is named after the root and grows from the
    initial commit; a later chain's branch is named after its first new
    version and forks at the version just before it.
    """
    openings = _chain_openings(chains, versions, first_chain_of_root(chains))
    return openings.select("root", "chain_no", "branch", "fork_reference")


def _with_fields(chains: DataFrame, versions: DataFrame) -> DataFrame:
    fields = chains.select("chain_no", "step", "creation_date", "author", "comments")
    return versions.join(fields, ["chain_no", "step"])


def version_fields(chains: DataFrame, versions: DataFrame) -> DataFrame:
    """New versions with the registry fields of their chain row and a first-chain flag."""
    return (
        _with_fields(chains, versions)
        .join(first_chain_of_root(chains), "root")
        .withColumn("on_first_chain", F.col("chain_no") == F.col("first_chain_no"))
        .drop("first_chain_no")
    )


def commit_defaults(fields: DataFrame, normalize: bool = False) -> DataFrame:
    """``date_text``, ``author_name`` and ``comment`` with placeholders for missing values.

    With ``normalize`` every chain follows the first chain's rules.
    """
    first = F.lit(True) if normalize else F.col("on_first_chain")
    return fields.select(
        "*",
        F.coalesce("creation_date", F.lit("")).alias("date_text"),
        default_author("author").alias("author_name"),
        default_comment("comments", first).alias("comment"),
    )


def with_author_email(df: DataFrame, domain: str = DEFAULT_EMAIL_DOMAIN, normalize: bool = False) -> DataFrame:
    first = F.lit(True) if normalize else F.col("on_first_chain")
    return df.withColumn("author_email", author_email("author_name", first, domain))


def commit_time_of(creation_date: str = "creation_date"):
    return serial_to_epoch(parse_serial(creation_date))


def initial_commits(chains: DataFrame, domain: str = DEFAULT_EMAIL_DOMAIN, first_chain: DataFrame | None = None) -> DataFrame:
    """One parentless ``First init`` commit per root, with the root version's author and time."""
    first_chain = first_chain or first_chain_of_root(chains)
    root_rows = chains.where(F.col("step") == 0).join(
        first_chain.withColumnRenamed("first_chain_no", "chain_no"), ["root", "chain_no"]
    )
    named = root_rows.select(
        "root",
        default_author("author").alias("author_name"),
        commit_time_of().alias("commit_time"),
    )
    return named.select(
        "root",
        F.lit(0).cast("bigint").alias("seq"),
        F.lit(None).cast("bigint").alias("parent_seq"),
        F.lit(None).cast("bigint").alias("chain_no"),
        F.lit(None).cast("string").alias("reference"),
        F.lit(None).cast("string").alias("branch"),
        F.lit(INITIAL_MESSAGE).alias("message"),
        "author_name",
        author_email("author_name", F.lit(True), domain).alias("author_email"),
        "commit_time",
    )


def commit_graph(
    chains: DataFrame,
    domain: str = DEFAULT_EMAIL_DOMAIN,
    normalize: bool = False,
) -> DataFrame:
    """Every family's commits: the initial commit, then one per new version.

    ``seq`` counts a root's new versions from 1 in ``(chain_no, step)`` order.
    A version's parent is the previous new version of its chain, else the
    commit of its chain's fork version, else the initial commit.
    """
    versions = new_versions(chains).drop("pos")
    numbered = materialize(group_row_index(versions, ["root"], ["chain_no", "step"], "seq", start=1), "versions")
    # a root's first version stands on its first chain
    first_chain = numbered.where("seq = 1").select("root", F.col("chain_no").alias("first_chain_no"))
    commit_of = numbered.select("root", F.col("reference").alias("fork_reference"), F.col("seq").alias("fork_seq"))
    # what holds for a whole chain is found once for the chain, not for each of its versions
    openings = materialize(
        _chain_openings(chains, numbered, first_chain)
        .join(commit_of, ["root", "fork_reference"], "left")
        .select("root", "chain_no", "first_step", "on_first_chain", "branch", F.coalesce("fork_seq", F.lit(0)).alias("fork_seq")),
        "chain-openings",
    )
    fields = _with_fields(chains, numbered.join(openings, ["root", "chain_no"]))
    fields = with_author_email(commit_defaults(fields, normalize), domain, normalize)
    parent = F.when(F.col("step") > F.col("first_step"), F.col("seq") - 1).otherwise(F.col("fork_seq"))
    versions_out = fields.select(
        "root",
        F.col("seq").cast("bigint").alias("seq"),
        parent.cast("bigint").alias("parent_seq"),
        "chain_no",
        "reference",
        "branch",
        commit_message("reference", "comment").alias("message"),
        "author_name",
        "author_email",
        commit_time_of().alias("commit_time"),
    )
    return initial_commits(chains, domain, first_chain).unionByName(versions_out)


def history_refs(commits: DataFrame) -> DataFrame:
    """``root, ref_type, name, seq``: a tag per version, a head per branch, the default branch."""
    tags = commits.where(F.col("seq") > 0).select(
        "root", F.lit("tag").alias("ref_type"), F.col("reference").alias("name"), "seq"
    )
    heads = (
        commits.where(F.col("branch").isNotNull())
        .groupBy("root", "branch")
        .agg(F.max("seq").alias("seq"))
        .select("root", F.lit("head").alias("ref_type"), F.col("branch").alias("name"), "seq")
    )
    default = commits.where(F.col("seq") == 0).select(
        "root", F.lit("default").alias("ref_type"), F.lit(DEFAULT_BRANCH).alias("name"), "seq"
    )
    return tags.unionByName(heads).unionByName(default)
