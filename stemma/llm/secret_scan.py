"""Secrets in texts, found with regular expressions behind a trigram index.

Each rule's expression says which trigrams a match must hold. The index lists,
for each of these trigrams, the documents that hold it; intersecting the lists
leaves few documents in which the expression has to run. A rule without such
trigrams runs over every text.
"""

from __future__ import annotations

import itertools
import re
from re import _constants as kinds
from re import _parser as expressions
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NO_KEY = -(1 << 63)
_MOST_STRINGS = 64


class Rule(NamedTuple):
    """A kind of secret: an expression and the least length of one of its groups."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[opsu]_[A-Za-z0-9]{36,}"),
)


def _strings(item) -> list[str] | None:
    """The few strings that one element of a parsed expression can match, if few."""
    kind, value = item
    if kind is kinds.LITERAL:
        return [chr(value).lower()]
    if kind is kinds.IN and all(k is kinds.LITERAL for k, _ in value):
        return sorted({chr(v).lower() for _, v in value})
    if kind is kinds.SUBPATTERN:
        return _joined(value[-1])
    if kind is kinds.BRANCH:
        each = [_joined(branch) for branch in value[1]]
        return None if None in each else list(itertools.chain(*each))
    if kind is kinds.MAX_REPEAT and value[1] == 1:
        one = _joined(value[2])
        return one and one + [""] * (value[0] == 0)
    return None


def _joined(items) -> list[str] | None:
    """All strings that a sequence can match, or None if they are many."""
    found = [""]
    for item in items:
        more = _strings(item)
        if more is None or len(found) * len(more) > _MOST_STRINGS:
            return None
        found = [a + b for a, b in itertools.product(found, more)]
    return found


def trigram_query(pattern: str) -> list[list[set[str]]]:
    """What a text must hold, in lower case, for ``pattern`` to match in it.

    Every clause must hold; a clause holds if all trigrams of one of its
    alternatives are in the text. No clause means that any text can match.
    """
    runs, run = [], [""]
    for item in expressions.parse(pattern):
        more = _strings(item)
        if more is not None and len(run) * len(more) <= _MOST_STRINGS:
            run = [a + b for a, b in itertools.product(run, more)]
        else:
            runs.append(run)
            run = more if more and len(more) <= _MOST_STRINGS else [""]
    clauses = []
    for run in [*runs, run]:
        grams = [frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in run]
        if all(grams):
            least = [g for g in set(grams) if not any(other < g for other in grams)]
            clauses.append([set(g) for g in sorted(least, key=sorted)])
    return clauses


def postings(texts: DataFrame, trigrams: list[str]) -> DataFrame:
    """``gram, key`` for each of the ``trigrams`` that a text holds in any letter case."""
    held = F.array_compact(F.array(*(F.when(F.contains("folded", F.lit(g)), F.lit(g)) for g in trigrams)))
    folded = texts.select("key", F.lower("text").alias("folded"))
    return folded.select("key", F.explode(held).alias("gram"))


def candidates(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame | None:
    """``key, rules``: which rules can match in a document, by intersected postings.

    Rules without mandatory trigrams are left out; None if that leaves no rule.
    """
    terms = []
    for number, rule in enumerate(rules):
        clauses = trigram_query(rule.pattern)
        for clause, choices in enumerate(clauses):
            for choice, grams in enumerate(choices):
                grams = sorted(grams)[:62]
                full = (1 << len(grams)) - 1
                terms += [(g, number, len(clauses), clause, choice, full, 1 << i) for i, g in enumerate(grams)]
    if not terms:
        return None
    names = "gram string, rule int, clauses int, clause int, choice int, full long, bit long"
    table = texts.sparkSession.createDataFrame(terms, names)
    found = (
        postings(texts, sorted({t[0] for t in terms}))
        .join(F.broadcast(table), "gram")
        .groupBy("key", "rule", "clauses", "clause", "choice", "full")
        .agg(F.bit_or("bit").alias("held"))
        .filter("held = full")
        .groupBy("key", "rule", "clauses")
        .agg(F.bit_or(F.expr("shiftleft(1L, clause)")).alias("held"))
        .filter("bit_count(held) = clauses")
    )
    return found.groupBy("key").agg(F.collect_set("rule").alias("rules"))


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """Start, order, kind and end of each match; the text between matches gives the places."""
    pattern = F.lit(rule.pattern)
    found = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("match"),
        F.regexp_extract_all(text, pattern, rule.group).alias("part"),
    )
    none = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int>>")

    def step(state: Column, one: Column) -> Column:
        start = state["at"] + F.length(one["gap"])
        end = start + F.length(one["match"])
        span = F.struct(start.alias("start"), F.lit(order).alias("rank"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        long = F.length(one["part"]) >= rule.least
        return F.struct(
            F.coalesce(end, start).alias("at"),
            F.when(long, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"),
        )

    first = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(F.rlike(text, pattern), F.aggregate(found, first, step)["spans"]).otherwise(none)


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """All columns of ``docs`` and ``spans``: start, rank, kind and end of each secret.

    Places count code points from 0, the end exclusive. Spans are ordered by
    start, then by the rule's place in ``rules``; those of one rule never
    overlap. A null text has no spans. Rows with a null or repeated key keep
    their own spans.
    """
    lookup = F.coalesce(F.col(key).cast("long"), F.lit(_NO_KEY))
    body = F.coalesce(F.col(text), F.lit(""))
    marked = docs.select(lookup.alias("_lookup"), F.struct("*").alias("_row"), body.alias("_text"))
    found = candidates(docs.select(lookup.alias("key"), body.alias("text")), rules)
    if found is None:
        marked = marked.withColumn("rules", F.lit(None).cast("array<int>"))
    else:
        marked = marked.join(found.withColumnRenamed("key", "_lookup"), "_lookup", "left")
    each = []
    for number, rule in enumerate(rules):
        spans = _spans(F.col("_text"), rule, number)
        if trigram_query(rule.pattern):
            spans = F.when(F.array_contains("rules", number), spans)
        each.append(F.coalesce(spans, F.array().cast("array<struct<start:int,rank:int,kind:string,end:int>>")))
    return marked.select("_row.*", F.sort_array(F.concat(*each)).alias("spans"))


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with each stretch that spans cover replaced by ``mark``."""

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(span["start"] < state["at"], state["kept"])
            .otherwise(F.concat(state["kept"], gap, F.lit(mark)))
            .alias("kept"),
        )

    first = F.struct(F.lit(0).alias("at"), F.lit("").alias("kept"))
    return F.when(F.size(spans) == 0, text).otherwise(
        F.aggregate(spans, first, step, lambda s: F.concat(s["kept"], F.substring(text, s["at"] + 1, F.length(text))))
    )
