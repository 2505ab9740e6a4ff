"""Fingerprints whose likeness estimates the generalised Jaccard similarity of texts.

A text is a set of words weighted by their number. As weights are whole numbers,
their generalised Jaccard similarity is the plain one of sets that hold the first,
second, third and further occurrence of each word as elements of their own. Every
element is dealt to a bin by hash, and each bin keeps the element that comes first
in a random order. Two texts agree in a bin that either fills with a probability
equal to their similarity, and a word counts in as many bins as its weight reaches.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stemma.context import default_partitions

WORD_BREAK = r"[\x20\x09-\x0D]+"
_NO_KEY = -(1 << 63)


def sampled_words(words: DataFrame, by: list[str], bins: int = 128) -> DataFrame:
    """The winner of every bin, for each group ``by`` of the column ``term``.

    Returns ``by`` and ``sample``, a bin number times 65,536 plus 16 bits of the
    winner. A group whose terms are all empty has one row with a null sample.
    """
    counted = words.groupBy(*by, "term").agg(F.count("*").alias("weight"))
    dealt = (
        counted.select(*by, "term", F.explode(F.sequence(F.lit(1).cast("long"), "weight")).alias("occurrence"))
        .withColumn("element", F.xxhash64("term", "occurrence"))
        .withColumn("bin", F.expr(f"if(term = '', null, pmod(element, {bins}))"))
    )
    first = dealt.groupBy(*by, "bin").agg(F.min(F.xxhash64("element")).alias("entry"))
    return first.select(*by, F.expr("cast(bin * 65536 + pmod(entry, 65536) as int)").alias("sample"))


def likeness(one: Column, other: Column) -> Column:
    """Share of the bins that either fingerprint fills in which both agree; two empty
    texts are alike."""
    either = F.array_union(
        F.transform(one, lambda v: F.shiftright(v, 16)), F.transform(other, lambda v: F.shiftright(v, 16))
    )
    agree = F.size(F.array_intersect(one, other))
    return F.when(F.size(either) == 0, 1.0).otherwise(agree / F.size(either))


def as_text(fingerprint: Column) -> Column:
    """Six hexadecimal digits for each filled bin."""
    return F.array_join(F.transform(fingerprint, lambda v: F.lpad(F.hex(v), 6, "0")), "")


def _ranges(keys: DataFrame, count: int) -> list[int]:
    """At most ``count`` keys that cut the table into about equal parts."""
    shares = [i / (count + 1) for i in range(1, count + 1)]
    found = keys.agg(F.percentile_approx("key", shares, 20 * count), F.max("key")).first()
    return [*sorted(set(found[0] or [])), found[1]] if found[0] else []


def _smaller(cuts: list[int]) -> Column:
    """The number of sorted ``cuts`` below ``key``, looked up in two steps."""
    step = max(1, math.isqrt(len(cuts)))
    values = F.array(*map(F.lit, cuts)) if cuts else F.array().cast("array<bigint>")
    lasts = F.array(*map(F.lit, cuts[step - 1 :: step])) if cuts else values
    blocks = F.size(F.filter(lasts, lambda c: c < F.col("key")))
    rest = F.slice(values, blocks * step + 1, step)
    return blocks * step + F.size(F.filter(rest, lambda c: c < F.col("key")))


def with_next_text(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows in descending key order with the next row's text; the first follows the last.

    Returns ``part, place, guest, key, text, next_text``. Rows are dealt to key
    ranges, and the row that begins the next range is a guest at the end of this
    one, so that no order over the whole table is needed. A null key comes last.
    """
    rows = docs.select(
        F.coalesce(F.col(key).cast("long"), F.lit(_NO_KEY)).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text")
    )
    partitions = 2 * default_partitions(docs.sparkSession)
    cuts = _ranges(rows, 4 * partitions)
    top, cuts = (cuts[-1], cuts[:-1]) if cuts else (None, [])
    if top in cuts:
        cuts.remove(top)
    visits = F.array_compact(
        F.array(
            F.struct(F.col("part"), F.lit(0).alias("guest")),
            F.when(F.col("key").isin(cuts), F.struct((F.col("part") + 1).alias("part"), F.lit(1).alias("guest"))),
            F.when(F.col("key") == F.lit(top), F.struct(F.lit(0).alias("part"), F.lit(2).alias("guest"))),
        )
    )
    dealt = (
        rows.withColumn("part", _smaller(cuts))
        .select("key", "text", F.explode(visits).alias("visit"))
        .select("visit.part", "visit.guest", "key", "text")
        .repartition(partitions, "part")
    )
    order = Window.partitionBy("part").orderBy("guest", F.desc("key"), F.xxhash64("text"))
    return dealt.select(
        "part",
        F.row_number().over(order).alias("place"),
        "guest",
        "key",
        "text",
        F.lead("text").over(order).alias("next_text"),
    )


def edited_fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", bins: int = 128) -> DataFrame:
    """Fingerprints of every text, of its edited form and of the text after it.

    The edited form has the last half of the text (rounded down) replaced by as
    much of the start of the next text. Returns ``key, edited_text_hash, n_chars,
    fingerprint, edited_fingerprint, next_fingerprint``; fingerprints are arrays
    for ``likeness`` and ``as_text``. A null text counts as empty and has an
    empty fingerprint; texts of any length are read whole, rows that repeat are
    kept, and an empty table gives an empty one.
    """
    half = F.expr("cast(length(text) div 2 as int)")
    rows = with_next_text(docs, key, text).withColumn(
        "edited", F.concat(F.left("text", F.length("text") - half), F.left("next_text", half))
    )
    sides = F.array(
        F.struct(F.lit(0).alias("side"), F.col("text").alias("body")),
        F.struct(F.lit(1).alias("side"), F.col("edited").alias("body")),
    )
    words = rows.select("part", "place", F.explode(sides).alias("form")).select(
        "part", "place", F.col("form.side").alias("side"), F.explode(F.split("form.body", WORD_BREAK)).alias("term")
    )
    prints = (
        sampled_words(words, ["part", "place", "side"], bins)
        .groupBy("part", "place")
        .agg(*(F.sort_array(F.collect_list(F.when(F.col("side") == s, F.col("sample")))).alias(n) for s, n in enumerate(["fingerprint", "edited_fingerprint"])))
        .withColumn("next_fingerprint", F.lead("fingerprint").over(Window.partitionBy("part").orderBy("place")))
    )
    facts = rows.filter("guest = 0").select(
        "part",
        "place",
        F.when(F.col("key") != _NO_KEY, F.col("key")).alias("key"),
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
    )
    return facts.join(prints, ["part", "place"]).drop("part", "place")
