"""From raw documents to encoded training texts, stage by stage.

Each stage takes ``(spark, docs, source_dir)`` and returns a table, which is
stored before the next stage reads it. All stages but the last return the
columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stemma.context import materialize
from stemma.llm.mixing import mix_sources
from stemma.llm.ngram_join import near_duplicate_groups
from stemma.llm.quality import fit_quality_model
from stemma.llm.queries import WORD, piece_model
from stemma.llm.secret_scan import find_secrets, redacted
from stemma.llm.sentencepiece_codec import encode_texts
from stemma.sources.tables import read_table


def drop_poor_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Leave out documents that the quality classifier, taught by the labels, rejects.

    Null texts are judged like empty ones; each repeated row is judged alike.
    """
    model = fit_quality_model(docs, read_table(spark, source_dir, "labels"))
    return docs.filter(model.score(F.col("text")) >= 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Where rows repeat that id, one of them stays. Rows without an id stay.
    """
    groups = near_duplicate_groups(docs)
    copies = materialize(groups.filter(F.col("key") != F.col("group")).select("key").distinct(), "near-copies")
    kept = docs.join(copies, docs["doc_id"] == copies["key"], "left_anti")
    again = materialize(
        groups.filter("key is not null").groupBy("key").count().filter("count > 1").select("key"), "repeated-ids"
    )
    twice = kept.join(again, kept["doc_id"] == again["key"], "left_semi").dropDuplicates(["doc_id"])
    return kept.join(again, kept["doc_id"] == again["key"], "left_anti").unionByName(twice)


def _set_aside(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with any column that is called ``name`` named otherwise, so that an operator can add its own."""
    return docs.withColumnsRenamed({c: f"{c}, set aside" for c in docs.columns if c.lower() == name})


def redact_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark. Null texts stay; ``n_chars``, if there, follows the text."""
    kept = _set_aside(docs, "spans")
    found = find_secrets(kept).withColumn("text", redacted(F.col("text"), F.col("spans")))
    if "n_chars" in docs.columns:
        size = F.coalesce(F.length("text"), F.lit(0))
        found = found.withColumn("n_chars", size.cast(docs.schema["n_chars"].dataType))
    return found.select(kept.columns).toDF(*docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Take each document as often as the mixture of the sources asks for. Empty texts, null ones
    among them, weigh nothing and stay once; documents without a source are a source of their own."""
    kept = _set_aside(docs, "_mix")
    mixed = mix_sources(kept, F.array("source"), F.regexp_count("text", F.lit(WORD)))
    times = F.when(F.col("_mix.size") == 0, 1).otherwise(F.col("_mix.times"))
    copies = F.explode(F.array_repeat(F.lit(1), times)).alias("one of its copies")
    return mixed.select(*kept.columns, copies).select(kept.columns).toDF(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The SentencePiece ids of each text, ready for training; a null text has an end id only."""
    coded = encode_texts(docs, piece_model())
    return coded.select(F.col("key").alias("doc_id"), "ids", F.size("ids").alias("n_tokens"))


STAGES = [
    ("quality", drop_poor_texts),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_to_targets),
    ("encoding", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents of ``source_dir``."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, source_dir), f"corpus-{name}")
    return docs
