"""The corpus operators applied to the tables of one folder.

Every function takes ``(spark, source_dir)`` and works on whole tables. Texts,
spans, ids and files stay with the operators; these queries return keys, counts
and digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stemma.llm.chat_format import ChatTemplate, format_chats, loss_texts
from stemma.llm.fill_in_middle import fill_in_middle, restored
from stemma.llm.fingerprints import as_text, edited_fingerprints, likeness
from stemma.llm.language_model import score_texts
from stemma.llm.lexical_search import rank_documents
from stemma.llm.main_text import main_texts
from stemma.llm.mixing import mix_sources
from stemma.llm.ngram_join import near_duplicate_links
from stemma.llm.quality import fit_quality_model
from stemma.llm.secret_scan import find_secrets
from stemma.llm.sentencepiece_codec import encode_texts
from stemma.llm.vector_search import top_inner_products
from stemma.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"


def piece_model(path: str | None = None) -> bytes:
    """The content of a SentencePiece model file, by default that in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def fold(key: str, folds: int) -> Column:
    """The part that a row belongs to when rows are split by their key."""
    return F.coalesce(F.crc32(F.col(key).cast("string")), F.lit(0)) % folds


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's fingerprint, that of an edited copy, and how like they are."""
    found = edited_fingerprints(read_table(spark, source_dir, "documents"))
    return found.select(
        F.col("key").alias("doc_id"),
        "n_chars",
        "edited_sha256",
        as_text(F.col("fingerprint")).alias("fingerprint"),
        as_text(F.col("edited_fingerprint")).alias("edited_fingerprint"),
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )


def document_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of each document's SentencePiece ids and of the text they decode to."""
    coded = encode_texts(read_table(spark, source_dir, "documents"), piece_model())
    return coded.select(
        F.col("key").alias("doc_id"),
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_articles(spark: SparkSession, source_dir: str) -> DataFrame:
    """The article text of every web page."""
    found = main_texts(read_table(spark, source_dir, "pages"))
    return found.select(F.col("id").alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars"))


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five best other vectors for every fiftieth embedding, by inner product."""
    return top_inner_products(read_table(spark, source_dir, "embeddings"), F.col("id") % 50 == 0)


def document_log_probabilities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's log-probability; a fifth of the documents is held out of the model."""
    docs = read_table(spark, source_dir, "documents")
    scored = score_texts(docs, fold("doc_id", 5) != 1).withColumnRenamed("key", "doc_id")
    return scored.select("doc_id", (fold("doc_id", 5) == 1).alias("held_out"), *scored.columns[1:])


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document go into a mixture with targets for each source."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "source", "text")
    mixed = mix_sources(docs, F.array("source"), F.regexp_count("text", F.lit(WORD)))
    return mixed.select(
        "doc_id",
        "_mix.size",
        "_mix.source_size",
        "_mix.target",
        (F.col("_mix.size") * F.col("_mix.times")).alias("taken"),
    )


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Places and counts of the secrets in every document."""
    found = find_secrets(read_table(spark, source_dir, "documents").select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    kinds = ("assign", "access", "hex")
    return found.select(
        "doc_id",
        *map(counted, kinds),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(*kinds))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def document_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's group of near duplicates, named by its smallest member, and how
    many other documents it is itself a near duplicate of."""
    found = near_duplicate_links(read_table(spark, source_dir, "documents"))
    return found.select(
        F.col("key").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        F.col("group").alias("component_id"),
        F.col("links").alias("n_links"),
    )


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's chance of good quality; a third of the labels is held out."""
    docs = read_table(spark, source_dir, "documents")
    labels = read_table(spark, source_dir, "labels").filter(fold("doc_id", 3) != 1)
    model = fit_quality_model(docs, labels)
    scored = docs.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def formatted_chats(turns: DataFrame) -> DataFrame:
    """Digests of what each formatted conversation says, read back from its training text."""
    template = ChatTemplate()
    written = format_chats(turns, template)
    read = written.select(
        "key",
        template.parse(F.col("output")).alias("turns"),
        F.array_join(loss_texts(F.col("output"), F.col("loss"), template), "").alias("learnt"),
        F.length("output").cast("long").alias("formatted_chars"),
    )
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "key",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def filled_in_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each document is rearranged for filling in its middle, with digests of the
    result and of the text rebuilt from it."""
    moved = fill_in_middle(read_table(spark, source_dir, "documents"))
    return moved.select(
        F.col("key").alias("doc_id"),
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def ranked_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item's terms best."""
    found = rank_documents(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
    return found.select(F.col("item").alias("item_id"), "rank", F.col("key").alias("doc_id"), "score")
