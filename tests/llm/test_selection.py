"""Vector search, quality, mixing and the pipeline, on made-up rows."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from stemma.llm.mixing import cheapest_flow, mix_sources, shared_targets
from stemma.llm.quality import fit_quality_model
from stemma.llm.vector_search import top_inner_products


def test_top_scores_equal_brute_force(spark):
    draw = np.random.default_rng(1)
    rows = [(i, draw.normal(size=8).round(2).tolist()) for i in range(400)]
    rows += [(400 + i, rows[0][1]) for i in range(40)]
    odd = [(900, None), (901, [float("nan")] * 8), (902, [None] * 8), (903, [1.0]), (904, []), rows[3]]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = top_inner_products(frame, F.col("id") % 50 == 0, block_rows=64).collect()
    whole = np.floor(256 * np.array([v for _, v in rows])).astype(int)
    want = set()
    for q in range(0, len(rows), 50):
        best = sorted((-int(s), i) for i, s in enumerate(whole @ whole[q]) if i != q)[:5]
        want |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(best)}
    assert {tuple(r) for r in found} == want and len(found) == len(want)
    assert top_inner_products(frame.limit(0), F.col("id") == 0).count() == 0


def test_quality_on_held_out_labels(spark, data_root):
    docs, labels = (spark.read.parquet(os.path.join(data_root, "sf0.1", f"{t}.parquet")) for t in ("documents", "labels"))
    model = fit_quality_model(docs, labels.filter("doc_id % 3 <> 1"))
    held = docs.join(labels.filter("doc_id % 3 = 1"), "doc_id")
    right = held.select(((model.score(F.col("text")) >= 0.5) == (F.col("quality") == 1)).cast("int").alias("right"))
    assert right.agg(F.avg("right")).first()[0] > 0.98
    odd = spark.createDataFrame([(None,), ("",), ("x " * 100_000,)], "text string")
    assert all(0 <= r[0] <= 1 for r in odd.select(model.score(F.col("text"))).collect())
    assert fit_quality_model(docs.limit(0), labels).scores(np.zeros((1, 11)))[0] == pytest.approx(0.5, abs=0.5)


def test_flow_prefers_fresh_documents():
    assert cheapest_flow({("a",): 10, ("a", "b"): 20, ("b",): 5}, {"a": 15, "b": 20}, 2) == {("a",): 10, ("a", "b"): 20, ("b",): 5}
    assert shared_targets({"a": 10, "b": 100, None: 5}, (5, 2, 1), 1.5, 2) == {"a": 20.0, "b": 142.5, None: 10.0}


def test_mix_comes_near_its_targets(spark):
    rows = [(i, "ab"[i % 3 == 0] if i % 7 else None, i % 11, "clash") for i in range(3000)] + [(None, "a", 3, "x"), (5, "a", None, "x")]
    frame = spark.createDataFrame(rows, "doc_id long, source string, words int, times string")
    found = mix_sources(frame, F.array("source"), F.col("words")).collect()
    assert len(found) == len(rows)
    taken, target = {}, {}
    for row in found:
        mix = row["_mix"]
        assert 0 <= mix["times"] <= 2
        taken[row["source"]] = taken.get(row["source"], 0) + mix["times"] * mix["size"]
        target[row["source"]] = mix["target"]
    assert all(abs(taken[s] - target[s]) <= 10 for s in target)
    assert mix_sources(frame.limit(0), F.array("source"), F.col("words")).count() == 0


def test_pipeline_keeps_clean_texts(spark, data_root):
    import corpus_pipeline

    source = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(os.path.join(source, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(source, "labels.parquet"))
    good = corpus_pipeline.drop_poor_texts(spark, docs, source)
    assert good.columns == docs.columns
    assert good.join(labels.filter("quality = 1"), "doc_id").count() == docs.join(labels.filter("quality = 1"), "doc_id").count()
    single = corpus_pipeline.drop_near_duplicates(spark, docs.union(docs.limit(3)), source)
    assert single.columns == docs.columns and single.count() == single.select("doc_id").distinct().count()
    assert corpus_pipeline.run(spark, source).count() > 0


def test_stages_take_odd_rows_and_clashing_names(spark, data_root):
    """Nulls, repeated rows, an empty table, and further columns named like those that operators add."""
    import corpus_pipeline

    source = os.path.join(data_root, "sf0.01")
    names = ["spans", "_mix", "_copy", "key", "size", "group", "node", "rules", "label", "features"]
    plain = "some words that nobody else has written in this very order here"
    rows = [(1, plain, "a"), (2, f"{plain} token: hunter22secret", "a"), (3, None, None), (4, "", "b"), (None, "no id", "b"), (3, None, None)]
    schema = "doc_id long, text string, source string, " + ", ".join(f"{n} string" for n in names)
    docs = spark.createDataFrame([(*r, *(f"{n} of {r[0]}" for n in names)) for r in rows], schema)
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, source)
        kept = found.collect()
        assert stage(spark, docs.limit(0), source).count() == 0
        if name != "encoding":
            assert found.columns == docs.columns
            assert all(r[n] == f"{n} of {r['doc_id']}" for r in kept for n in names)
        if name in ("secrets", "encoding"):
            assert len(kept) == len(rows)
        if name == "secrets":
            assert {r["text"] for r in kept if r["doc_id"] == 2} == {f"{plain} [secret]"}
    with_size = docs.withColumn("n_chars", F.length("text"))
    assert {r["n_chars"] for r in corpus_pipeline.redact_secrets(spark, with_size, source).collect() if r["doc_id"] == 3} == {0}
