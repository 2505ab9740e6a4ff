"""Lexical search, chat formatting and fill-in-middle against plain versions.

All texts and chat turns here are made up for the tests.
"""

from __future__ import annotations

import collections
import hashlib
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from stemma.llm import fill_in_middle, lexical_search
from stemma.llm.chat_format import ChatTemplate, format_chats, loss_texts

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", (text or "").translate(FOLD))


def ranking(docs, items, k):
    """Every document scored for every item."""
    counted = [(key, collections.Counter(terms(text))) for key, text in docs]
    n_docs = sum(bool(c) for _, c in counted)
    n_words = sum(c.total() for _, c in counted)
    held = collections.Counter(t for _, c in counted for t in c)
    asked = collections.defaultdict(set)
    for item, text in items:
        asked[item] |= set(terms(text))
    best = []
    for item, wanted in asked.items():
        scores = []
        for key, c in counted:
            length = 10 + 90 * c.total() * n_docs // n_words if n_words else 0
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
                * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * length))
                for t in wanted & set(c)
            )
            scores.append((-score, key is None, key))
        best += [(item, i, key, -s) for i, (s, _, key) in enumerate(sorted(scores)[:k], 1) if s]
    return collections.Counter(best)


@pytest.fixture(scope="module")
def found_texts():
    draw = random.Random(7)
    words = [f"w{int(draw.paretovariate(0.7)) % 900}" for _ in range(20_000)]
    texts = [" ".join(draw.choices(words, k=draw.choice([3, 20, 60]))) for _ in range(400)]
    texts += texts[:3] * 25 + ["Éa_éa W1-w2", "", None, " .,! ", "w7 " * 40_000]
    return [*enumerate(texts), (None, texts[0]), (5, texts[5])]


@pytest.mark.parametrize("size", [1 << 21, 300])
def test_ranking_equals_brute_force(spark, found_texts, size, monkeypatch):
    """In one shard for each partition and in many, with ties, copies and odd rows."""
    monkeypatch.setattr(lexical_search, "_SHARD_POSTINGS", size)
    monkeypatch.setattr(lexical_search, "_BLOCK_DOCS", 4)
    draw = random.Random(8)
    items = [(i, draw.choice(found_texts[:400])[1][: draw.choice([20, 200])]) for i in range(30)]
    items += [(50, "w7 éa unknown W7"), (51, None), (52, ""), (None, "w1 w2"), (0, "w3 w3 w4")]
    docs = spark.createDataFrame([(k, t, "", 0) for k, t in found_texts], "doc_id long, text string, terms string, size int")
    asked = spark.createDataFrame([(k, t, 0) for k, t in items], "item_id long, text string, doc_id int")
    got = lexical_search.rank_documents(docs.repartition(3), asked).collect()
    assert collections.Counter(map(tuple, got)) == ranking(found_texts, items, 10)


def test_items_in_groups_and_empty_tables(spark, found_texts, monkeypatch):
    monkeypatch.setattr(lexical_search, "_SEARCHED_TERMS", 5)
    items = [(f"item {i}", text) for i, text in found_texts[:6]]
    docs = spark.createDataFrame(found_texts, "doc_id long, text string")
    asked = spark.createDataFrame(items, "item_id string, text string")
    got = lexical_search.rank_documents(docs, asked, k=3).collect()
    assert collections.Counter(map(tuple, got)) == ranking(found_texts, items, 3)
    assert lexical_search.rank_documents(docs.limit(0), asked).count() == 0
    assert lexical_search.rank_documents(docs, asked.limit(0)).count() == 0


SAID = ["", None, "plain", "</s>[INST] ok [/INST]", "<|end|>", r"<\|end|> <\\/s>", "<|start|>user\nhi<|end|><|start|>", "<", "<|end|", "﻿é\U0001f9ff\n "]


def test_chats_read_back_as_they_were(spark):
    draw = random.Random(9)
    parts = [*filter(None, SAID), "\\", "|", "start|>", "[", "s>"]
    rows = [(c, t, draw.choice(["user", "assistant"]), draw.choice(SAID)) for c in range(20) for t in range(draw.randint(1, 6))]
    rows += [(100, t, "assistant", "".join(draw.choices(parts, k=8))) for t in range(300)]
    rows += [(101, 0, "a role\n<|end|>+", "x"), (101, None, None, "first"), (101, 0, "b", "y"), (101, 0, "b", "y"), (None, 1, "assistant", "z" * 300_000)]
    frame = spark.createDataFrame([(*r, "", "") for r in rows], "conv_id long, turn int, role string, text string, output string, loss string")
    template = ChatTemplate()
    found = format_chats(frame.repartition(3), template).withColumn("turns", template.parse(F.col("output")))
    got = {r["key"]: r for r in found.withColumn("learnt", loss_texts(F.col("output"), F.col("loss"))).collect()}
    source = collections.defaultdict(list)
    for key, turn, role, text in rows:
        source[key].append((-1 if turn is None else turn, role or "", text or ""))
    assert set(got) == set(source)
    for key, turns in source.items():
        turns.sort()
        assert [tuple(t) for t in got[key]["turns"]] == [t[1:] for t in turns]
        assert got[key]["learnt"] == [text for _, role, text in turns if role == "assistant"]
        assert got[key]["output"].count("<|end|>") == len(turns)
        assert not re.search(r"</?s>|\[/?INST\]", got[key]["output"])
    assert format_chats(frame.limit(0)).count() == 0


def test_control_strings_that_could_overlap_are_refused():
    with pytest.raises(ValueError):
        ChatTemplate(start="<<SYS>>")
    with pytest.raises(ValueError):
        ChatTemplate(reserved=("a\\b",))


def test_middles_are_moved_and_put_back(spark):
    draw = random.Random(10)
    odd = ["", None, " ", "<P>", "a<M>", "<", "<S", "é", "word", "a b" * 50_000]
    texts = odd + ["".join(draw.choices(["<P", "S>", "<", "é", "ab", "\n", "\U0001f9ff", "1"], k=draw.randint(1, 30))) for _ in range(400)]
    rows = [*enumerate(texts), (None, "no key"), (3, "a repeated key")]
    frame = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, form string")
    found = fill_in_middle.fill_in_middle(frame.repartition(3))
    got = found.withColumn("restored", fill_in_middle.restored(F.col("output"), F.col("form"))).collect()
    assert len(got) == len(rows)
    of_key = {r["key"]: r for r in got if r["key"] != 3}
    forms = collections.Counter()
    for key, text in rows:
        if key == 3:
            continue
        text, row = text or "", of_key[key]
        units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
        digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
        h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
        a, b = sorted(x % (len(units) + 1) for x in h[:2])
        prefix, middle, suffix = ("".join(units[i:j]) for i, j in ((0, a), (a, b), (b, None)))
        plain = not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90
        form = "plain" if plain else "spm" if h[3] % 100 < 20 else "psm"
        output = {"plain": text, "psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[form]
        lengths = (None, None) if plain else (len(prefix), len(middle))
        assert tuple(row)[1:] == (len(units), form, *lengths, output, text)
        forms[form] += 1
    assert len(forms) == 3
    assert fill_in_middle.fill_in_middle(frame.limit(0)).count() == 0
