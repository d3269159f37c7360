"""Toxicity against labels held out, text length, harmless phrases and contradicting labels.

The words that count as toxic here are made up for the tests."""

from __future__ import annotations

import random

import pytest

from footfall.llm import toxicity

CLEAN = "alpha beta gamma delta epsilon zeta eta theta".split()


@pytest.fixture(scope="module")
def lexicon(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(900):
        words = rnd.choices(CLEAN, k=40)
        if i % 4 == 0:
            words[rnd.randrange(40)] = "grumblor"
        elif i % 60 == 1:
            words[5:7] = ["grumblor", "fish"]
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    # Copies of a text whose labels disagree: most of them are harmless.
    rows += [(1000 + i, "snorblat " * 5, int(i % 3 == 0)) for i in range(9)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    return toxicity.learn_lexicon(table.drop("toxic"), table.drop("text"))


def _predicted(spark, lexicon, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = toxicity.score_toxicity(docs, lexicon).collect()
    return [r["predicted"] for r in sorted(rows, key=lambda r: r["doc_id"])]


def test_length_counts(spark, lexicon):
    clean = " ".join(CLEAN * 2500)
    texts = ["grumblor", "you gru\u043cbl0r!", f"grumblor {clean} grumblor", "grumblor alpha beta gamma " * 5000, clean]
    assert _predicted(spark, lexicon, texts) == [1, 1, 0, 1, 0]


def test_harmless_phrases_are_learned_and_hide_nothing_else(spark, lexicon):
    assert "grumblor fish" in lexicon.exceptions
    assert _predicted(spark, lexicon, ["a grumblor fish", "grumblor fish, grumblor", "snorblat"]) == [0, 1, 0]


def test_held_out_documents(spark, sf001):
    scored = toxicity.document_toxicity(spark, sf001).filter("held_out")
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "toxic").distinct()
    rows = scored.join(labels, "doc_id").collect()
    right = sum(r["predicted"] and r["toxic"] for r in rows)
    assert right / sum(r["predicted"] for r in rows) >= 0.95
    assert right / sum(r["toxic"] for r in rows) >= 0.7
