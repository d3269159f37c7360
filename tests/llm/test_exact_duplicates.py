"""Exact de-duplication against brute force on small made-up rows."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from footfall.llm.exact_duplicates import deduplicated_documents, drop_exact_duplicates, exact_duplicates

DOCS = "doc_id long, text string, hash string"
BIG = 2 ** 53 + 1
ROWS = [(9, "one  two", "x"), (4, "one two", "x"), (7, "one\n\ttwo", None), (5, "One two", "x"), (3, None, "x"),
        (2, "", "x"), (11, " ", "x"), (12, "\t\r\n", "x"), (BIG, "a b", "x"), (BIG + 1, "a b", "x"),
        (None, "one two", "x"), (None, "no id", "x"), (None, "no id", "x"), (20, "long " * 50_000, "x"),
        (21, "long " * 50_000, "x"), (22, "long " * 50_000 + ".", "x"), (30, "again", "x"), (30, "again", "x")]


def expected(rows):
    """Group by the whole normalised text, the plain way."""
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(re.sub(r"[ \t-\r]+", " ", text or ""), []).append(doc_id)
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        for i in ids:
            yield i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()


def in_order(rows):
    return sorted(map(tuple, rows), key=str)


def test_groups_equal_brute_force(spark):
    docs = spark.createDataFrame(ROWS, DOCS).repartition(5)
    assert in_order(exact_duplicates(docs).collect()) == in_order(expected(ROWS))
    assert exact_duplicates(docs.limit(0)).collect() == []


def test_texts_that_share_a_hash_stay_apart(spark):
    docs = spark.createDataFrame(ROWS, DOCS)
    for weak_hash in (F.length, lambda text: F.lit(0)):
        assert in_order(exact_duplicates(docs, weak_hash).collect()) == in_order(expected(ROWS))


def test_one_whole_row_stays_per_text(spark):
    left = drop_exact_duplicates(spark.createDataFrame(ROWS, DOCS)).collect()
    assert left[0].asDict().keys() == {"doc_id", "text", "hash"}
    assert sorted((r["doc_id"] for r in left), key=str) == sorted(
        {(keep, digest): keep for _, keep, _, _, digest in expected(ROWS)}.values(), key=str)


def test_documents_table(spark, tmp_path):
    spark.createDataFrame(ROWS, DOCS).write.parquet(str(tmp_path / "documents.parquet"))
    got = deduplicated_documents(spark, str(tmp_path))
    assert got.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert in_order(got.collect()) == in_order(expected(ROWS))
