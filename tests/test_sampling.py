"""Seeded split and oversampling, checked against brute force on built rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from footfall.operators import sampling


def _rows(spark, n, labels=None):
    labels = labels or (lambda i: i % 7)
    return spark.createDataFrame([(i * 13 + 5, labels(i), i % 3) for i in range(n)],
                                 "customer_id long, label int, x int")


@pytest.mark.parametrize("n", [0, 1, 9, 10, 11, 997])
def test_split_has_exact_test_size(spark, n):
    out = sampling.exact_split(_rows(spark, n), "customer_id", 42, 0.1)
    assert out.count() == n
    assert out.filter("is_test").count() == math.ceil(0.1 * n)


def test_split_is_the_seeded_shuffle_and_ignores_partitioning(spark, monkeypatch):
    monkeypatch.setattr(sampling, "_DIRECT_ROWS", 7)
    df = _rows(spark, 500)
    a = {r[0] for r in sampling.exact_split(df.repartition(5), "customer_id", 3, 0.1)
         .filter("is_test").select("customer_id").collect()}
    b = {r[0] for r in sampling.exact_split(df.coalesce(1), "customer_id", 3, 0.1)
         .filter("is_test").select("customer_id").collect()}
    hashed = df.select("customer_id", sampling.seeded_hash(3, "customer_id").alias("h")).collect()
    brute = {k for _, k in sorted((r["h"], r["customer_id"]) for r in hashed)[:50]}
    assert a == b == brute
    c = {r[0] for r in sampling.exact_split(df, "customer_id", 4, 0.1).filter("is_test")
         .select("customer_id").collect()}
    assert c != a


def test_number_within_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(sampling, "_SUB_BUCKETS", 3)
    df = _rows(spark, 200, labels=lambda i: 0 if i < 150 else i % 4)
    got = {(r["label"], r["customer_id"]): r["row_no"]
           for r in sampling.number_within(df, "label", "customer_id").collect()}
    subs = {r["customer_id"]: r["sub"] for r in df.select(
        "customer_id", F.pmod(F.xxhash64("customer_id"), F.lit(3)).alias("sub")).collect()}
    want = {}
    for lab in {k[0] for k in got}:
        ids = sorted((k[1] for k in got if k[0] == lab), key=lambda c: (subs[c], c))
        want.update({(lab, cid): i for i, cid in enumerate(ids)})
    assert got == want


def test_oversample_small_classes(spark):
    # Class sizes 3, 1 and 2: three classes of three rows, all six originals kept.
    df = spark.createDataFrame([(1, 10), (2, 10), (3, 10), (4, 20), (5, 30), (6, 30)],
                               "customer_id long, label int")
    out = sampling.oversample(df, "label", "customer_id", 42).collect()
    assert len(out) == 9
    assert {(r["customer_id"], r["label"]) for r in out if r["copy_no"] == 0} == \
        {(1, 10), (2, 10), (3, 10), (4, 20), (5, 30), (6, 30)}
    extras = sorted((r["label"], r["copy_no"], r["customer_id"]) for r in out if r["copy_no"] > 0)
    assert [(lab, c) for lab, c, _ in extras] == [(20, 1), (20, 2), (30, 1)]
    assert all(cid == 4 for lab, _, cid in extras if lab == 20)
    assert all(cid in (5, 6) for lab, _, cid in extras if lab == 30)


def test_oversample_balanced_or_empty_is_unchanged(spark):
    df = spark.createDataFrame([(1, 10), (2, 20)], "customer_id long, label int")
    assert sorted(tuple(r) for r in sampling.oversample(df, "label", "customer_id", 1).collect()) == \
        [(1, 10, 0), (2, 20, 0)]
    empty = spark.createDataFrame([], "customer_id long, label int")
    assert sampling.oversample(empty, "label", "customer_id", 1).count() == 0


def test_oversample_chunks_and_partitioning(spark, monkeypatch):
    monkeypatch.setattr(sampling, "_CHUNK", 4)
    monkeypatch.setattr(sampling, "_SUB_BUCKETS", 2)
    df = _rows(spark, 120, labels=lambda i: 0 if i < 90 else 1 + i % 3)
    a = sorted(tuple(r) for r in sampling.oversample(df.repartition(6), "label", "customer_id", 9)
               .select("customer_id", "copy_no", "label", "x").collect())
    b = sorted(tuple(r) for r in sampling.oversample(df.coalesce(1), "label", "customer_id", 9)
               .select("customer_id", "copy_no", "label", "x").collect())
    assert a == b
    sizes = {}
    for _, _, label, _ in a:
        sizes[label] = sizes.get(label, 0) + 1
    assert set(sizes.values()) == {90}
    originals = {(r["customer_id"], r["label"], r["x"]) for r in df.collect()}
    assert {(cid, lab, x) for cid, _, lab, x in a} <= originals
    for label in sizes:
        copies = sorted(c for _, c, lab, _ in a if lab == label and c > 0)
        assert copies == list(range(1, len(copies) + 1))
    assert df.filter(F.col("label") == 0).count() == 90
