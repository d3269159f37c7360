"""Vector codes against brute force in Python integers."""

from __future__ import annotations

import hashlib
from math import floor, isfinite

import numpy as np
import pytest

from footfall.llm.vector_codes import (coded_embeddings, decode, encode_vectors, exact_products, learn_codebooks,
                                       nearest_entries)

VECTORS = "vec_id long, embedding array<float>, label int, code string"


def brute_force(rows, parts, entries, rounds):
    """Product quantisation one part and one entry at a time: (vec_id, code, error, label error), codebooks."""
    kept = sorted((i, [floor(256 * float(x)) for x in v], label) for i, v, label, _ in rows
                  if v and all(x is not None and isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = [[v[p * width:(p + 1) * width] for _, v, _ in kept] for p in range(parts)]
    books = [[list(v) for v in column[:entries]] for column in cut]

    def nearest(v, book):
        return min((sum((a - b) ** 2 for a, b in zip(v, entry)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for column, book in zip(cut, books):
            codes = [nearest(v, book)[1] for v in column]
            for k in set(codes):
                members = [v for v, code in zip(column, codes) if code == k]
                book[k] = [sum(xs) // len(xs) for xs in zip(*members)]
    found = [[nearest(v, book) for v in column] for column, book in zip(cut, books)]
    errors = [sum(column[n][0] for column in found) for n in range(len(kept))]
    labels = {}
    for (_, _, label), error in zip(kept, errors):
        labels[label] = labels.get(label, 0) + error
    return [(i, "".join(f"{column[n][1]:02x}" for column in found), errors[n], labels[label])
            for n, (i, _, label) in enumerate(kept)], books


def made_up_rows(count, size, seed=4):
    rnd = np.random.default_rng(seed)
    values = rnd.normal(size=(count, size)).astype(np.float32).round(1)
    values[-1] = values[0]
    rows = [(2 ** 53 + n, [float(x) for x in v], int(rnd.integers(3)) if n % 5 else None, "old")
            for n, v in enumerate(values)]
    odd = [None, [], [None] * size, [float("nan")] * size, [1.0] * (size - 1) + [float("-inf")]]
    return rows + [(n, v, 1, None) for n, v in enumerate(odd)]


def test_table_equals_brute_force(spark, tmp_path):
    rows = made_up_rows(200, 32)
    spark.createDataFrame(rows, VECTORS).repartition(5).write.parquet(str(tmp_path / "embeddings.parquet"))
    got = coded_embeddings(spark, str(tmp_path)).collect()
    expected, books = brute_force(rows, 16, 64, 2)
    assert sorted(tuple(r)[:4] for r in got) == expected
    flat = ",".join(str(x) for book in books for entry in book for x in entry)
    assert {r["codebooks_sha256"] for r in got} == {hashlib.sha256(flat.encode()).hexdigest()}


def test_fewer_vectors_than_entries_and_repeated_rows(spark):
    rows = made_up_rows(5, 4) * 2
    docs = spark.createDataFrame(rows, VECTORS)
    books = learn_codebooks(docs, parts=2, entries=64)
    coded = encode_vectors(docs, books)
    assert coded.columns == ["vec_id", "label", "code", "error"]
    expected, _ = brute_force(rows, 2, 64, 2)
    got = coded.collect()
    assert sorted((r["vec_id"], r["code"].hex(), r["error"]) for r in got) == sorted(r[:3] for r in expected)
    vectors = {r[0]: np.floor(np.array(r[1]) * 256) for r in rows[:5]}
    for r in got:
        assert r["error"] == ((vectors[r["vec_id"]] - 256 * decode(r["code"], books)) ** 2).sum()


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], VECTORS).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert coded_embeddings(spark, str(tmp_path)).collect() == []


def test_products_beyond_float64_are_exact():
    rnd = np.random.default_rng(1)
    for top in (10, 2 ** 26, 2 ** 29):
        a, b = rnd.integers(-top, top, (40, 5)), rnd.integers(-top, top, (9, 5))
        exact = a.astype(object) @ b.astype(object).T
        assert (exact_products(a, b) == exact).all()
        code, apart = nearest_entries(a, b)
        distances = ((a[:, None].astype(object) - b[None].astype(object)) ** 2).sum(axis=2)
        assert apart.tolist() == distances.min(axis=1).tolist()
        assert code.tolist() == [row.tolist().index(min(row)) for row in distances]


def test_unequal_lengths_are_refused(spark):
    docs = spark.createDataFrame([(1, [1.0, 2.0], 1, ""), (2, [1.0, 2.0, 3.0, 4.0], 1, "")], VECTORS)
    with pytest.raises(Exception, match="equal lengths"):
        learn_codebooks(docs, parts=2)
