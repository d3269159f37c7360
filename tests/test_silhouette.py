"""Silhouette variants against hand-computed and brute-force values."""

from __future__ import annotations

import math
import random

import pandas as pd
import pytest

FEATURES = ["a", "b"]


def _brute(points, squared=False):
    def dist(p, q):
        d2 = sum((x - y) ** 2 for x, y in zip(p[1:], q[1:]))
        return d2 if squared else math.sqrt(d2)
    segs = {p[0] for p in points}
    if len(segs) < 2:
        return None
    total = 0.0
    for i, p in enumerate(points):
        own = [q for j, q in enumerate(points) if j != i and q[0] == p[0]]
        if not own:
            continue
        a = sum(dist(p, q) for q in own) / len(own)
        b = min(sum(dist(p, q) for q in points if q[0] == s) / sum(1 for q in points if q[0] == s)
                for s in segs if s != p[0])
        total += 0.0 if max(a, b) == 0 else (b - a) / max(a, b)
    return total / len(points)


def _df(spark, points):
    return spark.createDataFrame(points, "segment int, a double, b double")


def _random_points(n, seed=7):
    rnd = random.Random(seed)
    # Integer coordinates with repeats, as profile features have.
    return [(rnd.randrange(4), float(rnd.randrange(10)), float(rnd.randrange(6))) for _ in range(n)]


def test_sampled_silhouette_is_close_to_exact(spark, sf001):
    from footfall.plans import quality
    exact = quality.silhouette(spark, sf001).first()["silhouette"]
    for seed in (1, 2):
        row = quality.approx_silhouette(spark, sf001, seed=seed, sample_size=1000).first()
        assert row["points"] == 1000
        assert abs(row["silhouette"] - exact) <= 0.03
