"""Approximate jobs within their stated error bounds of the exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from footfall.functions.wire import utc_date
from footfall.plans import monitoring, profiles, sightings


def _rank_ok(values, reported, q, tolerance):
    ordered = sorted(values)
    n = len(ordered)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(ordered) if v == reported]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= tolerance * n


def test_distinct_customers_per_sensor_day(spark, sf001):
    got = {(r["sensor_id"], r["day"]): (r["sightings"], r["customers_estimate"])
           for r in monitoring.approx_customers_per_sensor_day(spark, sf001).collect()}
    s = sightings.decode_sightings(spark, sf001).filter(F.col("event_time").isNotNull())
    exact = s.groupBy("sensor_id", utc_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("customer_id").alias("c")).collect()
    assert len(exact) == len(got)
    for r in exact:
        n, est = got[(r["sensor_id"], r["day"])]
        assert n == r["n"]
        assert abs(est - r["c"]) <= 0.1 * r["c"]


def test_distance_quartiles(spark, odd_dir):
    got = {r["sensor_id"]: r for r in monitoring.approx_distance_quantiles(spark, odd_dir).collect()}
    per = {}
    for r in sightings.decode_sightings(spark, odd_dir).filter(F.col("sensor_id").isNotNull()) \
            .select("sensor_id", "distance").collect():
        per.setdefault(r["sensor_id"], []).append(r["distance"])
    assert set(per) == set(got)
    for sid, values in per.items():
        assert got[sid]["sightings"] == len(values)
        for q, col in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
            assert _rank_ok(values, got[sid][col], q, 0.01)


def test_score_deciles(spark, odd_dir):
    got = profiles.approx_score_quantiles(spark, odd_dir).collect()
    values = [r[0] for r in profiles.unique_shoppers(spark, odd_dir)
              .filter(F.col("spending_score").isNotNull()).select("spending_score").collect()]
    assert [r["q"] for r in got] == [round(0.1 * i, 1) for i in range(1, 10)]
    for r in got:
        assert _rank_ok(values, r["score"], r["q"], 0.01)
