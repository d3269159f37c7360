"""Physical plan properties the jobs rely on at scale."""

from __future__ import annotations

import re

from footfall.plans import monitoring, offers, profiles, segments, sightings, visitors

JOINS = ("BroadcastHashJoin", "SortMergeJoin", "ShuffledHashJoin", "BroadcastNestedLoopJoin",
         "CartesianProduct")
PYTHON = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_offer_scoring_adds_no_join_and_no_python(spark, sf001):
    p = plan(offers.nearby_offers(spark, sf001))
    assert not any(j in p for j in JOINS)
    assert not any(u in p for u in PYTHON)
    assert len(re.findall(r"Arguments: hashpartitioning", p)) == 1


def test_decode_reads_only_needed_columns_and_hashes_copies(spark, sf001):
    p = plan(sightings.decode_sightings(spark, sf001))
    schemas = re.findall(r"ReadSchema: (.*)", p)
    assert schemas and all("msg_key" not in s for s in schemas)
    assert "HashAggregate" in p and "SortAggregate" not in p


def test_copies_of_profiles_collapse_by_hash(spark, sf001):
    p = plan(profiles.dedupe_shoppers(spark, sf001))
    assert "HashAggregate" in p and "SortAggregate" not in p


def test_top_n_per_segment_is_limited_before_the_shuffle(spark, sf001):
    p = plan(segments.head_per_segment(spark, sf001))
    assert p.count("WindowGroupLimit") >= 2


def test_reports_stay_in_the_jvm(spark, sf001):
    for df in (monitoring.customer_visit_sessions(spark, sf001),
               monitoring.sensor_traffic_stats(spark, sf001),
               segments.label_profiles(spark, sf001)):
        p = plan(df)
        assert not any(u in p for u in PYTHON)


def test_only_sightings_of_paying_customers_are_put_in_order(spark, sf001):
    sales = visitors.zone_sales(spark, sf001)
    sales.collect()
    final = plan(sales).split("Initial Plan")[0]
    assert "LeftSemi" in final
    assert final.count("Generate") == 1  # messages are decoded once
