"""Spend forest and segment model laws, on built rows and on the sf0.01 tables."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from footfall.models.spend import ForestParams, balanced_rows, fit_forest, forest_predictor, predict_spend
from footfall.operators.nearest import SEGMENT_FEATURES
from footfall.plans import live, training
from footfall.plans.profiles import segment_feature_rows
from footfall.plans.sightings import decode_sightings, nearby
from footfall.sources import tables


def _rule(age, income):
    # A learnable stand-in for the score: four rectangles of (age, income).
    if income < 40:
        return 77 if age <= 35 else 15
    if income < 70:
        return 50
    return 100 if age <= 40 else 17


def test_forest_learns_a_rule_and_predicts_training_labels(spark):
    rnd = random.Random(1)
    rows = []
    for i in range(600):
        age, income = rnd.randrange(18, 71), rnd.randrange(15, 138)
        rows.append((i, rnd.randrange(2), age, income, _rule(age, income)))
    df = spark.createDataFrame(rows, "customer_id long, gender_code int, age int, annual_income_k int, label int")
    model = fit_forest(df, params=ForestParams(num_trees=20, max_depth=6, feature_subset="all"))
    out = predict_spend(model, df, "p").collect()
    assert {r["p"] for r in out} <= {r[4] for r in rows}
    assert 100 in {r["p"] for r in out}
    assert sum(r["p"] == r["label"] for r in out) / len(out) > 0.9


def test_looked_up_scores_equal_those_of_the_trees(spark):
    rnd = random.Random(2)
    columns = "gender_code int, age int, annual_income_k int, label int"
    rows = [(rnd.randrange(2), age := rnd.randrange(18, 71), income := rnd.randrange(15, 138), _rule(age, income))
            for _ in range(500)]
    model = fit_forest(spark.createDataFrame(rows, columns), params=ForestParams(num_trees=9, min_leaf_share=0.0))
    anyone = spark.createDataFrame([(g, a, i) for g in (0, 1) for a in range(-3, 120, 2) for i in range(-5, 160, 3)]
                                   + [(1, -2 ** 31, 2 ** 31 - 1)], "gender_code int, age int, annual_income_k int")
    looked_up = forest_predictor(model)(anyone)
    assert "UDF" not in looked_up._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, looked_up.collect())) == sorted(map(tuple, predict_spend(model, anyone).collect()))
    unknown = spark.createDataFrame([(1, None, 40)], "gender_code int, age int, annual_income_k int")
    assert forest_predictor(model)(unknown).first()["spending_score"] is None


def test_balanced_rows_weigh_every_label_the_same(spark):
    rows = [(1, 30, 50, 10)] * 6 + [(0, 30, 50, 10)] * 3 + [(1, 30, 50, 20)]
    got = balanced_rows(spark.createDataFrame(rows, "gender_code int, age int, annual_income_k int, label int"))
    assert sorted(map(tuple, got.collect())) == [
        (0, 30, 50, 10, pytest.approx(1 / 3)), (1, 30, 50, 10, pytest.approx(2 / 3)), (1, 30, 50, 20, 1.0)]


def test_spend_model_quality_and_split(spark, sf001):
    out = training.train_spend_model(spark, sf001).collect()
    rows = segment_feature_rows(tables.shoppers(spark, sf001)).count()
    assert len(out) == -(-rows // 10)
    feature_rows = training.spend_feature_rows(tables.shoppers(spark, sf001))
    train, _ = training.split_rows(feature_rows, training.DEFAULT_SEED)
    assert {r["predicted"] for r in out} <= {r["label"] for r in train.select("label").distinct().collect()}
    mae = sum(abs(r["actual"] - r["predicted"]) for r in out) / len(out)
    assert mae <= 20
    shuffles = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = training.train_spend_model(spark, sf001).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", shuffles)
    assert sorted(map(tuple, again)) == sorted(map(tuple, out))
    profiles = training.predict_spend_profiles(spark, sf001)
    feats = training.spend_feature_rows(tables.shoppers(spark, sf001))
    j = profiles.join(feats, "customer_id")
    assert j.agg(F.avg(F.abs(F.col("predicted") - F.col("label")))).first()[0] <= 20


def test_evaluation_laws(spark, sf001):
    cells = training.evaluate_spend_model(spark, sf001).collect()
    total = sum(r["cases"] for r in cells)
    diag = sum(r["cases"] for r in cells if r["actual"] == r["predicted"])
    assert total == training.train_spend_model(spark, sf001).count()
    assert cells[0]["accuracy"] == pytest.approx(diag / total)


def _blobs(spark, seed):
    rnd = random.Random(seed)
    centres = [(0, 25, 20, 80), (1, 60, 20, 20), (0, 30, 60, 50), (1, 45, 60, 50), (0, 30, 110, 90),
               (1, 50, 110, 15)]
    rows = []
    for k, c in enumerate(centres):
        for i in range(40):
            rows.append((k * 1000 + i, c[0], c[1] + rnd.randrange(-2, 3), c[2] + rnd.randrange(-2, 3),
                         c[3] + rnd.randrange(-2, 3)))
    return spark.createDataFrame(rows, "customer_id long, gender_code int, age int, annual_income_k int, "
                                       "spending_score int")


def test_saved_models_score_like_in_memory_ones(spark, sf001):
    cols = ["kafka_partition", "kafka_offset", "spending_score", "segment", "offer"]
    shoppers = tables.shoppers(spark, sf001)
    spend = training.fitted_spend_model(spark, shoppers)
    segments, segment_path = training.fitted_segment_model(spark, shoppers)
    mem = training.score_with_models(nearby(decode_sightings(spark, sf001)), spend.model, segments).select(*cols)
    saved = training.rescore_with_saved_models(spark, sf001, spend_path=spend.path, segment_path=segment_path)
    live_offers = live.stream_nearby_offers_trained(spark, sf001, spend.path, segment_path).select(*cols)
    assert sorted(map(tuple, live_offers.collect())) == sorted(map(tuple, mem.collect()))
    assert mem.exceptAll(saved).count() == 0 and saved.exceptAll(mem).count() == 0
    labels = {r[0] for r in training.spend_feature_rows(tables.shoppers(spark, sf001))
              .select("label").distinct().collect()}
    assert {r[0] for r in saved.select("spending_score").distinct().collect()} <= labels
