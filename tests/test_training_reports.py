"""Reports on training data and models, and the stream preview."""

import math
import os
from collections import Counter

import pytest
from footfall.operators import decode
from footfall.plans import live, training
from footfall.plans.profiles import spend_features
from footfall.sources import tables
from tests.conftest import data_root


@pytest.fixture(scope="module")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


def test_balanced_columns_are_complete(spark, small_dir):
    classes = Counter(row["label"] for row in spend_features(spark, small_dir).collect())
    expected = len(classes) * max(classes.values())
    found = {row["column_name"]: row["present"]
             for row in training.non_null_counts_balanced(spark, small_dir).collect()}
    assert found == dict.fromkeys(["gender_code", "age", "annual_income_k", "label"], expected)


def test_forest_description(spark, small_dir):
    row = training.fit_spend_forest(spark, small_dir).first()
    train, _ = training.split_rows(
        training.spend_feature_rows(tables.shoppers(spark, small_dir)), training.DEFAULT_SEED)
    balanced = training.balanced_rows(train)
    assert row["trees"] == 100
    assert row["total_nodes"] > row["trees"]
    assert row["training_rows"] == balanced.count() <= train.count()
    assert row["classes"] == balanced.select("label").distinct().count()
    importances = [row[f"importance_{name}"] for name in ("gender", "age", "income")]
    assert min(importances) >= 0 and sum(importances) == pytest.approx(1)


def test_drift_names_the_nearest_published_centre(spark, small_dir):
    published = [(row[0], row[1:]) for row in tables.segment_centres(spark, small_dir)
                 .select("segment", *training.SEGMENT_FEATURES).collect()]
    rows = training.segment_model_drift(spark, small_dir).collect()
    assert len(rows) == len(published)
    for row in rows:
        centre = [row[name] for name in training.SEGMENT_FEATURES]
        distance, nearest = min((math.dist(centre, other), segment) for segment, other in published)
        assert (row["nearest_published"], row["distance"]) == (nearest, pytest.approx(distance))
        assert 0 < row["trained_cost"] <= 1.01 * row["published_cost"]


def test_preview_shows_decoded_sightings_of_each_batch(spark, small_dir, capfd):
    rows = live.preview_stream(spark, small_dir, rows=4).orderBy("batch_id", "position").collect()
    assert [(row["batch_id"], row["position"]) for row in rows] == [(0, n) for n in range(1, 5)]
    decoded = {tuple(row) for row in
               decode.decode_sightings(tables.sighting_log(spark, small_dir))
               .select(*decode.SIGHTING_COLUMNS).collect()}
    assert {tuple(row)[2:] for row in rows} <= decoded
    assert "customer_id" in capfd.readouterr().out
