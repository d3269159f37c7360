"""Training jobs: the spend forest and the segment k-means, their evaluation, and
scoring sightings with trained (and saved, then reloaded) models.

Every fitted model is saved.  Jobs that score take the paths of saved models, and train
new ones only when none is given.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.offers import offer_for_segment
from footfall.models.evaluation import accuracy, confusion_cells, confusion_with_accuracy
from footfall.models.segments import (SegmentModel, SegmentParams, fit_segmentations, fit_segments, squared_cost,
                                      weighted_rows)
from footfall.models.spend import (SPEND_FEATURES, ForestParams, balanced_rows, fit_forest, forest_predictor,
                                   predict_spend, split_rows)
from footfall.operators.nearest import SEGMENT_FEATURES, assign_segment, centres_from_table
from footfall.operators.sampling import exact_split, oversample
from footfall.operators.scoring import score_offers
from footfall.operators.silhouette import squared_silhouette
from footfall.plans.exports import ingest_exports
from footfall.plans.profiles import (DATA_COLUMNS, excluded_customers, quality_report,
                                     segment_feature_rows, spend_feature_rows)
from footfall.plans.sightings import MAX_DISTANCE, decode_sightings, nearby
from footfall.session import join_path, new_work_path
from footfall.sources import tables
from footfall.sources.profiles_csv import read_profile_lines

DEFAULT_SEED = 42


def train_test_split(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                     test_fraction: float = 0.1) -> DataFrame:
    """Spend training rows marked train or test: exactly ceil(fraction * n) test rows,
    chosen by a seeded shuffle that does not depend on partitioning."""
    rows = spend_feature_rows(tables.shoppers(spark, data_dir))
    return exact_split(rows, "customer_id", seed, test_fraction).select(
        "customer_id", "gender_code", "age", "annual_income_k", "label", "is_test")


def oversample_scores(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Spend training rows with every score class topped up to the largest class size."""
    rows = spend_feature_rows(tables.shoppers(spark, data_dir))
    return oversample(rows, "label", "customer_id", seed).select(
        "customer_id", "copy_no", "gender_code", "age", "annual_income_k", "label")


def non_null_counts_balanced(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Present values per column after oversampling (all equal: classes x largest size)."""
    cols = ["gender_code", "age", "annual_income_k", "label"]
    o = oversample_scores(spark, data_dir, seed)
    agg = o.agg(*[F.count(c).alias(c) for c in cols])
    return agg.unpivot([], cols, "column_name", "present")


#: Training rows per partition of a forest fit; changing it changes the sampled trees.
ROWS_PER_PARTITION = 5_000


@dataclass
class SpendFit:
    model: PipelineModel
    path: str
    test: DataFrame
    train_rows: int


def fitted_spend_model(spark: SparkSession, shoppers: DataFrame, seed: int = DEFAULT_SEED,
                       params: ForestParams | None = None, path: str | None = None) -> SpendFit:
    """Split profiles, balance the training side, fit the forest and save it under ``path``
    (a new folder by default)."""
    train, test = split_rows(spend_feature_rows(shoppers), seed)
    # Trees draw their samples by partition and row, so the same rows must lie in the
    # same order in every run, whatever the cluster.
    balanced, place = balanced_rows(train).persist(), [*SPEND_FEATURES, "label"]
    n = balanced.count()
    ordered = balanced.repartition(1 + n // ROWS_PER_PARTITION, *place).sortWithinPartitions(*place).persist()
    try:
        model = fit_forest(ordered, params=params or ForestParams(seed=seed))
    finally:
        ordered.unpersist()
        balanced.unpersist()
    path = path or new_work_path(spark, "spend-model")
    model.write().save(path)
    return SpendFit(model, path, test, n)


def fitted_segment_model(spark: SparkSession, shoppers: DataFrame, seed: int = DEFAULT_SEED,
                         params: SegmentParams | None = None, path: str | None = None) -> tuple[SegmentModel, str]:
    """Fit the segment model on profiles and save it under ``path`` (a new folder by default)."""
    model = fit_segments(segment_feature_rows(shoppers), params or SegmentParams(seed=seed))
    path = path or new_work_path(spark, "segment-model")
    model.save(spark, path)
    return model, path


def model_paths(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, spend_path: str | None = None,
                segment_path: str | None = None) -> tuple[str, str]:
    """Paths of a saved spend and segment model; one that is not given is trained on the profile
    master and saved first."""
    shoppers = tables.shoppers(spark, data_dir)
    return (spend_path or fitted_spend_model(spark, shoppers, seed).path,
            segment_path or fitted_segment_model(spark, shoppers, seed)[1])


def saved_models(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, spend_path: str | None = None,
                 segment_path: str | None = None) -> tuple[PipelineModel, SegmentModel]:
    """Spend and segment model loaded from storage; one without a path is trained first."""
    spend_path, segment_path = model_paths(spark, data_dir, seed, spend_path, segment_path)
    return PipelineModel.load(spend_path), SegmentModel.load(spark, segment_path)


def fit_spend_forest(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Fit the 100-tree forest and describe it: trees, nodes, classes, importances."""
    fit = fitted_spend_model(spark, tables.shoppers(spark, data_dir), seed)
    forest = fit.model.stages[1]
    imp = forest.featureImportances.toArray().tolist()
    row = (len(forest.trees), int(forest.totalNumNodes), int(forest.numClasses), fit.train_rows,
           float(imp[0]), float(imp[1]), float(imp[2]), fit.path)
    schema = ("trees int, total_nodes int, classes int, training_rows bigint, "
              "importance_gender double, importance_age double, importance_income double, "
              "model_path string")
    return spark.createDataFrame([row], schema)


def train_spend_model(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Whole spend training job; returns the held-out rows with actual and predicted.

    Also writes a report beside the saved model: customers excluded (unknown
    gender, missing values), hold-out accuracy and the confusion counts.
    """
    fit = fitted_spend_model(spark, tables.shoppers(spark, data_dir), seed)
    scored = predict_spend(fit.model, fit.test, out_col="predicted")
    out = scored.select("customer_id", F.col("label").alias("actual"), "predicted")
    report = join_path(fit.path, "report")
    excluded_customers(tables.shoppers(spark, data_dir)).write.mode("overwrite") \
        .parquet(join_path(report, "excluded"))
    accuracy(out).write.mode("overwrite").parquet(join_path(report, "accuracy"))
    confusion_cells(out).write.mode("overwrite").parquet(join_path(report, "confusion"))
    return out


def predict_spend_profiles(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                           spend_path: str | None = None) -> DataFrame:
    """Predicted spending score for every customer with known features."""
    shoppers = tables.shoppers(spark, data_dir)
    model = PipelineModel.load(spend_path or fitted_spend_model(spark, shoppers, seed).path)
    return predict_spend(model, spend_feature_rows(shoppers), out_col="predicted").select("customer_id", "predicted")


def evaluate_spend_model(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Hold-out confusion counts (zero cells included) with the accuracy on every row."""
    return confusion_with_accuracy(train_spend_model(spark, data_dir, seed))


def train_segment_model(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Six segments fitted on the profile master, numbered stably, with their offers."""
    return fitted_segment_model(spark, tables.shoppers(spark, data_dir), seed)[0].centre_table(spark)


#: Clusterings measured at the same time when comparing numbers of segments.
CLUSTERINGS_AT_ONCE = 2


def choose_segment_count(spark: SparkSession, data_dir: str, smallest: int = 2, largest: int = 10,
                         seed: int = DEFAULT_SEED) -> DataFrame:
    """Cost and squared silhouette of clusterings into ``smallest`` to ``largest`` segments.

    ``best`` marks the number with the highest silhouette (the smaller one of equals), and
    ``smallest`` is the size of a clustering's smallest segment.  Numbers above that of the
    distinct feature rows are left out.
    """
    features = weighted_rows(segment_feature_rows(tables.shoppers(spark, data_dir))).persist()
    try:
        distinct = features.count()

        def measure(k: int, model: SegmentModel) -> tuple[int, float, float | None, int]:
            quality = squared_silhouette(assign_segment(features, model.centres), "segment", SEGMENT_FEATURES)
            return (k, squared_cost(features, model.centres), quality.first()["squared_silhouette"],
                    min(model.members.values()))

        counts = range(smallest, min(largest, distinct) + 1)
        models = fit_segmentations(features, counts, SegmentParams(seed=seed)) if counts else []
        with ThreadPoolExecutor(CLUSTERINGS_AT_ONCE) as pool:
            found = list(pool.map(measure, counts, models))
    finally:
        features.unpersist()
    best = max((quality for _, _, quality, _ in found if quality is not None), default=None)
    chosen = next((k for k, _, quality, _ in found if quality == best), None)
    return spark.createDataFrame([(*row, row[0] == chosen) for row in found],
                                 "k int, cost double, squared_silhouette double, smallest bigint, best boolean")


def train_from_profile_csv(spark: SparkSession, data_dir: str, csv_path: str | None = None,
                           out_dir: str | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    """Train both models on the stores' profile files and label every customer with them.

    Reads the CSV files at ``csv_path``, or else the table of their lines.  Each customer's
    latest valid line counts.  Writes to ``out_dir``, a new folder: the valid rows and the
    quarantined lines (``ingested``), the check for missing values (``quality``), the number
    of customers left out of training (``excluded``) and the models.
    """
    out = out_dir or new_work_path(spark, "profile-training")
    lines = read_profile_lines(spark, csv_path) if csv_path else tables.profile_export_lines(spark, data_dir)
    valid, _ = ingest_exports(spark, lines, join_path(out, "ingested"))
    latest = F.max(F.struct("exported_at", "file_name", "line_no", *DATA_COLUMNS)).alias("latest")
    profiles = valid.groupBy("customer_id").agg(latest).select(
        "customer_id", *[f"latest.{c}" for c in DATA_COLUMNS])
    quality_report(profiles).write.parquet(join_path(out, "quality"))
    excluded_customers(profiles).write.parquet(join_path(out, "excluded"))
    spend = fitted_spend_model(spark, profiles, seed, path=join_path(out, "spend-model"))
    segments, _ = fitted_segment_model(spark, profiles, seed, path=join_path(out, "segment-model"))
    scored = predict_spend(spend.model, segment_feature_rows(profiles), out_col="predicted_score")
    return assign_segment(scored, segments.centres).select(
        "customer_id", *SEGMENT_FEATURES, "predicted_score", "segment",
        offer_for_segment("segment", segments.offers, segments.default_offer).alias("offer"))


def score_with_models(sightings: DataFrame, spend: PipelineModel, segments: SegmentModel) -> DataFrame:
    """Offer rows for nearby sightings under trained spend and segment models."""
    return score_offers(sightings, forest_predictor(spend), segments.centres,
                        offers=segments.offers, default_offer=segments.default_offer)


def nearby_offers_trained(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                          max_distance: int = MAX_DISTANCE, spend_path: str | None = None,
                          segment_path: str | None = None, store: str | None = None) -> DataFrame:
    """Offers for nearby sightings with models trained on the profile master."""
    models = saved_models(spark, data_dir, seed, spend_path, segment_path)
    return score_with_models(nearby(decode_sightings(spark, data_dir, store=store), max_distance), *models)


def rescore_with_saved_models(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                              max_distance: int = MAX_DISTANCE, spend_path: str | None = None,
                              segment_path: str | None = None) -> DataFrame:
    """Score nearby sightings in a new session with models loaded from storage, as a
    separate scoring application would.

    Models without a path are trained in the given session, with its settings.
    """
    paths = model_paths(spark, data_dir, seed, spend_path, segment_path)
    return nearby_offers_trained(spark.newSession(), data_dir, seed, max_distance, *paths).select(
        "kafka_partition", "kafka_offset", "spending_score", "segment", "offer")


def segment_model_drift(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """How far a freshly trained segment model is from the published one.

    One row per trained segment: its centre, the nearest published centre (ties
    to the lower id) and the distance to it, plus the total squared distance of
    the profile master to each model (same on every row).  Large distances or a
    much lower trained cost suggest republishing the segment model.
    """
    model, _ = fitted_segment_model(spark, tables.shoppers(spark, data_dir), seed)
    published = centres_from_table(tables.segment_centres(spark, data_dir))
    rows = segment_feature_rows(tables.shoppers(spark, data_dir))
    trained_cost = squared_cost(rows, model.centres)
    published_cost = squared_cost(rows, published)
    out = []
    for sid, coords in model.centres:
        best = min(((math.dist(coords, c), pid) for pid, c in published), default=(None, None))
        out.append((sid, *coords, best[1], best[0], trained_cost, published_cost))
    schema = ", ".join([
        "segment int", *[f"{f} double" for f in SEGMENT_FEATURES], "nearest_published int",
        "distance double", "trained_cost double", "published_cost double"])
    return spark.createDataFrame(out, schema)
