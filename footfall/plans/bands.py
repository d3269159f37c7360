"""Evaluation of the published spend band model against recorded scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.models.evaluation import accuracy, confusion_cells
from footfall.operators.bands import predict_with_bands
from footfall.plans.profiles import unique_shoppers
from footfall.sources import tables


def band_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """(actual, predicted) for every customer with age, income and score known."""
    u = unique_shoppers(spark, data_dir).dropna(subset=["age", "annual_income_k", "spending_score"])
    p = predict_with_bands(u, tables.spend_bands(spark, data_dir), band_col=None)
    return p.select(F.col("spending_score").alias("actual"), F.col("predicted_score").alias("predicted"))


def spend_band_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the published bands predict a customer's recorded score exactly."""
    return accuracy(band_predictions(spark, data_dir))


def spend_band_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of band predictions against recorded scores, zero cells included."""
    return confusion_cells(band_predictions(spark, data_dir))
