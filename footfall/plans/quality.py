"""Clustering quality of the published segmentation: silhouette variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import silhouette as sil
from footfall.operators.nearest import SEGMENT_FEATURES
from footfall.plans.segments import labelled


def silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean silhouette of the published segments under plain Euclidean distance."""
    return sil.silhouette(labelled(spark, data_dir), "segment", SEGMENT_FEATURES)


def squared_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean silhouette with squared Euclidean distances (closed form, linear time)."""
    return sil.squared_silhouette(labelled(spark, data_dir), "segment", SEGMENT_FEATURES)


def approx_silhouette(spark: SparkSession, data_dir: str, seed: int = 42,
                      sample_size: int = 10_000) -> DataFrame:
    """Silhouette measured on a seeded uniform sample of labelled profiles."""
    sample = sil.seeded_sample(labelled(spark, data_dir), "customer_id", seed, sample_size)
    return sil.silhouette(sample, "segment", SEGMENT_FEATURES)
