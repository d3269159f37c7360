"""Readers for the tables the jobs consume.

Every reader selects an explicit column list, so that Spark prunes the Parquet
scan to what a job needs and pushes filters to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.session import join_path

#: Column lists of the input tables, in stored order.
SHOPPERS = ["customer_id", "gender", "age", "annual_income_k", "spending_score"]
SIGHTING_LOG = ["kafka_partition", "kafka_offset", "ingest_time", "msg_key", "value"]
SEGMENT_CENTRES = ["segment", "gender_code", "age", "annual_income_k", "spending_score",
                   "model_version", "trained_at"]
SPEND_BANDS = ["band_id", "age_min", "age_max", "income_min", "income_max", "predicted_score"]
PROFILE_EXPORT_LINES = ["file_name", "exported_at", "line_no", "line"]
PURCHASES = ["purchase_id", "customer_id", "purchased_at", "amount_cents"]
OFFER_REDEMPTIONS = ["redemption_id", "customer_id", "offer", "redeemed_at"]
SENSOR_LOCATIONS = ["sensor_id", "zone", "installed_at"]


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a data folder (one Parquet file or folder per table)."""
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer profile master, as loaded (copies and dirt included)."""
    return read_table(spark, data_dir, "shoppers", SHOPPERS)


def sighting_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw messages of the sensor topic, one row per (partition, offset) delivery."""
    return read_table(spark, data_dir, "sighting_log", SIGHTING_LOG)


def segment_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published segment model: one row per centre."""
    return read_table(spark, data_dir, "segment_centres", SEGMENT_CENTRES)


def spend_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published spend model: score per (age, income) band."""
    return read_table(spark, data_dir, "spend_bands", SPEND_BANDS)


def profile_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of the store profile exports."""
    return read_table(spark, data_dir, "profile_export_lines", PROFILE_EXPORT_LINES)


def purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases at the tills, each once; refunds have negative amounts."""
    return read_table(spark, data_dir, "purchases", PURCHASES).distinct()


def offer_redemptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offers that customers redeemed, each redemption once."""
    return read_table(spark, data_dir, "offer_redemptions", OFFER_REDEMPTIONS).distinct()


def sensor_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone of each sensor from each time it was installed."""
    return read_table(spark, data_dir, "sensor_locations", SENSOR_LOCATIONS).distinct()
