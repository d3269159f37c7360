"""Jobs over the sensor feed: decoding, rejects and per-row sighting views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.gender import gender_code_default
from footfall.functions.wire import format_wire_time, sensor_label, sensor_number
from footfall.operators import decode
from footfall.operators.bands import predict_with_bands
from footfall.plans import sighting_store
from footfall.sources import tables

#: Sightings at or below this distance from a sensor are close enough for an offer.
MAX_DISTANCE = 100


def decode_sightings(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Typed sightings from the raw sensor log; bad messages go to the rejects job.

    One row per distinct (kafka_partition, kafka_offset) whose message decodes.  Given the path
    of a ``store`` of decoded sightings, this job and all that start from it read that instead.
    """
    if store:
        return sighting_store.stored_sightings(spark, store)
    return decode.decode_sightings(tables.sighting_log(spark, data_dir))


def sighting_rejects(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Messages that cannot become sightings, with value unchanged and a reason:
    ``not_json``, ``missing_field`` or ``bad_number``."""
    if store:
        return sighting_store.stored_rejects(spark, store).drop("ingest_time")
    return decode.reject_messages(tables.sighting_log(spark, data_dir))


def nearby(sightings: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Sightings at distance <= max_distance (inclusive, negative distances pass)."""
    return sightings.filter(F.col("distance") <= F.lit(int(max_distance)))


def filter_nearby(spark: SparkSession, data_dir: str, max_distance: int = MAX_DISTANCE,
                  store: str | None = None) -> DataFrame:
    """Decoded sightings close enough to a sensor to be worth an offer."""
    return nearby(decode_sightings(spark, data_dir, store=store), max_distance)


def encode_gender_default(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Sighting gender encoded as the live scorer does: exactly 'Male' 0, else 1."""
    s = decode_sightings(spark, data_dir, store=store)
    return s.select("kafka_partition", "kafka_offset", "gender",
                    gender_code_default("gender").alias("gender_code"))


def predict_spend_bands(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Spending score of every decoded sighting under the published band model."""
    s = decode_sightings(spark, data_dir, store=store).select(
        "kafka_partition", "kafka_offset", "age", "annual_income_k")
    return predict_with_bands(s, tables.spend_bands(spark, data_dir))


def format_event_time(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Sighting times in the sensors' wire form ('yyyy-MM-dd Time:HH:mm:ss', UTC)."""
    s = decode_sightings(spark, data_dir, store=store)
    return s.select("kafka_partition", "kafka_offset", "event_time",
                    format_wire_time("event_time").alias("wire_time"))


def sensor_labels(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Sensor numbers read from 'Sid_<n>' ids, and the canonical id made back from them."""
    ids = (decode_sightings(spark, data_dir, store=store).select("sensor_id")
           .filter(F.col("sensor_id").isNotNull()).distinct())
    return ids.select("sensor_id", sensor_number("sensor_id").alias("sensor_no")) \
              .withColumn("label", sensor_label("sensor_no"))


def null_counts(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Missing values per column of the decoded sightings, with the total row count.

    One aggregation pass computes every count; the result is unpivoted to one row
    per column.
    """
    s = decode_sightings(spark, data_dir, store=store)
    cols = decode.SIGHTING_COLUMNS
    agg = s.agg(F.count(F.lit(1)).alias("rows"),
                *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return agg.unpivot("rows", cols, "column_name", "null_count") \
              .select("column_name", "null_count", "rows")
