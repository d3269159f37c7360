"""Offer jobs: the flagship nearby-offers job and the reports and exports built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.wire import format_wire_time, utc_date
from footfall.operators.scoring import band_predictor, score_offers
from footfall.plans.sightings import MAX_DISTANCE, decode_sightings, nearby
from footfall.sources import tables


def offers_with_ingest(spark: SparkSession, data_dir: str,
                       max_distance: int = MAX_DISTANCE, store: str | None = None) -> DataFrame:
    """Offer rows under the published models, plus the message's ingest_time."""
    s = nearby(decode_sightings(spark, data_dir, store=store), max_distance)
    return score_offers(s, band_predictor(tables.spend_bands(spark, data_dir)),
                        tables.segment_centres(spark, data_dir), keep=["ingest_time"])


def nearby_offers(spark: SparkSession, data_dir: str, max_distance: int = MAX_DISTANCE,
                  store: str | None = None) -> DataFrame:
    """Every nearby sighted customer with the offer of their segment.

    Sightings within ``max_distance`` get a spending score from the published band
    model, the nearest published segment centre over (gender_code, age, income,
    score) and that segment's offer.  A message sent twice gives two offers.
    """
    return offers_with_ingest(spark, data_dir, max_distance, store=store).drop("ingest_time")


def offer_message(offers: DataFrame) -> DataFrame:
    """The JSON message of each offer row, keyed by the sensors' wire names."""
    body = F.struct(
        F.col("gender_code").alias("Gender"),
        F.col("age").alias("Age"),
        F.col("annual_income_k").alias("Annual Income (k$)"),
        F.col("customer_id").alias("customerid"),
        F.col("distance").alias("Distance"),
        format_wire_time("event_time").alias("timestamp"),
        F.col("sensor_id").alias("sensorid"),
        F.col("spending_score").alias("Spending Score (1-100)"),
        F.col("segment").alias("segment"),
        F.col("offer").alias("offer"),
    )
    return offers.select("kafka_partition", "kafka_offset",
                         F.to_json(body, {"ignoreNullFields": "false"}).alias("message"))


def encode_offers(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Offer rows as the JSON messages published on the offer topic."""
    return offer_message(nearby_offers(spark, data_dir, store=store))


def offer_reach_summary(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Per offer: offers sent, distinct customers and sensors, mean distance, share.

    Distinct counts are exact.  The share divides by the total over all offers,
    computed with a window over the (six-row) aggregate, not a second scan.
    """
    o = nearby_offers(spark, data_dir, store=store)
    per_offer = o.groupBy("offer").agg(
        F.count(F.lit(1)).alias("offers"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("sensor_id").alias("sensors"),
        F.avg("distance").alias("avg_distance"),
    )
    total = F.sum("offers").over(Window.partitionBy(F.lit(0)))
    return per_offer.withColumn("share", F.col("offers") / total)


def offers_by_day(offers: DataFrame) -> DataFrame:
    """Offer rows shaped for the day-partitioned offer table."""
    return offers.select(utc_date("event_time").alias("day"), "kafka_partition", "kafka_offset",
                         "customer_id", "segment", "offer")


def first_offer_per_customer_day(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Contact policy: at most one offer per customer and UTC day, the first triggered.

    The first is the row with the smallest (event_time, ingest_time, partition,
    offset).  It is found with a grouped min over a struct, which Spark combines
    map-side, so a very busy customer does not end up as one huge sort.
    """
    o = offers_with_ingest(spark, data_dir, store=store).filter(F.col("event_time").isNotNull())
    first = F.min(F.struct("event_time", "ingest_time", "kafka_partition", "kafka_offset",
                           "sensor_id", "segment", "offer"))
    g = o.groupBy("customer_id", utc_date("event_time").alias("day")).agg(
        first.alias("f"), F.count(F.lit(1)).alias("sightings"))
    return g.select("customer_id", "day", "f.event_time", "f.sensor_id", "f.segment", "f.offer",
                    "sightings")


def offers_per_window(spark: SparkSession, data_dir: str, minutes: int = 10,
                      store: str | None = None) -> DataFrame:
    """Offers and distinct customers per tumbling event-time window and offer."""
    o = nearby_offers(spark, data_dir, store=store).filter(F.col("event_time").isNotNull())
    w = F.window("event_time", f"{int(minutes)} minutes")
    g = o.groupBy(w.alias("w"), "offer").agg(F.count(F.lit(1)).alias("offers"),
                                            F.count_distinct("customer_id").alias("customers"))
    return g.select(F.col("w.start").alias("window_start"), "offer", "offers", "customers")


#: Columns that identify one physical sighting, whichever offset it was delivered at.
SIGHTING_IDENTITY = ["customer_id", "sensor_id", "event_time", "distance", "age",
                     "annual_income_k", "gender_code"]


def dedup_offers(offers: DataFrame) -> DataFrame:
    """One offer per physical sighting: the earliest delivery of a re-sent message.

    Groups are keyed on the sighting's identity (nulls equal, as grouping does);
    the kept row is the smallest (ingest_time, partition, offset).
    """
    first = F.min(F.struct("ingest_time", "kafka_partition", "kafka_offset", "offer"))
    g = offers.groupBy(*SIGHTING_IDENTITY).agg(first.alias("f"), F.count(F.lit(1)).alias("copies"))
    return g.select("f.kafka_partition", "f.kafka_offset", "customer_id", "sensor_id",
                    "event_time", "f.offer", "copies")


def dedup_offers_batch(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Offers with producer re-sends suppressed, computed over the whole log."""
    return dedup_offers(offers_with_ingest(spark, data_dir, store=store))


def offers_by_sensor(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Offers each sensor triggered, per offer: where in the mall each promotion lands.

    One row per (sensor_id, offer) with offers and distinct customers; a null
    sensor_id is its own group.
    """
    o = nearby_offers(spark, data_dir, store=store)
    return o.groupBy("sensor_id", "offer").agg(F.count(F.lit(1)).alias("offers"),
                                               F.count_distinct("customer_id").alias("customers"))
