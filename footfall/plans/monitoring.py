"""Monitoring jobs over the sensor feed: traffic, lateness, reject rates, visits and
reconciliation with the profile master."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.wire import utc_date, utc_hour, utc_hour_of_day
from footfall.operators import decode
from footfall.operators.sessions import gap_sessions
from footfall.plans.profiles import unique_shoppers
from footfall.plans.sighting_store import stored_rejects
from footfall.plans.sightings import MAX_DISTANCE, decode_sightings
from footfall.sources import tables


def _is_nearby(max_distance: int = MAX_DISTANCE) -> F.Column:
    return F.col("distance") <= F.lit(int(max_distance))


def sightings_without_profile(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Sighted customers unknown to the profile master (unregistered cards, typos).

    Sightings are reduced to one row per customer before the anti-join, so the join
    moves customers, not messages.
    """
    per_customer = decode_sightings(spark, data_dir, store=store).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("sightings"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"))
    known = tables.shoppers(spark, data_dir).select("customer_id")
    return per_customer.join(known, "customer_id", "left_anti")


def sighting_profile_mismatch(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Sightings whose carried age, income or gender differ from the profile master.

    Null equals only null; gender is compared exactly.  The join is on customer_id;
    a very busy customer is split across tasks by adaptive skew-join handling.
    """
    s = decode_sightings(spark, data_dir, store=store).select(
        "kafka_partition", "kafka_offset", "customer_id", "age", "annual_income_k", "gender")
    p = unique_shoppers(spark, data_dir).select(
        "customer_id", F.col("age").alias("profile_age"),
        F.col("annual_income_k").alias("profile_income"), F.col("gender").alias("profile_gender"))
    j = s.join(p, "customer_id", "inner")
    j = j.select("kafka_partition", "kafka_offset", "customer_id",
                 (~F.col("age").eqNullSafe(F.col("profile_age"))).alias("age_differs"),
                 (~F.col("annual_income_k").eqNullSafe(F.col("profile_income"))).alias("income_differs"),
                 (~F.col("gender").eqNullSafe(F.col("profile_gender"))).alias("gender_differs"),
                 "profile_age", F.col("age").alias("sighting_age"),
                 "profile_income", F.col("annual_income_k").alias("sighting_income"),
                 "profile_gender", F.col("gender").alias("sighting_gender"))
    return j.filter(F.col("age_differs") | F.col("income_differs") | F.col("gender_differs"))


def top_sighted_customers(spark: SparkSession, data_dir: str, k: int = 10, store: str | None = None) -> DataFrame:
    """The ``k`` most sighted customers (ties: smaller id first), ranked 1..k."""
    counts = decode_sightings(spark, data_dir, store=store).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("sightings"))
    top = counts.orderBy(F.desc("sightings"), F.asc("customer_id")).limit(int(k))
    w = Window.orderBy(F.desc("sightings"), F.asc("customer_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "customer_id", "sightings")


def approx_customers_per_sensor_day(spark: SparkSession, data_dir: str, lg_k: int = 12,
                                    store: str | None = None) -> DataFrame:
    """Sightings (exact) and distinct customers (HLL sketch estimate) per sensor and UTC day.

    The DataSketches HLL sketch keeps small sets as exact coupon lists and large
    ones in 2^lg_k registers (relative standard error about 1.04 / 2^(lg_k/2),
    1.6% at the default), with a fixed-size, mergeable state per group.
    """
    s = decode_sightings(spark, data_dir, store=store).filter(F.col("event_time").isNotNull())
    return s.groupBy("sensor_id", utc_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("sightings"),
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", int(lg_k))).alias("customers_estimate"))


def approx_distance_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000,
                              store: str | None = None) -> DataFrame:
    """Approximate distance quartiles per sensor (rank error at most n / accuracy)."""
    s = decode_sightings(spark, data_dir, store=store).filter(F.col("sensor_id").isNotNull())
    g = s.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("sightings"),
        F.percentile_approx("distance", [0.25, 0.5, 0.75], accuracy).alias("q"))
    return g.select("sensor_id", "sightings", *[F.col("q")[i].cast("int").alias(n)
                                                for i, n in enumerate(["p25", "p50", "p75"])])


def distinct_messages(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Every distinct message (by partition and offset) with its reject reason, if any."""
    if store:
        good = decode_sightings(spark, data_dir, store).withColumn("reason", F.lit(None).cast("string"))
        columns = [*decode.KEY, "ingest_time", "reason"]
        return good.select(*columns).unionByName(stored_rejects(spark, store).select(*columns))
    parsed = decode.parse_messages(tables.sighting_log(spark, data_dir), carry=[*decode.KEY, "ingest_time"])
    return parsed.select(*decode.KEY, "ingest_time", "reason").distinct()


def reject_rate_hourly(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Messages per UTC ingest hour and how many were rejected, by reason."""
    m = distinct_messages(spark, data_dir, store=store)
    g = m.groupBy(utc_hour("ingest_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("reason") == decode.NOT_JSON).alias("not_json"),
        F.count_if(F.col("reason") == decode.MISSING_FIELD).alias("missing_field"),
        F.count_if(F.col("reason") == decode.BAD_NUMBER).alias("bad_number"))
    return g.withColumn("reject_share",
                        (F.col("not_json") + F.col("missing_field") + F.col("bad_number"))
                        / F.col("messages"))


BATCH_LINE = "Records in this batch B1: "


def arrivals_per_interval(spark: SparkSession, data_dir: str, seconds: int = 30) -> DataFrame:
    """Messages per epoch-aligned ingest interval, before any filter, with the count line.

    A replay-stable stand-in for per-micro-batch counts: the interval, not the
    scheduler, decides which batch a message belongs to.
    """
    m = tables.sighting_log(spark, data_dir).select(*decode.KEY, "ingest_time").distinct()
    step = int(seconds) * 1_000_000
    start = F.timestamp_micros(F.floor(F.unix_micros("ingest_time") / F.lit(step)) * F.lit(step))
    g = m.groupBy(start.alias("interval_start")).agg(F.count(F.lit(1)).alias("records"))
    return g.withColumn("line", F.concat(F.lit(BATCH_LINE), F.col("records").cast("string")))


def late_sightings(spark: SparkSession, data_dir: str, threshold_seconds: float = 300,
                   store: str | None = None) -> DataFrame:
    """Sightings that reached the broker more than ``threshold_seconds`` after they happened."""
    s = decode_sightings(spark, data_dir, store=store).filter(F.col("event_time").isNotNull())
    lag = (F.unix_micros("ingest_time") - F.unix_micros("event_time")) / F.lit(1e6)
    s = s.withColumn("lag_seconds", lag.cast("double"))
    return s.filter(F.col("lag_seconds") > F.lit(float(threshold_seconds))).select(
        "kafka_partition", "kafka_offset", "customer_id", "sensor_id", "event_time", "ingest_time",
        "lag_seconds")


def sensor_traffic_stats(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Per sensor: sightings, nearby count and share, distinct customers, lower median distance.

    The lower median is exact (``percentile_disc``), computed from per-value counts,
    so memory grows with the distinct distances, not with the sightings.
    """
    s = decode_sightings(spark, data_dir, store=store)
    g = s.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("sightings"),
        F.count_if(_is_nearby()).alias("nearby"),
        F.count_distinct("customer_id").alias("customers"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY distance)").cast("int")
         .alias("median_distance"))
    return g.select("sensor_id", "sightings", "nearby",
                    (F.col("nearby") / F.col("sightings")).alias("nearby_share"),
                    "customers", "median_distance")


def daily_nearby_share(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Per UTC day: decoded sightings, how many passed the distance filter, and the share."""
    s = decode_sightings(spark, data_dir, store=store).filter(F.col("event_time").isNotNull())
    g = s.groupBy(utc_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("sightings"), F.count_if(_is_nearby()).alias("nearby"))
    return g.withColumn("nearby_share", F.col("nearby") / F.col("sightings"))


def customer_visit_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30,
                            store: str | None = None) -> DataFrame:
    """Mall visits: a customer's sightings split where no sighting came for ``gap_minutes``."""
    s = decode_sightings(spark, data_dir, store=store).filter(F.col("event_time").isNotNull()) \
        .withColumn("_near", _is_nearby())
    v = gap_sessions(s, "customer_id", "event_time", int(gap_minutes) * 60, item="sensor_id",
                     flag="_near")
    return v.select("customer_id", F.col("session_start").alias("visit_start"),
                    F.col("session_end").alias("visit_end"), F.col("rows").alias("sightings"),
                    F.col("items").alias("sensors"), F.col("flagged").alias("nearby"))


def hourly_footfall(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Footfall by UTC hour of day: sightings, distinct customers and nearby share.

    Decoded sightings with a known event time; one row per hour 0-23 that has any.
    """
    s = decode_sightings(spark, data_dir, store=store).filter(F.col("event_time").isNotNull())
    g = s.groupBy(utc_hour_of_day("event_time").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("sightings"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_if(_is_nearby()).alias("nearby"))
    return g.withColumn("nearby_share", F.col("nearby") / F.col("sightings"))


def located_sightings(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Sightings of known time with the ``zone`` that their sensor was in at the time; null for
    unknown sensors, or before a sensor was installed."""
    installs = Window.partitionBy("sensor_id").orderBy("installed_at")
    places = tables.sensor_locations(spark, data_dir).select(
        F.col("sensor_id").alias("placed_id"), "zone", "installed_at",
        F.lead("installed_at").over(installs).alias("moved_at"))
    seen = decode_sightings(spark, data_dir, store=store).filter(F.col("event_time").isNotNull())
    return seen.join(places, (F.col("sensor_id") == F.col("placed_id"))
                     & (F.col("event_time") >= F.col("installed_at"))
                     & (F.col("moved_at").isNull() | (F.col("event_time") < F.col("moved_at"))), "left") \
               .select(*seen.columns, "zone")


def zone_footfall(spark: SparkSession, data_dir: str, max_distance: int = MAX_DISTANCE,
                  store: str | None = None) -> DataFrame:
    """Footfall by mall zone and UTC day, with each sensor in the zone it was in at the time.

    Sightings without a zone form a group with a null zone.  Sightings are added up per
    customer and sensor before anything distinct is counted, so the second shuffle does not
    grow with the number of sightings.
    """
    per_customer = located_sightings(spark, data_dir, store).groupBy(
        "zone", utc_date("event_time").alias("day"), "sensor_id", "customer_id").agg(
        F.count(F.lit(1)).alias("sightings"), F.count_if(_is_nearby(max_distance)).alias("nearby"))
    return per_customer.groupBy("zone", "day").agg(
        F.sum("sightings").alias("sightings"), F.sum("nearby").alias("nearby"),
        F.count_distinct("customer_id").alias("customers"), F.count_distinct("sensor_id").alias("sensors"))
