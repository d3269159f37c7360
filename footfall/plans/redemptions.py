"""What offers bring in: redeemed offers traced to sensors, and spending with and without
an offer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.wire import utc_date
from footfall.operators.scoring import band_predictor, score_offers
from footfall.plans.offers import offers_with_ingest
from footfall.plans.sightings import MAX_DISTANCE, decode_sightings
from footfall.sources import tables


def attribute_redemptions(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Every redemption with the last sighting before it that gave the customer this offer.

    ``offers_before`` counts all such sightings.  Offers and redemptions of one customer
    and offer are put in one order of time, where a running maximum finds the trigger.
    Those of the same second are combined first, so that even the busiest customer has
    no more rows to order than the period has seconds.
    """
    redeemed = tables.offer_redemptions(spark, data_dir)
    key = ["customer_id", "offer", "redeemed_at"]
    offered = offers_with_ingest(spark, data_dir, store=store).filter(F.col("event_time").isNotNull()).select(
        "customer_id", "offer", F.col("event_time").alias("redeemed_at"), F.lit(1).alias("offers"),
        F.struct("event_time", "ingest_time", "kafka_partition", "kafka_offset", "sensor_id").alias("trigger"))
    asked = redeemed.dropna(subset=key).select(*key, F.lit(True).alias("asked"))
    moments = offered.unionByName(asked, allowMissingColumns=True).groupBy(*key).agg(
        F.sum("offers").alias("offers"), F.max("trigger").alias("trigger"), F.max("asked").alias("asked"))
    so_far = (Window.partitionBy("customer_id", "offer").orderBy("redeemed_at")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    triggers = moments.select(*key, "asked", F.sum("offers").over(so_far).alias("offers_before"),
                              F.max("trigger").over(so_far).alias("trigger")).filter("asked").drop("asked")
    delay = F.unix_micros("redeemed_at") - F.unix_micros("trigger.event_time")
    return redeemed.join(triggers, key, "left").select(
        "redemption_id", *key, F.coalesce("offers_before", F.lit(0)).alias("offers_before"),
        "trigger.kafka_partition", "trigger.kafka_offset", "trigger.sensor_id",
        F.col("trigger.event_time").alias("offered_at"), (delay / 1e6).alias("delay_seconds"))


def customer_days(spark: SparkSession, data_dir: str, max_distance: int = MAX_DISTANCE,
                  store: str | None = None) -> DataFrame:
    """One row per customer and UTC day with the first sighting, its segment and offer.

    ``treated`` says whether the customer came within ``max_distance`` of a sensor that day
    and so got an offer; the first sighting is then the first of those.
    """
    sighting = F.struct("event_time", "ingest_time", "kafka_partition", "kafka_offset", "gender", "age",
                        "annual_income_k", "distance", "sensor_id")
    days = (decode_sightings(spark, data_dir, store=store).filter(F.col("event_time").isNotNull())
            .groupBy("customer_id", utc_date("event_time").alias("day"))
            .agg(F.min(F.when(F.col("distance") <= max_distance, sighting)).alias("near"),
                 F.min(sighting).alias("any"), F.count(F.lit(1)).alias("sightings")))
    first = days.select("customer_id", "day", "sightings", F.col("near").isNotNull().alias("treated"),
                        F.coalesce("near", "any").alias("first"))
    return score_offers(first.select("*", "first.*"), band_predictor(tables.spend_bands(spark, data_dir)),
                        tables.segment_centres(spark, data_dir), keep=["day", "sightings", "treated"])


def offer_uplift(spark: SparkSession, data_dir: str, max_distance: int = MAX_DISTANCE,
                 store: str | None = None) -> DataFrame:
    """Per segment and offer, the day's spending of customers who got an offer against that
    of similar customers who did not.

    Customers are similar when they share segment, gender code, ten-year age group, income
    group of ten thousand and number of sightings that day.  Both sides are added up per
    such group, so no customer is joined with another.  ``matched`` counts the customer days
    with an offer that have similar ones without; the three means, in cents, cover only these
    and are null where there are none.
    """
    spend = (tables.purchases(spark, data_dir)
             .groupBy("customer_id", utc_date("purchased_at").alias("day"))
             .agg(F.sum("amount_cents").alias("spend")))
    redeemed = tables.offer_redemptions(spark, data_dir).select(
        "customer_id", utc_date("redeemed_at").alias("day"), "offer", F.lit(True).alias("redeemed")).distinct()
    days = (customer_days(spark, data_dir, max_distance, store=store)
            .join(spend, ["customer_id", "day"], "left")
            .join(redeemed, ["customer_id", "day", "offer"], "left")
            .withColumn("spend", F.coalesce("spend", F.lit(0))))
    treated = F.col("treated")
    groups = days.groupBy("segment", "offer", "gender_code", F.floor(F.col("age") / 10).alias("age_group"),
                          F.floor(F.col("annual_income_k") / 10).alias("income_group"), "sightings").agg(
        F.count_if(treated).alias("treated"), F.count_if(treated & F.col("redeemed")).alias("redeemed"),
        F.sum(F.when(treated, F.col("spend"))).alias("treated_spend"),
        F.avg(F.when(~treated, F.col("spend"))).alias("control_mean"))
    has_controls = F.col("control_mean").isNotNull()
    totals = groups.groupBy("segment", "offer").agg(
        F.sum("treated").alias("treated"), F.sum("redeemed").alias("redeemed"),
        F.sum(F.when(has_controls, F.col("treated")).otherwise(0)).alias("matched"),
        F.sum(F.when(has_controls, F.col("treated_spend"))).alias("treated_sum"),
        F.sum(F.col("treated") * F.col("control_mean")).alias("control_sum")).filter("treated > 0")
    means = totals.select("segment", "offer", "treated", "redeemed", "matched",
                          F.try_divide("treated_sum", "matched").cast("double").alias("treated_spend"),
                          F.try_divide("control_sum", "matched").alias("control_spend"))
    return means.withColumn("uplift", F.col("treated_spend") - F.col("control_spend"))
