"""What becomes of visitors: whether they come back, and what they buy where."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.wire import utc_date
from footfall.plans.monitoring import located_sightings
from footfall.plans.sightings import decode_sightings
from footfall.sources import tables


def returning_visitors(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Of the customers first seen in a week (from Monday, UTC), how many were seen in each later one.

    Sightings are reduced to one row per customer and week before anything is ordered, so
    the busiest customer has as many rows as the period has weeks.
    """
    seen = (decode_sightings(spark, data_dir, store=store).filter(F.col("event_time").isNotNull())
            .select("customer_id", F.trunc(utc_date("event_time"), "week").alias("week")).distinct())
    first = seen.withColumn("first_week", F.min("week").over(Window.partitionBy("customer_id")))
    later = (F.datediff("week", "first_week") / 7).cast("int")
    counts = first.groupBy("first_week", later.alias("weeks_later")).agg(F.count("*").alias("customers"))
    # All of them were seen in their first week.
    everyone = F.max("customers").over(Window.partitionBy("first_week"))
    return counts.withColumn("share", F.col("customers") / everyone)


def zone_sales(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Visitors, buyers and sales per mall zone and UTC day.

    A receipt belongs to the zone where its customer was last seen that day before paying;
    without such a sighting, or without a customer, its zone is null.  Only sightings of customers
    who paid that day are put in order of time, after those of one customer and second are combined.
    """
    seen = located_sightings(spark, data_dir, store).select(
        "customer_id", "zone", F.col("event_time").alias("at"), utc_date("event_time").alias("day"),
        F.struct("event_time", "ingest_time", "kafka_partition", "kafka_offset", "zone").alias("latest"))
    # The join below drops nulls early; dropped here for every use, the messages are decoded only once.
    seen = seen.filter(F.col("customer_id").isNotNull() & F.col("day").isNotNull())
    cents = F.coalesce("amount_cents", F.lit(0))
    paid = tables.purchases(spark, data_dir).select(
        "customer_id", F.col("purchased_at").alias("at"), F.lit(1).alias("receipts"), cents.alias("sales_cents"),
        (cents > 0).alias("bought"))
    paying = paid.select("customer_id", utc_date("at").alias("day"))
    totals = [F.sum("receipts").alias("receipts"), F.sum("sales_cents").alias("sales_cents"),
              F.max("bought").alias("bought")]

    moments = (seen.join(paying, ["customer_id", "day"], "left_semi").drop("zone", "day")
               .unionByName(paid.filter(F.col("customer_id").isNotNull()), allowMissingColumns=True)
               .groupBy("customer_id", "at").agg(F.max("latest").alias("latest"), *totals)
               .withColumn("day", utc_date("at")))
    so_far = (Window.partitionBy("customer_id", "day").orderBy("at")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    receipts = moments.withColumn("latest", F.max("latest").over(so_far)).filter("receipts > 0").select(
        "customer_id", "day", "latest.zone", "receipts", "sales_cents", "bought")
    anonymous = paid.filter(F.col("customer_id").isNull()).groupBy(utc_date("at").alias("day")).agg(*totals[:2])
    visits = seen.select("customer_id", "day", "zone", F.lit(1).alias("visitors"))

    customers = (visits.unionByName(receipts, allowMissingColumns=True).unionByName(anonymous, allowMissingColumns=True)
                 .groupBy("zone", "day", "customer_id").agg(F.max("visitors").alias("visitors"), *totals))
    zones = customers.groupBy("zone", "day").agg(
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("visitors", "receipts", "sales_cents")),
        F.count_if("bought").alias("buyers"))
    conversion = F.when(F.col("zone").isNotNull(), F.col("buyers") / F.col("visitors"))
    return zones.select("zone", "day", F.col("visitors").cast("long"), "receipts", "buyers", "sales_cents",
                        conversion.alias("conversion"))
