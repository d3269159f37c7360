"""Jobs that attach the published segment model to customers and describe segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.gender import gender_code_strict
from footfall.functions.offers import offer_for_segment
from footfall.operators.nearest import assign_segment
from footfall.plans.profiles import unique_shoppers
from footfall.sources import tables


def label_profile_rows(profiles: DataFrame, centres: DataFrame | list) -> DataFrame:
    """Profiles (copies once) with gender_code and the nearest centre's segment.

    The segment is null when any of the four features is null.
    """
    p = profiles.withColumn("gender_code", gender_code_strict("gender"))
    p = assign_segment(p, centres)
    return p.select("customer_id", "gender", "gender_code", "age", "annual_income_k",
                    "spending_score", "segment")


def label_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer profile with the published segment it falls in."""
    return label_profile_rows(unique_shoppers(spark, data_dir), tables.segment_centres(spark, data_dir))


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled profiles: customers whose segment is known."""
    return label_profiles(spark, data_dir).filter(F.col("segment").isNotNull())


def segment_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per published segment."""
    return labelled(spark, data_dir).groupBy("segment").agg(F.count(F.lit(1)).alias("customers"))


def distinct_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The segment labels in use, ascending, numbered from 1."""
    segs = labelled(spark, data_dir).select("segment").distinct()
    return segs.select(F.row_number().over(Window.orderBy("segment")).cast("int").alias("position"),
                       "segment")


def filter_segment(spark: SparkSession, data_dir: str, segment: int = 0) -> DataFrame:
    """The members of one segment."""
    return label_profiles(spark, data_dir).filter(F.col("segment") == F.lit(int(segment)))


def head_per_segment(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` members (by customer_id) of each segment.

    Spark plans a rank filter over a window as a per-partition group limit before
    the shuffle, so each task forwards at most ``n`` rows per segment.
    """
    w = Window.partitionBy("segment").orderBy("customer_id")
    ranked = labelled(spark, data_dir).withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= F.lit(int(n))).select(
        "segment", "rank", "customer_id", "gender_code", "age", "annual_income_k", "spending_score")


def segment_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each segment's centre as the mean of its members' features."""
    return labelled(spark, data_dir).groupBy("segment").agg(
        F.avg("gender_code").alias("gender_code"), F.avg("age").alias("age"),
        F.avg("annual_income_k").alias("annual_income_k"),
        F.avg("spending_score").alias("spending_score"),
        F.count(F.lit(1)).alias("customers"))


def segment_profile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marketing summary per segment: size, share, ranges, gender mix and offer."""
    g = labelled(spark, data_dir).groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.min("age").alias("min_age"), F.max("age").alias("max_age"),
        F.min("annual_income_k").alias("min_income"), F.max("annual_income_k").alias("max_income"),
        F.min("spending_score").alias("min_score"), F.max("spending_score").alias("max_score"),
        F.avg("gender_code").alias("female_share"))
    total = F.sum("customers").over(Window.partitionBy(F.lit(0)))
    return g.select("segment", "customers", (F.col("customers") / total).alias("share"),
                    "min_age", "max_age", "min_income", "max_income", "min_score", "max_score",
                    "female_share", offer_for_segment("segment").alias("offer"))
