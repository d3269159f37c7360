"""Jobs over the customer profile master: quality checks, copies, distributions and
the feature rows the two models train on."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.gender import gender_code_strict
from footfall.operators.copies import collapse_copies
from footfall.sources import tables

log = logging.getLogger(__name__)

#: The profile's data columns, in the order the load check reports them.
DATA_COLUMNS = ["gender", "age", "annual_income_k", "spending_score"]


def unique_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The master with copies counted once (one row per customer_id)."""
    return collapse_copies(tables.shoppers(spark, data_dir), count_col=None)


def dedupe_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per customer with its columns unchanged and how many copies were loaded."""
    return collapse_copies(tables.shoppers(spark, data_dir)).select(
        "customer_id", *DATA_COLUMNS, "copies")


def duplicate_profiles_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose profile row was loaded more than once."""
    counts = tables.shoppers(spark, data_dir).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("copies"))
    return counts.filter(F.col("copies") >= 2)


def profile_quality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per data column over all loaded rows, and whether to clean.

    Every one of the four columns is checked.  Nothing is dropped or changed.
    """
    return quality_report(tables.shoppers(spark, data_dir))


def quality_report(profiles: DataFrame) -> DataFrame:
    """The load check for any profile DataFrame (a table, or CSV files as loaded)."""
    counts = profiles.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in DATA_COLUMNS])
    long = counts.select(F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"),
                 F.col(c).alias("null_count"))
        for i, c in enumerate(DATA_COLUMNS)])).alias("r"),
        (F.greatest(*[F.col(c) for c in DATA_COLUMNS]) > 0).alias("needs_cleaning"))
    return long.select("r.position", "r.column_name", "r.null_count", "needs_cleaning")


def score_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per spending score (nulls skipped, odd scores counted as they are)."""
    u = unique_shoppers(spark, data_dir).filter(F.col("spending_score").isNotNull())
    return u.groupBy("spending_score").agg(F.count(F.lit(1)).alias("customers"))


def gender_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per stored gender string, compared exactly (nulls skipped)."""
    u = unique_shoppers(spark, data_dir).filter(F.col("gender").isNotNull())
    return u.groupBy("gender").agg(F.count(F.lit(1)).alias("customers"))


def ranked_score_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """The score distribution, most frequent first (ties: lower score first).

    The ranking window runs over the per-score aggregate, one row per distinct
    score, not over the customers.
    """
    freq = score_frequency(spark, data_dir)
    w = Window.orderBy(F.desc("customers"), F.asc("spending_score"))
    return freq.select(F.row_number().over(w).cast("int").alias("rank"), "spending_score", "customers")


def scores_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct scores in order of first appearance in customer_id order."""
    u = unique_shoppers(spark, data_dir).filter(F.col("spending_score").isNotNull())
    first = u.groupBy("spending_score").agg(F.min("customer_id").alias("first_customer_id"))
    w = Window.orderBy("first_customer_id")
    return first.select(F.row_number().over(w).cast("int").alias("position"), "spending_score",
                        "first_customer_id")


def first_profiles(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` profiles in customer_id order (a bounded top-n, no full sort)."""
    top = unique_shoppers(spark, data_dir).orderBy("customer_id").limit(int(n))
    w = Window.orderBy("customer_id")
    return top.select(F.row_number().over(w).cast("int").alias("position"), "customer_id",
                      *DATA_COLUMNS)


def score_class_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How uneven the score classes are: number of scores per class size."""
    freq = score_frequency(spark, data_dir)
    return freq.groupBy(F.col("customers").alias("class_size")).agg(
        F.count(F.lit(1)).alias("scores"))


def conflicting_feature_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label noise: identical (gender, age, income) held by customers with different scores."""
    u = unique_shoppers(spark, data_dir).dropna(subset=DATA_COLUMNS)
    g = u.groupBy("gender", "age", "annual_income_k").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_distinct("spending_score").alias("distinct_scores"),
        F.min("spending_score").alias("min_score"),
        F.max("spending_score").alias("max_score"))
    return g.filter(F.col("distinct_scores") >= 2)


def encode_gender_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile gender encoded for training: 'Male' 0, 'Female' 1, anything else null."""
    u = unique_shoppers(spark, data_dir)
    return u.select("customer_id", "gender", gender_code_strict("gender").alias("gender_code"))


def segment_feature_rows(shoppers: DataFrame) -> DataFrame:
    """Customers with all four segment features known, unscaled, in model order."""
    rows = collapse_copies(shoppers, count_col=None).select(
        "customer_id", gender_code_strict("gender").alias("gender_code"), "age", "annual_income_k",
        "spending_score")
    return rows.dropna(subset=["gender_code", "age", "annual_income_k", "spending_score"])


def spend_feature_rows(shoppers: DataFrame) -> DataFrame:
    """Training rows of the spend model: three encoded features and the score label."""
    return segment_feature_rows(shoppers).withColumnRenamed("spending_score", "label")


def segment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the segment model: gender_code, age, income and score, unscaled."""
    return segment_feature_rows(tables.shoppers(spark, data_dir))


def spend_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the spend model: (gender_code, age, income) and the score as label.

    Logs how many customers are left out (unknown gender, missing values): one
    small aggregation over the master.
    """
    shoppers = tables.shoppers(spark, data_dir)
    report = excluded_customers(shoppers).first()
    log.info("spend features: %d of %d customers excluded (%d unknown gender, %d missing values)",
             report["excluded"], report["customers"], report["unknown_gender"], report["missing_value"])
    return spend_feature_rows(shoppers)


def excluded_customers(shoppers: DataFrame) -> DataFrame:
    """How many customers training leaves out, by cause (unknown gender, missing value)."""
    u = collapse_copies(shoppers, count_col=None)
    code = gender_code_strict("gender")
    missing = (F.col("age").isNull() | F.col("annual_income_k").isNull()
               | F.col("spending_score").isNull())
    return u.agg(F.count(F.lit(1)).alias("customers"),
                 F.count_if(code.isNull()).alias("unknown_gender"),
                 F.count_if(missing).alias("missing_value"),
                 F.count_if(code.isNull() | missing).alias("excluded"))


def project_sighting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles shaped as sensor messages carry them: id, gender, age, income, no score."""
    u = unique_shoppers(spark, data_dir)
    return u.filter(F.col("age").isNotNull() & F.col("annual_income_k").isNotNull()) \
            .select("customer_id", "gender", "age", "annual_income_k")


def approx_score_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate spending-score deciles (rank error at most n / accuracy).

    ``percentile_approx`` keeps a fixed-size sketch per partition and merges them,
    so the cost does not grow with the number of customers beyond one scan.
    """
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    u = unique_shoppers(spark, data_dir).filter(F.col("spending_score").isNotNull())
    agg = u.agg(F.percentile_approx("spending_score", qs, accuracy).alias("v"))
    return agg.select(F.posexplode("v").alias("i", "score")).select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("score").cast("int").alias("score"))
