"""Customer profiles over time: their versions, and the segments that new exports move
them to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.operators.copies import collapse_copies
from footfall.plans.exports import merge_profile_updates, read_latest_version, valid_export_rows
from footfall.plans.profiles import DATA_COLUMNS, unique_shoppers
from footfall.plans.segments import label_profile_rows
from footfall.session import join_path, new_work_path
from footfall.sources import tables

STATE_COLUMNS = ["customer_id", "valid_from", "file_name", "line_no", *DATA_COLUMNS]
VERSION_COLUMNS = ["customer_id", "version", "valid_from", "valid_to", *DATA_COLUMNS]


def merge_profile_states(known: DataFrame | None, shoppers: DataFrame, exports: DataFrame) -> DataFrame:
    """Every profile state of every customer, with new exports added to the ``known`` ones.

    A customer's first state is its row in ``shoppers``, with a null ``valid_from``; a known
    one stays.  Each export time gives one more, from the greatest file name and line number.
    States that change nothing are kept, because a later load may put another between them;
    this makes the result independent of the order and number of loads.
    """
    first = collapse_copies(shoppers, count_col=None)
    if known is not None:
        first = first.join(known.filter("valid_from is null"), "customer_id", "left_anti")
    states = exports.withColumnRenamed("exported_at", "valid_from").select(*STATE_COLUMNS).unionByName(
        first, allowMissingColumns=True)
    if known is not None:
        states = states.unionByName(known)
    latest = F.max(F.struct("file_name", "line_no", *DATA_COLUMNS)).alias("state")
    return states.groupBy("customer_id", "valid_from").agg(latest).select("customer_id", "valid_from", "state.*")


def profile_versions(states: DataFrame) -> DataFrame:
    """Versions of each customer's profile with their validity: states that change nothing
    are left out, and values that return later are a new version."""
    in_order = Window.partitionBy("customer_id").orderBy(F.asc_nulls_first("valid_from"))
    values = F.struct(*DATA_COLUMNS)
    previous = F.lag(values).over(in_order)
    changed = states.withColumn("changed", previous.isNull() | ~values.eqNullSafe(previous)).filter("changed")
    return changed.select("customer_id", F.row_number().over(in_order).alias("version"), "valid_from",
                          F.lead("valid_from").over(in_order).alias("valid_to"), *DATA_COLUMNS)


def profile_history(spark: SparkSession, data_dir: str, history_path: str | None = None) -> DataFrame:
    """Merge the profile master and the store exports into the written profile history.

    Each load writes a new version of two tables under ``history_path``: ``states``, which
    later loads add to, and ``profiles``, the versions with their validity periods.
    """
    path = history_path or new_work_path(spark, "profile-history")
    known, load = read_latest_version(spark, join_path(path, "states"), "load")
    states = merge_profile_states(known, tables.shoppers(spark, data_dir),
                                  valid_export_rows(tables.profile_export_lines(spark, data_dir)))
    target = join_path(path, "states", f"load={load + 1}")
    states.write.mode("overwrite").parquet(target)
    written = join_path(path, "profiles", f"load={load + 1}")
    profile_versions(spark.read.parquet(target)).write.mode("overwrite").parquet(written)
    return spark.read.parquet(written).select(*VERSION_COLUMNS)


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by published segment before and after the latest exports are merged in.

    Null stands for customers without a segment; ``new_customers`` are not in the master yet.
    """
    centres = tables.segment_centres(spark, data_dir)
    master = tables.shoppers(spark, data_dir)
    merged = merge_profile_updates(master, valid_export_rows(tables.profile_export_lines(spark, data_dir)))
    before = label_profile_rows(unique_shoppers(spark, data_dir), centres).select(
        "customer_id", F.col("segment").alias("segment_before"), F.lit(True).alias("known"))
    after = label_profile_rows(merged, centres).select("customer_id", F.col("segment").alias("segment_after"))
    return after.join(before, "customer_id", "left").groupBy("segment_before", "segment_after").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("known").isNull()).alias("new_customers"))
