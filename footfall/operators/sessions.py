"""Gap-based sessions (visits) that stay balanced when one key is very busy.

A visit is a run of a customer's sightings with no gap above ``gap``.  Grouping all
of a customer's rows in one task would put a very busy customer (a third of all
traffic, say) on one executor.  Instead:

1. rows of one customer, sensor and time are combined, so that a time bucket has a
   bounded number of them however often a customer is seen;
2. they are split by (customer, time bucket) and each piece is cut into partial
   visits with a window over that piece only;
3. the partial visits (a few per customer and bucket) are stitched across bucket
   borders with a second, much smaller window per customer.

The result equals sessionizing each customer's rows in one ordered pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _micros(ts: str) -> F.Column:
    return F.unix_micros(F.col(ts))


def gap_sessions(df: DataFrame, key: str, ts: str, gap_seconds: int,
                 bucket_seconds: int = 3600, item: str | None = None,
                 flag: str | None = None) -> DataFrame:
    """Sessions per ``key``: start, end, rows, distinct ``item`` values, rows with ``flag``.

    Rows with a null ``ts`` must be removed by the caller.  A new session starts
    where the gap to the previous row exceeds ``gap_seconds``; equal times share
    a session.  Output: key, session_start, session_end, rows, items, flagged.
    """
    gap = int(gap_seconds) * 1_000_000
    bucket = int(bucket_seconds) * 1_000_000
    t = df.select(F.col(key).alias("_k"), F.col(ts).alias("_ts"),
                  (F.col(item) if item else F.lit(None).cast("string")).alias("_item"),
                  (F.col(flag).cast("boolean") if flag else F.lit(False)).alias("_flag"))
    t = t.groupBy("_k", "_ts", "_item").agg(F.count(F.lit(1)).alias("_n"), F.count_if("_flag").alias("_flagged"))
    t = t.withColumn("_b", F.floor(_micros("_ts") / F.lit(bucket)))

    # 1. Partial sessions inside each (key, bucket).
    w = Window.partitionBy("_k", "_b").orderBy("_ts")
    prev = F.lag(_micros("_ts")).over(w)
    t = t.withColumn("_new", F.when(prev.isNull() | (_micros("_ts") - prev > F.lit(gap)), 1).otherwise(0))
    t = t.withColumn("_local", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    parts = t.groupBy("_k", "_b", "_local").agg(
        F.min("_ts").alias("_start"), F.max("_ts").alias("_end"),
        F.sum("_n").alias("_rows"),
        F.collect_set("_item").alias("_items"),
        F.sum("_flagged").alias("_flagged"))

    # 2. Stitch partial sessions across bucket borders.
    w2 = Window.partitionBy("_k").orderBy("_start", "_b")
    prev_end = F.max(_micros("_end")).over(w2.rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.withColumn(
        "_new", F.when(prev_end.isNull() | (_micros("_start") - prev_end > F.lit(gap)), 1).otherwise(0))
    parts = parts.withColumn("_sid", F.sum("_new").over(w2.rowsBetween(Window.unboundedPreceding, 0)))
    out = parts.groupBy("_k", "_sid").agg(
        F.min("_start").alias("session_start"), F.max("_end").alias("session_end"),
        F.sum("_rows").alias("rows"),
        F.size(F.array_distinct(F.flatten(F.collect_list("_items")))).cast("bigint").alias("items"),
        F.sum("_flagged").alias("flagged"))
    return out.select(F.col("_k").alias(key), "session_start", "session_end", "rows", "items",
                      "flagged")
