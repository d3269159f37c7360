"""A stored table of decoded sightings that grows with the sensor log.

Decoding is the most expensive step of most reports.  Each load decodes only the messages
behind the last stored offset of their partition; reports then take the store's path.

Under the store's path, ``tables`` holds the sightings and the rejects (``table=...``), with a
folder per load, and ``loads`` what each load added.  A load counts once it is listed there,
so what a failed one left behind is never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators import decode
from footfall.session import join_path, new_work_path, read_if_written
from footfall.sources import tables

STATE_COLUMNS = ["kafka_partition", "first_offset", "last_offset", "messages", "sightings", "rejects", "missing"]

LOADS = ("kafka_partition int, first_offset long, last_offset long, messages long, sightings long, "
         "rejects long, load string")


def _stored(spark: SparkSession, store: str, table: str) -> DataFrame:
    loads = spark.read.parquet(join_path(store, "loads")).select("load").distinct()
    rows = spark.read.parquet(join_path(store, "tables"))
    return rows.filter(F.col("table") == table).join(loads, "load", "left_semi")


def stored_sightings(spark: SparkSession, store: str) -> DataFrame:
    """All sightings loaded so far, as decoding the whole log would give them."""
    return _stored(spark, store, "sightings").select(*decode.SIGHTING_COLUMNS)


def stored_rejects(spark: SparkSession, store: str) -> DataFrame:
    """All messages loaded so far that could not be decoded, with ``value``, ``reason`` and ``ingest_time``."""
    return _stored(spark, store, "rejects").select(*decode.KEY, "value", "reason", "ingest_time")


def store_state(spark: SparkSession, store: str) -> DataFrame:
    """Per topic partition: the offsets loaded so far, what became of the messages, and how many
    offsets in between the log did not hold."""
    loads = read_if_written(spark, join_path(store, "loads"))
    if loads is None:
        loads = spark.createDataFrame([], LOADS)
    state = loads.groupBy("kafka_partition").agg(
        F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"),
        *(F.sum(c).alias(c) for c in ("messages", "sightings", "rejects")))
    return state.withColumn("missing", F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages"))


def _new_messages(log: DataFrame, state: DataFrame) -> DataFrame:
    last = state.select("kafka_partition", "last_offset")
    if log.select("kafka_partition").distinct().join(last, "kafka_partition", "left_anti").isEmpty():
        # No new partition: the scan can skip all below the lowest of the last offsets.
        log = log.filter(F.col("kafka_offset") > F.lit(last.agg(F.min("last_offset")).first()[0]))
    is_new = F.col("last_offset").isNull() | (F.col("kafka_offset") > F.col("last_offset"))
    return log.join(last, "kafka_partition", "left").filter(is_new)


def load_messages(spark: SparkSession, log: DataFrame, store: str) -> None:
    """Decode the messages of ``log`` that are not in the store yet, and add them.

    A partition's messages must come in offset order over the loads; partitions may lag behind
    each other, and a log may hold messages loaded before.  Loads must not overlap.
    """
    new = _new_messages(log, store_state(spark, store))
    if new.isEmpty():
        return
    load, is_reject = f"l{uuid.uuid4().hex}", F.col("reason").isNotNull()
    (decode.decode_messages(new).withColumn("table", F.when(is_reject, "rejects").otherwise("sightings"))
     .withColumn("load", F.lit(load)).hint("rebalance", "table")
     .write.mode("append").partitionBy("table", "load").parquet(join_path(store, "tables")))
    added = spark.read.parquet(join_path(store, "tables")).filter(F.col("load") == load).groupBy("kafka_partition").agg(
        F.min("kafka_offset").alias("first_offset"), F.max("kafka_offset").alias("last_offset"),
        F.count("*").alias("messages"), F.count_if(~is_reject).alias("sightings"), F.count_if(is_reject).alias("rejects"))
    added.withColumn("load", F.lit(load)).coalesce(1).write.mode("append").parquet(join_path(store, "loads"))


def load_sighting_store(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Extend the stored sightings at ``store`` (a new folder by default) by the new messages of
    the sensor log, and return the state of the store."""
    store = store or new_work_path(spark, "sighting-store")
    load_messages(spark, tables.sighting_log(spark, data_dir), store)
    return store_state(spark, store).select(*STATE_COLUMNS)
