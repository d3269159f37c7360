"""Jobs around the sensor and offer topics: the live offer job run over the sensor
log, its batch counts and preview, reading offers back, backfilling sightings as
messages, and the day-partitioned offer table."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.wire import (WIRE_TIME_REGEX, escape_non_ascii, format_wire_time,
                                     parse_wire_time)
from footfall.models.segments import SegmentModel
from footfall.models.spend import forest_predictor
from footfall.operators import decode
from footfall.operators.scoring import band_predictor
from footfall.plans.offers import SIGHTING_IDENTITY, nearby_offers, offers_by_day
from footfall.plans.sightings import decode_sightings
from footfall.plans.training import saved_models
from footfall.session import join_path, new_work_path
from footfall.sources import tables
from footfall.sources.messages import KafkaTopic, read_topic, stream_sighting_log, write_messages
from footfall.streaming import policies
from footfall.streaming.offers import (OfferStreamOutputs, read_batch_counts, read_offer_rows,
                                       start_offer_stream)


def run_offer_stream_over_log(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              topic: str | KafkaTopic | None = None,
                              files_per_batch: int | None = None,
                              models: tuple[PipelineModel, SegmentModel] | None = None) -> OfferStreamOutputs:
    """Run the live job over the sensor log of ``data_dir`` until it has read all of
    it (available-now trigger), and return its outputs.

    By default one batch takes all files of the log; with ``files_per_batch`` they must be in
    offset order by their time of change.  Scores with the given trained ``models``, or else with the published ones.
    """
    outputs = OfferStreamOutputs(out_dir or new_work_path(spark, "offer-stream"), topic)
    messages = stream_sighting_log(spark, data_dir, files_per_batch)
    if models:
        spend, segments = models
        query = start_offer_stream(spark, messages, forest_predictor(spend), segments.centres, outputs,
                                   segments.offers, segments.default_offer, available_now=True)
    else:
        query = start_offer_stream(spark, messages, band_predictor(tables.spend_bands(spark, data_dir)),
                                   tables.segment_centres(spark, data_dir), outputs, available_now=True)
    query.awaitTermination()
    return outputs


def stream_nearby_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live offer job over the whole sensor log; returns the offers it published."""
    return read_offer_rows(spark, run_offer_stream_over_log(spark, data_dir))


def stream_nearby_offers_trained(spark: SparkSession, data_dir: str, spend_path: str | None = None,
                                 segment_path: str | None = None, out_dir: str | None = None) -> DataFrame:
    """The live offer job with trained models, loaded from their paths (or trained first);
    returns the offers it published."""
    models = saved_models(spark, data_dir, spend_path=spend_path, segment_path=segment_path)
    return read_offer_rows(spark, run_offer_stream_over_log(spark, data_dir, out_dir, models=models))


def batch_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per micro-batch of the live job, counted before the distance filter,
    with the logged line 'Records in this batch B1: N'."""
    return read_batch_counts(spark, run_offer_stream_over_log(spark, data_dir))


#: Offer message keys and their types.
OFFER_MESSAGE_FIELDS = [
    ("customerid", "customer_id", "bigint"), ("Gender", "gender_code", "int"),
    ("Age", "age", "int"), ("Annual Income (k$)", "annual_income_k", "int"),
    ("Distance", "distance", "int"), ("Spending Score (1-100)", "spending_score", "int"),
    ("segment", "segment", "int"),
]


def decode_offer_messages(messages: DataFrame) -> DataFrame:
    """Offer messages decoded by key, with ``ok`` false for messages that do not decode
    (not a JSON object, or a missing or non-integer number field, or no offer)."""
    v = F.try_parse_json("value")
    staged = messages.select("value", v.alias("_v"))
    cols = [F.try_variant_get("_v", decode.json_path(k), t).alias(name) for k, name, t in OFFER_MESSAGE_FIELDS]
    ts = F.try_variant_get("_v", decode.json_path("timestamp"), "string")
    out = staged.select(
        "value", *cols,
        parse_wire_time(ts).alias("event_time"),
        F.try_variant_get("_v", decode.json_path("sensorid"), "string").alias("sensor_id"),
        F.try_variant_get("_v", decode.json_path("offer"), "string").alias("offer"),
        (ts.isNull() | ts.rlike(WIRE_TIME_REGEX)).alias("_ts_ok"))
    required = [name for _, name, _ in OFFER_MESSAGE_FIELDS] + ["offer"]
    ok = F.lit(True)
    for c in required:
        ok = ok & F.col(c).isNotNull()
    return out.withColumn("ok", ok & F.col("_ts_ok")).drop("_ts_ok")


OFFER_BACK_COLUMNS = ["customer_id", "gender_code", "age", "annual_income_k", "distance", "event_time",
                      "sensor_id", "spending_score", "segment", "offer"]


def read_offers(spark: SparkSession, source) -> tuple[DataFrame, DataFrame]:
    """(offers, rejects) read from an offer topic or folder from the first message.

    The messages are read and decoded once, and stored as a table that both are taken from.
    """
    path, ok = new_work_path(spark, "decoded-offers"), F.col("ok")
    decoded = decode_offer_messages(read_topic(spark, source))
    decoded.withColumn("value", F.when(~ok, F.col("value"))).write.parquet(path)
    stored = spark.read.parquet(path)
    return stored.filter(ok).select(*OFFER_BACK_COLUMNS), stored.filter(~ok).select("value")


def read_offers_back(spark: SparkSession, data_dir: str, topic: str | KafkaTopic | None = None,
                     rejects_path: str | None = None) -> DataFrame:
    """Every published offer, read back from the start of an offer topic or folder.

    Without a ``topic``, runs the live job and reads what it published.  Messages that do not
    decode are written to ``rejects_path``, a new folder.
    """
    source = topic or run_offer_stream_over_log(spark, data_dir).offer_topic
    offers, rejects = read_offers(spark, source)
    rejects.write.parquet(rejects_path or new_work_path(spark, "offer-rejects"))
    return offers


def sighting_message(sightings: DataFrame) -> DataFrame:
    """Sightings as sensor messages in the sensors' wire format (ASCII JSON)."""
    body = F.struct(
        F.col("gender").alias("Gender"), F.col("age").alias("Age"),
        F.col("annual_income_k").alias("Annual Income (k$)"), F.col("customer_id").alias("customerid"),
        F.col("distance").alias("Distance"), format_wire_time("event_time").alias("timestamp"),
        F.col("sensor_id").alias("sensorid"))
    return sightings.select("kafka_partition", "kafka_offset",
                            escape_non_ascii(F.to_json(body, {"ignoreNullFields": "false"}))
                            .alias("message"))


def publish_sightings(spark: SparkSession, data_dir: str, topic: str | KafkaTopic | None = None,
                      store: str | None = None) -> DataFrame:
    """Backfill: publish every decoded sighting as a sensor message to a topic or folder,
    and return the messages with the offsets they came from."""
    msgs = sighting_message(decode_sightings(spark, data_dir, store=store))
    target = topic or join_path(new_work_path(spark, "topics"), "customer_data")
    write_messages(msgs.select(F.col("message").alias("value")), target)
    return msgs


def export_offers_by_day(spark: SparkSession, data_dir: str, table_path: str | None = None,
                         days: list | None = None, store: str | None = None) -> DataFrame:
    """Write offers to a table partitioned by UTC event day, replacing only the days
    being written (dynamic partition overwrite), and return the rows written.

    ``days`` limits the rewrite to those dates, None among them standing for offers of
    unknown time; other days in the table stay as they are, and running the same rewrite
    twice leaves the same table.  A listed day without offers becomes empty.
    """
    rows = offers_by_day(nearby_offers(spark, data_dir, store=store))
    path = table_path or new_work_path(spark, "offers-by-day")
    if days is not None:
        wanted = spark.createDataFrame([(d,) for d in set(days)], "wanted date")
        rows = rows.join(F.broadcast(wanted), F.col("day").eqNullSafe(F.col("wanted")), "left_semi").persist()
    # Rows of one day go to few tasks, each of which writes a file of a good size.
    (rows.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(path))
    if days is not None:
        written = {r["day"] for r in rows.select("day").distinct().collect()}
        for day in set(days) - written:
            rows.drop("day").limit(0).write.mode("overwrite").parquet(
                join_path(path, f"day={day or '__HIVE_DEFAULT_PARTITION__'}"))
        rows.unpersist()
    return spark.read.parquet(path).select("day", "kafka_partition", "kafka_offset", "customer_id",
                                           "segment", "offer")


def preview_stream(spark: SparkSession, data_dir: str, rows: int = 10) -> DataFrame:
    """Print the first decoded sightings of each micro-batch to the console, and keep
    them as a table (batch_id, position, sighting columns)."""
    out = new_work_path(spark, "preview")
    messages = stream_sighting_log(spark, data_dir, files_per_batch=1)

    def show(batch: DataFrame, batch_id: int) -> None:
        parsed = decode.parse_messages(batch).filter(F.col("reason").isNull()) \
            .select(*decode.SIGHTING_COLUMNS).limit(int(rows))
        first = parsed.withColumn("batch_id", F.lit(batch_id).cast("long")) \
            .withColumn("position", F.row_number().over(Window.orderBy(*decode.KEY)))
        first = first.persist()
        first.drop("batch_id", "position").show(int(rows), truncate=False)
        first.write.mode("overwrite").parquet(join_path(out, f"batch={batch_id}"))
        first.unpersist()

    q = (messages.writeStream.foreachBatch(show)
         .option("checkpointLocation", join_path(out, "_checkpoint"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(out).select("batch_id", "position", *decode.SIGHTING_COLUMNS)


def _policy_stream(spark: SparkSession, data_dir: str, name: str, groups, keys, result) -> DataFrame:
    path = new_work_path(spark, name)
    messages = stream_sighting_log(spark, data_dir)
    query = policies.start_policy(messages, band_predictor(tables.spend_bands(spark, data_dir)),
                                  tables.segment_centres(spark, data_dir), groups, path, available_now=True)
    query.awaitTermination()
    return result(policies.read_groups(spark, path, keys))


def dedup_offers_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly-once offers: the stream suppresses offers for messages sent twice,
    keeping the earliest delivery; what it knows survives batches and restarts."""
    return _policy_stream(spark, data_dir, "dedup-offers", policies.resent_groups, SIGHTING_IDENTITY,
                          policies.resent_result)


def first_offer_per_customer_day_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contact policy as a stream: the first offer per customer and UTC day."""
    return _policy_stream(spark, data_dir, "first-offer", policies.first_offer_groups, policies.CUSTOMER_DAY,
                          policies.first_offer_result)
