"""Offer policies as streams: suppress producer re-sends, and give each customer at most
one offer per day.

Both are groups with a first offer and a count, which can be put together from parts: each
batch writes the groups of its own messages, and the current result combines the parts of
all batches.  So the stream keeps no state per group or message, late messages always
count, and restarts go on from what is written.  Merge the parts from time to time
(``merge_parts``), so that readers have one row per group to read.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.wire import utc_date
from footfall.operators import decode
from footfall.operators.scoring import SpendPredictor, score_offers
from footfall.plans.offers import SIGHTING_IDENTITY
from footfall.plans.sightings import MAX_DISTANCE, nearby
from footfall.session import join_path
from footfall.streaming.batches import merge_batches, once_per_offset, read_batches, start_batches, write_batch


def start_policy(messages: DataFrame, predict: SpendPredictor, centres, groups: Callable[[DataFrame], DataFrame],
                 path: str, max_distance: int = MAX_DISTANCE, trigger: str | None = "30 seconds",
                 available_now: bool = False) -> StreamingQuery:
    """Write the ``groups`` of each batch's offers to ``path``, for a stream in the log schema."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        offers = score_offers(nearby(decode.decode_sightings(batch), max_distance), predict, centres,
                              keep=["ingest_time"])
        write_batch(groups(offers), join_path(path, "parts"), batch_id)

    return start_batches(messages, once_per_offset(handle, path), join_path(path, "checkpoint"), trigger, available_now)


def combine_parts(parts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Groups put together from their parts: the first of the firsts, the sum of the counts."""
    counts = [c for c in parts.columns if c not in (*keys, "f", "batch")]
    return parts.groupBy(*keys).agg(F.min("f").alias("f"), *(F.sum(c).alias(c) for c in counts),
                                    F.max("batch").alias("batch"))


def read_groups(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The current result of a policy stream: one row per group."""
    return combine_parts(read_batches(spark, join_path(path, "parts")), keys).drop("batch")


def merge_parts(spark: SparkSession, path: str, keys: Sequence[str]) -> int | None:
    """Reduce what a policy stream has written to one row per group, but for the newest batch."""
    return merge_batches(spark, join_path(path, "parts"), lambda parts: combine_parts(parts, keys))


def resent_groups(offers: DataFrame) -> DataFrame:
    """Per physical sighting: its earliest delivery and how many deliveries came."""
    first = F.min(F.struct("ingest_time", "kafka_partition", "kafka_offset", "offer"))
    return offers.groupBy(*SIGHTING_IDENTITY).agg(first.alias("f"), F.count(F.lit(1)).alias("copies"))


def resent_result(groups: DataFrame) -> DataFrame:
    return groups.select("f.kafka_partition", "f.kafka_offset", "customer_id", "sensor_id",
                         "event_time", "f.offer", "copies")


#: Key of the first-offer policy.
CUSTOMER_DAY = ["customer_id", "day"]


def first_offer_groups(offers: DataFrame) -> DataFrame:
    """Per customer and UTC day: the first triggered offer and the day's sightings."""
    o = offers.filter(F.col("event_time").isNotNull())
    first = F.min(F.struct("event_time", "ingest_time", "kafka_partition", "kafka_offset",
                           "sensor_id", "segment", "offer"))
    return o.groupBy("customer_id", utc_date("event_time").alias("day")).agg(
        first.alias("f"), F.count(F.lit(1)).alias("sightings"))


def first_offer_result(groups: DataFrame) -> DataFrame:
    return groups.select("customer_id", "day", "f.event_time", "f.sensor_id", "f.segment", "f.offer",
                         "sightings")
