"""The live offer job: sensor messages in, offer messages out, restart-safe.

Plan per micro-batch (processing-time batches, 30 seconds by default):

1. messages at offsets that were handled before are set aside (``streaming.batches``), so a
   redelivered message is scored once however late it comes.  All that is stored for it is
   the highest offset per topic partition; a partition that lags behind loses nothing;
2. the batch is decoded with the same functions as the batch job and its messages are
   counted before the distance filter; rejects, typed offer rows and the JSON offer
   messages are written.

When Spark re-runs a batch after a failure its output replaces the earlier attempt: with
the checkpoint this gives exactly-once files.  (A Kafka offer sink is at-least-once.)
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.offers import DEFAULT_OFFER
from footfall.operators import decode
from footfall.operators.scoring import OFFER_COLUMNS, SpendPredictor, score_offers
from footfall.plans.monitoring import BATCH_LINE
from footfall.plans.offers import offer_message
from footfall.plans.sightings import MAX_DISTANCE, nearby
from footfall.session import join_path
from footfall.sources.messages import KafkaTopic, write_messages
from footfall.streaming.batches import once_per_offset, read_batches, start_batches, write_batch

log = logging.getLogger(__name__)

DEFAULT_TRIGGER = "30 seconds"


@dataclass
class OfferStreamOutputs:
    """Where the live job writes: offer topic, typed offers, rejects, batch counts."""

    root: str
    topic: str | KafkaTopic | None = None

    @property
    def offer_topic(self):
        return self.topic if self.topic is not None else join_path(self.root, "topics", "customer_offer")

    @property
    def offer_rows(self) -> str:
        return join_path(self.root, "offers")

    @property
    def rejects(self) -> str:
        return join_path(self.root, "rejects")

    @property
    def batch_counts(self) -> str:
        return join_path(self.root, "batch_counts")

    @property
    def checkpoint(self) -> str:
        return join_path(self.root, "checkpoint")


def offer_batch_handler(spark: SparkSession, outputs: OfferStreamOutputs, predict: SpendPredictor,
                        centres, offers: Mapping[int, str] | None, default_offer: str,
                        max_distance: int) -> Callable[[DataFrame, int], None]:
    """The per-batch work of the live job, as a ``foreachBatch`` function."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = decode.decode_messages(batch).persist()
        try:
            records = parsed.count()
            line = f"{BATCH_LINE}{records}"
            log.info(line)
            print(line)
            counts = spark.createDataFrame([(batch_id, records, line)], "batch_id long, records long, line string")
            write_batch(counts, outputs.batch_counts, batch_id)
            write_batch(parsed.filter(F.col("reason").isNotNull()).select(*decode.KEY, "value", "reason"),
                        outputs.rejects, batch_id)
            good = parsed.filter(F.col("reason").isNull()).select(*decode.SIGHTING_COLUMNS)
            scored = score_offers(nearby(good, max_distance), predict, centres, offers,
                                  default_offer).persist()
            try:
                write_batch(scored, outputs.offer_rows, batch_id)
                messages = offer_message(scored).select(F.col("message").alias("value"))
                write_messages(messages, outputs.offer_topic, batch_id)
            finally:
                scored.unpersist()
        finally:
            parsed.unpersist()

    return handle


def start_offer_stream(spark: SparkSession, messages: DataFrame, predict: SpendPredictor, centres,
                       outputs: OfferStreamOutputs, offers: Mapping[int, str] | None = None,
                       default_offer: str = DEFAULT_OFFER, trigger: str | None = DEFAULT_TRIGGER,
                       available_now: bool = False, max_distance: int = MAX_DISTANCE,
                       name: str | None = None) -> StreamingQuery:
    """Start the live offer job on a streaming DataFrame in the log schema.

    ``trigger`` is the processing-time interval; ``available_now=True`` processes
    what is there (in several batches if the source limits batch size) and stops,
    for backfills and tests.  Progress is checkpointed under ``outputs.root``.
    """
    handle = offer_batch_handler(spark, outputs, predict, centres, offers, default_offer, max_distance)
    return start_batches(messages, once_per_offset(handle, outputs.root), outputs.checkpoint, trigger,
                         available_now, name)


def read_offer_rows(spark: SparkSession, outputs: OfferStreamOutputs) -> DataFrame:
    """The typed offers the job has written so far."""
    return read_batches(spark, outputs.offer_rows).select(*OFFER_COLUMNS)


def read_rejects(spark: SparkSession, outputs: OfferStreamOutputs) -> DataFrame:
    return read_batches(spark, outputs.rejects).select(*decode.KEY, "value", "reason")


def read_batch_counts(spark: SparkSession, outputs: OfferStreamOutputs) -> DataFrame:
    return read_batches(spark, outputs.batch_counts).select("batch_id", "records", "line")
