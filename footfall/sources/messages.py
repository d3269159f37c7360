"""Message topics as tables: the sensor topic in, the offer topic out.

Every source yields the log schema (kafka_partition, kafka_offset, ingest_time,
msg_key, value) and every sink takes one ``value`` string per message, so a job
runs unchanged against Kafka or against a folder of files.  Kafka needs the
``spark-sql-kafka`` package on the classpath; folders need nothing.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.sources.tables import SIGHTING_LOG
from footfall.session import join_path

#: Default topic names: sensor sightings in, offers out.
SIGHTING_TOPIC = "customer_data"
OFFER_TOPIC = "customer_offer"


@dataclass
class KafkaTopic:
    """A Kafka topic and the client options (``kafka.bootstrap.servers`` at least)."""

    topic: str
    options: dict = field(default_factory=dict)


def _kafka_as_log(df: DataFrame) -> DataFrame:
    return df.select(F.col("partition").alias("kafka_partition"),
                     F.col("offset").alias("kafka_offset"),
                     F.col("timestamp").alias("ingest_time"),
                     F.col("key").cast("string").alias("msg_key"),
                     F.col("value").cast("string").alias("value"))


def read_kafka_log(spark: SparkSession, source: KafkaTopic, stream: bool = False) -> DataFrame:
    """The topic from its earliest offset, in the log schema."""
    reader = spark.readStream if stream else spark.read
    df = (reader.format("kafka").options(**source.options).option("subscribe", source.topic)
          .option("startingOffsets", "earliest").load())
    return _kafka_as_log(df)


def stream_log_folder(spark: SparkSession, folder: str, glob: str | None = None,
                      files_per_batch: int | None = None) -> DataFrame:
    """A folder of log files (Parquet, log schema) as a stream, oldest files first.

    ``glob`` selects files inside the folder (a file stream needs a folder, not a
    file); ``files_per_batch`` caps how many files one micro-batch takes.
    """
    probe = spark.read
    if glob:
        probe = probe.option("pathGlobFilter", glob)
    schema = probe.parquet(folder).select(*SIGHTING_LOG).schema
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.parquet(folder).select(*SIGHTING_LOG)


def stream_sighting_log(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The sensor log of a data folder as a stream, whether it is stored as one file or as a folder of them.

    A table's files are in no order.  Jobs that need each topic partition in offset order
    therefore take all files that are there in one batch, the default.
    """
    name = "sighting_log"
    # As a pattern the path may also be a single file, which a file stream refuses otherwise.
    return stream_log_folder(spark, join_path(data_dir, f"{{{name}.parquet}}"), files_per_batch=files_per_batch)


def write_messages(messages: DataFrame, target: str | KafkaTopic, batch_id: int | None = None) -> None:
    """Publish a batch of ``value`` strings to a Kafka topic or a topic folder.

    With a ``batch_id`` a folder gets one text file set per batch (``batch=<id>``),
    replaced if that batch is written again, so re-running a batch never
    duplicates messages.  Without one, messages are appended to the folder; nothing
    already there is removed.  Kafka delivery is at-least-once.
    """
    values = messages.select(F.col("value").cast("string").alias("value"))
    if isinstance(target, KafkaTopic):
        values.write.format("kafka").options(**target.options).option("topic", target.topic).save()
        return
    if batch_id is None:
        values.write.mode("append").text(target)
        return
    values.hint("rebalance").write.mode("overwrite").text(join_path(target, f"batch={batch_id}"))


def read_topic(spark: SparkSession, source: str | KafkaTopic) -> DataFrame:
    """Every message of a topic or topic folder, from the beginning, as ``value``."""
    if isinstance(source, KafkaTopic):
        return read_kafka_log(spark, source).select("value")
    return spark.read.option("recursiveFileLookup", "true").text(source).select("value")
