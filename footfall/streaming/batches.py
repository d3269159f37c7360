"""Tables that a stream writes batch by batch, each message handled once.

A batch has a folder of its own (``batch=<id>``) in every table and replaces it when Spark
runs the batch again after a failure.  Which messages are new follows from the highest
offset handled per topic partition, stored with each batch: a row per partition, however
many messages there have been.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.session import join_path, read_if_written

BatchHandler = Callable[[DataFrame, int], None]

OFFSETS = "kafka_partition int, last_offset long"


def write_batch(rows: DataFrame, path: str, batch_id: int, file_format: str = "parquet") -> None:
    """Write a batch's rows to its folder in files of a good size: a small batch gets one."""
    (rows.hint("rebalance").write.mode("overwrite").format(file_format)
     .save(join_path(path, f"batch={batch_id}")))


def once_per_offset(handle: BatchHandler, path: str) -> BatchHandler:
    """A batch function that passes only messages above their partition's highest offset on to ``handle``.

    Messages of a partition must come in offset order; partitions may lag behind each other.
    What comes again goes to ``repeats`` under ``path`` as it is, so nothing disappears.
    Copies within a batch are passed on.  The highest offsets are written last (``offsets``):
    a batch that failed before is handled again from the same state.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        spark, offsets = batch.sparkSession, join_path(path, "offsets")
        # One row per partition of the topic, so Spark broadcasts it.  The optimizer sees that the first
        # batch has none, and leaves the join out.
        done = (spark.read.schema(OFFSETS).parquet(join_path(offsets, f"batch={batch_id - 1}")) if batch_id
                else batch.select("kafka_partition", F.col("kafka_offset").alias("last_offset")).limit(0))
        known = batch.persist().join(done, "kafka_partition", "left")
        is_new = F.col("last_offset").isNull() | (F.col("kafka_offset") > F.col("last_offset"))
        try:
            write_batch(known.filter(~is_new).drop("last_offset"), join_path(path, "repeats"), batch_id)
            handle(known.filter(is_new).select(*batch.columns), batch_id)
            latest = batch.select("kafka_partition", F.col("kafka_offset").alias("last_offset")).unionByName(done)
            write_batch(latest.groupBy("kafka_partition").agg(F.max("last_offset").alias("last_offset")),
                        offsets, batch_id)
        finally:
            batch.unpersist()

    return run


def start_batches(messages: DataFrame, handle: BatchHandler, checkpoint: str, trigger: str | None = "30 seconds",
                  available_now: bool = False, name: str | None = None) -> StreamingQuery:
    """Start a stream that hands its batches to ``handle``: at a processing-time interval, or
    with ``available_now`` whatever is there, and then stop."""
    writer = messages.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)).start()


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """All rows of a table written in batches, with their ``batch``; merged batches included."""
    rows, merges = spark.read.parquet(path), read_if_written(spark, f"{path}-merged/done")
    if merges is None:
        return rows
    last = merges.agg(F.max("last_batch")).first()[0]
    merged = spark.read.parquet(f"{path}-merged/last={last}")
    return merged.unionByName(rows.filter(F.col("batch") > last))


def merge_batches(spark: SparkSession, path: str,
                  combine: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> int | None:
    """Merge all batches but the newest into few files, and return the last one merged.

    Streams leave a small file per batch; readers of ``read_batches`` then read the merged
    rows instead, and the folders of the merged batches (and older merges) may be removed.
    ``combine`` may reduce the rows, if it gives the same columns and readers' results.  The
    stream may go on meanwhile.  Without anything new to merge, nothing happens.
    """
    newest = spark.read.parquet(path).agg(F.max("batch")).first()[0]
    rows = read_batches(spark, path).filter(F.col("batch") < newest)
    last = spark.read.parquet(path).filter(F.col("batch") < newest).agg(F.max("batch")).first()[0]
    merges = read_if_written(spark, f"{path}-merged/done")
    if last is None or merges is not None and merges.agg(F.max("last_batch")).first()[0] >= last:
        return None
    combine(rows).hint("rebalance").write.parquet(f"{path}-merged/last={last}")
    # Readers use a merge only once it is listed here.
    spark.createDataFrame([(int(last),)], "last_batch long").coalesce(1).write.mode("append").parquet(f"{path}-merged/done")
    return int(last)
