"""Randomly ordered training shards by a two-pass external shuffle.

The first pass scatters records over buckets that fit in memory, by seeded hashes; the
second shuffles each bucket (Fisher-Yates) and writes it.  Every record then has an
equal chance of every place, yet no task ever holds more than its buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from footfall.session import new_work_path
from footfall.sources.tables import read_table

SHARDS = 24
SEED = 20260302

#: Buckets up to which their first slots are sent to every executor (24 bytes each), so
#: that the records themselves need no shuffle.
BROADCAST_BUCKETS = 100_000


def shard_of(key: Column, shards: int, seed: int = SEED) -> Column:
    """Shard of a key: the one of ``shards`` whose seeded hash with the key is highest.

    Another shard takes keys from the others only into itself, and no key moves between
    the old ones.  All rows with one key (null included) share a shard.
    """
    if shards == 1:
        return F.lit(0)
    scores = [F.struct(F.xxhash64(F.lit(seed), F.lit(i), key).alias("score"), F.lit(i).alias("shard"))
              for i in range(shards)]
    return F.greatest(*scores)["shard"]


def record_bytes(text: Column) -> Column:
    """Stored size of a record: the UTF-8 bytes of its text and 8 for its id."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long")


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS, seed: int = SEED,
                 bucket_bytes: int = 16 << 20) -> None:
    """Shuffle ``docs`` into ``shards`` folders of Parquet files at ``path``.

    ``doc_id`` decides the shard.  Files keep all columns and add ``bucket`` and ``place``;
    reading a shard by (bucket, place) gives its random order.  Buckets hold about
    ``bucket_bytes`` of text, and their number follows the size of the input.  An input
    column named like an added one (``shard``, ``bucket``, ``place``) is replaced.
    Rows without ``doc_id`` share a shard but are spread over its buckets by text and
    input partition.  An empty input gives an empty table.
    """
    docs = docs.drop("shard", "bucket", "place")
    total = docs.agg(F.sum(record_bytes(F.col("text")))).first()[0] or 0
    buckets = max(1, round(total / shards / bucket_bytes))
    spread = F.when(F.col("doc_id").isNull(), F.spark_partition_id())
    bucket = F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id", "text", spread), F.lit(buckets))
    scattered = (docs.select(F.struct(*docs.columns).alias("record"),
                             shard_of(F.col("doc_id"), shards, seed).alias("shard"),
                             bucket.alias("bucket"))
                 .repartition(shards * buckets, "shard", "bucket"))
    shuffled = (scattered.groupBy("shard", "bucket")
                .agg(F.shuffle(F.collect_list("record"), seed).alias("records"))
                .select("shard", "bucket", F.posexplode("records").alias("place", "record")))
    shuffled.select("record.*", "bucket", "place", "shard").write.partitionBy("shard").parquet(path)


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """The records of written shards with their ``shard`` and gapless ``slot`` in it."""
    records = spark.read.parquet(path)
    earlier = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (records.groupBy("shard", "bucket").agg(F.count("*").alias("rows"))
              .select("shard", "bucket", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start")))
    if starts.count() <= BROADCAST_BUCKETS:
        starts = F.broadcast(starts)
    return (records.join(starts, ["shard", "bucket"])
            .withColumn("slot", F.col("start") + F.col("place")).drop("start", "bucket", "place"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ``documents`` table as shuffled shards and report each record's size, text
    checksum, shard, slot, and the shard it would have with one more."""
    path = new_work_path(spark, "shards")
    write_shards(read_table(spark, data_dir, "documents"), path)
    return read_shards(spark, path).select(
        "doc_id", record_bytes(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("key").alias("law"),
        F.col("shard").cast("int").alias("shard"), F.col("slot").cast("long").alias("slot"),
        shard_of(F.col("doc_id"), SHARDS + 1).alias("grown_shard"))
