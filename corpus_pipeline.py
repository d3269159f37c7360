"""Prepare a text corpus for training: filter, de-duplicate, decontaminate, mix, shard.

Each stage takes (spark, docs, data_dir), works on everything its predecessor kept, and
is written out before the next one reads it.  All but the last return the columns of
``documents``; the last adds where each record lies in the shuffled shards.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.decontamination import find_passages
from footfall.llm.mixing import mix_documents
from footfall.llm.near_duplicates import near_duplicate_groups
from footfall.llm.sharding import read_shards, write_shards
from footfall.llm.toxicity import held_out, learn_lexicon, score_toxicity
from footfall.session import new_work_path
from footfall.sources.tables import read_table


#: Columns that stages read.  Whatever else a document has passes through them untouched.
USED = ["doc_id", "text", "lang", "source"]

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keeping_other_columns(stage: Stage) -> Stage:
    """``stage`` for documents whose other columns may be named like those it works with.

    They travel as one column in the meantime.
    """
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        others = [name for name in docs.columns if name not in USED]
        if not others:
            return stage(spark, docs, data_dir)
        used = [name for name in docs.columns if name in USED]
        packed = docs.select(*used, F.struct(*others).alias("other_columns"))
        return stage(spark, packed, data_dir).select(
            *[f"other_columns.{name}" if name in others else name for name in docs.columns])
    return run_stage


@keeping_other_columns
def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity lexicon does not reject."""
    labels = read_table(spark, data_dir, "labels", ["doc_id", "toxic"])
    lexicon = learn_lexicon(docs, labels.filter(~held_out()))
    return score_toxicity(docs, lexicon).filter("predicted = 0").select(*docs.columns)


def with_row_keys(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with a unique ``row_key``, written out so that every later read sees the same keys."""
    path = new_work_path(spark, "row-keys")
    docs.withColumn("row_key", F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)


@keeping_other_columns
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id.

    A row without ``doc_id`` stays only if its whole group has none.  Texts without words
    have no duplicates, but of rows that repeat both id and text, one stays.
    """
    keyed = with_row_keys(spark, docs)
    groups = (near_duplicate_groups(keyed.select(F.col("row_key").alias("doc_id"), "text"))
              .withColumnRenamed("doc_id", "row_key"))
    ids = keyed.select("row_key", "doc_id", F.xxhash64("doc_id", "text").alias("same_row"))
    repeats = (F.col("n_shingles") == 0) & F.col("doc_id").isNotNull()
    kept = (groups.join(ids, "row_key")
            .groupBy(repeats.alias("repeats"), F.when(repeats, F.col("same_row")).otherwise(F.col("component_id")))
            .agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")).alias("first")))
    return keyed.join(kept.select("first.row_key"), "row_key", "left_semi").select(*docs.columns)


@keeping_other_columns
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that quote no benchmark item."""
    keyed = with_row_keys(spark, docs)
    leaks = find_passages(keyed.select(F.col("row_key").alias("doc_id"), "text"),
                          read_table(spark, data_dir, "benchmark", ["item_id", "text"]))
    return keyed.join(leaks.select(F.col("doc_id").alias("row_key")).distinct(), "row_key",
                      "left_anti").select(*docs.columns)


@keeping_other_columns
def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """A sample whose sources, languages and topics have their target shares."""
    return mix_documents(docs).filter("kept").select(*docs.columns)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with their ``shard`` and ``slot`` in the shuffled training shards; columns of
    these names, ``bucket`` and ``place`` are left out."""
    path = new_work_path(spark, "training-shards")
    write_shards(docs.drop("slot"), path)
    return read_shards(spark, path)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = new_work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
