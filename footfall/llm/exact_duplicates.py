"""Exact de-duplication: one document stays of all whose texts are the same.

Documents are grouped by a 128-bit hash of their text, and within a hash by the text
itself, byte by byte, so two texts that share a hash stay apart.  Copies are combined
before anything is shuffled: a text that makes up a third of the corpus leaves each task
once, and only ids and digests are joined back to the documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.session import new_work_path
from footfall.sources.tables import read_table


def normal_text(text: Column) -> Column:
    """``text`` with each run of ASCII white space as one space; empty for null."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def hash128(text: Column) -> Column:
    """The 128-bit MD5 hash of a text, as 16 bytes."""
    return F.unhex(F.md5(text))


def exact_duplicates(docs: DataFrame, text_hash: Callable[[Column], Column] = hash128) -> DataFrame:
    """Per row of ``docs``: the row that stays of its group and the size of the group.

    Columns: ``doc_id``, ``keep_id`` (smallest id of the group), ``group_size``, ``kept``
    (whether this row stays) and ``text_sha256`` (digest of the normalised text, hex).

    Runs of white space count as one space.  Null and empty texts form one group, texts of
    white space only another.  Rows without ``doc_id`` count in their group and stay only if
    none of it has an id (``keep_id`` is null then).  Rows that repeat both id and text are
    all marked alike; ``drop_exact_duplicates`` leaves one of them.  Texts of any length are
    compared whole.  Other columns are ignored; an empty table gives an empty result.
    """
    rows = docs.select("doc_id", normal_text(F.col("text")).alias("text"))
    texts = (rows.groupBy(text_hash(F.col("text")).alias("hash"), "text")
             .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")))
    # Different texts with one hash are told apart by their digests from here on.
    unclear = F.raise_error(F.lit("two texts share both their hash and their SHA-256 digest"))
    groups = (texts.filter("group_size > 1")
              .groupBy("hash", F.unhex(F.sha2("text", 256)).alias("digest"))
              .agg(F.min("keep_id").alias("first_id"), F.sum("group_size").alias("size"),
                   F.count("*").alias("texts"))
              .withColumn("size", F.when(F.col("texts") == 1, F.col("size")).otherwise(unclear)))
    # Written out, so that the join below can split the rows of a very large group.
    path = new_work_path(docs.sparkSession, "copied-texts")
    groups.drop("texts").write.parquet(path)

    slim = rows.select("doc_id", text_hash(F.col("text")).alias("hash"),
                       F.unhex(F.sha2("text", 256)).alias("digest"))
    copied = F.col("size").isNotNull()
    keep_id = F.when(copied, F.col("first_id")).otherwise(F.col("doc_id"))
    return (slim.join(docs.sparkSession.read.parquet(path), ["hash", "digest"], "left")
            .select("doc_id", keep_id.alias("keep_id"),
                    F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
                    F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns: one for each different text."""
    staying = exact_duplicates(docs).filter("kept").select(F.struct("keep_id", "text_sha256").alias("stay")).distinct()
    row = F.struct(*docs.columns).alias("row")
    keyed = docs.select(row, F.struct(F.col("doc_id").alias("keep_id"), F.sha2(normal_text(F.col("text")), 256)
                                      .alias("text_sha256")).alias("stay"))
    return keyed.join(staying, "stay", "left_semi").dropDuplicates(["stay"]).select("row.*")


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each row of the ``documents`` table, whether it stays and which row stays for it."""
    return exact_duplicates(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
