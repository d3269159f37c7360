"""Accuracy and confusion counts of a classifier's predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def accuracy(pairs: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """One row: rows, matches and accuracy = matches / rows."""
    return pairs.agg(F.count(F.lit(1)).alias("rows"),
                     F.count_if(F.col(actual) == F.col(predicted)).alias("matches")) \
                .withColumn("accuracy", F.col("matches") / F.col("rows"))


def confusion_cells(pairs: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Counts per (actual, predicted) over labels x labels, zero cells included.

    Labels are the values seen as actual or predicted.  The counts come from one
    grouped pass; the label grid is built from the distinct labels only (its size
    is the square of the number of classes, independent of the number of rows;
    the label set is one bounded array, exploded twice).
    """
    counts = pairs.groupBy(F.col(actual).alias("actual"), F.col(predicted).alias("predicted")) \
                  .agg(F.count(F.lit(1)).alias("cases"))
    labels = counts.select(F.array_distinct(F.array_compact(F.concat(
        F.collect_set("actual"), F.collect_set("predicted")))).alias("labels"))
    grid = labels.select(F.explode("labels").alias("actual"), "labels") \
                 .select("actual", F.explode("labels").alias("predicted"))
    cells = grid.join(counts, ["actual", "predicted"], "left")
    return cells.select("actual", "predicted", F.coalesce("cases", F.lit(0)).cast("bigint").alias("cases"))


def confusion_with_accuracy(pairs: DataFrame) -> DataFrame:
    """Confusion cells with the overall accuracy repeated on every row."""
    cells = confusion_cells(pairs)
    whole = Window.partitionBy(F.lit(0))
    diag = F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("cases")).otherwise(0)).over(whole)
    return cells.withColumn("accuracy", diag / F.sum("cases").over(whole))
