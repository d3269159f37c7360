"""Customer profile files in the stores' CSV layout.

The header is ``CustomerID,Gender,Age,Annual Income (k$),Spending Score (1-100)``
and the first column is the key.  Reading applies an explicit schema (no
inference pass over the data) and maps the header names to the table's names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: CSV header names and the profile columns they hold, in file order.
CSV_COLUMNS = [("CustomerID", "customer_id", "bigint"), ("Gender", "gender", "string"),
               ("Age", "age", "int"), ("Annual Income (k$)", "annual_income_k", "int"),
               ("Spending Score (1-100)", "spending_score", "int")]


def read_profile_csv(spark: SparkSession, path: str) -> DataFrame:
    """Profiles from CSV files with a header; values that do not fit become null."""
    schema = ", ".join(f"`{name}` string" for name, _, _ in CSV_COLUMNS)
    raw = (spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE")
           .option("enforceSchema", False).option("ignoreLeadingWhiteSpace", False)
           .option("ignoreTrailingWhiteSpace", False).csv(path))
    return raw.select(*[(F.col(f"`{name}`") if kind == "string"
                         else F.trim(F.col(f"`{name}`")).try_cast(kind)).alias(col)
                        for name, col, kind in CSV_COLUMNS])


def read_profile_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of CSV files with their file's name and time, in the form export ingestion takes.

    Lines are numbered from 1 within each file: first in each block that one task reads, then
    on from the number of lines in the blocks before it.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_modification_time").alias("exported_at"),
        F.monotonically_increasing_id().alias("id"), F.col("value").alias("line"))
    in_block = Window.partitionBy("file_name", "block").orderBy("id")
    before = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = lines.groupBy("file_name", "block").agg(F.count(F.lit(1)).alias("n")).select(
        "file_name", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    return lines.withColumn("at", F.row_number().over(in_block)).join(starts, ["file_name", "block"]).select(
        "file_name", "exported_at", (F.col("start") + F.col("at")).cast("int").alias("line_no"), "line")


def write_profile_csv(profiles: DataFrame, path: str) -> None:
    """Write profiles in the stores' CSV layout (header included) to a new folder."""
    profiles.select(*[F.col(col).alias(name) for name, col, _ in CSV_COLUMNS]) \
        .write.mode("errorifexists").option("header", True) \
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
