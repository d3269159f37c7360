"""Parsing raw CSV lines of store profile exports, with a quarantine side.

Each line is cleaned (a trailing carriage return and a leading byte-order mark are
removed), blank lines and header lines are skipped, and the rest is split on commas
outside double quotes.  A quoted field loses its quotes, then spaces and tabs are
trimmed.  A valid line has exactly five fields and four of them are base-10
integers that fit their types; every other line is quarantined with a reason.
All of it is column expressions over the line, so it parallelises like a scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The export header line, as the stores write it.
EXPORT_HEADER = "CustomerID,Gender,Age,Annual Income (k$),Spending Score (1-100)"

#: One field: quoted segments or plain characters up to a comma outside quotes.
#: An unclosed quote runs to the end of the line.
FIELD_REGEX = r'(^|,)((?:"[^"]*"|"[^"]*$|[^,"])*)'
BASE10_REGEX = r"^[+-]?[0-9]+$"

FIELD_COUNT = "field_count"
BAD_INTEGER = "bad_integer"

PROFILE_COLUMNS = ["customer_id", "gender", "age", "annual_income_k", "spending_score"]


def clean_line(line: F.Column) -> F.Column:
    """Remove a trailing carriage return and a leading byte-order mark."""
    return F.regexp_replace(F.regexp_replace(line, "\r$", ""), "^﻿", "")


def _field(fields: F.Column, i: int) -> F.Column:
    raw = F.try_element_at(fields, F.lit(i))
    unquoted = F.regexp_replace(raw, r'^"(.*)"$', "$1")
    return F.regexp_replace(unquoted, r"^[ \t]+|[ \t]+$", "")


def _integer(text: F.Column, kind: str) -> F.Column:
    return F.when(text.rlike(BASE10_REGEX), text.try_cast(kind))


def parse_export_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``skip`` (blank or header), the five parsed fields and ``reason``.

    ``reason`` is null for a valid data line, ``field_count`` when the line does
    not split into exactly five fields, else ``bad_integer``.
    """
    cleaned = clean_line(F.col(line_col))
    staged = lines.withColumn("_clean", cleaned)
    staged = staged.withColumn("_fields", F.regexp_extract_all(F.col("_clean"), F.lit(FIELD_REGEX), 2))
    staged = staged.select(
        *lines.columns,
        ((F.col("_clean") == F.lit("")) | (F.col("_clean") == F.lit(EXPORT_HEADER))).alias("skip"),
        F.size("_fields").alias("_n"),
        *[_field(F.col("_fields"), i + 1).alias(f"_f{i}") for i in range(5)])
    parsed = staged.select(
        *lines.columns, "skip", "_n",
        _integer(F.col("_f0"), "bigint").alias("customer_id"),
        F.when(F.col("_f1") != F.lit(""), F.col("_f1")).alias("gender"),
        _integer(F.col("_f2"), "int").alias("age"),
        _integer(F.col("_f3"), "int").alias("annual_income_k"),
        _integer(F.col("_f4"), "int").alias("spending_score"))
    bad_int = F.greatest(*[F.col(c).isNull().cast("int")
                           for c in ["customer_id", "age", "annual_income_k", "spending_score"]]) == 1
    reason = (F.when(F.col("skip"), F.lit(None).cast("string"))
              .when(F.col("_n") != 5, F.lit(FIELD_COUNT))
              .when(bad_int, F.lit(BAD_INTEGER)))
    out = parsed.withColumn("reason", reason).drop("_n")
    # Fence so that filters on skip/reason run on the computed columns instead of
    # re-running the split inside each filter conjunct.
    return out.select(F.inline(F.array(F.struct(*out.columns))))
