"""Collapsing reloaded copies of the profile master.

Rows of the master that share a customer_id are copies of one whole row, so
grouping by every column gives one row per customer and counts its copies.  The
grouping is a hash aggregation combined map-side before the shuffle (no sort),
so a customer loaded many times costs no more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def collapse_copies(df: DataFrame, key: str = "customer_id", count_col: str | None = "copies") -> DataFrame:
    """One row per key with the other columns unchanged, plus how many rows carried it.

    Relies on rows with equal ``key`` being equal in every column.
    """
    cols = [key, *[c for c in df.columns if c != key]]
    if not count_col:
        return df.select(*cols).distinct()
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_col))
