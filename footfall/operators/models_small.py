"""Loading small model tables (segment centres, spend bands) into expressions.

A published model is a handful of rows.  Rather than joining every sighting against
it, the jobs read it once, check that it really is small, and compile it into a
column expression that runs inside whole-stage codegen with no shuffle and no join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row

#: Largest model table compiled into an expression.
MAX_MODEL_ROWS = 256


def collect_small(df: DataFrame, what: str, limit: int = MAX_MODEL_ROWS) -> list[Row]:
    """Rows of a model table, refusing tables above ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"{what} has more than {limit} rows; it is not a small model table")
    return rows
