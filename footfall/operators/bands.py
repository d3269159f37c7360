"""Spend prediction with a published band model.

Each band gives a spending score to a rectangle of (age, income); bounds are
inclusive and a null bound is unbounded.  The bands do not overlap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.models_small import collect_small


def _within(value: Column, low, high) -> Column:
    cond = F.lit(True)
    if low is not None:
        cond = cond & (value >= F.lit(int(low)))
    if high is not None:
        cond = cond & (value <= F.lit(int(high)))
    return cond


def band_expressions(bands: DataFrame, age: Column, income: Column) -> tuple[Column, Column]:
    """(band_id, predicted_score) expressions for the band containing (age, income)."""
    rows = sorted(collect_small(bands, "spend band table"), key=lambda r: r["band_id"])
    band_id = None
    score = None
    for r in rows:
        cond = _within(age, r["age_min"], r["age_max"]) & _within(income, r["income_min"], r["income_max"])
        if band_id is None:
            band_id = F.when(cond, F.lit(int(r["band_id"])))
            score = F.when(cond, F.lit(int(r["predicted_score"])))
        else:
            band_id = band_id.when(cond, F.lit(int(r["band_id"])))
            score = score.when(cond, F.lit(int(r["predicted_score"])))
    if band_id is None:
        return F.lit(None).cast("int"), F.lit(None).cast("int")
    return band_id.cast("int"), score.cast("int")


def predict_with_bands(df: DataFrame, bands: DataFrame, age: str = "age",
                       income: str = "annual_income_k", band_col: str | None = "band_id",
                       score_col: str = "predicted_score") -> DataFrame:
    """Add the band and its predicted score to every row of ``df``."""
    band_id, score = band_expressions(bands, F.col(age), F.col(income))
    cols = {score_col: score}
    if band_col:
        cols = {band_col: band_id, **cols}
    return df.withColumns(cols)
