"""Assignment of rows to the nearest segment centre (Euclidean, ties to the lower id)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.models_small import collect_small

#: Feature order of the segment model: gender code, age, income, spending score.
SEGMENT_FEATURES = ["gender_code", "age", "annual_income_k", "spending_score"]


def nearest_expression(centres: Sequence[tuple[int, Sequence[float]]],
                       features: Sequence[Column]) -> Column:
    """Id of the centre nearest to ``features``; ties go to the lower id.

    Squared distances are compared (same order as distances).  The minimum is
    taken over (distance, id) pairs, so equal distances resolve to the smaller id.
    Any null feature gives a null result.
    """
    if not centres:
        return F.lit(None).cast("int")
    feats = [f.cast("double") for f in features]
    candidates = []
    for cid, coords in centres:
        d2 = None
        for f, c in zip(feats, coords):
            term = (f - F.lit(float(c))) * (f - F.lit(float(c)))
            d2 = term if d2 is None else d2 + term
        candidates.append(F.struct(d2.alias("d2"), F.lit(int(cid)).alias("id")))
    best = candidates[0] if len(candidates) == 1 else F.least(*candidates)
    any_null = F.greatest(*[f.isNull().cast("int") for f in feats]) == 1
    return F.when(~any_null, best.getField("id")).cast("int")


def centres_from_table(centres: DataFrame, id_col: str = "segment",
                       features: Sequence[str] = SEGMENT_FEATURES) -> list[tuple[int, list[float]]]:
    """Read a (small, size-checked) centre table into (id, coordinates) pairs."""
    rows = collect_small(centres.select(id_col, *features), "segment centre table")
    return sorted((int(r[id_col]), [float(r[f]) for f in features]) for r in rows)


def assign_segment(df: DataFrame, centres: DataFrame | list, out_col: str = "segment",
                   features: Sequence[str] = SEGMENT_FEATURES) -> DataFrame:
    """Add the id of the nearest centre (a centre table or (id, coordinates) pairs)."""
    pairs = centres if isinstance(centres, list) else centres_from_table(centres)
    return df.withColumn(out_col, nearest_expression(pairs, [F.col(f) for f in features]))
