"""Turning nearby sightings into offers.

The same function serves the batch job and the live stream: encode gender as the
live scorer does, predict the spending score, find the nearest segment centre and
look up the segment's offer.  Every step is a projection, so scoring adds no
shuffle to whatever produced the sightings.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from footfall.functions.gender import gender_code_default
from footfall.functions.offers import DEFAULT_OFFER, offer_for_segment
from footfall.operators.bands import predict_with_bands
from footfall.operators.nearest import assign_segment

#: Columns of an offer row, in order.
OFFER_COLUMNS = ["kafka_partition", "kafka_offset", "customer_id", "gender_code", "age",
                 "annual_income_k", "distance", "event_time", "sensor_id", "spending_score",
                 "segment", "offer"]

SpendPredictor = Callable[[DataFrame], DataFrame]


def band_predictor(bands: DataFrame) -> SpendPredictor:
    """Spend prediction with a published band model, as a predictor function."""
    def predict(df: DataFrame) -> DataFrame:
        return predict_with_bands(df, bands, band_col=None, score_col="spending_score")
    return predict


def score_offers(sightings: DataFrame, predict_spend: SpendPredictor, centres: DataFrame | list,
                 offers: Mapping[int, str] | None = None, default_offer: str = DEFAULT_OFFER,
                 keep: list[str] | None = None) -> DataFrame:
    """Offer rows for already-filtered sightings.

    ``predict_spend`` adds an integer ``spending_score`` from gender_code, age and
    income; ``centres`` is the segment model.  ``keep`` names extra input columns
    to carry through after the offer columns.
    """
    s = sightings.withColumn("gender_code", gender_code_default("gender"))
    s = predict_spend(s)
    s = assign_segment(s, centres)
    s = s.withColumn("offer", offer_for_segment("segment", offers, default_offer))
    return s.select(*OFFER_COLUMNS, *(keep or []))
