"""Mapping from customer segment to the offer it receives."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Offer released to each segment; any other segment value gets DEFAULT_OFFER.
DEFAULT_OFFERS = {0: "offer1", 1: "offer2", 2: "offer3", 3: "offer4", 4: "offer5"}
DEFAULT_OFFER = "offer6"


def offer_for_segment(segment: Column | str, offers: Mapping[int, str] | None = None,
                      default: str = DEFAULT_OFFER) -> Column:
    """Offer of a segment; unknown and null segments get ``default``."""
    seg = F.col(segment) if isinstance(segment, str) else segment
    mapping = DEFAULT_OFFERS if offers is None else offers
    expr = None
    for key, offer in sorted(mapping.items()):
        cond = seg == F.lit(int(key))
        expr = F.when(cond, F.lit(offer)) if expr is None else expr.when(cond, F.lit(offer))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))
