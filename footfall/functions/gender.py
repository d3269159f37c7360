"""Gender codes used as a model feature: Male 0, Female 1."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def gender_code_strict(gender: Column | str) -> Column:
    """Training encoding: exactly 'Male' is 0, exactly 'Female' is 1, anything else null.

    Case, spaces and Unicode forms are not folded, so 'male' or ' Male' stay unknown
    and the row is left out of training rather than guessed.
    """
    g = F.col(gender) if isinstance(gender, str) else gender
    return (F.when(g == F.lit("Male"), F.lit(0))
            .when(g == F.lit("Female"), F.lit(1))
            .cast("int"))


def gender_code_default(gender: Column | str) -> Column:
    """Live scoring encoding: exactly 'Male' is 0, everything else (null too) is 1."""
    g = F.col(gender) if isinstance(gender, str) else gender
    return F.when(g == F.lit("Male"), F.lit(0)).otherwise(F.lit(1)).cast("int")
