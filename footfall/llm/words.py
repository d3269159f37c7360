"""Splitting texts into words with built-in column functions."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Everything that separates words: the ASCII characters other than letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character kept."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def word_array(text: Column) -> Column:
    """The words of ``text`` (runs of ASCII letters, ASCII digits and all non-ASCII
    characters), A-Z lower-cased; an empty array for a null or empty text."""
    pieces = F.split(ascii_lower(F.coalesce(text, F.lit(""))), SEPARATORS)
    return F.array_remove(pieces, "")
