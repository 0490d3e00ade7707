"""Number and year parsing that never fails a job on bad text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelspark.functions.text import trim_edges

# A plain decimal number: optional sign, digits with an optional point and fraction (or a point
# and fraction), optional exponent. Anything else (thousands commas, NaN, inf, n.a.) is not a
# number. Anchored with \A and \z because rlike searches and '$' also matches before a newline.
NUMBER = r"\A[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
# An integer written in digits with an optional sign.
INTEGER = r"\A[+-]?[0-9]+\z"

_MAX_DOUBLE = 1.7976931348623157e308


def parse_number(c: Column | str) -> Column:
    """Trimmed text as a finite double, else null.

    ``try_cast`` alone would accept '1d', 'NaN' and 'inf', so the text is checked against
    ``NUMBER`` first; an exponent that overflows to infinity also gives null.
    """
    t = trim_edges(c)
    v = t.try_cast("double")
    return F.when(t.rlike(NUMBER) & (F.abs(v) <= F.lit(_MAX_DOUBLE)), v)


def parse_year(c: Column | str, lo: int = 2000, hi: int = 2024) -> Column:
    """Trimmed integer text within [lo, hi] as an int, else null ('2000.0' fails)."""
    t = trim_edges(c)
    y = F.when(t.rlike(INTEGER), t.try_cast("int"))
    return F.when(y.between(lo, hi), y)
