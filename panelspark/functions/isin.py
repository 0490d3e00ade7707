"""ISIN format and check-digit helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelspark.functions.text import _col

# Two letters, nine letters or digits, one digit. The check digit is not verified here.
ISIN = r"\A[A-Z]{2}[A-Z0-9]{9}[0-9]\z"


def is_isin(c: Column | str) -> Column:
    """True when the (already normalized) text has the ISIN shape."""
    return _col(c).rlike(ISIN)


def isin_check_digit(c: Column | str) -> Column:
    """Expected check digit of an ISIN-shaped text under the standard rule.

    Letters of the first eleven characters become numbers (A=10 ... Z=35); over the resulting
    digit string, every second digit from the rightmost one is doubled (minus 9 above 9); the
    check digit is (10 - sum mod 10) mod 10. Built from higher-order array functions, so it
    runs as generated JVM code.
    """
    chars = F.split(F.substring(_col(c), 1, 11), "")
    expanded = F.array_join(
        F.transform(chars, lambda ch: F.when(ch.rlike("[0-9]"), ch)
                    .otherwise((F.ascii(ch) - F.lit(55)).cast("string"))), "")
    digits = F.reverse(F.split(expanded, ""))
    weighted = F.transform(
        digits,
        lambda d, i: F.when(i % 2 == 0,
                            F.when(d.cast("int") * 2 > 9, d.cast("int") * 2 - 9)
                            .otherwise(d.cast("int") * 2))
        .otherwise(d.cast("int")))
    total = F.aggregate(weighted, F.lit(0), lambda acc, x: acc + x)
    return ((F.lit(10) - total % 10) % 10).cast("int")
