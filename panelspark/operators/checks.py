"""Data checks: schema and row-count guards that fail fast with a clear message."""

from __future__ import annotations

from pyspark.sql import DataFrame


class DataCheckError(ValueError):
    """Raised by a strict check."""


def require_columns(df: DataFrame, names, strict: bool = True, what: str = "input") -> list[str]:
    """Missing columns of ``df`` in sorted order; raises in strict mode when any is missing.

    Only the schema is inspected, so no rows are read.
    """
    missing = sorted(set(names) - set(df.columns))
    if missing and strict:
        raise DataCheckError(f"{what} lacks required columns: {', '.join(missing)}")
    return missing


def require_rows(df: DataFrame, minimum: int = 1, what: str = "result") -> None:
    """Raise unless ``df`` has at least ``minimum`` rows; reads at most ``minimum`` rows."""
    n = df.limit(minimum).count()
    if n < minimum:
        raise DataCheckError(f"{what} has {n} rows; at least {minimum} required")
