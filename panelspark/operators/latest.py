"""Keep the rows on each key's latest value, ties kept, without a window over hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """Rows whose ``order_col`` equals the greatest non-null value of their key; nulls go.

    A window partitioned by the key would put a hot key's rows in one task. Here the maximum is
    a partial (map-side) aggregate, joined back on the key; adaptive execution broadcasts the
    small side or splits skewed partitions of the join.
    """
    best = df.where(F.col(order_col).isNotNull()).groupBy(*keys).agg(
        F.max(order_col).alias("_latest"))
    cond = [df[k].eqNullSafe(best[k]) for k in keys] + [df[order_col] == best["_latest"]]
    joined = df.join(best, cond, "left_semi")
    return joined
