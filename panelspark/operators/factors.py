"""A low-rank model of many short series, fitted by alternating least squares.

Each series is its own level and scale plus a few movements that all series share, weighted by its
loadings. With the movements given, a series' loadings are a small least-squares problem of its own; with
the loadings given, the movements follow from sums over all series. Each round is one pass over the
series, and only these sums, a few numbers for each step in time, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.session import ship_package

RANK, ROUNDS, PENALTY = 3, 12, 0.3


def _standardised(values: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(series by time without gaps, which values are known, level, scale); unknown values are 0."""
    table = np.array([[np.nan if v is None else v for v in row] for row in values], float)
    known = np.isfinite(table)
    count = np.maximum(known.sum(1, keepdims=True), 1)
    level = np.where(known, table, 0).sum(1, keepdims=True) / count
    rest = np.where(known, table - level, 0)
    scale = np.sqrt((rest ** 2).sum(1, keepdims=True) / count)
    return rest / np.where(scale > 0, scale, 1), known, level, scale


def _loadings(rest: np.ndarray, known: np.ndarray, movements: np.ndarray, penalty: float) -> np.ndarray:
    products = np.einsum("nt,ta,tb->nab", known, movements, movements) + penalty * np.eye(movements.shape[1])
    return np.linalg.solve(products, (rest @ movements)[:, :, None])[:, :, 0]


def fit_movements(series: DataFrame, steps: int, rank: int = RANK, rounds: int = ROUNDS, penalty: float = PENALTY) -> np.ndarray:
    """The shared movements (steps by rank) of ``series``, whose column ``values`` holds ``steps`` numbers or nulls.

    ``series`` is read once for each round, so it should be stored. It may hold any number of rows.
    """
    ship_package(series.sparkSession)
    movements = np.polynomial.legendre.legvander(np.linspace(-1, 1, steps), rank)[:, 1:]

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((steps, rank, rank + 1))
        for batch in batches:
            if len(batch):
                rest, known, _, _ = _standardised(batch["values"])
                own = _loadings(rest, known, movements, penalty)
                total[:, :, :rank] += np.einsum("nt,na,nb->tab", known, own, own)
                total[:, :, rank] += rest.T @ own
        yield pd.DataFrame({"place": np.arange(total.size), "value": total.ravel()})

    for _ in range(rounds):
        found = series.select("values").mapInPandas(sums, "place int, value double").groupBy("place").agg(F.sum("value")).collect()
        total = np.zeros(steps * rank * (rank + 1))
        for place, value in found:
            total[place] = value
        total = total.reshape(steps, rank, rank + 1)
        movements = np.linalg.solve(total[:, :, :rank] + penalty * np.eye(rank), total[:, :, rank:])[:, :, 0]
        movements /= np.maximum(np.sqrt((movements ** 2).mean(0)), 1e-12)  # their size is in the loadings
    return movements


def with_predictions(series: DataFrame, movements: np.ndarray, penalty: float = PENALTY) -> DataFrame:
    """``series`` with ``predicted``: what the model says for every step, known or not."""
    @F.pandas_udf("array<double>")
    def predict(values: pd.Series) -> pd.Series:
        rest, known, level, scale = _standardised(values)
        return pd.Series(list(level + scale * (_loadings(rest, known, movements, penalty) @ movements.T)))

    return series.withColumn("predicted", predict("values"))
