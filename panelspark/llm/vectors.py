"""Which vectors of a table take part in a search, and how they reach Python tasks."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows of ``vectors`` whose vector is not null or zero and has finite components only.

    Of vectors of several lengths, only those of the most common one (the shortest of these) are
    comparable and stay.
    """
    x = F.col(column)
    good = vectors.where(x.isNotNull()).where(
        F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf"))) & F.exists(x, lambda v: v != 0))
    sizes = good.groupBy(F.size(x).alias("size")).count().orderBy(F.desc("count"), "size").first()
    return good.where(F.size(x) == (sizes["size"] if sizes else 0))


def stack(column: pd.Series, kind=np.float64) -> np.ndarray:
    """A column of equally long arrays, or of their bytes, as a matrix."""
    if not len(column):
        return np.empty((0, 0), kind)
    if isinstance(column.iloc[0], bytes):
        return np.frombuffer(b"".join(column), kind).reshape(len(column), -1)
    return np.stack(column.to_numpy()).astype(kind)


def sample_matrix(vectors: DataFrame, rows: int, id_column: str = "vec_id", column: str = "embedding") -> np.ndarray:
    """At most ``rows`` vectors, picked by a hash of their ids, as a matrix."""
    picked = vectors.select(id_column, column).orderBy(F.xxhash64(id_column), id_column).limit(rows)
    return stack(picked.select(column).toPandas()[column])
