"""Approximate nearest neighbours with a permutation index.

Each vector is represented by the pivots that are nearest to it, in their order. Every pivot has an
inverted file of the vectors that rank it among their nearest ones, with its place in their order. A
query looks up the files of its own nearest pivots and adds up how far the places differ (the footrule
distance). Vectors that see the pivots in a similar order are close, so only the best share of them is
compared by the exact measure.

The measure is the inner product. Vectors get one more component that brings them all to the length
of the longest one, and queries a zero there; the largest inner product is then the smallest angle.

Vectors and queries are dealt into blocks of bounded size, and each two blocks meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.llm.vectors import sample_matrix, stack, usable_vectors
from panelspark.session import ship_package
from panelspark.sources.tables import read_table

PIVOTS, POSTED, ASKED = 256, 128, 64
# The share of a block that is compared exactly, and the mean difference of places (as a share of
# POSTED) up to which a vector always is. The second holds groups of near copies of any size.
SHARE, NEAR = 0.15, 0.12


def choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` directions of the sample, leaving out near copies of earlier ones."""
    unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    chosen: list[int] = []
    for i in range(len(unit)):
        if len(chosen) == count:
            break
        if not chosen or (unit[chosen] @ unit[i]).max() < 0.9:
            chosen.append(i)
    return unit[chosen]


def lengthened(matrix: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with one more component, which brings them all to the length ``longest``."""
    return np.column_stack([matrix, np.sqrt(np.maximum(0, longest ** 2 - (matrix ** 2).sum(1)))])


def places(vectors: np.ndarray, pivots: np.ndarray, posted: int) -> np.ndarray:
    """The place of each pivot in each vector's order from the nearest on; ``posted`` if beyond it."""
    order = np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :posted]
    out = np.full((len(vectors), len(pivots)), posted, np.uint8)
    np.put_along_axis(out, order, np.arange(order.shape[1], dtype=np.uint8)[None, :], 1)
    return out


def search_block(queries: tuple, rows: tuple, k: int, posted: int, asked: int, share: float) -> pd.DataFrame:
    """The best ``k`` of a block of rows for each query; both are (ids, vectors, places)."""
    query_ids, query_vectors, query_places = queries
    ids, vectors, row_places = rows
    # One inverted file after another. With about half of all rows in each, a file keeps the place
    # for every row, and ``posted`` for those that are not in it.
    files = np.ascontiguousarray(row_places.T).astype(np.int16)
    pick = min(len(ids), max(10 * k, int(share * len(ids)))) - 1
    out = []
    for query_id, query, own in zip(query_ids, query_vectors, query_places):
        footrule = np.zeros(len(ids), np.int32)
        pivots = np.flatnonzero(own < asked)
        for p in pivots:
            footrule += np.abs(files[p] - np.int16(own[p]))
        limit = max(np.partition(footrule, pick)[pick], int(NEAR * posted * len(pivots)))
        near = np.flatnonzero((footrule <= limit) & (ids != query_id))
        if len(near) > k:
            rough = vectors[near] @ query
            near = near[rough >= np.partition(rough, -k)[-k] - 1e-9 * np.abs(rough).max()]
        exact = (vectors[near] * query).sum(1)  # the same sum for equal vectors, whatever their rows
        best = np.lexsort((ids[near], -exact))[:k]
        out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near][best], "score": exact[best]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, pivots: int = PIVOTS, posted: int = POSTED,
                       asked: int = ASKED, share: float = SHARE, block_rows: int = 8_192,
                       block_queries: int = 16_384) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows with the largest inner product for each query.

    ``vectors`` has vec_id and embedding; ``is_query`` tells which of them are queries. A row is never
    its own neighbour. Equal scores rank by vec_id. Null, zero and non-finite vectors and rows without
    a vec_id take no part. Each repeated row is a neighbour of its own and takes a place of its own; rows with
    the query's vec_id are none. The pivots come from a sample of 16 * ``pivots`` rows; all rows are indexed.
    """
    rows = usable_vectors(vectors.where("vec_id IS NOT NULL").select(
        F.col("vec_id").cast("long"), "embedding", F.coalesce(is_query, F.lit(False)).alias("asks")))
    count = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.col("asks").cast("long")), F.lit(0)),
                     F.max(F.aggregate("embedding", F.lit(0.0), lambda total, v: total + v * v.cast("double")))).first()
    result = "query_id long, rank int, vec_id long, score double"
    if not count[1]:
        return vectors.sparkSession.createDataFrame([], result)
    longest = float(np.sqrt(count[2]))
    anchors = choose_pivots(lengthened(sample_matrix(rows, 16 * pivots), longest), pivots)
    posted, asked = min(posted, len(anchors)), min(asked, len(anchors))
    ship_package(vectors.sparkSession)

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                matrix = stack(batch["embedding"])
                own = places(lengthened(matrix, longest), anchors, posted)
                asked_places = places(np.column_stack([matrix, np.zeros(len(matrix))]), anchors, posted)
                yield pd.DataFrame({"vec_id": batch["vec_id"], "asks": batch["asks"],
                                    "vector": [x.tobytes() for x in matrix], "places": [x.tobytes() for x in own],
                                    "asked": [x.tobytes() if a else b"" for x, a in zip(asked_places, batch["asks"])]})

    indexed = rows.mapInPandas(index, "vec_id long, asks boolean, vector binary, places binary, asked binary")
    row_blocks, query_blocks = -(-count[0] // block_rows), -(-count[1] // block_queries)
    hashed = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    body = indexed.withColumn("asks", F.lit(False)).withColumn("row_block", hashed(row_blocks)).withColumn(
        "query_block", every(query_blocks)).drop("asked")
    asking = indexed.where("asks").withColumn("places", F.col("asked")).withColumn("row_block", every(row_blocks)).withColumn(
        "query_block", hashed(query_blocks)).select(body.columns)

    def run(unit: pd.DataFrame) -> pd.DataFrame:
        side = lambda part: (part["vec_id"].to_numpy(), stack(part["vector"]), stack(part["places"], np.uint8))
        if unit["asks"].all() or not unit["asks"].any():
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return search_block(side(unit[unit["asks"]]), side(unit[~unit["asks"]]), k, posted, asked, share)

    found = body.union(asking).groupBy("row_block", "query_block").applyInPandas(
        run, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")  # k rows from each block
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
