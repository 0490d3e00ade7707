"""Compact codes for vectors, from codebooks fitted to all of them by ball k-means.

Vectors become whole numbers and are cut into parts. Each part position has a codebook, whose entries
are the rounded means of the parts nearest to them. After the first round, few comparisons are needed.
The parts of an entry lie in a ball around it, and only entries less than twice as far off as the ball's
radius are its neighbours. A part nearer to its entry than half the way to the nearest neighbour is in
the stable core and stays. The others lie in rings: the farther out, the more neighbours are compared.
This leaves the result of a full comparison unchanged.

Every round is a pass over the stored vectors and their last codes. Only sums for each entry reach the
driver, which has nothing but the codebooks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.vectors import stack
from panelspark.session import materialize, ship_package
from panelspark.sources.tables import read_table

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
# Up to so many labels are sent to every task with their errors; more are joined by a shuffle.
BROADCAST_LABELS = 500_000


def squared_distances(rows: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Each row to each entry; exact for whole numbers while the results are below 2 ** 53."""
    return (rows ** 2).sum(1)[:, None] - 2 * (rows @ entries.T) + (entries ** 2).sum(1)


def nearest_entries(rows: np.ndarray, entries: np.ndarray, last: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(nearest entry, squared distance) of each row; equal distances go to the lower entry.

    ``last`` holds the entry that each row had before; the closer it still is, the less is compared.
    """
    if last is None:
        far = squared_distances(rows, entries)
        own = far.argmin(1)
        return own, far[np.arange(len(rows)), own]
    own, best = last.astype(np.int64), ((rows - entries[last]) ** 2).sum(1)
    apart = squared_distances(entries, entries)
    order = np.argsort(apart, axis=1, kind="stable")
    ball = np.argsort(last, kind="stable")
    for inside in np.split(ball, np.flatnonzero(np.diff(last[ball])) + 1) if len(rows) else []:
        entry = last[inside[0]]
        # An entry can be as near as this one only if it lies at most twice as far from it as the row.
        reach = np.searchsorted(apart[entry][order[entry]], 4 * best[inside], side="right")
        width = 2
        while (reach > width // 2).any():  # rings of 2, 3-4, 5-8, ... entries, this one included
            ring = inside[(reach > width // 2) & (reach <= width)]
            if len(ring):
                near = np.sort(order[entry][:width])
                far = squared_distances(rows[ring], entries[near])
                place = far.argmin(1)
                own[ring], best[ring] = near[place], far[np.arange(len(ring)), place]
            width *= 2
    return own, best


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, embedding) of the rows whose vector has finite components only.

    Of vectors of several lengths, those of the most common one (the shortest of these) stay.
    """
    x = F.col("embedding")
    good = vectors.select(F.col("vec_id").cast("long"), "label", x.cast("array<double>").alias("embedding")).where(
        (F.size(x) > 0) & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf"))))
    sizes = good.groupBy(F.size(x).alias("size")).count().orderBy(F.desc("count"), "size").first()
    return good.where(F.size(x) == (sizes["size"] if sizes else 0))


def _sums(coded: DataFrame, places: list[np.ndarray], entries: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """(parts of each entry, their sum) for each codebook."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = [np.zeros(entries, np.int64) for _ in places]
        sums = [np.zeros((entries, len(p))) for p in places]
        for batch in batches:
            if len(batch):
                rows, codes = stack(batch["vector"], np.float32), stack(batch["codes"], np.uint8)
                for k, p in enumerate(places):
                    counts[k] += np.bincount(codes[:, k], minlength=entries)
                    sums[k] += np.stack([np.bincount(codes[:, k], rows[:, i], entries) for i in p], 1)
        for k in range(len(places)):
            used = np.flatnonzero(counts[k])
            yield pd.DataFrame({"part": k, "entry": used, "n": counts[k][used], "total": list(sums[k][used].astype(np.int64))})

    found = coded.select("vector", "codes").mapInPandas(run, "part int, entry int, n long, total array<long>")
    found = found.select("part", "entry", "n", F.posexplode("total").alias("place", "value")).groupBy("part", "entry", "place").agg(
        F.sum("n").alias("n"), F.sum("value").alias("value")).collect()  # one row for each number in the codebooks
    out = [(np.zeros(entries, np.int64), np.zeros((entries, len(p)), np.int64)) for p in places]
    for part, entry, place, n, value in found:
        out[part][0][entry], out[part][1][entry, place] = n, value
    return out


def coded_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
                  scale: int = SCALE) -> tuple[DataFrame, list[np.ndarray]]:
    """((vec_id, label, codes, error) for every vector, the codebooks).

    ``vectors`` has vec_id, embedding and label. ``codes`` has one byte for each part, the number of its
    nearest entry, and ``error`` is the squared distance between a vector and its entries. Codebooks begin
    as the parts of the vectors with the smallest vec_ids and go through ``rounds`` of means over all
    vectors; an entry without parts stays. Null vectors, those with null or non-finite components, and
    those of another length than most are left out. Repeated rows count as often as they occur, and rows
    without a vec_id come last among the first entries. Results are exact for components up to 2 ** 13.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code is one byte, so there are 1 to 256 entries")
    ship_package(vectors.sparkSession)
    rows = whole_vectors(vectors)
    first = rows.orderBy(F.asc_nulls_last("vec_id"), "embedding").select("embedding").limit(entries).toPandas()["embedding"]
    start = np.floor(scale * stack(first))
    places = np.array_split(np.arange(start.shape[1]), parts)
    books = [start[:, p] for p in places]
    kind = vectors.schema["label"].dataType.simpleString()
    schema = f"vec_id long, label {kind}, vector binary, codes binary, error long"

    def numbers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({"vec_id": batch["vec_id"], "label": batch["label"], "error": 0, "codes": b"",
                                    "vector": [x.tobytes() for x in np.floor(scale * stack(batch["embedding"])).astype(np.float32)]})

    def assign(coded: DataFrame, books: list[np.ndarray], again: bool) -> DataFrame:
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    rows = stack(batch["vector"], np.float32).astype(np.float64)
                    last = stack(batch["codes"], np.uint8).T if again else [None] * len(books)
                    found = [nearest_entries(rows[:, p], book, old) for p, book, old in zip(places, books, last)]
                    codes = np.stack([own for own, _ in found], 1).astype(np.uint8)
                    batch["codes"] = [x.tobytes() for x in codes]
                    batch["error"] = sum(far for _, far in found).astype(np.int64)
                    yield batch

        return coded.mapInPandas(run, schema)

    coded = rows.mapInPandas(numbers, schema)
    for number in range(rounds if len(start) else 0):
        coded = materialize(assign(coded, books, number > 0))
        books = [np.where(n[:, None] > 0, total // np.maximum(n, 1)[:, None], book)
                 for (n, total), book in zip(_sums(coded, places, len(start)), books)]
    return assign(coded, books, rounds > 0).select("vec_id", "label", "codes", "error"), books


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's code with its error, beside that of all vectors of its label and a hash of the codebooks."""
    coded, books = coded_vectors(read_table(spark, data_dir, "embeddings"))
    coded = materialize(coded)
    numbers = hashlib.sha256(",".join(str(int(x)) for book in books for x in book.ravel()).encode()).hexdigest()
    labels = materialize(coded.groupBy("label").agg(F.sum("error").alias("label_error"))).withColumnRenamed("label", "of")
    if labels.count() <= BROADCAST_LABELS:
        labels = F.broadcast(labels)
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(numbers).alias("codebooks_sha256"))
