"""Near copies among vectors by product quantisation.

* Vectors are scaled to length 1 and put into the inverted list of their nearest coarse centroid.
* What remains after subtracting the centroid is cut into subspaces, each stored as the number of
  its nearest codeword, together with the length of the error that this makes.
* A vector probes every list that is likely to hold a partner. Partners lie at most ``reach`` apart, but in
  any direction, so that of d dimensions only about reach / sqrt(d) leads towards a given list. Lists whose
  border is within SPREAD times that are probed: about twenty, however many lists there are.
* In a list, tables of the distances between its parts and all codewords give the distance to each
  coded vector by lookups. If that exceeds the limit by more than the stored error, the two cannot be
  partners. All others are compared by their exact cosine.

Equal vectors are one entry. Lists are cut into parts of bounded size, and each two parts meet in one
task, which returns counts and one link per vector instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.forest import spanning_labels
from panelspark.llm.vectors import sample_matrix, stack, usable_vectors
from panelspark.operators.components import link_components
from panelspark.session import materialize, ship_package
from panelspark.sources.tables import read_table

SAMPLE_ROWS = 10_000
# Vectors of a label in a list, up to MOST_LISTS lists; beyond, lists grow.
LIST_ROWS, MOST_LISTS = 256, 4_096
# Codewords of a subspace. More would tell lists apart better, but their tables must pay off within one list.
CODEWORDS = 64
# Of random directions, fewer than one in 10,000 lead this many standard deviations towards a list.
SPREAD = 4.0


def _distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.maximum(0, (rows ** 2).sum(1)[:, None] - 2 * rows @ centres.T + (centres ** 2).sum(1))


def k_means(rows: np.ndarray, count: int, steps: int = 8) -> np.ndarray:
    """Centres of at most ``count`` clusters, from the first rows on."""
    centres = rows[:count].copy()
    for _ in range(steps):
        own = _distances(rows, centres).argmin(1)
        sizes = np.bincount(own, minlength=len(centres))
        sums = np.stack([np.bincount(own, weights=x, minlength=len(centres)) for x in rows.T], 1)
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


@dataclass(frozen=True)
class ProductQuantiser:
    """Coarse centroids, and the codewords of each subspace of the residuals."""
    centroids: np.ndarray
    parts: list[np.ndarray]
    codewords: list[np.ndarray]

    @classmethod
    def learn(cls, unit: np.ndarray, lists: int, subspaces: int = 16) -> ProductQuantiser:
        centroids = k_means(unit, lists)
        rest = unit - centroids[_distances(unit, centroids).argmin(1)]
        parts = np.array_split(np.arange(unit.shape[1]), min(subspaces, unit.shape[1]))
        return cls(centroids, parts, [k_means(rest[:, p], CODEWORDS) for p in parts])

    def encode(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(list, codes, length of the coding error) of each vector."""
        own = _distances(unit, self.centroids).argmin(1)
        rest = unit - self.centroids[own]
        codes = np.stack([_distances(rest[:, p], w).argmin(1) for p, w in zip(self.parts, self.codewords)], 1)
        error = sum(((rest[:, p] - w[c]) ** 2).sum(1) for p, w, c in zip(self.parts, self.codewords, codes.T))
        return own, codes.astype(np.uint8), np.sqrt(error)

    def probes(self, unit: np.ndarray, own: np.ndarray, reach: float) -> list[np.ndarray]:
        """For each vector its own list, and the later ones whose border is within ``reach``."""
        far = _distances(unit, self.centroids)
        apart = np.sqrt(_distances(self.centroids, self.centroids))[own]
        border = (far - far[np.arange(len(unit)), own][:, None]) / np.maximum(2 * apart, 1e-12)
        later = np.arange(len(self.centroids)) > own[:, None]
        return [np.flatnonzero(x) for x in (later & (border <= reach + 1e-6)) | (np.arange(len(self.centroids)) == own[:, None])]

    def coded_distances(self, unit: np.ndarray, number: int, codes: np.ndarray) -> np.ndarray:
        """Distances from whole vectors to coded ones of one list, by table lookup."""
        rest, total = unit - self.centroids[number], np.zeros((len(unit), len(codes)))
        for p, words, code in zip(self.parts, self.codewords, codes.T):
            total += _distances(rest[:, p], words)[:, code]
        return np.sqrt(total)


def _unit(matrix: np.ndarray) -> np.ndarray:
    matrix = matrix / np.abs(matrix).max(1, keepdims=True)  # very large or small components would overflow
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def near_vector_groups(vectors: DataFrame, cosine: float = 0.93, sample_rows: int = SAMPLE_ROWS,
                       list_rows: int = LIST_ROWS, part_rows: int = 2_048, spread: float = SPREAD) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors``.

    Two rows are linked if they have the same label and a cosine of at least ``cosine``. n_links counts
    a row's partners, component_id is the smallest vec_id reachable by links, and kept marks the row
    that has it. Rows with a null label or vec_id, and null, zero or non-finite vectors, have no links.
    The quantiser is learnt from at most ``sample_rows`` vectors; every row is coded and searched. Partners
    that lie towards another list by over ``spread`` standard deviations are missed; infinity misses none.
    A repeated row is a vector of its own and a partner of the first. Different vectors under one vec_id
    share their links.
    """
    spark = vectors.sparkSession
    # Two hashes stand for a label and a vector.
    table = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), "embedding").withColumn(
        "left", F.xxhash64("label", "embedding")).withColumn("right", F.xxhash64("embedding", F.lit(1), "label"))
    entries = materialize(usable_vectors(table.where("label IS NOT NULL AND vec_id IS NOT NULL"))
                          .groupBy("left", "right").agg(F.first("label").alias("label"), F.min("vec_id").alias("node"),
                                                        F.count(F.lit(1)).alias("copies"), F.first("embedding").alias("embedding")))
    count, labels = entries.agg(F.count(F.lit(1)), F.count_distinct("label")).first()
    alone = table.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    if not count:
        return alone
    lists = int(np.clip(count // (labels * list_rows), 1, MOST_LISTS))
    model = ProductQuantiser.learn(_unit(sample_matrix(entries, sample_rows, "node")), lists)
    reach = float(np.sqrt(2 - 2 * cosine))
    border = reach * min(1.0, spread / np.sqrt(model.centroids.shape[1]))
    ship_package(spark)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in batches:
            for at in range(0, len(whole), 2_000):  # tables of all lists for so many rows
                batch = whole.iloc[at:at + 2_000]
                unit = _unit(stack(batch["embedding"]))
                own, codes, error = model.encode(unit)
                yield pd.DataFrame({"label": batch["label"], "node": batch["node"], "copies": batch["copies"],
                                    "vector": [x.tobytes() for x in unit], "list": own, "codes": [x.tobytes() for x in codes],
                                    "error": error, "probes": model.probes(unit, own, border)})

    coded = materialize(entries.select("label", "node", "copies", "embedding").mapInPandas(
        encode, "label string, node long, copies long, vector binary, list int, codes binary, error double, probes array<int>"))
    asking = coded.withColumn("probe", F.explode("probes"))
    parts = lambda name: F.ceil(F.count(F.lit(1)) / part_rows).cast("int").alias(name)
    sizes = (coded.groupBy("label", "list").agg(parts("row_parts"))
             .join(asking.groupBy("label", F.col("probe").alias("list")).agg(parts("query_parts")), ["label", "list"]))
    every = lambda name: F.explode(F.sequence(F.lit(0), F.col(name) - 1))
    part = lambda name: F.pmod(F.xxhash64("node"), F.col(name)).cast("int")
    columns = ["label", "list", "row_part", "query_part", "asks", "own", "node", "copies", "vector", "codes", "error"]
    body = (coded.join(sizes, ["label", "list"]).withColumn("row_part", part("row_parts"))
            .withColumn("query_part", every("query_parts")).withColumn("asks", F.lit(False)).withColumn("own", F.lit(True)))
    queries = (asking.withColumn("own", F.col("list") == F.col("probe")).drop("list").withColumnRenamed("probe", "list")
               .join(sizes, ["label", "list"]).withColumn("query_part", part("query_parts"))
               .withColumn("row_part", every("row_parts")).withColumn("asks", F.lit(True)))

    def match(unit: pd.DataFrame) -> pd.DataFrame:
        asks, rows = unit[unit["asks"]], unit[~unit["asks"]]
        none = pd.DataFrame({"node": [], "links": [], "low": []})
        if not len(asks) or not len(rows):
            return none
        left, right = stack(asks["vector"]), stack(rows["vector"])
        coded = model.coded_distances(left, int(unit["list"].iloc[0]), stack(rows["codes"], np.uint8))
        near = coded <= reach + rows["error"].to_numpy() + 1e-6
        left_node, right_node = asks["node"].to_numpy(), rows["node"].to_numpy()
        # Within a list, each pair is looked at from its smaller node only.
        near &= ~asks["own"].to_numpy()[:, None] | (left_node[:, None] < right_node)
        i, j = np.flatnonzero(near.any(1)), np.flatnonzero(near.any(0))
        linked = near[np.ix_(i, j)] & (left[i] @ right[j].T >= cosine)
        a, b = np.nonzero(linked)
        if not len(a):
            return none
        nodes, place = np.unique(np.concatenate([left_node[i], right_node[j]]), return_inverse=True)
        links = np.bincount(place, np.concatenate([linked @ rows["copies"].to_numpy()[j], asks["copies"].to_numpy()[i] @ linked]))
        label = spanning_labels(len(nodes), place[:len(i)][a], place[len(i):][b])
        return pd.DataFrame({"node": nodes, "links": links.astype(np.int64), "low": nodes[label]})[links > 0]

    found = materialize(body.select(columns).union(queries.select(columns)).groupBy("label", "list", "row_part", "query_part")
                        .applyInPandas(match, "node long, links long, low long"))
    groups = link_components(found, "node", "low")
    known = (entries.select("left", "right", "node", "copies")
             .join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(groups, "node", "left"))
    usable = F.col("node").isNotNull() & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    component = F.when(usable, F.coalesce("component", "node")).otherwise(F.col("vec_id"))
    return (table.select("vec_id", "label", "left", "right").join(known, ["left", "right"], "left")
            .select("vec_id", F.when(usable, F.col("copies") - 1 + F.coalesce("links", F.lit(0))).otherwise(0).cast("long").alias("n_links"),
                    component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept")))


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector with its near copies of the same label."""
    return near_vector_groups(read_table(spark, data_dir, "embeddings"))
