"""Neighbours and near copies of small random vectors against comparing all pairs."""

from __future__ import annotations

import numpy as np

from panelspark.llm import neighbours, quantised
from pyspark.sql import functions as F

SCHEMA = "vec_id long, embedding array<float>, label int, rank string, list string, node string"
BAD = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0]]


def table(spark, matrix, labels):
    rows = [(i * 5, x.tolist(), labels[i], "", "", "") for i, x in enumerate(matrix)]
    rows += [(100_000 + 20 * i, x, 1, "", "", "") for i, x in enumerate(BAD)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def test_neighbours_recall_and_order(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(3000, 16)).astype(np.float32)
    x[100:700] = x[100] + 0.01 * rng.normal(size=(600, 16))  # a large group of near copies
    x[700:740] = x[699]  # and exact ones
    ids = np.arange(len(x)) * 5
    got = neighbours.nearest_neighbours(table(spark, x, [1] * len(x)), F.col("vec_id") % 20 == 0, k=10,
                                        block_rows=900, block_queries=300).toPandas()
    scores = x.astype(float) @ x.astype(float).T
    hits = 0
    queries = np.flatnonzero(ids % 20 == 0)
    assert sorted(set(got["query_id"])) == ids[queries].tolist()
    for q, part in got.sort_values("rank").groupby("query_id"):
        s = np.delete(scores[q // 5], q // 5)
        others = np.delete(ids, q // 5)
        best = others[np.lexsort((others, -s.round(9)))[:10]]
        assert part["rank"].tolist() == list(range(1, 11)) and q not in set(part["vec_id"])
        assert np.allclose(part["score"], [scores[q // 5, v // 5] for v in part["vec_id"]])
        assert part["score"].is_monotonic_decreasing
        hits += len(set(best) & set(part["vec_id"]))
    assert hits / len(queries) / 10 > 0.9


def test_few_vectors_and_none(spark):
    few = table(spark, np.eye(16)[:3], [1, 1, 1])
    got = neighbours.nearest_neighbours(few, F.lit(True)).collect()
    assert sorted((r.query_id, r.rank, r.vec_id) for r in got) == [(0, 1, 5), (0, 2, 10), (5, 1, 0), (5, 2, 10), (10, 1, 0), (10, 2, 5)]
    assert neighbours.nearest_neighbours(few.limit(0), F.lit(True)).count() == 0
    assert quantised.near_vector_groups(few.limit(0)).count() == 0


def test_groups_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(900, 16)).astype(np.float32)
    for i in range(0, 600, 3):  # chains and groups around the limit
        x[i + 1] = x[i] + rng.uniform(0.1, 0.6) * rng.normal(size=16)
    x[600:680] = x[600] + 0.05 * rng.normal(size=(80, 16))
    x[680:700] = x[679]
    labels = [None if i % 50 == 49 else int(v) for i, v in enumerate(rng.integers(0, 3, len(x)))]
    labels[600:700] = [2] * 100
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.93
    for i, a in enumerate(labels):
        linked[i] &= np.array([a is not None and a == b for b in labels])
    np.fill_diagonal(linked, False)
    low = np.arange(len(x))
    while True:
        new = np.minimum(low, np.where(linked, low, len(x)).min(1))
        if (new == low).all():
            break
        low = new
    got = {r.vec_id: r for r in quantised.near_vector_groups(table(spark, x, labels), list_rows=40, part_rows=30).collect()}
    assert len(got) == len(x) + len(BAD)
    assert [got[i * 5].n_links for i in range(len(x))] == linked.sum(1).tolist()
    assert [got[i * 5].component_id for i in range(len(x))] == (low * 5).tolist()
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())
    assert all(got[100_000 + 20 * i].n_links == 0 for i in range(len(BAD)))


def test_probed_lists_hold_the_partners(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(6000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    away = rng.normal(size=(3000, 64)) / 8
    away -= (away * x[:3000]).sum(1, keepdims=True) * x[:3000]
    x[3000:] = x[:3000] + rng.uniform(0, 0.42, (3000, 1)) * away / np.linalg.norm(away, axis=1, keepdims=True)
    x = x.astype(np.float32)
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93).sum(1) - 1
    got = {r.vec_id: r.n_links for r in quantised.near_vector_groups(table(spark, x, [1] * len(x)), list_rows=50).collect()}
    found = np.array([got[i * 5] for i in range(len(x))])
    assert linked.sum() > 5000 and (found <= linked).all() and found.sum() >= 0.999 * linked.sum()


def test_a_repeated_row_is_a_vector_of_its_own(spark):
    rows = [(1, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [1.0, 0.1], 1), (3, [0.0, 1.0], 1), (None, [1.0, 0.0], 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = sorted((r.vec_id or 0, r.n_links, r.component_id or 0, r.kept) for r in quantised.near_vector_groups(frame).collect())
    assert got == [(0, 0, 0, True), (1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False), (3, 0, 3, True)]


def test_equal_scores_rank_by_id_and_repeated_rows_take_a_place_each(spark):
    rows = [(9, [1.0, 0.0], 1), (5, [1.0, 0.0], 1), (7, [1.0, 0.0], 1), (7, [1.0, 0.0], 1), (3, [0.0, 1.0], 1), (1, [0.5, 0.5], 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(3)
    got = neighbours.nearest_neighbours(frame, F.col("vec_id") == 9, k=4).orderBy("rank").collect()
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in got] == [(9, 1, 5, 1.0), (9, 2, 7, 1.0), (9, 3, 7, 1.0), (9, 4, 1, 0.5)]
