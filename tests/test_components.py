"""Connected components: long chains, stars, repeated links and nulls."""

from __future__ import annotations

from panelspark.operators.components import connected_components, link_components


def test_long_chain_is_one_component(spark):
    n = 500
    order = [(i * 37) % n for i in range(n)]  # 37 is coprime to n: a chain in scattered order
    links = spark.createDataFrame(list(zip(order, order[1:])), "a bigint, b bigint")
    got = {r.node: r.component for r in link_components(links).collect()}
    assert got == dict.fromkeys(range(n), 0)


def test_stars_selves_repeats_and_nulls(spark):
    links = spark.createDataFrame([(9, 4), (4, 9), (9, 7), (3, 3), (None, 1), (12, 11), (4, 4)],
                                  "a bigint, b bigint")
    got = sorted(map(tuple, link_components(links).collect()))
    assert got == [(3, 3), (4, 4), (7, 4), (9, 4), (11, 11), (12, 11)]


def test_empty_links(spark):
    assert link_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_shared_tokens_link_nodes(spark):
    edges = spark.createDataFrame([("b", "x"), ("a", "x"), ("b", "y"), ("c", "y"), ("d", None), ("e", "z")],
                                  "node string, token string")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "d", "e": "e"}
