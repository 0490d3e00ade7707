"""Connected components by alternating star contractions.

Every node is pointed at the smallest node it is linked to, first from the side of its larger
neighbours, then from the side of its smaller ones. Each pass roughly halves the distance to a
component's smallest node, so a chain of n links needs about log(n) passes instead of n. The
passes repeat until the links no longer change; there is no limit on their number. Both steps are
partial aggregations and joins, and every pass is checkpointed, so a lost executor repeats one
pass at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.session import materialize


def _state(links: DataFrame) -> tuple:
    """A summary of a link table that is equal only when the links are."""
    row = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return tuple(row)


def link_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """(node, component) for every node of the undirected ``links``; component is its smallest node.

    Nulls on either side are ignored; a link from a node to itself only makes the node appear.
    """
    links = links.select(F.col(left).alias("u"), F.col(right).alias("v")).dropna()
    selves = links.where("u = v").select("u").distinct()
    edges = materialize(links.where("u != v")
                        .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                        .distinct())
    state = _state(edges)
    while state[0]:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m"))
        large = (both.where("v > u").join(lowest, "u")
                 .select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct())
        root = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(root, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(root).distinct())
        edges = materialize(small)
        previous, state = state, _state(edges)
        if state == previous:
            break
    roots = edges.select(F.col("v").alias("node")).distinct()
    found = (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
             .union(roots.select("node", F.col("node").alias("component"))))
    alone = selves.select(F.col("u").alias("node")).join(found, "node", "left_anti")
    return found.union(alone.select("node", F.col("node").alias("component")))


def connected_components(edges: DataFrame, node_col: str = "node",
                         token_col: str = "token") -> DataFrame:
    """(node, component) where nodes sharing a token are linked, transitively.

    ``edges`` holds (node, token) pairs; a node without tokens needs a row with a null token. Each
    token links its nodes to the smallest of them, so a token with n nodes makes n links.
    """
    e = edges.select(F.col(node_col).alias("node"), F.col(token_col).alias("token"))
    first = e.where("token IS NOT NULL").groupBy("token").agg(F.min("node").alias("first"))
    found = link_components(e.join(first, "token").select("node", "first"), "node", "first")
    nodes = e.select("node").distinct()
    return (nodes.join(found, "node", "left")
            .select(F.col("node").alias(node_col), F.coalesce("component", "node").alias("component")))
