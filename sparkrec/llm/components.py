"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _towards_smallest(links: DataFrame) -> DataFrame:
    """Link every neighbour of a node, and the node, to the smallest of them."""
    both = links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("_a"), F.least("a", "low").alias("low"))
    # Checkpointed, the join reads two plain tables, so Spark can split a node with very many links.
    lowest = lowest.checkpoint()
    joined = both.join(lowest, both["a"] == lowest["_a"])
    far = joined.select(F.col("low").alias("a"), "b")
    near = lowest.select(F.col("low").alias("a"), F.col("_a").alias("b"))
    return far.unionAll(near).filter("a < b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component``: the smallest node reachable from each linked node.

    ``links`` has two columns ``a, b``. Each round links all neighbours of a node to the
    smallest among them, which keeps components whole and shortens paths, until every
    component is a star around its smallest node. Rounds grow with the logarithm of the
    longest path. Every round is checkpointed, so a lost executor costs one round at most.
    """
    links = links.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint()
    while True:
        inner = links.select(F.col("b").alias("a")).intersect(links.select("a"))
        twice = links.groupBy("b").count().filter("count > 1")
        if inner.isEmpty() and twice.isEmpty():
            return links.select(F.col("b").alias("node"), F.col("a").alias("component"))
        links = _towards_smallest(links).checkpoint()
