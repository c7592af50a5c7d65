"""Connected components of large sparse graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.session import checkpointed


def least_reachable(edges: DataFrame) -> DataFrame:
    """(node, root) for every node with an edge; root is the least node it can reach.

    ``edges`` has the columns ``a`` and ``b``. Each round links every node and its larger
    neighbours to its least neighbour, then every node and its smaller neighbours to the least
    one again; a path shrinks to a star in a number of rounds that grows with the logarithm of
    its length. All steps are grouped minima and joins, so a node with very many neighbours is
    summed up before it is shuffled. Each round is checkpointed, and the loop ends when no edge
    changes. Edges of a node to itself count as nothing.
    """
    edges = checkpointed(_ordered(edges))
    before, now = None, _state(edges)
    while now != before:
        edges = checkpointed(_to_least(_to_least(edges, larger=True), larger=False))
        before, now = now, _state(edges)
    root = edges.groupBy("b").agg(F.min("a").alias("root")).withColumnRenamed("b", "node")
    return root.unionByName(edges.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct())


def _state(edges: DataFrame) -> tuple:
    """Number and joint checksum of the edges, which tell whether a round has changed any."""
    return tuple(edges.agg(F.count("a"), F.expr("bit_xor(xxhash64(a, b))")).first())


def _ordered(edges: DataFrame) -> DataFrame:
    low, high = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges.filter("a <> b").select(low, high).distinct()


def _to_least(edges: DataFrame, larger: bool) -> DataFrame:
    """Moves the edges of every node to its least neighbour: those to larger or to smaller ones."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    side = F.col("b") > F.col("a") if larger else F.col("b") < F.col("a")
    links = both.filter(side).join(least, "a").select(F.col("least").alias("a"), "b")
    if not larger:
        links = links.unionByName(least.select(F.col("least").alias("a"), F.col("a").alias("b")))
    return _ordered(links)
