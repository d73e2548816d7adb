"""Connected components of a graph held as a distributed edge table.

Alternating "large star" and "small star" steps rewire every edge towards the
smallest node of its neighbourhood until each component is one star. No node's
neighbours are ever gathered in one place: a step takes a minimum per node,
which combines before the shuffle, and joins it back to the edges, a join that
adaptive execution splits when one node holds many edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _smallest_neighbour(arcs: DataFrame) -> DataFrame:
    """For arcs (node, other): the smaller of each node and its smallest neighbour.

    Stored as a table of its own, so that the join back can split a node with many arcs.
    """
    return arcs.groupBy("node").agg(F.least("node", F.min("other")).alias("least")).checkpoint()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node next to it."""
    arcs = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).union(edges.select("b", "a"))
    linked = arcs.join(_smallest_neighbour(arcs), "node")
    return linked.filter("other > node").select(F.col("other").alias("a"), F.col("least").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    arcs = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    least = _smallest_neighbour(arcs)
    linked = arcs.join(least, "node").select(F.col("other").alias("a"), F.col("least").alias("b"))
    return linked.union(least.select("node", "least")).filter("a <> b")


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of the undirected ``edges`` (columns ``a`` and ``b``, any ordered type).

    Returns ``node`` and ``component``, the smallest node that it reaches, for
    every node that has an edge to another node. Edges with a null end and
    loops link nothing; repeated edges count once. Each round's edges are
    checkpointed in the session's checkpoint folder, so a lost executor costs
    at most one round.
    """
    edges = edges.select("a", "b").filter("a <> b").distinct().checkpoint()
    before, now = None, _signature(edges)
    while now != before:
        edges = _small_star(_large_star(edges).distinct()).distinct().checkpoint()
        before, now = now, _signature(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
