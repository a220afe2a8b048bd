"""Distributed connected components of an undirected graph.

Alternating large-star and small-star rounds (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014).  Each round is a pair of
grouped aggregations and joins on the edge table; the edge set shrinks to
stars centred on each component's least node.  The edge table is
written to the checkpoint folder every round, so lineage stays short and a
lost executor costs at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridrisk.session import discard, materialize


def _large_star(e: DataFrame, keys: list[str]) -> DataFrame:
    """Link every larger neighbour of a node to the least node of its neighbourhood.

    The per-node minimum is a combinable aggregate and the join back can be
    split by adaptive skew handling, so a hub node with a huge neighbourhood
    (the centre of a giant region) never lands in a single task.
    """
    both = e.select(*keys, F.col("a"), F.col("b")).unionByName(
        e.select(*keys, F.col("b").alias("a"), F.col("a").alias("b")))
    mins = both.groupBy(*keys, "a").agg(F.min("b").alias("mb"))
    out = both.filter(F.col("b") > F.col("a")).join(mins, [*keys, "a"]).select(
        *keys, F.col("b").alias("a"), F.least("a", "mb").alias("b"))
    return out.distinct()


def _small_star(e: DataFrame, keys: list[str]) -> DataFrame:
    """Link every node and its smaller neighbours to the least of them (edges oriented a > b)."""
    mins = e.groupBy(*keys, "a").agg(F.min("b").alias("m"))
    joined = e.join(mins, [*keys, "a"])
    out = joined.select(*keys, F.col("b").alias("a"), F.col("m").alias("b")).filter(
        F.col("a") != F.col("b")).unionByName(mins.select(*keys, "a", F.col("m").alias("b")))
    return out.distinct()


def _violations(e: DataFrame, keys: list[str]) -> int:
    """Nodes breaking the star shape: leaves with two centres, or centres that are leaves."""
    roles = e.select(*keys, F.col("a").alias("node"), F.lit(1).alias("leaf"), F.lit(0).alias("centre")).unionByName(
        e.select(*keys, F.col("b").alias("node"), F.lit(0).alias("leaf"), F.lit(1).alias("centre")))
    per_node = roles.groupBy(*keys, "node").agg(F.sum("leaf").alias("l"), F.max("centre").alias("c"))
    return per_node.filter((F.col("l") > 1) | ((F.col("l") > 0) & (F.col("c") > 0))).count()


def connected_components(edges: DataFrame, keys: list[str], u: str, v: str) -> DataFrame:
    """Component roots of every node that appears in ``edges``.

    ``keys`` partition the graph (nodes of different key values are never
    connected).  Returns ``keys, node, root`` where ``root`` is the least
    node of the node's component; roots map to themselves.
    """
    e = materialize(
        edges.select(*keys, F.greatest(u, v).alias("a"), F.least(u, v).alias("b"))
        .filter(F.col("a") != F.col("b"))
        .distinct()
    )
    settled = False
    while not settled:
        # Each round is written once (so adaptive execution sizes its files
        # and lineage stays one round long) and then checked: converged once
        # the graph is a set of stars, every leaf linked to its centre only.
        previous, e = e, materialize(_small_star(_large_star(e, keys), keys))
        discard(previous)
        settled = _violations(e, keys) == 0
    centres = e.select(*keys, F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return e.select(*keys, F.col("a").alias("node"), F.col("b").alias("root")).unionByName(centres)
