"""Connected components of an undirected graph held as an edge table.

Edges are rewired until every node points straight at the smallest node of
its component, by two steps in turn: each node links its larger neighbours to
its smallest neighbour, then its smaller neighbours and itself to the smallest
of them.  The number of turns grows with the logarithm of the longest chain,
not with its length.  A step is a grouped ``min`` (partially aggregated before
the shuffle, so a node with a huge number of edges costs one row per map task)
and an equi-join.  Edges are written to the checkpoint folder after each turn,
which cuts lineage; the driver sees only their count and checksum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiostat.session import materialize


def _link_larger(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to its smallest neighbour (or itself)."""
    both = edges.select("src", "dst").union(edges.select("dst", "src"))
    least = both.groupBy("src").agg(F.min("dst").alias("low"))
    return (both.where("dst > src").join(least, "src")
            .select(F.col("dst").alias("src"), F.least("src", "low").alias("dst")).distinct())


def _link_smaller(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them.

    Edges point from the larger to the smaller node.
    """
    least = edges.groupBy("src").agg(F.min("dst").alias("low"))
    moved = edges.join(least, "src").where("dst > low").select(F.col("dst").alias("src"),
                                                               F.col("low").alias("dst"))
    return moved.union(least.select("src", F.col("low").alias("dst"))).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)),
                           F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first())


def component_links(edges: DataFrame) -> DataFrame:
    """For each node but the smallest of its component, that smallest node.

    ``edges`` has columns ``src`` and ``dst``; loops, repeated edges and
    edges with a null end add nothing.  Returns ``src`` and ``dst``.
    """
    current = materialize(
        edges.where("src <> dst").select(F.greatest("src", "dst").alias("src"),
                                         F.least("src", "dst").alias("dst")).distinct(),
        "graph-edges")
    before = _state(current)
    while before[0]:
        current = materialize(_link_smaller(_link_larger(current)), "graph-edges")
        after = _state(current)
        if after == before:
            break
        before = after
    return current


def connected_components(edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """Component of each node, named by its smallest node id.

    ``edges`` has ``src`` and ``dst``; isolated nodes may be given in
    ``nodes`` (column ``node``).  Returns ``node`` and ``component``.
    """
    ends = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node")))
    if nodes is not None:
        ends = ends.union(nodes.select("node"))
    links = component_links(edges).select(F.col("src").alias("node"), F.col("dst").alias("low"))
    return (ends.where("node is not null").distinct().join(links, "node", "left")
            .select("node", F.coalesce("low", "node").alias("component")))


def propagate_min_label(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Smallest label reachable from each node.

    ``labels`` has ``node`` and ``label`` for every node (nulls allowed, and
    ignored by the minimum).  Returns ``node`` and ``label``.
    """
    members = connected_components(edges, labels).join(labels, "node", "left")
    least = members.groupBy("component").agg(F.min("label").alias("least"))
    return members.join(least, "component").select("node", F.col("least").alias("label"))
