"""Connected components of a large graph by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import materialised


def _towards_smallest(edges: DataFrame, both_ways: bool) -> DataFrame:
    """One star step: link the neighbours of each node to the smallest node around it.

    With ``both_ways`` the larger neighbours of each node move (large star), else the node
    and its smaller neighbours do (small star).
    """
    # Edges are (node, other) with other < node.
    around = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other"))) if both_ways else edges
    least = materialised(around.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least")), "least-neighbours")
    # Written, so that the join below can split a node with very many neighbours over tasks.
    joined = around.join(least, "node")
    if both_ways:
        moved = joined.where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
    else:
        moved = joined.select(F.col("other").alias("node"), F.col("least").alias("other")).unionByName(
            least.select("node", F.col("least").alias("other"))
        )
    return materialised(moved.where("node <> other").distinct(), "stars")


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node that ``edges`` (columns ``a``, ``b``, of one sortable type) name.

    Returns ``node`` and ``component``, the smallest node it can reach. Edges from a node to
    itself, repeated edges and edges with a null end add nothing. Each round writes its
    edges, so a lost executor costs at most one round; rounds grow with the logarithm of
    the number of nodes.
    """
    stars = materialised(
        edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct(), "links"
    )
    before = None
    while True:
        # Where two rounds give the same edges, each component is one star around its smallest node.
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before:
            return stars.select("node", F.col("other").alias("component")).unionByName(
                stars.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
            )
        before = state
        stars = _towards_smallest(_towards_smallest(stars, True), False)
