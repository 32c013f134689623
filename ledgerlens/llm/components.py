"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.columns import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node of each node's component, for ``links`` with bigint columns a and b.

    Every round hangs each node's larger neighbours, then its smaller ones,
    onto its smallest neighbour, so chains halve and stars stay. Neighbours are
    never gathered in one place: each half is a grouped minimum and a join.
    Returns node and root for the nodes of all links; a link from a node to
    itself keeps that node in the result.
    """
    def star(edges: DataFrame, larger: bool) -> DataFrame:
        # a > b in every edge. Large star: both directions count; small star: only smaller neighbours.
        near = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
        least = near.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("m", "a"))
        moved = near.join(least, "a")
        if larger:
            out = moved.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        else:
            out = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))
        return out.where(F.col("a") > F.col("b")).distinct()

    nodes = stored(links.select(F.col("a").alias("node")).union(links.select("b")).distinct(), "component_nodes")
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "component_edges")
    while True:
        after = stored(star(star(edges, larger=True), larger=False), "component_edges")
        # Finished once every node hangs on one root that hangs on nothing itself.
        several = after.groupBy("a").count().where("count > 1").select("a")
        if after.join(after.select(F.col("a").alias("b")), "b", "left_semi").isEmpty() and several.isEmpty():
            return nodes.join(after, nodes.node == after.a, "left").select("node", F.coalesce("b", "node").alias("root"))
        edges = after
