"""Connected components of a graph whose edges don't fit one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.staging import stage


def _star(edges: DataFrame, up: bool) -> DataFrame:
    """Tie the neighbours of every node to the smallest of them: the larger neighbours if
    ``up``, else the smaller ones and the node itself."""
    if up:
        around = edges.union(edges.select("b", "a")).toDF("node", "near")
    else:
        around = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near"))
    least = around.groupBy("node").agg(F.min("near").alias("least")).withColumn("least", F.least("node", "least"))
    tied = around.join(least, "node")
    if up:
        return tied.where("near > node").select(F.col("near").alias("a"), F.col("least").alias("b")).distinct()
    return tied.select(F.col("near").alias("a"), F.col("least").alias("b")).union(least.select("node", "least")).where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node with an edge.

    edges: columns ``a`` and ``b``. Edges are rewired in alternating steps until every node
    hangs on its root. Each step moves edges as counts and minima, so a node with very many
    neighbours is no burden, and each is written to shared storage.
    """
    edges = stage(edges.select("a", "b").where("a <> b").distinct(), "edges")
    before = None
    while True:
        edges = stage(_star(_star(edges, up=True), up=False), "edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return nodes.union(edges.select("b", "b").distinct())
