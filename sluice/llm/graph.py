"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.staging import Staging


def _contracted(edges: DataFrame) -> DataFrame:
    """Fewer edges with the same components: a node's smaller neighbours are linked to the smallest of them.

    Where many nodes share their neighbours, the new edges between neighbours are the same for all of them.
    """
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    least = F.min("b").over(Window.partitionBy("a"))
    ends = down.withColumn("_least", least).select(F.explode(F.array("a", "b")).alias("a"), F.col("_least").alias("b"))
    return ends.where("a <> b").distinct()


def connected_components(edges: DataFrame, staging: Staging) -> DataFrame:
    """The smallest node that each node of ``edges`` (columns ``a``, ``b``) can reach: ``node``, ``component``.

    In each round a node takes the smallest label among its own, its neighbours' and its label's own
    label; the last makes long chains shrink by half.  Rounds end when no label changes.  Labels are
    written to the shared folder each round, so a lost executor costs one round at most.
    """
    edges = staging.keep(_contracted(_contracted(edges)))
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    nearest = both.groupBy("a").agg(F.min("b").alias("b"))
    labels = staging.keep(nearest.select(F.col("a").alias("node"), F.least("a", "b").alias("component")))
    while True:
        named = labels.select(F.col("node").alias("b"), F.col("component").alias("_label"))
        nearby = both.join(named, "b").groupBy("a").agg(F.min("_label").alias("_near")).withColumnRenamed("a", "node")
        beyond = named.select(F.col("b").alias("component"), F.col("_label").alias("_beyond"))
        labels = staging.keep(
            labels.join(nearby, "node")
            .join(beyond, "component")
            .select("node", F.least("component", "_near", "_beyond").alias("component"), F.col("component").alias("_before"))
        )
        moved = labels.where(F.col("component") != F.col("_before")).limit(1).count()
        labels = labels.drop("_before")
        if not moved:
            return labels
