"""Connected components of a graph stored as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.tables import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (columns ``a, b``): the smallest node it is linked to.

    Every round each node takes the smallest label among its neighbours, then
    the label of its label, so long chains shrink by half or more.  Labels
    are aggregated before the shuffle and each round is checkpointed.
    """
    checkpoint_root(edges.sparkSession)
    both = edges.union(edges.select("b", "a")).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("component")).checkpoint()
    while True:
        near = (both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("component").alias("_near")))
        stepped = labels.join(near, labels.node == near.a).select(
            "node", F.col("component").alias("_before"), F.least("component", "_near").alias("_label"))
        roots = labels.select(F.col("node").alias("_root"), F.col("component").alias("_of_root"))
        moved = stepped.join(roots, stepped._label == roots._root).select(
            "node", "_before", F.least("_label", "_of_root").alias("component")).checkpoint()
        if moved.where(F.col("component") != F.col("_before")).isEmpty():
            return moved.select("node", "component")
        labels = moved.select("node", "component")
