"""Connected components of a graph that is stored as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskroll.sources.checkpoint import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node in ``links`` (left, right: long).

    Each round takes the smallest label among a node's neighbours and then the
    label of that label, so paths shorten by half and more.  All steps are
    aggregations and joins; only a count of changes reaches the driver.
    """
    both = cut_lineage(links.select("left", "right").union(links.select("right", "left")).distinct())
    labels = cut_lineage(both.groupBy(F.col("left").alias("node")).agg(F.least("node", F.min("right")).alias("component")))
    while True:
        near = both.join(labels.withColumnRenamed("node", "right"), "right").groupBy(F.col("left").alias("node")).agg(
            F.min("component").alias("near"))
        closer = labels.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("via"))
        root = labels.select(F.col("node").alias("via"), F.col("component").alias("root"))
        moved = cut_lineage(closer.join(root, "via").select("node", "old", F.least("via", "root").alias("component")))
        labels = moved.select("node", "component")
        if moved.where("component < old").isEmpty():
            return labels
