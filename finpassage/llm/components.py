"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finpassage.session import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every end of a link.

    ``links`` has the columns ``a`` and ``b``. Each round offers the smallest label among a node's
    neighbours to the node and to the node it is labelled with, and then replaces every label by
    the label of that label. Long paths thus shrink by a factor in each round. Nodes and labels stay on the cluster; only the number of
    changes reaches the driver.
    """
    both = cut_lineage(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = both.select(F.col("a").alias("node")).distinct().withColumn("component", F.col("node"))
    changes = 1
    while changes:
        near = (both.join(labels.withColumnRenamed("node", "b"), "b").groupBy("a")
                .agg(F.min("component").alias("near")).withColumnRenamed("a", "node"))
        offers = (labels.join(near, "node").select(F.explode(F.array("node", "component")).alias("node"), "near")
                  .groupBy("node").agg(F.min("near").alias("near")))
        nearest = cut_lineage(labels.join(offers, "node").select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("component")))
        above = nearest.select(F.col("node").alias("component"), F.col("component").alias("above"))
        moved = cut_lineage(nearest.join(above, "component").select("node", "old", F.col("above").alias("component")))
        changes = moved.where("old <> component").count()
        labels = moved.select("node", "component")
    return labels
