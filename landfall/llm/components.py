"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every node that appears in ``links`` (columns a and b).

    Returns node and root.  Each step takes the smallest label among a node's
    neighbours and then the label of that label, so long chains shrink by halves;
    it ends when no label changes.  Nodes may have many links: neighbours' labels
    are reduced before and after the shuffle, never gathered.
    """
    edges = stored(links.select("a", "b").union(links.select("b", "a")).filter("a <> b").distinct(), "links")
    labels = stored(edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("root")), "labels")
    while True:
        near = edges.join(labels, edges["b"] == labels["node"]).groupBy("a").agg(F.min("root").alias("near"))
        lower = labels.join(near, labels["node"] == near["a"]).select("node", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        ahead = labels.select(F.col("node").alias("at"), F.col("root").alias("next"))
        moved = stored(lower.join(ahead, lower["root"] == ahead["at"]).select("node", "old", F.least("root", "next").alias("root")), "labels")
        if moved.filter("root <> old").isEmpty():
            return moved.select("node", "root")
        labels = moved.select("node", "root")
