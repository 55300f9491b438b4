"""Connected components of a graph of any size, by minimum labels and pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.tables import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links (a, b)`` with the smallest node it can reach.

    Returns ``node, label``, one row per node that has a link.  A round takes the smallest label among
    a node's neighbours, then the label of that label, so long chains halve with every round.  The
    loop ends when no label moved; each round is checkpointed, so a lost executor costs one round.
    An empty graph gives an empty table; loops and repeated links change nothing.
    """
    both = checkpointed(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct())
    labels = checkpointed(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("label")))
    while True:
        nearest = (both.join(labels, both.b == labels.node)
                   .groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near")))
        hooked = (labels.join(nearest, "node")
                  .select("node", F.col("label").alias("before"), F.least("label", "near").alias("label")))
        jumps = labels.select(F.col("node").alias("label"), F.col("label").alias("further"))
        labels = checkpointed(
            hooked.join(jumps, "label")
            .select("node", F.least("label", "further").alias("label"),
                    (F.least("label", "further") < F.col("before")).alias("moved")))
        if labels.where("moved").isEmpty():
            return labels.select("node", "label")
        labels = labels.select("node", "label")
