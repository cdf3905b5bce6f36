"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statemint.session import discard, materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of links (a, b); a component is named by its smallest node.

    Each pass links every node to the smallest node around it and then to that
    one's own smallest, so paths halve; the passes end when no label changes.
    Labels stay in tables: nothing but a flag reaches the driver.
    """
    both = materialize(links.select(F.col("a").alias("node"), F.col("b").alias("other"))
                       .unionByName(links.select(F.col("b").alias("node"), F.col("a").alias("other"))).distinct())
    labels = materialize(both.groupBy("node").agg(F.least("node", F.min("other")).alias("component")))
    while True:
        label_of = labels.select(F.col("node").alias("other"), F.col("component").alias("near"))
        nearest = both.join(label_of, "other").groupBy("node").agg(F.min("near").alias("near"))
        step = labels.join(nearest, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("other"))
        jumped = materialize(step.join(label_of, "other", "left").select(
            "node", "old", F.coalesce(F.least("other", "near"), "other").alias("component")))
        discard(labels)
        labels = jumped.select("node", "component")
        if jumped.where("component != old").isEmpty():
            discard(both)
            return labels
