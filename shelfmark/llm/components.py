"""Connected components of a table of links, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.session import materialize


def components(links: DataFrame) -> DataFrame:
    """(node, class) for every node of ``links`` (a, b); the class is the smallest node reached.

    Each round takes the smallest label among a node's neighbours and then the label's own
    label, so chains shrink by more than half a round.  Every round is written to shared
    storage, and the loop ends when no label changes.
    """
    both = materialize(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("class")), "labels")
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("class").alias("near"))
        lower = labels.join(near, labels["node"] == near["a"]).select("node", F.col("class").alias("old"), F.least("class", "near").alias("mid"))
        jump = labels.select(F.col("node").alias("mid"), F.col("class").alias("far"))
        labels = materialize(lower.join(jump, "mid", "left").select("node", "old", F.least("mid", "far").alias("class")), "labels")
        changed = labels.where(F.col("class") < F.col("old")).limit(1).count()
        labels = labels.select("node", "class")
        if not changed:
            return labels
