"""Connected components of a table of links, without leaving Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helixbatch.session import materialise


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node is connected to: node, component.

    links: a, b.  Every node takes the smallest label among its neighbours and
    then the label of that label, until nothing changes; the number of rounds
    grows with the logarithm of the longest chain.
    """
    both = materialise(links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct(), "links")
    labels = materialise(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select("node", F.least("node", "b").alias("component")), "labels")
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        hooked = labels.join(near, F.col("node") == F.col("a")).select("node", F.least("component", "near").alias("component"), F.col("component").alias("old"))
        above = labels.select(F.col("node").alias("component"), F.col("component").alias("above"))
        after = materialise(hooked.join(above, "component", "left").select("node", F.least("component", "above").alias("component"), "old"), "labels")
        labels = after.select("node", "component")
        if after.where("component != old").isEmpty():
            return labels
