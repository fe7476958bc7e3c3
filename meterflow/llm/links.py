"""Connected components of links between rows, as joins and partial aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.session import materialize


def components(links: DataFrame) -> DataFrame:
    """Return (``node``, ``component``): the smallest node reachable over links (``a``, ``b``).

    Every node takes the smallest label among its neighbours and then the
    label of that label, until nothing changes. Chains halve in each pass. No
    pass gathers the links of one node, so a hub may hold most of them.
    """
    both = materialize(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct())
    labels = materialize(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("component")))
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        low = labels.join(near, F.col("node") == F.col("a")).select("node", "component", F.least("component", "near").alias("low"))
        up = labels.select(F.col("node").alias("at"), F.col("component").alias("next"))
        moved = low.join(up, F.col("low") == F.col("at"), "left").select("node", F.least("low", F.coalesce("next", "low")).alias("now"), F.col("component").alias("was"))
        moved = materialize(moved)
        labels = moved.select("node", F.col("now").alias("component"))
        if moved.where("now <> was").isEmpty():
            return labels
