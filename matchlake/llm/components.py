"""Connected components of a graph whose edges lie in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every node in ``edges`` (a, b).

    Every round gives each node the smallest label among its neighbours and then the
    label of that label, so long chains shrink by half.  Rounds are written to shared
    storage; no edge or label reaches the driver.
    """
    both = stored(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "edges")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("component")), "labels")
    while True:
        nearby = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("lowest"))
        lower = labels.join(nearby, labels["node"] == nearby["a"]).select("node", "component", F.least("component", "lowest").alias("via"))
        ends = labels.select(F.col("node").alias("end"), F.col("component").alias("beyond"))
        next_labels = lower.join(ends, lower["via"] == ends["end"]).select("node", F.col("component").alias("before"), F.least("via", "beyond").alias("component"))
        next_labels = stored(next_labels, "labels")
        labels = next_labels.select("node", "component")
        if next_labels.where("before <> component").isEmpty():
            return labels


def lowest_reachable(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """``node`` and ``component_id``, the smallest ``lowest`` in its component, of ``nodes`` (node, lowest).

    Nodes that ``components`` doesn't list are components of their own.
    """
    named = components.select(F.col("node").alias("linked"), "component")
    labelled = nodes.join(named, nodes["node"] == named["linked"], "left").select("node", "lowest", F.coalesce("component", "node").alias("component"))
    return labelled.join(labelled.groupBy("component").agg(F.min("lowest").alias("component_id")), "component").select("node", "component_id")
