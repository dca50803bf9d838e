"""Connected components of an undirected graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colloq.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a, b).

    ``component`` is the smallest node reachable. Each round takes the smallest
    label among a node's neighbours and then follows labels once (pointer
    jumping); rounds end when no label changes. Labels live in stored tables,
    never on the driver.
    """
    both = materialize(
        edges.select("a", "b").union(edges.select("b", "a")).where("a <> b").distinct()
        .withColumnsRenamed({"a": "node", "b": "other"}))
    labels = materialize(
        both.groupBy("node").agg(F.min("other").alias("low"))
        .select("node", F.least("node", "low").alias("component")))
    while True:
        near = both.join(labels.withColumnRenamed("node", "other"), "other")
        lower = (
            near.select("node", "component").union(labels)
            .groupBy("node").agg(F.min("component").alias("component")))
        jump = labels.select(F.col("node").alias("component"), F.col("component").alias("root"))
        after = materialize(
            lower.join(jump, "component", "left")
            .select("node", F.least("component", "root").alias("component")))
        changed = after.join(labels.withColumnRenamed("component", "was"), "node").where("component <> was")
        labels = after
        if changed.isEmpty():
            return labels
