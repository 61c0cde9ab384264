"""Connected components of a graph whose edges are a table, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailybars.llm.common import stored


def connected_components(edges: DataFrame, first: str = "a", second: str = "b") -> DataFrame:
    """``node, component`` for every node of ``edges``; the component is its smallest node.

    Every round, each node takes the smallest label among itself and its neighbours, then the label of
    that label, which halves long chains. Only the number of changed labels reaches the driver. Edges
    with a null end are left out.
    """
    pairs = edges.select(F.col(first).alias("a"), F.col(second).alias("b")).where("a is not null and b is not null")
    both = stored(pairs.union(pairs.select("b", "a")).distinct(), "edges")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "labels")
    while True:
        near = (both.join(labels, both.b == labels.node).groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        taken = labels.join(near, "node", "left").select("node", F.col("component").alias("old"),
                                                         F.least("component", F.coalesce("near", "component")).alias("new"))
        jump = labels.select(F.col("node").alias("new"), F.col("component").alias("beyond"))
        labels = stored(taken.join(jump, "new", "left").select("node", "old", F.least("new", F.coalesce("beyond", "new")).alias("component")), "labels")
        if not labels.where("old != component").limit(1).count():
            return labels.select("node", "component")
        labels = labels.select("node", "component")
