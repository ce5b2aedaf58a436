"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relkit.sources.snapshots import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """Label each node of ``links(a, b)`` with the smallest node it can reach.

    Each round gives every node the smallest label among its neighbours and
    then follows that label once more, so chains shorten quickly. Rounds are
    checkpointed in the shared checkpoint folder and stop when no label
    changes. Links with a null end are ignored. Returns ``node, component``.
    """
    both = links.select("a", "b").union(links.select("b", "a")).dropna()
    edges = checkpointed(both.where("a != b").distinct())
    labels = checkpointed(
        edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m"))
        .select("node", F.least("node", "m").alias("component"))
    )
    while True:
        near = (
            edges.join(labels, edges.b == labels.node)
            .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        )
        hop = labels.select(F.col("node").alias("component"), F.col("component").alias("hop"))
        step = (
            labels.join(near, "node").join(hop, "component", "left")
            .select("node", F.col("component").alias("old"),
                    F.least("component", "near", "hop").alias("component"))
        )
        step = checkpointed(step)
        changed = step.where("old != component").limit(1).count()
        labels = step.select("node", "component")
        if not changed:
            return labels
