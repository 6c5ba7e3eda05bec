"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every id in ``a`` or ``b``.

    Each pass gives an id the smallest label among its neighbours and then that label's own
    label, so long chains shorten by more than half a pass.  Only labels and links move, and
    every pass is cut off from the earlier ones by a checkpoint.
    """
    shared_dir(links.sparkSession)
    links = links.where("a <> b")
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both = both.checkpoint()
    labels = both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("least")).select(
        "id", F.least("id", "least").alias("component")).checkpoint()
    while True:
        near = (both.join(labels.withColumnRenamed("id", "b"), "b")
                    .groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near")))
        nearer = labels.join(near, "id").select(
            "id", F.col("component").alias("before"), F.least("component", "near").alias("component"))
        jumps = labels.select(F.col("id").alias("component"), F.col("component").alias("jump"))
        after = nearer.join(jumps, "component").select(
            "id", "before", F.least("component", "jump").alias("component")).checkpoint()
        changed = not after.where("before <> component").isEmpty()
        labels = after.select("id", "component")
        if not changed:
            return labels
