"""Connected components of a link table by alternating minimum and shortcut steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``root`` for every node of ``links`` (``a``, ``b``); root is the component's smallest node.

    Every round, each node points to the smallest root among its neighbours'
    roots, then to that node's root.  Rounds write their labels to the shared
    folder, so lost executors cost one round at most.  The number of rounds
    grows with the logarithm of a component's diameter, not with its size.
    """
    both = stored(links.where("a <> b").select("a", "b").union(links.where("a <> b").select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least")).select("node", F.least("node", "least").alias("root")), "labels")
    while True:
        near = both.join(labels.select(F.col("node").alias("b"), F.col("root").alias("other")), "b")
        least = near.groupBy(F.col("a").alias("node")).agg(F.min("other").alias("other"))
        # the node's old root also learns of the smaller one, so that whole trees move at once
        hooked = labels.join(least, "node").select("node", "root", F.least("root", "other").alias("new"))
        told = hooked.select("node", "new").union(hooked.where("new < root").select(F.col("root").alias("node"), "new"))
        moved = stored(told.groupBy("node").agg(F.min("new").alias("new")), "labels")
        jumped = moved.join(moved.select(F.col("node").alias("new"), F.col("new").alias("further")), "new", "left")
        fresh = stored(jumped.select("node", F.least("new", "further").alias("root")), "labels")
        if fresh.join(labels.select("node", F.col("root").alias("old")), "node").where("root <> old").isEmpty():
            return fresh
        labels = fresh
