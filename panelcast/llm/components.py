"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.sources import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node, as node, component.

    ``links`` has the long columns a and b. In each round every node points to
    its smallest neighbour, pointers are followed to their ends, and the links
    between those ends make the next, smaller round. Every component at least
    halves its nodes in a round, and only counts reach the driver.
    """
    links = materialize(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    found = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node"))
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        pointer = materialize(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")).select(
            "node", F.least("node", "low").alias("root")))
        while True:
            ahead = pointer.select(F.col("node").alias("root"), F.col("root").alias("next"))
            followed = materialize(pointer.join(ahead, "root").select("node", F.col("next").alias("root"), (F.col("next") != F.col("root")).alias("moved")))
            pointer = followed.drop("moved")
            if followed.filter("moved").isEmpty():
                break
        found = materialize(
            found.join(pointer.withColumnRenamed("node", "component"), "component", "left")
            .select("node", F.coalesce("root", "component").alias("component"))
        )
        for side in ("a", "b"):
            links = links.join(pointer.select(F.col("node").alias(side), F.col("root").alias(f"{side}_root")), side)
        links = materialize(
            links.filter("a_root != b_root")
            .select(F.greatest("a_root", "b_root").alias("a"), F.least("a_root", "b_root").alias("b")).distinct()
        )
    return found
