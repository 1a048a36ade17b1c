"""Groups of linked records, found by joins and grouped minima alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.sources.tables import materialize


def _lowest(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("low"))


def connected_groups(links: DataFrame) -> DataFrame:
    """Smallest member of each linked node's group: node, root. Roots themselves are not listed.

    ``links`` has two columns a and b of one orderable type. Each round hangs the higher neighbours of
    every node onto its lowest one, then does the same with the lower ones. Links are only moved, never added, so
    the table does not grow. After a number of rounds that grows with the logarithm of the longest chain every
    node hangs on the smallest of its group. Each round is written to the shared checkpoint folder.
    """
    links = materialize(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = _lowest(both).withColumn("low", F.least("a", "low"))
        higher = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = _lowest(higher)
        lower = higher.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = materialize(lower.unionByName(lowest.withColumnRenamed("low", "b")).distinct())
