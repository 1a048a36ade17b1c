"""Connected components of a link table, entirely as joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked node: node, root (any one node of the component).

    ``links`` has two long columns, a and b. Each step sends every node to the neighbour (or
    itself) with the lowest hash and continues with the links between those. Chains and stars
    both shrink by a constant factor a step, because hashes do not follow the ids. Every
    step's tables are written to shared storage, so lineage stays short.
    """
    steps = []
    links = stored(links.where("a != b").select("a", "b"), "component-links")
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        nearest = F.min(F.struct(F.xxhash64("b").alias("hash"), F.col("b").alias("node"))).alias("nearest")
        heads = stored(
            both.groupBy("a")
            .agg(nearest)
            .select(F.col("a").alias("node"), F.when(F.col("nearest.hash") < F.xxhash64("a"), F.col("nearest.node")).otherwise(F.col("a")).alias("head")),
            "component-heads",
        )
        steps.append(heads)
        links = stored(
            links.join(heads.toDF("a", "head_a"), "a")
            .join(heads.toDF("b", "head_b"), "b")
            .where("head_a != head_b")
            .select(F.least("head_a", "head_b").alias("a"), F.greatest("head_a", "head_b").alias("b"))
            .distinct(),
            "component-links",
        )
    if not steps:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = steps.pop().toDF("node", "root")
    while steps:
        later = roots.toDF("head", "later_root")
        roots = steps.pop().join(later, "head", "left").select("node", F.coalesce("later_root", "head").alias("root"))
    return stored(roots, "component-roots")
