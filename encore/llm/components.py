"""Connected components of a graph of links, computed by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.store import stored


def components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (a, b) with the smallest node it can reach: (node, component).

    Each round points every neighbour of a node at the smallest one around it, first
    among larger neighbours, then among smaller ones; the number of rounds grows with
    the logarithm of the longest chain. Only edges move, never whole components.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u"))
                   .where("u < v").distinct(), "edges")
    while True:
        both = edges.unionByName(edges.select(F.col("u").alias("v"), F.col("v").alias("u")))
        lowest = both.groupBy("v").agg(F.min("u").alias("m")).select("v", F.least("v", "m").alias("m"))
        larger = edges.select(F.col("u").alias("v"), F.col("v").alias("w")).join(lowest, "v").select(
            F.col("w").alias("v"), F.col("m").alias("u"))
        kept = lowest.where("m < v").select("v", F.col("m").alias("u"))
        large_star = larger.unionByName(kept).where("u < v").distinct()
        least = large_star.groupBy("v").agg(F.min("u").alias("m"))
        small_star = large_star.join(least, "v").select(F.when(F.col("u") == F.col("m"), F.col("v"))
                                                        .otherwise(F.col("u")).alias("v"), F.col("m").alias("u"))
        after = stored(small_star.where("u < v").distinct(), "edges")
        if after.exceptAll(edges).isEmpty() and edges.exceptAll(after).isEmpty():
            break
        edges = after
    roots = edges.select(F.col("u").alias("node")).distinct()
    return edges.select(F.col("v").alias("node"), F.col("u").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component")))
