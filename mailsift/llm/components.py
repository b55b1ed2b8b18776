"""Connected components of a table of links, by contracting it to stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.llm.storage import stored


def components(links: DataFrame, folder: str) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): the smallest node that links lead to.

    Each round points every larger neighbour of a node, then every smaller one, at the smallest of its neighbourhood,
    until each node points at its root. Only minima are aggregated, never lists of neighbours, so a node with very
    many links is no hot spot. Rounds grow with the logarithm of the longest chain. Links with a null end are ignored.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"), (F.col("a") != F.col("b")).alias("__differ"))
    edges = stored(edges.where("__differ").drop("__differ").distinct(), folder, "links")
    turn = 0
    while not _are_stars(edges):
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("u"), F.least("a", "m").alias("m"))
        # Stored, so that the join can divide the links of a node among tasks.
        least = stored(least, folder, f"least-{turn}")
        large = both.join(least, F.col("a") == F.col("u")).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = stored(large.distinct(), folder, f"large-{turn}")
        least = stored(large.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("u"), "m"), folder, f"lower-{turn}")
        small = large.join(least, F.col("a") == F.col("u")).where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(small.union(least).distinct(), folder, f"small-{turn}")
        turn += 1
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())


def _are_stars(edges: DataFrame) -> bool:
    """Whether each node points at one root, and no root points elsewhere."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("in"))
    ends = ends.union(edges.select("b", F.lit(0), F.lit(1))).groupBy("node")
    return ends.agg(F.sum("out").alias("out"), F.max("in").alias("in")).where("out > 1 or out = 1 and in = 1").isEmpty()
