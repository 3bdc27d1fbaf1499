"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.staging import discard, staged


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """node, component (its smallest node) for every node of ``links`` (a, b: long).

    Each pass hangs every larger neighbour of a node on its smallest one, then every smaller
    neighbour, so that paths shrink and every component ends as a star. Only minima are
    aggregated by node, so a node with very many links needs no room of its own.
    """
    pairs = staged(spark, links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b").distinct()
        large = staged(spark, large, "links-large")
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (
            large.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionByName(least.select("a", F.col("low").alias("b"))).where("a != b").distinct()
        )
        new = staged(spark, small, "links-small")
        # A star: no node that hangs on another has anything hanging on it.
        done = new.join(new.select(F.col("b").alias("a")).distinct(), "a", "left_semi").isEmpty()
        discard(spark, pairs, large)
        pairs = new
        if done:
            break
    roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
