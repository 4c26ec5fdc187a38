"""Connected components of a link table by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itinera.session import checkpoint


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return (both.join(least, "a").filter(F.col("b") > F.col("a"))
            .select(F.greatest("b", "least").alias("a"), F.least("b", "least").alias("b"))
            .filter("a <> b").distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return (links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .filter("a <> b").union(least.select("a", F.col("least").alias("b"))).distinct())


def component_roots(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every linked node, the root being its component's smallest.

    ``links`` holds pairs of 64-bit nodes in its first two columns; order,
    repeats and self-links don't matter, rows with nulls are ignored. Each pass
    halves distances at least, so the number of passes follows the logarithm
    of the longest path. Roots themselves are not listed.
    """
    a, b = (F.col(f"`{name}`") for name in links.columns[:2])
    now = checkpoint(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                     .filter((a != b)).distinct())
    state = None
    while True:
        mark = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == state or not mark[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = mark
        now = checkpoint(_small_star(_large_star(now)))
