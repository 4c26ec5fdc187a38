"""Graph walks: the category closure and pagination chains.

Both are loops driven from the Spark driver while all data stays distributed.
Each round checkpoints what it found to the shared folder, so lineage never
grows, and the loop ends when a round reaches nothing new, so cycles end it.

The category closure is a breadth-first search: a round joins the frontier
with the edges and removes what is banned or already reached. It takes as many
rounds as the tree is deep. Pagination chains may be long, but every page has
one successor, so their known part doubles in each round.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itinera import config
from itinera.session import checkpoint


def _sized(frontier: DataFrame, n: int) -> DataFrame:
    """Broadcast a stored frontier of ``n`` rows when ``n`` is within the bound."""
    return F.broadcast(frontier) if n <= config.BROADCAST_MAX_ROWS else frontier


def category_closure(edges: DataFrame, root: str = config.ROOT_CATEGORY,
                     banned: Sequence[str] = config.BANNED_CATEGORIES) -> DataFrame:
    """Categories reachable from ``root`` without passing a banned one, with shortest depth.

    ``edges`` has ``parent, child``. A banned category is never listed nor
    expanded, but categories below it may be reached another way. The root is
    listed only when a cycle leads back to it.
    """
    spark = edges.sparkSession
    links = edges.select("parent", "child").filter(~F.col("child").isin(*banned)).distinct()
    links = checkpoint(links)
    frontier = F.broadcast(spark.createDataFrame([(root,)], "category string"))
    reached = spark.createDataFrame([], "category string, depth int")
    depth = 0
    while True:
        depth += 1
        step = (
            links.join(frontier, links["parent"] == frontier["category"])
            .select(F.col("child").alias("category")).distinct()
            .join(reached.select("category"), "category", "left_anti")
        )
        step = checkpoint(step.withColumn("depth", F.lit(depth)))
        n = step.count()
        if n == 0:
            break
        reached = reached.unionByName(step)
        frontier = _sized(step.select("category"), n)
    return reached


def categories_with_roots(closure: DataFrame, roots: Sequence[str] = (config.ROOT_CATEGORY,)) -> DataFrame:
    """The closure plus each root at depth 0 (replacing a root reached through a cycle)."""
    spark = closure.sparkSession
    root_rows = spark.createDataFrame([(r, 0) for r in roots], "category string, depth int")
    return closure.join(root_rows.select("category"), "category", "left_anti").unionByName(root_rows)


def follow_chains(seeds: DataFrame, next_links: DataFrame, pages: DataFrame) -> DataFrame:
    """``seed, page_no, url`` along "next" links from each seed to its chain's end.

    Page 0 is the seed; page k+1 is the next link of page k when that URL is a
    stored page not yet in this seed's chain, so loops end. ``next_links`` has
    one row ``url, next_url`` per URL; ``pages`` has ``url``.

    Every round doubles the known part of all chains: the pages known so far
    jump ahead by its length, and jumps are joined with themselves.
    """
    jumps = next_links.filter(F.col("next_url").isNotNull()) \
        .join(pages.select(F.col("url").alias("next_url")), "next_url", "left_semi").select("url", "next_url")
    jumps = checkpoint(jumps)
    chains = checkpoint(seeds.select("seed", F.lit(0).cast("long").alias("page_no"), F.col("seed").alias("url")))
    known = 1
    while True:
        ahead = (
            chains.join(jumps, "url")
            .select("seed", (F.col("page_no") + known).alias("page_no"), F.col("next_url").alias("url"))
            .join(chains.select("seed", "url"), ["seed", "url"], "left_anti")
            # A loop may lead to the same new page twice; only the first visit counts.
            .groupBy("seed", "url").agg(F.min("page_no").alias("page_no"))
        )
        ahead = checkpoint(ahead.select("seed", "page_no", "url"))
        if ahead.isEmpty():
            return chains.select("seed", F.col("page_no").cast("int"), "url")
        chains = chains.unionByName(ahead)
        further = jumps.select(F.col("url").alias("next_url"), F.col("next_url").alias("_far"))
        jumps = checkpoint(jumps.join(further, "next_url").select("url", F.col("_far").alias("next_url")))
        known *= 2
