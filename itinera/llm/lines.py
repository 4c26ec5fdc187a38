"""Drop lines that repeat over a site's pages.

A line is boilerplate when the pages that contain it, divided by all pages of
its host, exceed a ratio. Nearly identical pages count as one, so a page that
was copied often doesn't turn into boilerplate by its copies. All steps are
DataFrame operations; counting runs on hashes of lines and pages, so texts are
read but not shuffled for it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itinera.llm.batches import column, without
from itinera.llm.components import component_roots
from itinera.session import checkpoint

#: Share of a host's pages above which a line is boilerplate.
RATIO = 0.02
#: Pages a line must be on to be a repeated one.
LEAST_PAGES = 2
#: Share of their characters, line by line, that nearly identical pages have in common.
ALIKE = 0.8
#: Longest lines of a page by which it meets pages like it.
LONGEST = 4
#: Boilerplate lines (about 30 bytes each) up to which they are broadcast.
BROADCAST_LINES = 500_000


def _pages(docs: DataFrame, host: Column, text: str) -> DataFrame:
    """``_host``, ``_page`` (a hash) and distinct lines (hash, size) of every distinct page."""
    lines = F.array_distinct(F.transform(F.split(column(text), "\n"), lambda x: F.trim(x)))
    hashed = F.transform(F.filter(lines, lambda x: x != ""),
                         lambda x: F.struct(F.length(x).cast("long").alias("size"), F.xxhash64(x).alias("line")))
    return (docs.filter(column(text).isNotNull())
            .select(host.alias("_host"), F.xxhash64(host, column(text)).alias("_page"), hashed.alias("lines"))
            .dropDuplicates(["_page"]))


def _size(lines: Column) -> Column:
    return F.aggregate(lines, F.lit(0).cast("long"), lambda n, x: n + x["size"])


def _copies(pages: DataFrame) -> DataFrame:
    """``_page`` and ``_first``, a page of its host that stands for it and its nearly identical pages.

    Pages that have a long line in common and a similar size meet two of them; what they share is then measured on all their lines.
    Pages linked over others have one page in common that stands for them all.
    """
    step = F.floor(F.log(_size(F.col("lines"))) / -math.log(ALIKE))
    longest = F.slice(F.sort_array("lines", asc=False), 1, LONGEST)
    keys = F.flatten(F.transform(longest, lambda x: F.array(
        F.xxhash64("_host", x["line"], step), F.xxhash64("_host", x["line"], step + 1))))
    keyed = pages.select("_page", F.explode(keys).alias("key"))
    order = F.xxhash64("key", "_page")  # another one for each line, so that pages meet several others
    ends = (keyed.groupBy("key").agg(F.min_by("_page", order).alias("first"), F.max_by("_page", order).alias("last"))
            .filter("first <> last"))
    pairs = (keyed.join(ends, "key").select("_page", F.explode(F.array("first", "last")).alias("_first"))
             .select(F.greatest("_page", "_first").alias("_page"), F.least("_page", "_first").alias("_first"))
             .filter("_page > _first").distinct())

    low = (1 << 20) - 1  # a line's size takes the low bits of its hash, so that equal lines meet as numbers
    sized = lambda lines: F.transform(lines, lambda x: x["line"].bitwiseAND(F.lit(~low)).bitwiseOR(F.least(x["size"], F.lit(low))))
    total = lambda numbers: F.aggregate(numbers, F.lit(0).cast("long"), lambda n, x: n + x.bitwiseAND(F.lit(low)))
    own = pages.select("_page", sized(F.col("lines")).alias("own"))
    other = own.select(F.col("_page").alias("_first"), F.col("own").alias("other"))
    shared = total(F.array_intersect("own", "other"))
    alike = (pairs.join(own, "_page").join(other, "_first")
             .filter(shared >= ALIKE * F.greatest(total(F.col("own")), total(F.col("other")))))
    return component_roots(alike.select("_page", "_first")).toDF("_page", "_first")


def boilerplate_lines(docs: DataFrame, host: Column, text: str = "text", ratio: float = RATIO,
                      least_pages: int = LEAST_PAGES) -> DataFrame:
    """``_host`` and ``_line`` (a hash) of every boilerplate line.

    Nearly identical pages of a host count as one. Lines are compared without
    white space around them; blank ones are never boilerplate.
    """
    pages = checkpoint(_pages(docs, host, text))
    page = (pages.join(_copies(pages), "_page", "left")
            .select("_host", F.coalesce("_first", "_page").alias("_page"), "lines"))
    each = page.select("_host", "_page", F.explode("lines.line").alias("_line")).distinct()
    counts = (each.groupBy("_host", "_line").agg(F.count(F.lit(1)).alias("n"))
              .filter(F.col("n") >= least_pages))
    totals = (page.select("_host", "_page").distinct()
              .groupBy(F.col("_host").alias("_site")).agg(F.count(F.lit(1)).alias("pages")))
    return (counts.join(totals, F.col("_host").eqNullSafe(F.col("_site")))
            .filter(F.col("n") > ratio * F.col("pages")).select("_host", "_line"))


def drop_boilerplate(docs: DataFrame, host: Column, text: str = "text", ratio: float = RATIO,
                     least_pages: int = LEAST_PAGES) -> DataFrame:
    """``docs`` with boilerplate lines cut from ``text``, and ``n_dropped`` lines.

    Null texts stay null and rows without a host form one site. Texts without
    boilerplate are returned as they are; those of nothing else become empty.
    An input column ``n_dropped`` is replaced.
    """
    found = checkpoint(boilerplate_lines(docs, host, text, ratio, least_pages))
    # At most (lines per page / ratio) lines of one host can exceed the ratio.
    by_host = found.groupBy("_host").agg(F.collect_list("_line").alias("_lines"))
    if found.count() <= BROADCAST_LINES:
        by_host = F.broadcast(by_host)
    kept = without(docs, ["n_dropped"])
    joined = (docs.select(*map(column, kept), host.alias("_of"))
              .join(by_host, F.col("_of").eqNullSafe(F.col("_host")), "left"))
    stays = F.filter(F.split(column(text), "\n"),
                     lambda x: ~F.array_contains("_lines", F.xxhash64(F.trim(x))))
    cut = joined.withColumn("_stays", F.when(F.col("_lines").isNotNull(), stays))
    short = F.array_join("_stays", "\n")
    lost = F.size(F.split(column(text), "\n")) - F.size("_stays")
    used = F.coalesce(lost > 0, F.lit(False))
    new_text = F.when(used, short).otherwise(column(text))
    return cut.select(*[new_text.alias(text) if name == text else column(name) for name in kept],
                      F.when(used, lost).otherwise(0).alias("n_dropped"))


def line_report(docs: DataFrame) -> DataFrame:
    """Each document's text without its source's boilerplate lines."""
    return drop_boilerplate(docs.select("doc_id", "source", "text"), F.col("source"))
