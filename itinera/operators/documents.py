"""Artifact documents from the two raw source tables, and their sentences.

Each raw row belongs to an artifact: ``wiki:<title>`` or
``museum:<absolute object link>``. Repeated rows and namesakes collapse into
one document per artifact, taking the greatest value of each field in
code-point order, so the choice never depends on row order. One aggregate
(with map-side combining) builds the documents; sentences and keyword mentions
then follow without another shuffle.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itinera import config
from itinera.functions.links import absolutize
from itinera.functions.text import clean_text, empty_to_null, title_alias


def museum_artifact_id(link, base: str = config.SITE_BASE):
    return F.concat(F.lit("museum:"), absolutize(link, base))


def wiki_artifact_id(title):
    return F.concat(F.lit("wiki:"), title)


def conform_records(wiki_raw: DataFrame, museum_raw: DataFrame, base: str = config.SITE_BASE) -> DataFrame:
    """Both raw tables in one record shape, one row per input row.

    ``source, artifact_id, artifact_name, image_link, text``; empty image
    links become null.
    """
    wiki = wiki_raw.select(
        F.lit("wiki").alias("source"), wiki_artifact_id(F.col("title")).alias("artifact_id"),
        F.col("title").alias("artifact_name"), empty_to_null(F.col("image")).alias("image_link"), "text",
    )
    museum = museum_raw.select(
        F.lit("museum").alias("source"), museum_artifact_id(F.col("artifact_link"), base).alias("artifact_id"),
        "artifact_name", empty_to_null(F.col("image_link")).alias("image_link"), "text",
    )
    return wiki.unionByName(museum)


def artifact_documents(wiki_raw: DataFrame, museum_raw: DataFrame, base: str = config.SITE_BASE) -> DataFrame:
    """One row per artifact: ``artifact_id, source, name, raw_text, text, alias``.

    ``raw_text`` is the greatest non-null text, ``text`` its cleaned form and
    ``alias`` the artifact's own name as an extra keyword (null when empty).
    """
    records = conform_records(wiki_raw, museum_raw, base)
    docs = records.groupBy("artifact_id").agg(
        F.max("source").alias("source"),
        F.max("artifact_name").alias("name"),
        F.max("text").alias("raw_text"),
    )
    alias = title_alias(F.col("name"))
    return docs.select(
        "artifact_id", "source", "name", "raw_text",
        clean_text(F.col("raw_text")).alias("text"),
        F.when(alias != "", alias).alias("alias"),
    )


def clean_documents(docs: DataFrame) -> DataFrame:
    return docs.select("artifact_id", "text")


def title_aliases(docs: DataFrame) -> DataFrame:
    return docs.filter(F.col("alias").isNotNull()).select("artifact_id", "alias")


def split_sentences(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Sentences of each cleaned text: runs of non-periods ending in a period.

    Leading white space stays, an unterminated tail is dropped and two adjacent
    periods give the sentence ``"."``. ``sent_no`` is 0-based in text order.
    """
    pieces = F.split(F.col("text"), r"\.", -1)
    body = F.slice(pieces, 1, F.greatest(F.size(pieces) - 1, F.lit(0)))
    return (
        docs.filter(F.col("text").isNotNull())
        .select("artifact_id", *keep, F.posexplode(body).alias("sent_no", "piece"))
        .select("artifact_id", F.col("sent_no").cast("int"), F.concat("piece", F.lit(".")).alias("sentence"), *keep)
    )


def mentioning_sentences(sentences: DataFrame, keywords: tuple[str, ...] = config.KEYWORDS) -> DataFrame:
    """Sentences that hold a keyword, with the array ``mentions``: a row filter, no join.

    Keywords are numbered in their fixed order; the artifact's alias (column
    ``alias`` of ``sentences``, if present) comes last. The anchor is the first
    occurrence in the lower-cased sentence, in code points. No word boundary
    is required, so "taxes" mentions "axe".
    """
    words = [F.lit(k) for k in keywords] + [F.col("alias")] * ("alias" in sentences.columns)

    def found(low):
        at = [F.instr(low, k) - 1 for k in words]
        return F.array_compact(F.array(*[F.when(low.contains(k), F.struct(
            F.lit(i).alias("keyword_no"), k.alias("keyword"), start.alias("anchor_start"),
            (start + F.length(k)).alias("anchor_end"))) for i, (k, start) in enumerate(zip(words, at))]))

    # The one-element arrays make the lower-cased sentence once for all keywords.
    # Most sentences hold none, so a plain search goes first, and offsets are found for the rest.
    low = F.array(F.lower("sentence"))
    held = sentences.filter(F.exists(low, lambda x: reduce(or_, [x.contains(k) for k in words])))
    return held.withColumn("mentions", F.transform(low, found)[0])


def match_mentions(sentences: DataFrame, keywords: tuple[str, ...] = config.KEYWORDS) -> DataFrame:
    """One row per sentence and keyword found in it, as ``mentioning_sentences`` finds them."""
    return mentioning_sentences(sentences, keywords).select("artifact_id", "sent_no", F.inline("mentions"))
