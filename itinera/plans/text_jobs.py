"""Jobs over the raw source tables: documents, sentences, entities and facts.

Each function takes a session and the folder holding the input tables
(``wiki_raw``, ``museum_raw``, ``gazetteer``) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itinera.functions.links import absolutize, strip_prefix
from itinera.functions.text import strip_ws
from itinera.operators import documents as D
from itinera.operators import models as M
from itinera.operators import pairing as P
from itinera.operators import tagging as TG
from itinera.operators import transitions as TR
from itinera.sources.tables import MUSEUM_RAW_COLUMNS, WIKI_RAW_COLUMNS, read_table


def _raw(spark: SparkSession, folder: str):
    return read_table(spark, folder, "wiki_raw"), read_table(spark, folder, "museum_raw")


def _docs(spark: SparkSession, folder: str) -> DataFrame:
    return D.artifact_documents(*_raw(spark, folder))


def _gaz(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "gazetteer")


def conform_records(spark: SparkSession, folder: str) -> DataFrame:
    """Both raw tables in one record shape (source, id, name, image, text)."""
    return D.conform_records(*_raw(spark, folder))


def union_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Both raw tables stacked by column name, duplicates kept, with ``source``."""
    wiki, museum = _raw(spark, folder)
    stacked = wiki.withColumn("source", F.lit("wiki")).unionByName(
        museum.withColumn("source", F.lit("museum")), allowMissingColumns=True)
    cols = ["source", *WIKI_RAW_COLUMNS, *[c for c in MUSEUM_RAW_COLUMNS if c not in WIKI_RAW_COLUMNS]]
    return stacked.select(*cols)


def absolutize_links(spark: SparkSession, folder: str) -> DataFrame:
    """The museum table with relative object and image links made absolute."""
    museum = read_table(spark, folder, "museum_raw")
    return museum.select(*[absolutize(F.col(c)).alias(c) if c in ("artifact_link", "image_link") else F.col(c)
                           for c in MUSEUM_RAW_COLUMNS])


def strip_link_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Museum image links shortened to site-relative paths."""
    museum = read_table(spark, folder, "museum_raw")
    return museum.select("artifact_link", strip_prefix(F.col("image_link")).alias("image_link"))


def clean_text(spark: SparkSession, folder: str) -> DataFrame:
    """One cleaned document per artifact from both raw tables."""
    return D.clean_documents(_docs(spark, folder))


def split_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """Numbered sentences of each cleaned document."""
    return D.split_sentences(_docs(spark, folder))


def title_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Each artifact's own name as an extra lower-case keyword."""
    return D.title_aliases(_docs(spark, folder))


def match_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Keyword and own-name mentions per sentence, with the keyword's position."""
    return D.match_mentions(D.split_sentences(_docs(spark, folder), keep=("alias",)))


def tag_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Date phrases and gazetteer places in every sentence, with character and token offsets."""
    sentences = D.split_sentences(_docs(spark, folder))
    return TG.explode_spans(TG.tag_sentences(sentences, _gaz(spark, folder)))


def select_dates(spark: SparkSession, folder: str) -> DataFrame:
    """The date spans of all sentences."""
    return TG.select_dates(tag_entities(spark, folder))


def select_places(spark: SparkSession, folder: str) -> DataFrame:
    """The spans of all sentences that name a place proper, organisations left out."""
    return TG.select_places(tag_entities(spark, folder))


def prioritize_places(spark: SparkSession, folder: str) -> DataFrame:
    """The place spans of all sentences with their label's trust priority."""
    return TG.prioritize_places(tag_entities(spark, folder))


def _mention_spans(spark: SparkSession, folder: str) -> DataFrame:
    return TR.mention_spans(_docs(spark, folder), _gaz(spark, folder))


def candidate_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every date x place pairing available to each mention (an audit view)."""
    return P.candidate_pairs(_mention_spans(spark, folder))


def score_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate pairs scored under the default and the legacy rule."""
    return P.score_pairs(candidate_pairs(spark, folder))


def best_pair(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest date and nearest trusted place of each mention."""
    return P.best_pair(_mention_spans(spark, folder))


def best_pair_legacy(spark: SparkSession, folder: str) -> DataFrame:
    """The last eligible pair of each mention under the legacy rule."""
    return P.best_pair_legacy(_mention_spans(spark, folder))


def narrative_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """One narrative fact per sentence and distinct (date, place) pair."""
    return P.narrative_from_pairs(best_pair(spark, folder))


def _fields(spark: SparkSession, folder: str) -> DataFrame:
    return TR.museum_fields(read_table(spark, folder, "museum_raw"))


def first_date(spark: SparkSession, folder: str) -> DataFrame:
    """The first date written in each museum object's acquisition field."""
    return TR.first_date(_fields(spark, folder))


def creation_from_label(spark: SparkSession, folder: str) -> DataFrame:
    """Creation date and place from each museum object's creation label."""
    return TR.creation_from_label(_fields(spark, folder), _gaz(spark, folder))


def acquisition_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Each museum object's acquisition at the museum's coordinates."""
    return TR.acquisition_transitions(_fields(spark, folder), _gaz(spark, folder))


def current_from_institution(spark: SparkSession, folder: str) -> DataFrame:
    """Every museum object at the museum on the reference date."""
    return TR.current_from_institution(_fields(spark, folder), _gaz(spark, folder))


def creation_from_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Creation facts from the inception and country claims."""
    return TR.creation_from_claims(read_table(spark, folder, "wiki_raw"))


def current_from_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Present-location facts from the location claim."""
    return TR.current_from_claims(read_table(spark, folder, "wiki_raw"))


def profile_column(spark: SparkSession, folder: str, column: str = "inception") -> DataFrame:
    """Each distinct value of a raw wiki column with its row count (null and '' apart)."""
    wiki = read_table(spark, folder, "wiki_raw")
    return wiki.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))


def approx_profile_column(spark: SparkSession, folder: str, column: str = "inception",
                          rsd: float = 0.01) -> DataFrame:
    """Exact row count and a HyperLogLog++ estimate of distinct non-empty values.

    The sketch is merged across tasks, so the estimate costs one pass and no
    shuffle of values; ``rsd`` 0.01 keeps it well within 5%.
    """
    wiki = read_table(spark, folder, "wiki_raw")
    v = F.col(column)
    return wiki.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct(F.when(v.isNotNull() & (v != ""), v), rsd).alias("n_distinct"),
    )


def tag_with_model(spark: SparkSession, folder: str) -> DataFrame:
    """Date and place spans of every sentence from a model loaded once per worker
    (here the rule model; pass any factory to ``operators.models.tag_with_model``)."""
    return M.tag_with_model(D.split_sentences(_docs(spark, folder)), M.rule_model)


def compare_taggers(spark: SparkSession, folder: str) -> DataFrame:
    """Spans that two taggers find in the same trimmed museum fields, side by side.

    Taggers: ``gazetteer`` (date phrases, and places the gazetteer names) and
    ``rules`` (a model that takes capitalized words after a preposition for
    places). The acquisition, creation and description fields are unpivoted and
    tagged by each tagger. Spans that overlap share a row, so "Varn" and "Varn
    Nova" at one place show as the difference that they are.
    """
    fields = _fields(spark, folder)
    long = fields.select("artifact_id", F.inline(F.array(
        *[F.struct(F.lit(c).alias("field"), strip_ws(F.col(c)).alias("sentence"))
          for c in ("acquired_by", "creation_info", "text")]))).filter(F.col("sentence").isNotNull())
    keys = ("artifact_id", "field")
    gaz = TG.explode_spans(TG.tag_sentences(long, _gaz(spark, folder), keys), keys)
    rules = M.tag_with_model(long, M.rule_model, keys)
    both = gaz.withColumn("tagger", F.lit("gazetteer")).unionByName(rules.withColumn("tagger", F.lit("rules")))
    return TG.align_taggers(both, ["gazetteer", "rules"], keys)
