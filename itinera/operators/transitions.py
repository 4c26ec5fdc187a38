"""Dated facts of both sources, prepared records and their waypoints.

A fact (transition) is ``(kind, date_text, place_text, lat, lon)``, where
kind is creation, narrative, acquisition or current. Narrative facts come
from the running text; the others from claims (encyclopedia) or from label
fields and the holding museum (catalogue). A prepared record gathers an
artifact's facts, numbered in kind order, into one array.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itinera import config
from itinera.functions.links import strip_prefix
from itinera.functions.text import strip_ws
from itinera.functions.years import attach_years, calendar_year, period_bounds
from itinera.operators.documents import (
    artifact_documents, mentioning_sentences, museum_artifact_id, split_sentences, wiki_artifact_id,
)
from itinera.operators.gazetteer import latest_gazetteer
from itinera.operators.pairing import best_pair, best_pair_legacy, midpoint_pair, narrative_from_pairs
from itinera.operators.tagging import PlaceIndex, place_index, tag_mentions, tag_sentences
from itinera.operators.ordering import with_group_row_number, with_previous
from itinera.session import bounded_broadcast, checkpoint

KIND_ORDER = ("creation", "narrative", "acquisition", "current")
FACT_TYPE = "array<struct<seq:int,kind:string,date_text:string,place_text:string,lat:double,lon:double>>"
_FACT_ROW = ("struct<k:int,sent_no:int,keyword_no:int,date_text:string,place_text:string,"
             "kind:string,lat:double,lon:double>")
PREPARED_COLUMNS = ["source", "artifact_id", "artifact_name", "image_link", "transitions"]


def _nonempty(c):
    return c.isNotNull() & (c != "")


# ---------------------------------------------------------------- narrative

def mention_spans(docs: DataFrame, gazetteer: DataFrame | PlaceIndex) -> DataFrame:
    """Every keyword mention in the documents with the dates and places of its sentence."""
    return tag_mentions(mentioning_sentences(split_sentences(docs, keep=("alias",))), gazetteer)


def narrative_pairs(docs: DataFrame, gazetteer: DataFrame | PlaceIndex, mode: str = "nearest") -> DataFrame:
    """The chosen pair of every mention in the documents.

    ``mode`` is ``nearest`` (nearest date and nearest trusted place) or
    ``legacy`` (the last eligible pair, as older prepared files were built).
    """
    spans = mention_spans(docs, gazetteer)
    if mode == "nearest":
        return best_pair(spans)
    if mode == "legacy":
        return best_pair_legacy(spans)
    raise ValueError(f"unknown pair rule {mode!r}")


def narrative_transitions(docs: DataFrame, gazetteer: DataFrame | PlaceIndex, mode: str = "nearest") -> DataFrame:
    """One narrative fact per sentence and distinct (date, place) pair."""
    return narrative_from_pairs(narrative_pairs(docs, gazetteer, mode))


# ---------------------------------------------------------------- encyclopedia facts

def creation_from_claims(wiki_raw: DataFrame) -> DataFrame:
    """``(inception, country)`` as a creation fact when both claims are present."""
    rows = wiki_raw.filter(_nonempty(F.col("inception")) & _nonempty(F.col("country")))
    return rows.select(
        wiki_artifact_id(F.col("title")).alias("artifact_id"), F.lit("creation").alias("kind"),
        F.col("inception").alias("date_text"), F.col("country").alias("place_text"),
    ).distinct()


def current_from_claims(wiki_raw: DataFrame, as_of=config.AS_OF) -> DataFrame:
    """The location claim as the artifact's place on the ``as_of`` date."""
    rows = wiki_raw.filter(_nonempty(F.col("location")))
    return rows.select(
        wiki_artifact_id(F.col("title")).alias("artifact_id"), F.lit("current").alias("kind"),
        F.lit(as_of.isoformat()).alias("date_text"), F.col("location").alias("place_text"),
    ).distinct()


# ---------------------------------------------------------------- catalogue facts

def museum_fields(museum_raw: DataFrame, base: str = config.SITE_BASE) -> DataFrame:
    """One row per museum artifact with the greatest non-null value of each field."""
    return museum_raw.groupBy(museum_artifact_id(F.col("artifact_link"), base).alias("artifact_id")).agg(
        F.max("artifact_name").alias("artifact_name"),
        F.max(strip_prefix(F.col("image_link"), base)).alias("image_link"),
        F.max("creation_info").alias("creation_info"),
        F.max("acquired_by").alias("acquired_by"),
        F.max("text").alias("text"),
    )


def institution_point(gazetteer: DataFrame, institution: str = config.INSTITUTION):
    """Scalar subqueries for the institution's newest coordinates."""
    row = latest_gazetteer(gazetteer.select("place", "lat", "lon", "version")).filter(F.col("place") == institution)
    return row.select("lat").scalar(), row.select("lon").scalar()


def first_date(fields: DataFrame) -> DataFrame:
    """The first date span (by position) of each acquisition field, tagged whole."""
    as_sentence = fields.filter(F.col("acquired_by").isNotNull()).select(
        "artifact_id", F.lit(0).alias("sent_no"), F.col("acquired_by").alias("sentence"))
    tagged = tag_sentences(as_sentence, None)
    return tagged.select("artifact_id", F.col("spans")[0]["text"].alias("date_text"))


def acquisition_transitions(fields: DataFrame, gazetteer: DataFrame,
                            institution: str = config.INSTITUTION) -> DataFrame:
    lat, lon = institution_point(gazetteer, institution)
    return first_date(fields).select(
        "artifact_id", "date_text", F.lit(institution).alias("place_text"),
        lat.alias("lat"), lon.alias("lon"), F.lit("acquisition").alias("kind"),
    )


def current_from_institution(fields: DataFrame, gazetteer: DataFrame,
                             institution: str = config.INSTITUTION, as_of=config.AS_OF) -> DataFrame:
    lat, lon = institution_point(gazetteer, institution)
    return fields.select(
        "artifact_id", F.lit(as_of.isoformat()).alias("date_text"), F.lit(institution).alias("place_text"),
        lat.alias("lat"), lon.alias("lon"), F.lit("current").alias("kind"),
    )


def creation_from_label(fields: DataFrame, gazetteer: DataFrame | PlaceIndex) -> DataFrame:
    """Creation fact of the whole creation label, anchored at its middle."""
    as_sentence = fields.filter(F.col("creation_info").isNotNull()).select(
        "artifact_id", F.lit(0).alias("sent_no"), F.col("creation_info").alias("sentence"))
    tagged = tag_sentences(as_sentence, gazetteer)
    lengths = fields.select("artifact_id", F.length("creation_info").alias("field_len"))
    return midpoint_pair(tagged.join(lengths, "artifact_id"))


# ---------------------------------------------------------------- prepared records

def _fact(kind_rank, sent_no, keyword_no, date_text, place_text, kind, lat, lon):
    return F.struct(
        kind_rank.alias("k"), sent_no.alias("sent_no"), keyword_no.alias("keyword_no"),
        date_text.alias("date_text"), place_text.alias("place_text"), kind.alias("kind"),
        lat.cast("double").alias("lat"), lon.cast("double").alias("lon"),
    )


def _as_fact_rows(facts: DataFrame) -> DataFrame:
    cols = facts.columns
    rank = F.array_position(F.array(*[F.lit(k) for k in KIND_ORDER]), F.col("kind")).cast("int")

    def opt(c, t):
        return F.col(c) if c in cols else F.lit(None).cast(t)

    return facts.select("artifact_id", _fact(rank, opt("sent_no", "int"), opt("keyword_no", "int"),
                                             F.col("date_text"), F.col("place_text"), F.col("kind"),
                                             opt("lat", "double"), opt("lon", "double")).alias("fact"))


def assemble_prepared(records: DataFrame, facts: list[DataFrame]) -> DataFrame:
    """One prepared record per artifact of ``records``; facts numbered in kind order.

    ``records`` has ``source, artifact_id, artifact_name, image_link``. Records
    and facts meet in a single aggregate keyed by artifact, so every artifact
    keeps its row (with an empty array when it has no facts) and each fact
    table is read once, whatever the number of sources.
    """
    rows = records.select("source", "artifact_id", "artifact_name", "image_link",
                          F.lit(None).cast(_FACT_ROW).alias("fact"))
    for f in facts:
        rows = rows.unionByName(_as_fact_rows(f), allowMissingColumns=True)
    g = rows.groupBy("artifact_id").agg(
        F.max("source").alias("source"),
        F.max("artifact_name").alias("artifact_name"),
        F.max("image_link").alias("image_link"),
        F.array_sort(F.collect_list("fact")).alias("_facts"),
    ).filter(F.col("source").isNotNull())
    numbered = F.transform(F.col("_facts"), lambda x, i: F.struct(
        i.alias("seq"), x["kind"].alias("kind"), x["date_text"].alias("date_text"),
        x["place_text"].alias("place_text"), x["lat"].alias("lat"), x["lon"].alias("lon")))
    return g.select("source", "artifact_id", "artifact_name", "image_link",
                    numbered.cast(FACT_TYPE).alias("transitions"))


@dataclass
class SourceFacts:
    """Every fact builder's output for both sources, computed once and shared."""

    docs: DataFrame
    narrative: DataFrame
    wiki_records: DataFrame
    museum_fields: DataFrame
    wiki_creation: DataFrame
    wiki_current: DataFrame
    museum_creation: DataFrame
    museum_acquisition: DataFrame
    museum_current: DataFrame


def source_facts(wiki_raw: DataFrame, museum_raw: DataFrame, gazetteer: DataFrame,
                 as_of=config.AS_OF, institution: str = config.INSTITUTION,
                 base: str = config.SITE_BASE, mode: str = "nearest") -> SourceFacts:
    docs = artifact_documents(wiki_raw, museum_raw, base)
    fields = museum_fields(museum_raw, base)
    places = place_index(gazetteer)
    wiki_records = wiki_raw.groupBy(wiki_artifact_id(F.col("title")).alias("artifact_id")).agg(
        F.max("title").alias("artifact_name"),
        F.max(F.when(_nonempty(F.col("image")), F.col("image"))).alias("image_link"),
    )
    return SourceFacts(
        docs=docs,
        narrative=narrative_transitions(docs, places, mode),
        wiki_records=wiki_records,
        museum_fields=fields,
        wiki_creation=creation_from_claims(wiki_raw),
        wiki_current=current_from_claims(wiki_raw, as_of),
        museum_creation=creation_from_label(fields, places),
        museum_acquisition=acquisition_transitions(fields, gazetteer, institution),
        museum_current=current_from_institution(fields, gazetteer, institution, as_of),
    )


def _wiki_records(f: SourceFacts) -> DataFrame:
    return f.wiki_records.select(F.lit("wiki").alias("source"), "artifact_id", "artifact_name", "image_link")


def _museum_records(f: SourceFacts) -> DataFrame:
    return f.museum_fields.select(F.lit("museum").alias("source"), "artifact_id", "artifact_name", "image_link")


def prepare_wiki(f: SourceFacts) -> DataFrame:
    narrative = f.narrative.filter(F.col("artifact_id").startswith("wiki:"))
    return assemble_prepared(_wiki_records(f), [f.wiki_creation, narrative, f.wiki_current])


def prepare_museum(f: SourceFacts) -> DataFrame:
    narrative = f.narrative.filter(F.col("artifact_id").startswith("museum:"))
    return assemble_prepared(_museum_records(f),
                             [f.museum_creation, narrative, f.museum_acquisition, f.museum_current])


def prepare_sources(f: SourceFacts) -> DataFrame:
    """Both sources' records in one pass: each fact table, the narrative one
    included, is computed once."""
    return assemble_prepared(
        _wiki_records(f).unionByName(_museum_records(f)),
        [f.wiki_creation, f.wiki_current, f.museum_creation, f.museum_acquisition, f.museum_current, f.narrative])


def explode_transitions(prepared: DataFrame) -> DataFrame:
    """One row per fact, carrying the artifact's source, name and image."""
    return prepared.select("source", "artifact_id", "artifact_name", "image_link", F.inline("transitions")) \
        .select("source", "artifact_id", "artifact_name", "image_link", "seq", "kind",
                "date_text", "place_text", "lat", "lon")


def resolve_facts(facts: DataFrame, gazetteer: DataFrame, as_of_year: int = config.AS_OF.year) -> DataFrame:
    """Year and coordinates per fact; own coordinates first, else the gazetteer's."""
    latest = bounded_broadcast(latest_gazetteer(gazetteer.select("place", "lat", "lon", "version")).select(
        F.col("place").alias("_place"), F.col("lat").alias("_g_lat"), F.col("lon").alias("_g_lon")))
    if "lat" not in facts.columns:
        facts = facts.withColumn("lat", F.lit(None).cast("double")).withColumn("lon", F.lit(None).cast("double"))
    own = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    j = attach_years(facts, "date_text", as_of_year).join(
        latest, strip_ws(F.col("place_text")) == F.col("_place"), "left")
    return j.select(
        *[c for c in facts.columns if c not in ("lat", "lon")], "year",
        F.when(own, F.col("lat")).otherwise(F.col("_g_lat")).alias("lat"),
        F.when(own, F.col("lon")).otherwise(F.col("_g_lon")).alias("lon"),
    )


FACT_ORDER = ["k", "sent_no", "keyword_no", "date_text", "place_text", "kind", "lat", "lon"]


def all_facts(f: SourceFacts) -> DataFrame:
    """Every fact of both sources as one row, unnumbered."""
    facts = [f.wiki_creation, f.wiki_current, f.museum_creation, f.museum_acquisition,
             f.museum_current, f.narrative]
    rows = _as_fact_rows(facts[0])
    for x in facts[1:]:
        rows = rows.unionByName(_as_fact_rows(x))
    return rows.select("artifact_id", "fact.*")


def fact_coverage(f: SourceFacts, gazetteer: DataFrame, as_of_year: int = config.AS_OF.year) -> DataFrame:
    """Per source and kind of fact, how many facts get a year, a place, or both.

    Facts are counted per artifact first, so no artifact ids are gathered.
    """
    found = resolve_facts(all_facts(f).select("artifact_id", "kind", "date_text", "place_text", "lat", "lon"),
                          gazetteer, as_of_year)
    dated, placed = F.col("year").isNotNull(), F.col("lat").isNotNull() & F.col("lon").isNotNull()
    per_artifact = found.groupBy("artifact_id", "kind").agg(
        F.count(F.lit(1)).alias("n_facts"), F.count_if(dated).alias("n_dated"),
        F.count_if(placed).alias("n_placed"), F.count_if(dated & placed).alias("n_mapped"))
    return per_artifact.groupBy(F.substring_index("artifact_id", ":", 1).alias("source"), "kind").agg(
        *[F.sum(c).alias(c) for c in ("n_facts", "n_dated", "n_placed", "n_mapped")],
        F.count_if(F.col("n_mapped") > 0).alias("n_artifacts"))


def implausible_facts(facts: DataFrame, as_of_year: int = config.AS_OF.year) -> DataFrame:
    """``artifact_id, seq, kind, date_text, place_text, reason`` of facts whose date can't be true.

    ``future`` when a fact's earliest year is after ``as_of_year``; else
    ``before_creation`` when its latest year is before the earliest year of all
    the artifact's dated creation facts. ``facts`` are exploded prepared
    records; they are read twice, so pass a stored table.
    """
    bounds, calendar = period_bounds(F.col("date_text"), as_of_year), calendar_year(F.col("date_text"))
    dated = (facts.select("artifact_id", "seq", "kind", "date_text", "place_text", bounds.alias("b"), calendar.alias("c"))
             .withColumns({"lo": F.coalesce("b.year_lo", "c"), "hi": F.coalesce("b.year_hi", "c")}).filter("lo IS NOT NULL"))
    created = dated.filter("kind = 'creation'").groupBy("artifact_id").agg(F.min("lo").alias("created"))
    reason = F.when(F.col("lo") > as_of_year, "future").when(
        (F.col("kind") != "creation") & (F.col("hi") < F.col("created")), "before_creation")
    return (dated.join(created, "artifact_id", "left").withColumn("reason", reason).filter("reason IS NOT NULL")
            .select("artifact_id", "seq", "kind", "date_text", "place_text", "reason"))


def same_artifacts(docs: DataFrame) -> DataFrame:
    """``artifact_id, journey_id``: articles and the museum object they describe.

    Both must have the same name, and no third artifact may have it.
    """
    named = docs.filter(F.col("alias").isNotNull()).groupBy("alias").agg(
        F.count(F.lit(1)).alias("n"), F.min("artifact_id").alias("journey_id"), F.max("artifact_id").alias("artifact_id"))
    pair = (F.col("n") == 2) & F.col("journey_id").startswith("museum:") & F.col("artifact_id").startswith("wiki:")
    return named.filter(pair).select("artifact_id", "journey_id")


def joint_flows(stops: DataFrame, same: DataFrame) -> DataFrame:
    """Legs of journeys that join the stops of both records of an artifact.

    ``stops`` should be a stored table, as it is read twice.
    """
    joined = stops.join(bounded_broadcast(same), "artifact_id", "left").select(
        F.coalesce("journey_id", "artifact_id").alias("journey_id"), "artifact_id", "seq", "year", "lat", "lon")
    legs = with_previous(joined, "journey_id", ["year", "artifact_id", "seq"], ["lat", "lon"]).filter("prev_exists")
    return legs.select(*joined.columns, F.col("prev_lat").alias("lat_start"), F.col("prev_lon").alias("lon_start"))


def numbered_facts(f: SourceFacts) -> DataFrame:
    """Every fact of both sources with its ``seq``, without building per-artifact arrays.

    ``seq`` is the position the fact takes in its prepared record (kind order,
    then sentence and keyword, then texts). The facts are checkpointed, then
    numbered with bounded windows, and by a range sort for artifacts with very
    many facts, so no artifact's facts are gathered into one row.
    """
    return with_group_row_number(checkpoint(all_facts(f)), "artifact_id", FACT_ORDER, name="seq")


def waypoints_from_facts(f: SourceFacts, gazetteer: DataFrame, as_of_year: int = config.AS_OF.year) -> DataFrame:
    """Fully resolved stops of both sources, straight from the numbered facts.

    Equal to ``prepared_waypoints(prepare_sources(f), gazetteer)``.
    """
    records = _wiki_records(f).unionByName(_museum_records(f)).drop("source")
    numbered = numbered_facts(f).join(records, "artifact_id")
    r = resolve_facts(numbered.select("artifact_id", "artifact_name", "image_link", "seq",
                                      "date_text", "place_text", "lat", "lon"), gazetteer, as_of_year)
    return r.filter(F.col("year").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull()) \
        .select("artifact_id", "artifact_name", "seq", "year", "lat", "lon", "image_link")


def prepared_waypoints(prepared: DataFrame, gazetteer: DataFrame, as_of_year: int = config.AS_OF.year) -> DataFrame:
    """Fully resolved stops of prepared records; 0 is a real year and coordinate."""
    r = resolve_facts(explode_transitions(prepared).drop("year"), gazetteer, as_of_year)
    return r.filter(F.col("year").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull()) \
        .select("artifact_id", "artifact_name", "seq", "year", "lat", "lon", "image_link")
