"""Preprocessing and the flagship flow: raw tables to prepared records, stops and legs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itinera import config
from itinera.operators import legs as L
from itinera.operators import transitions as TR
from itinera.operators.documents import artifact_documents
from itinera.operators.ordering import HotKeys, with_group_row_number, with_previous
from itinera.session import checkpoint, new_output_dir
from itinera.sources.files import write_by_source, write_parquet
from itinera.sources.tables import read_table

FLOW_COLUMNS = ["artifact_id", "seq", "year", "place_text", "lat", "lon", "lat_start", "lon_start"]


def _facts(spark: SparkSession, folder: str, without: str | None = None) -> TR.SourceFacts:
    """Facts of both sources; the table named in ``without`` counts as empty and isn't read."""
    wiki, museum = (read_table(spark, folder, name).limit(0) if name == without else read_table(spark, folder, name)
                    for name in ("wiki_raw", "museum_raw"))
    return TR.source_facts(wiki, museum, read_table(spark, folder, "gazetteer"))


def prepare_wiki(spark: SparkSession, folder: str) -> DataFrame:
    """One prepared record per encyclopedia article with its facts in kind order."""
    return TR.prepare_wiki(_facts(spark, folder, without="museum_raw"))


def prepare_museum(spark: SparkSession, folder: str) -> DataFrame:
    """One prepared record per museum object with its facts in kind order."""
    return TR.prepare_museum(_facts(spark, folder, without="wiki_raw"))


def prepare_sources(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Prepare both sources and save the records partitioned by source.

    A rerun into the same folder replaces each source's partition. Returns the
    saved records read back.
    """
    out = out or new_output_dir(spark, "prepared")
    write_by_source(TR.prepare_sources(_facts(spark, folder)), out)
    return spark.read.parquet(out).select(*TR.PREPARED_COLUMNS)


def explode_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared records of both sources flattened to one row per fact."""
    return TR.explode_transitions(TR.prepare_sources(_facts(spark, folder)))


def prepared_waypoints(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Resolved stops of both sources, written as the waypoint table and read back."""
    out = out or new_output_dir(spark, "waypoints")
    write_parquet(TR.waypoints_from_facts(_facts(spark, folder), read_table(spark, folder, "gazetteer")), out)
    return spark.read.parquet(out)


def fact_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Where movements are lost: facts per source and kind with a year, a place, or both."""
    return TR.fact_coverage(_facts(spark, folder), read_table(spark, folder, "gazetteer"))


def implausible_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Extracted facts dated in the future or before their artifact was made, for review."""
    return TR.implausible_facts(checkpoint(explode_transitions(spark, folder)))


def joint_flows(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Movements traced over both sources, the museum object and the article of an
    artifact joined into one journey."""
    docs = artifact_documents(read_table(spark, folder, "wiki_raw"), read_table(spark, folder, "museum_raw"))
    return TR.joint_flows(prepared_waypoints(spark, folder, out), TR.same_artifacts(docs))


def flows_from_narrative(narrative: DataFrame, gazetteer: DataFrame, lo: int = config.YEAR_LO,
                         hi: int = config.YEAR_HI, as_of_year: int = config.AS_OF.year) -> DataFrame:
    """Legs between narrative stops arriving within ``[lo, hi]``.

    Stops are numbered per artifact by (sent_no, keyword_no, date_text,
    place_text) before unresolved ones are dropped; legs follow (year, seq)
    and the range filter comes after the legs are formed. The narrative facts
    are checkpointed once; artifacts over the row bound are counted on them
    once and that set serves both ordering steps, so neither reruns text
    extraction.
    """
    facts = checkpoint(narrative.select("artifact_id", "sent_no", "keyword_no", "date_text", "place_text"))
    hot = HotKeys(facts, "artifact_id")
    numbered = with_group_row_number(
        facts, "artifact_id", ["sent_no", "keyword_no", "date_text", "place_text"], hot=hot)
    stops = (
        TR.resolve_facts(numbered, gazetteer, as_of_year)
        .filter(F.col("year").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .select("artifact_id", "seq", "year", "place_text", "lat", "lon"))
    legs = with_previous(stops, "artifact_id", L.STOP_ORDER, ["lat", "lon"], hot=hot).filter("prev_exists")
    return L.filter_year_range(legs, lo, hi).select(
        "artifact_id", "seq", "year", "place_text", "lat", "lon",
        F.col("prev_lat").alias("lat_start"), F.col("prev_lon").alias("lon_start"))


def artifact_flows(spark: SparkSession, folder: str, lo: int = config.YEAR_LO,
                   hi: int = config.YEAR_HI) -> DataFrame:
    """Flagship: from artifact texts to movements arriving between ``lo`` and ``hi``."""
    gaz = read_table(spark, folder, "gazetteer")
    docs = artifact_documents(read_table(spark, folder, "wiki_raw"), read_table(spark, folder, "museum_raw"))
    return flows_from_narrative(TR.narrative_transitions(docs, gaz), gaz, lo, hi)
