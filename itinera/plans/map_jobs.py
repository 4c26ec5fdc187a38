"""Jobs over the waypoint table: journeys, legs and the map's queries.

Each function takes a session and the folder holding the input tables, and
returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itinera import config
from itinera.operators import legs as L
from itinera.operators import places as PL
from itinera.operators.ordering import with_group_row_number
from itinera.session import checkpoint, new_output_dir
from itinera.sources.files import export_csv, read_stage_table
from itinera.sources.tables import WAYPOINT_SCHEMA, read_table, waypoints


def multi_stop_artifacts(spark: SparkSession, folder: str) -> DataFrame:
    """Waypoints of artifacts with more than one stop."""
    return L.multi_stop_artifacts(waypoints(spark, folder))


def previous_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Every waypoint with the coordinates of its artifact's previous stop."""
    return L.previous_stop(waypoints(spark, folder))


def movement_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Legs of each artifact's journey: every stop after the first, with where it came from."""
    return L.movement_legs(waypoints(spark, folder))


def artifact_origins(spark: SparkSession, folder: str) -> DataFrame:
    """The first stop of every artifact that travelled."""
    return L.artifact_origins(waypoints(spark, folder))


def filter_year_range(spark: SparkSession, folder: str, lo: int = config.YEAR_LO,
                      hi: int = config.YEAR_HI) -> DataFrame:
    """Legs arriving within ``[lo, hi]``, filtered after the legs are formed."""
    return L.filter_year_range(movement_legs(spark, folder), lo, hi)


def year_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """The map slider's bounds: earliest leg year and latest, capped at the reference year."""
    return L.year_bounds(movement_legs(spark, folder))


def scale_years(spark: SparkSession, folder: str) -> DataFrame:
    """Legs of the default range with each year placed on a 0-1 colour scale."""
    return L.scale_years(filter_year_range(spark, folder))


def map_features(spark: SparkSession, folder: str) -> DataFrame:
    """A point and a two-point path per leg of the default range."""
    return L.map_features(filter_year_range(spark, folder))


def chronology(spark: SparkSession, folder: str) -> DataFrame:
    """All waypoints numbered in time order."""
    return L.chronology(waypoints(spark, folder))


def earliest_legs(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """The first ``n`` legs in time order, before any range filter."""
    return L.earliest_legs(movement_legs(spark, folder), n)


def preview(spark: SparkSession, folder: str, n: int = 5, offset: int = 0) -> DataFrame:
    """A few waypoints in a fixed order, from an offset."""
    return L.preview(waypoints(spark, folder), ["artifact_id", "seq", "year"], n, offset)


def map_view(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """The map page's whole query: first legs, bounds, range, colour scale and shapes."""
    return L.map_view(movement_legs(spark, folder), n)


def export_waypoints_csv(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the waypoint table as headed CSV files for the map, and read it back.

    Years keep their float form (``1650.0``).
    """
    out = out or new_output_dir(spark, "waypoints-csv")
    export_csv(read_table(spark, folder, "waypoints"), out)
    return read_stage_table(spark, out, WAYPOINT_SCHEMA)


def flows_by_decade(spark: SparkSession, folder: str) -> DataFrame:
    """Legs per arrival decade and coordinate pair, for a density map of movements."""
    return L.flows_by_decade(movement_legs(spark, folder))


def artifact_stops(spark: SparkSession, folder: str) -> DataFrame:
    """Each artifact's whole journey as rows: every stop numbered 0.. (``stop_no``)
    in (year, seq) order, repeats included. The row form of a journey list,
    built with bounded windows and a range sort for huge artifacts."""
    wp = waypoints(spark, folder).select("artifact_id", "year", "seq", "lat", "lon")
    return with_group_row_number(wp, "artifact_id", ["year", "seq"], name="stop_no") \
        .select("artifact_id", "stop_no", "year", "lat", "lon")


def artifact_stays(spark: SparkSession, folder: str) -> DataFrame:
    """Where each artifact was in any year: its stays at one place after another."""
    return PL.artifact_stays(waypoints(spark, folder))


def artifact_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Artifacts that came back to a place they had left, for restitution research."""
    return PL.artifact_returns(checkpoint(artifact_stays(spark, folder)))


def place_holdings(spark: SparkSession, folder: str) -> DataFrame:
    """How many artifacts every place held over time, by the years in which that changed."""
    return PL.place_holdings(artifact_stays(spark, folder))


def displaced_finds(spark: SparkSession, folder: str) -> DataFrame:
    """Artifacts kept away from where they were discovered, with the distance, for restitution research."""
    return PL.displaced_finds(read_table(spark, folder, "wiki_raw"), read_table(spark, folder, "gazetteer"))


def place_visits(spark: SparkSession, folder: str, lo: int = config.YEAR_LO, hi: int = config.YEAR_HI) -> DataFrame:
    """How many artifacts arrived at and left every gazetteer place within ``[lo, hi]``."""
    return PL.place_visits(movement_legs(spark, folder), read_table(spark, folder, "gazetteer"), lo, hi)


def collection_provenance(spark: SparkSession, folder: str) -> DataFrame:
    """Objects of each museum collection counted by their place of origin."""
    return PL.collection_provenance(read_table(spark, folder, "museum_raw"), waypoints(spark, folder))


def artifact_journeys(spark: SparkSession, folder: str) -> DataFrame:
    """Per artifact: stop count and first and last year (an aggregate, no arrays)."""
    return waypoints(spark, folder).groupBy("artifact_id").agg(
        F.max("artifact_name").alias("artifact_name"),
        F.count(F.lit(1)).cast("int").alias("n_stops"),
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
    )
