"""Where artifacts were: stays, returns, visits of places and origins.

Input is a waypoint table with int years (see ``operators.legs``). A stop that
repeats an earlier row adds nothing. (0, 0) is a real place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from itinera import config
from itinera.functions.text import strip_ws
from itinera.operators.documents import museum_artifact_id, wiki_artifact_id
from itinera.operators.gazetteer import latest_gazetteer
from itinera.operators.legs import STOP_ORDER, filter_year_range
from itinera.operators.ordering import HotKeys, with_group_row_number, with_previous
from itinera.session import bounded_broadcast


def artifact_stays(waypoints: DataFrame) -> DataFrame:
    """``artifact_id, stay_no, lat, lon, from_year, to_year``: successive stays.

    A stay is a longest run of stops at one place and ends when the next one
    begins; an artifact's last stay has no end.
    """
    stops = waypoints.select("artifact_id", "year", "seq", "lat", "lon")
    hot = HotKeys(stops, "artifact_id")
    before = with_previous(stops, "artifact_id", STOP_ORDER, ["lat", "lon"], hot=hot)
    stays_put = F.col("prev_exists") & (F.col("lat") == F.col("prev_lat")) & (F.col("lon") == F.col("prev_lon"))
    begins = before.filter(~stays_put).select(*stops.columns)
    numbered = with_group_row_number(begins, "artifact_id", STOP_ORDER, "stay_no", hot=hot)
    # Counted backwards, the previous stay is the next one.
    backwards = numbered.withColumn("_back", -F.col("stay_no"))
    ended = with_previous(backwards, "artifact_id", ["_back"], ["year"], hot=hot)
    return ended.select("artifact_id", "stay_no", "lat", "lon", F.col("year").alias("from_year"),
                        F.col("prev_year").alias("to_year"))


def artifact_returns(stays: DataFrame) -> DataFrame:
    """Stays at a place where the artifact had been before, with the year it had left.

    ``stays`` is read twice, so pass a stored table.
    """
    at_place = stays.withColumn("_at", F.struct("artifact_id", "lat", "lon"))
    again = with_previous(at_place, "_at", ["stay_no"], ["to_year"]).filter("prev_exists")
    return again.select("artifact_id", "stay_no", "lat", "lon", F.col("prev_to_year").alias("left_year"),
                        F.col("from_year").alias("returned_year"))


def place_holdings(stays: DataFrame) -> DataFrame:
    """``lat, lon, year, n_artifacts``: how many artifacts each place held when a year was over.

    There is a row for every year in which a stay there begins or ends; the
    number holds until the place's next row. An artifact's stays follow each
    other, so the sum of arrivals and departures counts it once at most. They
    are summed per place and year first, so a place has a row per year at most.
    """
    changes = F.array(F.struct(F.col("from_year").alias("year"), F.lit(1).alias("change")),
                      F.struct(F.col("to_year").alias("year"), F.lit(-1).alias("change")))
    yearly = (stays.select("lat", "lon", F.inline(changes)).filter(F.col("year").isNotNull())
              .groupBy("lat", "lon", "year").agg(F.sum("change").alias("change")))
    so_far = Window.partitionBy("lat", "lon").orderBy("year")
    return yearly.select("lat", "lon", "year", F.sum("change").over(so_far).alias("n_artifacts"))


def displaced_finds(wiki_raw: DataFrame, gazetteer: DataFrame, radius_km: float = 6371.0) -> DataFrame:
    """Artifacts kept at another point than the one they were discovered at.

    ``artifact_id``, the claims ``discovery`` and ``location`` as stored, the
    newest coordinates of both places and the great-circle ``distance_km``
    between them. Claims without coordinates give no row; namesakes with other
    claims have rows of their own.
    """
    claims = wiki_raw.select(wiki_artifact_id(F.col("title")).alias("artifact_id"), "discovery", "location").distinct()
    known = latest_gazetteer(gazetteer.select("place", "lat", "lon", "version")).filter("lat IS NOT NULL AND lon IS NOT NULL")
    found, kept = (bounded_broadcast(known.select(F.col("place").alias(f"_{name}"), F.col("lat").alias(f"{name}_lat"),
                                                  F.col("lon").alias(f"{name}_lon"))) for name in ("found", "kept"))
    placed = (claims.join(found, strip_ws(F.col("discovery")) == F.col("_found"))
              .join(kept, strip_ws(F.col("location")) == F.col("_kept"))
              .filter("found_lat <> kept_lat OR found_lon <> kept_lon"))
    half = lambda a, b: F.pow(F.sin(F.radians(F.col(a) - F.col(b)) / 2), 2)
    chord = half("found_lat", "kept_lat") + half("found_lon", "kept_lon") * F.cos(F.radians("found_lat")) * F.cos(F.radians("kept_lat"))
    distance = 2 * radius_km * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))
    return placed.select("artifact_id", "discovery", "location", "found_lat", "found_lon", "kept_lat", "kept_lon",
                         distance.alias("distance_km"))


def place_visits(legs: DataFrame, gazetteer: DataFrame, lo: int = config.YEAR_LO,
                 hi: int = config.YEAR_HI) -> DataFrame:
    """``place, n_arrived, n_left``: artifacts that came to and left each gazetteer place.

    A place is where any version of its gazetteer entry lies. Moves between two
    points of one place count neither way.
    """
    points = gazetteer.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select("place", "lat", "lon").distinct()
    here, there = F.struct("lat", "lon"), F.struct(F.col("lat_start").alias("lat"), F.col("lon_start").alias("lon"))
    ends = F.array(F.struct(F.lit(True).alias("arrived"), here.alias("at"), there.alias("other")),
                   F.struct(F.lit(False).alias("arrived"), there.alias("at"), here.alias("other")))
    moves = filter_year_range(legs, lo, hi).filter(here != there).select("artifact_id", F.inline(ends))
    at = bounded_broadcast(points.select("place", F.struct("lat", "lon").alias("at")))
    other = bounded_broadcast(points.select("place", F.struct("lat", "lon").alias("other")))
    seen = moves.join(at, "at").join(other, ["place", "other"], "left_anti") \
        .select("place", "arrived", "artifact_id").distinct()
    counts = seen.groupBy("place").agg(F.count_if("arrived").alias("n_arrived"),
                                       F.count_if(~F.col("arrived")).alias("n_left"))
    return gazetteer.select("place").distinct().join(counts, "place", "left").fillna(0, ["n_arrived", "n_left"])


def collection_provenance(museum_raw: DataFrame, waypoints: DataFrame, base: str = config.SITE_BASE) -> DataFrame:
    """``collection, lat, lon, n_artifacts``: where each collection's objects started.

    An object counts once in every collection that lists it.
    """
    listed = museum_raw.select("collection", museum_artifact_id(F.col("artifact_link"), base).alias("artifact_id")).distinct()
    origins = waypoints.filter(F.col("artifact_id").startswith("museum:")).groupBy("artifact_id").agg(
        F.min_by(F.struct("lat", "lon"), F.struct(*STOP_ORDER)).alias("origin"))
    return listed.join(origins, "artifact_id").groupBy("collection", "origin.lat", "origin.lon").agg(
        F.count(F.lit(1)).alias("n_artifacts"))
