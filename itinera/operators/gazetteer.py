"""The gazetteer: place names with labels and coordinates, kept as versions.

A row ``(place, label, lat, lon, version)``; null coordinates mean a known but
unresolved name. Lookups use the newest version of each place, and successful
geocoder answers are added as new versions instead of overwriting old ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itinera.functions.text import strip_ws
from itinera.session import bounded_broadcast

GAZETTEER_COLUMNS = ["place", "label", "lat", "lon", "version"]


def latest_gazetteer(gazetteer: DataFrame) -> DataFrame:
    """One row per place: the row with the greatest version.

    Carries only the columns it is given, so a caller that needs just the
    coordinates can select them first and the scan reads nothing else.
    """
    rest = [c for c in gazetteer.columns if c != "place"]
    newest = gazetteer.groupBy("place").agg(F.max_by(F.struct(*rest), "version").alias("r"))
    return newest.select("place", *[F.col(f"r.{c}").alias(c) for c in rest])


def geocoder_answers(log: DataFrame) -> DataFrame:
    """The latest successful answer per trimmed address.

    Only ``OK`` rows with both coordinates count. Latest is by
    ``(looked_up_at, lookup_id)``, so late rows count by their own time and
    replayed log lines (exact copies) count once.
    """
    ok = log.filter((F.col("status") == "OK") & F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return (
        ok.withColumn("address", strip_ws(F.col("address")))
        .groupBy("address")
        .agg(F.max_by(F.struct("lat", "lon", "looked_up_at", "lookup_id"),
                      F.struct("looked_up_at", "lookup_id")).alias("a"))
        .select("address", "a.lat", "a.lon", "a.looked_up_at", "a.lookup_id")
    )


def upsert_gazetteer(gazetteer: DataFrame, log: DataFrame) -> DataFrame:
    """Every gazetteer row, plus a new version for each changed or new answer."""
    return gazetteer.select(*GAZETTEER_COLUMNS).unionByName(new_versions(gazetteer, log))


def new_versions(gazetteer: DataFrame, log: DataFrame) -> DataFrame:
    """The gazetteer rows that a geocoder log adds.

    A new address enters at version 1 with a null label; a known place whose
    latest coordinates differ from the answer (null differs) gets version + 1
    with the same label. Failures never change anything, and upserting the
    same log again adds no rows.
    """
    latest = latest_gazetteer(gazetteer)
    answers = geocoder_answers(log).select(F.col("address").alias("place"),
                                           F.col("lat").alias("a_lat"), F.col("lon").alias("a_lon"))
    merged = answers.join(latest, "place", "left")
    changed = merged.filter(
        F.col("version").isNull()
        | ~(F.col("lat").eqNullSafe(F.col("a_lat")) & F.col("lon").eqNullSafe(F.col("a_lon")))
    )
    return changed.select(
        "place", "label", F.col("a_lat").alias("lat"), F.col("a_lon").alias("lon"),
        F.coalesce(F.col("version") + 1, F.lit(1)).cast("long").alias("version"),
    )


def moved_places(gazetteer: DataFrame, grown: DataFrame) -> DataFrame:
    """Where places moved: ``lat`` and ``lon`` of an earlier version, ``new_lat`` and ``new_lon``.

    ``grown`` is ``gazetteer`` with new versions. Coordinates that several
    places were ever recorded at are left out, since they don't tell which
    place is meant, and so are places whose newest version has no coordinates.
    """
    alone = (gazetteer.filter("place is not null and lat is not null and lon is not null")
             .groupBy("lat", "lon").agg(F.min("place").alias("place"), F.max("place").alias("_last"))
             .filter(F.col("place") == F.col("_last")).drop("_last"))
    newest = latest_gazetteer(grown.select("place", "lat", "lon", "version")).select(
        "place", F.col("lat").alias("new_lat"), F.col("lon").alias("new_lon"))
    return (alone.join(newest, "place").filter("new_lat is not null and new_lon is not null")
            .filter("lat <> new_lat or lon <> new_lon").drop("place"))


def correct_waypoints(waypoints: DataFrame, moved: DataFrame) -> DataFrame:
    """``waypoints`` with those at a moved place's earlier coordinates set to its newest ones.

    Only places that moved are joined, so most rows pass through unchanged.
    """
    joined = waypoints.join(bounded_broadcast(moved), ["lat", "lon"], "left")
    return joined.withColumns({"lat": F.coalesce("new_lat", "lat"),
                               "lon": F.coalesce("new_lon", "lon")}).select(*waypoints.columns)


def newer_answers(table: DataFrame, answers: DataFrame) -> DataFrame:
    """New versions for a gazetteer table that remembers when its answers were given.

    ``table`` has the gazetteer's columns with ``answered_at`` and
    ``answer_id``. An answer counts only when it is newer than the one already
    applied, so a late batch never undoes a newer answer.
    """
    found = answers.select(
        F.col("address").alias("place"), F.col("lat").alias("_lat"), F.col("lon").alias("_lon"),
        F.struct(F.col("looked_up_at").alias("answered_at"), F.col("lookup_id").alias("answer_id")).alias("_answer"))
    joined = found.join(latest_gazetteer(table), "place", "left")
    newer = F.col("answered_at").isNull() | (F.col("_answer") > F.struct("answered_at", "answer_id"))
    return joined.filter(newer).select(
        "place", "label", F.col("_lat").alias("lat"), F.col("_lon").alias("lon"),
        F.coalesce(F.col("version") + 1, F.lit(1)).cast("long").alias("version"), "_answer.*")
