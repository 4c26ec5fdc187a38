"""Journeys: stops ordered in time, legs between them and the map's views.

Input is a waypoint table ``artifact_id, artifact_name, seq, year, lat, lon,
image_link`` with int years. Within an artifact, stops are ordered by
``(year, seq)``. Artifacts are told apart by id, never by display name, so
namesakes do not merge. Zero is a real year and (0, 0) a real place; only null
means missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from itinera import config
from itinera.operators.ordering import with_previous, with_row_number
from itinera.session import bounded_broadcast

WAYPOINT_COLUMNS = ["artifact_id", "artifact_name", "seq", "year", "lat", "lon", "image_link"]
LEG_COLUMNS = WAYPOINT_COLUMNS + ["lat_start", "lon_start"]
STOP_ORDER = ["year", "seq"]


def stop_counts(waypoints: DataFrame) -> DataFrame:
    """Rows per artifact; an aggregate with map-side combining, safe under skew."""
    return waypoints.groupBy("artifact_id").agg(F.count(F.lit(1)).alias("n_stops"))


def multi_stop_artifacts(waypoints: DataFrame) -> DataFrame:
    """Waypoints of artifacts with at least two rows (rows, not distinct places)."""
    multi = stop_counts(waypoints).filter(F.col("n_stops") > 1).select("artifact_id")
    return waypoints.join(bounded_broadcast(multi), "artifact_id", "left_semi").select(*WAYPOINT_COLUMNS)


def previous_stop(waypoints: DataFrame) -> DataFrame:
    """Every waypoint with the coordinates of its artifact's previous stop.

    The first stop of an artifact gets nulls; an exact repeat follows its twin,
    so its start is its own place.
    """
    prev = with_previous(waypoints.select(*WAYPOINT_COLUMNS), "artifact_id", STOP_ORDER, ["lat", "lon"])
    return prev.select(
        *WAYPOINT_COLUMNS,
        F.col("prev_lat").alias("lat_start"), F.col("prev_lon").alias("lon_start"),
    )


def movement_legs(waypoints: DataFrame) -> DataFrame:
    """One leg per stop after its artifact's first, with where it came from.

    Legs that stay in place and legs leaving (0, 0) remain; the number of legs
    is the number of rows minus the number of artifacts.
    """
    prev = with_previous(waypoints.select(*WAYPOINT_COLUMNS), "artifact_id", STOP_ORDER, ["lat", "lon"])
    return prev.filter("prev_exists").select(
        *WAYPOINT_COLUMNS,
        F.col("prev_lat").alias("lat_start"), F.col("prev_lon").alias("lon_start"),
    )


def artifact_origins(waypoints: DataFrame) -> DataFrame:
    """The first stop of every artifact with more than one stop.

    A single aggregate: the minimum of the whole row ordered by (year, seq, the
    rest), with partial aggregation before the shuffle.
    """
    order_key = F.struct("year", "seq", "lat", "lon", "artifact_name", "image_link")
    first = waypoints.groupBy("artifact_id").agg(
        F.min_by(F.struct(*WAYPOINT_COLUMNS[1:]), order_key).alias("first"),
        F.count(F.lit(1)).alias("n"),
    )
    return first.filter(F.col("n") > 1).select("artifact_id", "first.*").select(*WAYPOINT_COLUMNS)


def filter_year_range(legs: DataFrame, lo: int = config.YEAR_LO, hi: int = config.YEAR_HI) -> DataFrame:
    """Legs whose arrival year lies in ``[lo, hi]``, applied after legs are formed."""
    return legs.filter(F.col("year").between(lo, hi))


def year_bounds(legs: DataFrame, as_of_year: int = config.AS_OF.year) -> DataFrame:
    """One row: the smallest leg year and the largest, capped at ``as_of_year``.

    With no legs both are null (the cap never turns a null into a year).
    """
    agg = legs.agg(F.min("year").alias("min_year"), F.max("year").alias("max_year"))
    return agg.select(
        F.col("min_year").cast("int").alias("min_year"),
        F.when(F.col("max_year") > as_of_year, F.lit(as_of_year))
        .otherwise(F.col("max_year")).cast("int").alias("max_year"),
    )


def scale_years(legs: DataFrame) -> DataFrame:
    """Add ``year_scaled`` in [0, 1] over the span of years of ``legs``.

    The span is a scalar subquery (a one-row aggregate), so no unpartitioned
    window or cross join is needed. Null when all years are equal.
    """
    lo = legs.agg(F.min("year")).scalar()
    hi = legs.agg(F.max("year")).scalar()
    return legs.withColumn(
        "year_scaled",
        F.try_divide((F.col("year") - lo).cast("double"), (hi - lo).cast("double")),
    )


def map_features(legs: DataFrame) -> DataFrame:
    """Map shapes per leg: a point at the destination and a two-point path.

    Coordinates are longitude first. Each leg has its own path.
    """
    return legs.select(
        "artifact_id", "seq", "year",
        F.array("lon", "lat").alias("point"),
        F.array(F.array("lon_start", "lat_start"), F.array("lon", "lat")).alias("path"),
    )


def chronology(waypoints: DataFrame) -> DataFrame:
    """All waypoints with ``row_no``, their position in (year, artifact_id, seq) order."""
    return with_row_number(waypoints.select(*WAYPOINT_COLUMNS), ["year", "artifact_id", "seq"]) \
        .select(*WAYPOINT_COLUMNS, "row_no")


def earliest_legs(legs: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` legs in (year, artifact_id, seq) order, numbered 0..n-1.

    Planned as a top-k (``TakeOrderedAndProject``): each task keeps its own n
    best rows, so only n rows per task reach the final merge. The numbering
    then runs over at most n rows.
    """
    order = ["year", "artifact_id", "seq", "lat", "lon", "artifact_name", "image_link", "lat_start", "lon_start"]
    top = legs.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.withColumn("row_no", (F.row_number().over(w) - 1).cast("int"))


def preview(df: DataFrame, order: list[str], n: int = 5, offset: int = 0) -> DataFrame:
    """Rows ``offset .. offset+n-1`` of ``df`` in ``order``, numbered from ``offset``."""
    full = order + [c for c in df.columns if c not in order]
    top = df.orderBy(*full).offset(offset).limit(n) if offset else df.orderBy(*full).limit(n)
    w = Window.orderBy(*full)
    return top.withColumn("row_no", (F.row_number().over(w) - 1 + offset).cast("long"))


def map_view(legs: DataFrame, n: int = 100, lo: int | None = None, hi: int | None = None,
             as_of_year: int = config.AS_OF.year) -> DataFrame:
    """The map page's query over its first ``n`` legs.

    Bounds come from those legs only; the range defaults to the bounds. The
    returned legs carry their ``row_no``, colour scale and shapes.
    """
    # Windows over these few legs read them once, where subqueries would recompute them.
    shown = Window.partitionBy()
    earliest, latest = F.min("year").over(shown), F.max("year").over(shown)
    first = earliest_legs(legs, n).withColumns({
        "_lo": earliest if lo is None else F.lit(lo),
        "_hi": F.least(latest, F.lit(as_of_year)) if hi is None else F.lit(hi)})
    chosen = first.filter(F.col("year").between(F.col("_lo"), F.col("_hi")))
    scaled = F.try_divide((F.col("year") - earliest).cast("double"), (latest - earliest).cast("double"))
    return chosen.withColumn("year_scaled", scaled).select(
        *LEG_COLUMNS, "row_no", "year_scaled",
        F.array("lon", "lat").alias("point"),
        F.array(F.array("lon_start", "lat_start"), F.array("lon", "lat")).alias("path"),
    )


def flows_by_decade(legs: DataFrame) -> DataFrame:
    """Legs counted per arrival decade and (start, end) coordinate pair.

    A decade is ``floor(year / 10) * 10`` (so 1650-1659 is 1650 and -5..-1 is
    -10). One aggregate with map-side combining; it feeds a density map of
    movements.
    """
    decade = (F.floor(F.col("year") / 10) * 10).cast("int")
    return legs.groupBy(decade.alias("decade"), "lat_start", "lon_start", "lat", "lon") \
        .agg(F.count(F.lit(1)).alias("n_legs"))
