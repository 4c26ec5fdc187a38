"""Legs, origins and the map views, on hand-made stops and on the waypoint table."""

from __future__ import annotations

import duckdb
from pyspark.sql import functions as F

from itinera.operators import legs as L
from tests.helpers import bag
from itinera.sources.tables import waypoints as read_waypoints

SCHEMA = "artifact_id string, artifact_name string, seq int, year int, lat double, lon double, image_link string"


def stops(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_legs_keep_zero_origin_and_stay_in_place(spark):
    wp = stops(spark, [
        ("a", "A", 0, 100, 0.0, 0.0, None),
        ("a", "A", 1, 200, 5.0, 5.0, None),
        ("a", "A", 2, 300, 5.0, 5.0, None),
        ("b", "B", 0, 50, 1.0, 1.0, "img"),
    ])
    got = sorted((r.year, r.lat_start, r.lon_start, r.lat) for r in L.movement_legs(wp).collect())
    assert got == [(200, 0.0, 0.0, 5.0), (300, 5.0, 5.0, 5.0)]
    ranged = L.filter_year_range(L.movement_legs(wp), 200, 200).collect()
    assert [(r.year, r.lat_start) for r in ranged] == [(200, 0.0)]
    assert L.multi_stop_artifacts(wp).select("artifact_id").distinct().collect()[0][0] == "a"
    origin = L.artifact_origins(wp).collect()
    assert [(r.artifact_id, r.year) for r in origin] == [("a", 100)]


def test_ties_break_by_seq_and_repeats_follow_twin(spark):
    wp = stops(spark, [
        ("a", "A", 1, 100, 2.0, 2.0, None),
        ("a", "A", 0, 100, 1.0, 1.0, None),
        ("a", "A", 0, 100, 1.0, 1.0, None),
    ])
    got = bag((r.seq, r.lat_start) for r in L.previous_stop(wp).collect())
    assert got == bag([(0, None), (0, 1.0), (1, 1.0)])


def test_year_bounds_cap_and_empty(spark):
    legs = stops(spark, [("a", "A", 0, -500, 0.0, 0.0, None), ("a", "A", 1, 2030, 0.0, 0.0, None)])
    assert tuple(L.year_bounds(legs).first()) == (-500, 2019)
    assert tuple(L.year_bounds(legs.limit(0)).first()) == (None, None)


def test_legs_match_brute_force(spark, small):
    wp = read_waypoints(spark, small)
    got = L.movement_legs(wp).collect()
    con = duckdb.connect()
    con.execute(f"create view w as select artifact_id, artifact_name, seq, cast(year as int) as year, lat, lon, image_link from '{small}/waypoints.parquet'")
    want = con.execute("""
        select artifact_id, artifact_name, seq, year, lat, lon, image_link, lat_start, lon_start from (
          select *, lag(lat) over w as lat_start, lag(lon) over w as lon_start, row_number() over w as rn
          from w window w as (partition by artifact_id order by year, seq, lat, lon, artifact_name, image_link))
        where rn > 1""").fetchall()
    assert bag(got) == bag(want)
    n_art = wp.select("artifact_id").distinct().count()
    assert len(got) == wp.count() - n_art


def test_chronology_positions_are_dense(spark, small):
    wp = read_waypoints(spark, small)
    ch = L.chronology(wp)
    rows = ch.orderBy("row_no").collect()
    assert [r.row_no for r in rows] == list(range(wp.count()))
    years = [r.year for r in rows]
    assert years == sorted(years)


def test_map_view_and_earliest(spark, small):
    wp = read_waypoints(spark, small)
    legs = L.movement_legs(wp)
    first = L.earliest_legs(legs).collect()
    assert [r.row_no for r in first] == list(range(100))
    mv = L.map_view(legs).collect()
    assert all(0.0 <= r.year_scaled <= 1.0 for r in mv if r.year_scaled is not None)
    assert all(r.path[1] == r.point for r in mv)
    sc = L.scale_years(L.filter_year_range(legs)).agg(F.min("year_scaled"), F.max("year_scaled")).first()
    assert tuple(sc) == (0.0, 1.0)


def test_hot_key_path_matches_window_path(spark, data_root):
    import os
    from itinera.operators.ordering import with_group_row_number, with_previous

    wp = read_waypoints(spark, os.path.join(data_root, "odd"))
    cols = ["artifact_id", "year", "seq", "lat", "lon", "prev_lat", "prev_lon", "prev_exists"]
    by_window = with_previous(wp, "artifact_id", ["year", "seq"], ["lat", "lon"]).select(*cols)
    by_sort = with_previous(wp, "artifact_id", ["year", "seq"], ["lat", "lon"], hot_threshold=1).select(*cols)
    assert bag(by_window.collect()) == bag(by_sort.collect())
    distinct = wp.dropDuplicates(["artifact_id", "seq"])
    n1 = with_group_row_number(distinct, "artifact_id", ["year", "seq"], name="k").select("artifact_id", "seq", "k")
    n2 = with_group_row_number(distinct, "artifact_id", ["year", "seq"], name="k", hot_threshold=1) \
        .select("artifact_id", "seq", "k")
    assert bag(n1.collect()) == bag(n2.collect())
