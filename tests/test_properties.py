"""Properties of the journey operators on generated stops, against plain Python."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from itinera.operators import legs as L
from itinera.operators.ordering import with_previous
from tests.helpers import bag

SCHEMA = "artifact_id string, artifact_name string, seq int, year int, lat double, lon double, image_link string"

stop = st.tuples(
    st.sampled_from(["a", "b", "c"]),
    st.integers(0, 3),
    st.integers(-2, 2),
    st.sampled_from([0.0, 1.0, 2.5]),
)


def brute_legs(rows):
    by_artifact = {}
    for r in rows:
        by_artifact.setdefault(r[0], []).append(r)
    out = []
    for stops in by_artifact.values():
        stops.sort(key=lambda r: (r[3], r[2], r[4], r[5], r[1], r[6] or ""))
        for prev, cur in zip(stops, stops[1:]):
            out.append((*cur, prev[4], prev[5]))
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(stop, max_size=14))
def test_legs_equal_brute_force_on_both_paths(spark, stops):
    # Rows with equal (artifact_id, seq) are copies, as in the waypoint table.
    place = {}
    rows = []
    for a, seq, year, lat in stops:
        year, lat = place.setdefault((a, seq), (year, lat))
        rows.append((a, a.upper(), seq, year, lat, -lat, None))
    wp = spark.createDataFrame(rows, SCHEMA).repartition(3)
    want = bag(brute_legs(rows))
    assert bag(L.movement_legs(wp).collect()) == want
    hot = with_previous(wp, "artifact_id", ["year", "seq"], ["lat", "lon"], hot_threshold=1) \
        .filter("prev_exists").select(*L.WAYPOINT_COLUMNS, "prev_lat", "prev_lon")
    assert bag(hot.collect()) == want
    assert sum(want.values()) == len(rows) - len({r[0] for r in rows})
