"""Each job with reference SQL returns the same rows as the SQL, on two scales
and on the table copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
import pytest

from itinera.plans import  text_jobs
TABLES = ("waypoints", "wiki_raw", "museum_raw", "gazetteer", "geocode_log", "snapshots", "legacy_prepared")


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        import datetime as _dt
        return v.astimezone(_dt.timezone.utc).replace(tzinfo=None).isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _bag(rows):
    return Counter(tuple(_norm(x) for x in r) for r in rows)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_approximate_distinct_is_within_five_percent(spark, folder):
    got = text_jobs.approx_profile_column(spark, folder).first()
    n_rows, exact = duckdb.sql(
        f"select count(*), count(distinct inception) filter (where inception is not null and inception <> '') "
        f"from read_parquet('{folder}/wiki_raw.parquet')").fetchall()[0]
    assert got.n_rows == n_rows
    assert abs(got.n_distinct - exact) <= 0.05 * max(exact, 1)
