"""Streaming jobs: exactly-once appends and incremental legs equal to batch legs."""

from __future__ import annotations

import os
import tempfile

from itinera.operators import legs as L
from itinera.plans import stream_jobs
from itinera.sources.tables import read_table, waypoints
from itinera.streaming import jobs as J
from tests.helpers import bag


def test_ingest_is_exactly_once(spark, small):
    out = tempfile.mkdtemp(prefix="ingest-test-")
    first = J.ingest_incremental(J.read_stream(spark, small, "snapshots.parquet"), f"{out}/t", f"{out}/c").count()
    again = J.ingest_incremental(J.read_stream(spark, small, "snapshots.parquet"), f"{out}/t", f"{out}/c").count()
    assert first == again == spark.read.parquet(os.path.join(small, "snapshots.parquet")).count()


def test_incremental_legs_match_batch_legs(spark, data_root):
    folder = os.path.join(data_root, "odd")
    out = tempfile.mkdtemp(prefix="legs-test-")
    got = J.incremental_legs(J.read_stream(spark, folder, "waypoints.parquet"),
                             f"{out}/s", f"{out}/l", f"{out}/t", f"{out}/c")
    want = L.movement_legs(waypoints(spark, folder))
    assert bag(got.collect()) == bag(want.collect())


def test_incremental_legs_across_batches_and_restart(spark, data_root):
    from pyspark.sql import functions as F

    folder = os.path.join(data_root, "odd")
    raw = spark.read.parquet(os.path.join(folder, "waypoints.parquet"))
    out = tempfile.mkdtemp(prefix="legs-batches-")
    parts = [raw.filter(F.abs(F.hash("artifact_id", "seq")) % 4 == k) for k in range(4)]
    src = f"{out}/src"
    for k, part in enumerate(parts[:2]):
        part.coalesce(1).write.parquet(f"{out}/stage{k}")
        spark.read.parquet(f"{out}/stage{k}").coalesce(1).write.mode("append").parquet(src)

    def run():
        return J.incremental_legs(J.read_stream(spark, src, "*.parquet", max_files=1),
                                  f"{out}/s", f"{out}/l", f"{out}/t", f"{out}/c")

    first = run()
    assert first.count() > 0
    for part in parts[2:]:
        part.coalesce(1).write.mode("append").parquet(src)
    got = run()
    want = L.movement_legs(waypoints(spark, folder))
    assert bag(got.collect()) == bag(want.collect())
    batches = {r[0] for r in spark.read.parquet(f"{out}/t").select("batch_id").distinct().collect()}
    assert len(batches) >= 4


def test_stream_geocode_upsert_matches_batch_upsert(spark, data_root):
    from pyspark.sql import functions as F

    from itinera.operators.gazetteer import latest_gazetteer, upsert_gazetteer

    folder = os.path.join(data_root, "odd")
    log = spark.read.parquet(os.path.join(folder, "geocode_log.parquet"))
    gaz = spark.read.parquet(os.path.join(folder, "gazetteer.parquet"))
    out = tempfile.mkdtemp(prefix="geo-batches-")
    # Later lookups first, so older answers arrive in later batches.
    for k in (2, 1, 0):
        log.filter(F.abs(F.hash("lookup_id")) % 3 == k).coalesce(1).write.mode("append").parquet(f"{out}/src")
    got = J.stream_geocode_upsert(J.read_stream(spark, f"{out}/src", "*.parquet", max_files=1), gaz,
                                  f"{out}/g", f"{out}/n", f"{out}/c")
    want = bag(latest_gazetteer(upsert_gazetteer(gaz, log)).select("place", "label", "lat", "lon").collect())
    assert bag(got.collect()) == want
    table = spark.read.parquet(f"{out}/g")
    assert bag(latest_gazetteer(table).select("place", "label", "lat", "lon").collect()) == want
    newest = spark.read.parquet(f"{out}/n")
    sizes = {r[0]: r[1] for r in newest.groupBy("batch_id").agg(F.count("*")).collect()}
    assert sizes[max(sizes)] == len(want) and len(sizes) >= 4  # one row per place, whatever came before
    # A restart adds nothing.
    J.stream_geocode_upsert(J.read_stream(spark, f"{out}/src", "*.parquet"), gaz, f"{out}/g", f"{out}/n", f"{out}/c")
    assert spark.read.parquet(f"{out}/g").count() == table.count()


def test_stream_quarantine_matches_batch_quarantine(spark, data_root):
    from pyspark.sql import functions as F

    from itinera.operators import snapshots as S

    folder = os.path.join(data_root, "odd")
    snaps = spark.read.parquet(os.path.join(folder, "snapshots.parquet"))
    out = tempfile.mkdtemp(prefix="quarantine-batches-")
    for k in range(3):
        snaps.filter(F.col("fetch_seq") % 3 == k).coalesce(1).write.mode("append").parquet(f"{out}/src")
    got = J.stream_quarantine(J.read_stream(spark, f"{out}/src", "*.parquet", max_files=1),
                              f"{out}/q", f"{out}/g", f"{out}/c")
    assert bag(got.collect()) == bag(S.quarantine_snapshots(snaps).collect())
    good = spark.read.parquet(f"{out}/g").drop("batch_id")
    assert bag(good.collect()) == bag(S.usable_snapshots(snaps).collect())


def test_ingest_resumes_without_loss_or_repeats(spark, data_root):
    from pyspark.sql import functions as F

    folder = os.path.join(data_root, "odd")
    snaps = spark.read.parquet(os.path.join(folder, "snapshots.parquet"))
    out = tempfile.mkdtemp(prefix="ingest-resume-")
    parts = [snaps.filter(F.col("fetch_seq") % 2 == k) for k in range(2)]
    parts[0].coalesce(1).write.mode("append").parquet(f"{out}/src")
    J.ingest_incremental(J.read_stream(spark, f"{out}/src", "*.parquet", max_files=1), f"{out}/t", f"{out}/c")
    parts[1].coalesce(1).write.mode("append").parquet(f"{out}/src")
    got = J.ingest_incremental(J.read_stream(spark, f"{out}/src", "*.parquet", max_files=1), f"{out}/t", f"{out}/c")
    assert bag(got.collect()) == bag(snaps.collect())


def _in_part_files(spark, folder, *names):
    """The named tables written as Spark does: each a folder of part files."""
    out = tempfile.mkdtemp(prefix="part-files-")
    for name in names:
        read_table(spark, folder, name).repartition(3).write.parquet(f"{out}/{name}.parquet")
    return out


def test_incremental_legs_of_a_table_in_part_files(spark, small):
    folder = _in_part_files(spark, small, "waypoints", "snapshots")
    want = L.movement_legs(waypoints(spark, small))
    assert bag(stream_jobs.incremental_legs(spark, folder).collect()) == bag(want.collect())


def test_ingest_of_a_table_in_part_files(spark, small):
    folder = _in_part_files(spark, small, "snapshots", "waypoints")
    want = read_table(spark, small, "snapshots")
    assert bag(stream_jobs.ingest_incremental(spark, folder).collect()) == bag(want.collect())


def test_stream_geocode_upsert_of_a_table_in_part_files(spark, small):
    folder = _in_part_files(spark, small, "gazetteer", "geocode_log")
    want = stream_jobs.stream_geocode_upsert(spark, small)
    assert bag(stream_jobs.stream_geocode_upsert(spark, folder).collect()) == bag(want.collect())


def test_stream_quarantine_of_a_table_in_part_files(spark, small):
    folder = _in_part_files(spark, small, "snapshots", "waypoints")
    want = stream_jobs.stream_quarantine_snapshots(spark, small)
    assert bag(stream_jobs.stream_quarantine_snapshots(spark, folder).collect()) == bag(want.collect())
