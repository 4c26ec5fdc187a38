"""Streaming jobs over a folder of input tables, each with fresh output and
checkpoint folders under the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from itinera.session import new_output_dir
from itinera.sources.tables import read_table
from itinera.streaming import jobs as J


def ingest_incremental(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Append stored responses to a target table as a stream, exactly once across restarts."""
    out = out or new_output_dir(spark, "ingest")
    return J.ingest_incremental(J.read_stream(spark, folder, "snapshots.parquet"), f"{out}/target", f"{out}/checkpoint")


def stream_quarantine_snapshots(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Validate stored responses as a stream; returns the quarantine table."""
    out = out or new_output_dir(spark, "stream-quarantine")
    return J.stream_quarantine(J.read_stream(spark, folder, "snapshots.parquet"),
                               f"{out}/quarantine", f"{out}/good", f"{out}/checkpoint")


def stream_geocode_upsert(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Keep the gazetteer current as geocoder lookups stream in; returns the current places."""
    out = out or new_output_dir(spark, "stream-gazetteer")
    return J.stream_geocode_upsert(J.read_stream(spark, folder, "geocode_log.parquet"),
                                   read_table(spark, folder, "gazetteer"), f"{out}/gazetteer", f"{out}/newest", f"{out}/checkpoint")


def incremental_legs(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Keep the legs table current as waypoints stream in, recomputing only touched artifacts."""
    out = out or new_output_dir(spark, "stream-legs")
    return J.incremental_legs(J.read_stream(spark, folder, "waypoints.parquet"),
                              f"{out}/stops", f"{out}/legs", f"{out}/touched", f"{out}/checkpoint")
