"""Reading the input tables of a folder, with their schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MUSEUM_RAW_COLUMNS = (
    "collection", "artifact_name", "artifact_link", "image_link", "text",
    "creation_info", "physical_characteristics", "acquired_by", "category",
)
WIKI_RAW_COLUMNS = (
    "category", "title", "text", "entity", "location", "inception", "image",
    "discovery", "country",
)
MUSEUM_RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in MUSEUM_RAW_COLUMNS])
WIKI_RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in WIKI_RAW_COLUMNS])

WAYPOINT_SCHEMA = T.StructType([
    T.StructField("artifact_id", T.StringType()),
    T.StructField("artifact_name", T.StringType()),
    T.StructField("seq", T.IntegerType()),
    T.StructField("year", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("image_link", T.StringType()),
])

LEGACY_PREPARED_SCHEMA = T.StructType([
    T.StructField("artifact_name", T.StringType()),
    T.StructField("transitions", T.StringType()),
    T.StructField("image_link", T.StringType()),
])

SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("fetch_seq", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("request_key", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def waypoints(spark: SparkSession, folder: str) -> DataFrame:
    """The waypoint table with whole-number years as ints."""
    return normalize_waypoints(read_table(spark, folder, "waypoints"))


def normalize_waypoints(df: DataFrame) -> DataFrame:
    """Waypoint columns in order, with the float year (``1650.0``) as an int."""
    return df.select(
        "artifact_id", "artifact_name", F.col("seq").cast("int").alias("seq"),
        F.col("year").cast("int").alias("year"), "lat", "lon", "image_link",
    )
