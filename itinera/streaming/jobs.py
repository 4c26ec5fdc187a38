"""Incremental jobs on Structured Streaming.

Each job reads a table folder as a file stream, keeps its progress in a
checkpoint folder, and writes results so that a restart from the checkpoint
neither loses nor repeats rows:

* appends go through the file sink, whose commit log makes them exactly-once;
* per-batch outputs are written by ``foreachBatch`` into a folder named after
  the batch id, replaced whole when a batch is replayed after a failure.

``source`` arguments are a folder and a file-name glob, so one table can be
picked out of a folder that holds several.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itinera.operators import gazetteer as G
from itinera.operators import legs as L
from itinera.operators import snapshots as S
from itinera.sources.files import read_written

_BATCH = "batch_id"
WAYPOINTS = ("artifact_id string, artifact_name string, seq int, year int, lat double, lon double, "
             "image_link string")


def read_stream(spark: SparkSession, folder: str, pattern: str, max_files: int | None = None) -> DataFrame:
    """A file stream of the Parquet tables in ``folder`` matching ``pattern``.

    A table is one file, or a folder of part files as Spark writes it.
    """
    try:
        schema, path = spark.read.option("pathGlobFilter", pattern).parquet(folder).schema, folder
        reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":  # no file of that name
            raise
        path = f"{folder.rstrip('/')}/{pattern}"
        reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _batch_dir(root: str, batch_id: int) -> str:
    return f"{root}/{_BATCH}={batch_id}"


# ---------------------------------------------------------------- ingestion

def ingest_incremental(stream: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Append every new row of ``stream`` to the Parquet table ``target``, exactly once.

    Runs all available input and stops; running again with no new input adds
    nothing. Returns the target table.
    """
    q = (stream.writeStream.format("parquet").option("checkpointLocation", checkpoint)
         .outputMode("append").trigger(availableNow=True).start(target))
    _run(q)
    return stream.sparkSession.read.parquet(target)


def stream_quarantine(stream: DataFrame, quarantine: str, good: str, checkpoint: str) -> DataFrame:
    """Validate stored responses batch by batch.

    Bad rows (with their reason) go to ``quarantine``, the others unchanged to
    ``good``, each batch into its own folder. Returns the quarantine table.
    """
    spark = stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = S.with_reason(batch)
        checked.filter(F.col("reason").isNotNull()).select("fetch_seq", "url", "kind", "reason") \
            .write.mode("overwrite").parquet(_batch_dir(quarantine, batch_id))
        checked.filter(F.col("reason").isNull()).select(*S.SNAPSHOT_COLUMNS) \
            .write.mode("overwrite").parquet(_batch_dir(good, batch_id))

    q = (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    _run(q)
    return read_written(spark, quarantine, "fetch_seq bigint, url string, kind string, reason string")


# ---------------------------------------------------------------- gazetteer

GAZETTEER_TABLE = ("place string, label string, lat double, lon double, version bigint, "
                   f"answered_at timestamp, answer_id bigint, {_BATCH} bigint")


def stream_geocode_upsert(stream: DataFrame, gazetteer: DataFrame, table: str, newest: str,
                          checkpoint: str) -> DataFrame:
    """Keep a gazetteer table current as geocoder lookups stream in.

    ``table`` starts with the versions of ``gazetteer``. Each batch adds a new
    version for every address with a newer answer than the table has, by
    ``(looked_up_at, lookup_id)``, so late lookups are weighed by their own
    time and replayed lines count once. Returns the newest version per place.

    ``newest`` keeps one row per place as it was after each batch. A batch
    reads that of the batch before it instead of all versions so far.
    """
    spark = stream.sparkSession
    never = gazetteer.select(*G.GAZETTEER_COLUMNS, F.lit(None).cast("timestamp").alias("answered_at"),
                             F.lit(None).cast("bigint").alias("answer_id"))
    never.write.mode("ignore").parquet(_batch_dir(table, -1))
    G.latest_gazetteer(spark.read.parquet(_batch_dir(table, -1))).write.mode("ignore").parquet(_batch_dir(newest, -1))

    def handle(batch: DataFrame, batch_id: int) -> None:
        before = spark.read.parquet(_batch_dir(newest, batch_id - 1))
        G.newer_answers(before, G.geocoder_answers(batch)).write.mode("overwrite").parquet(_batch_dir(table, batch_id))
        added = spark.read.parquet(_batch_dir(table, batch_id))
        G.latest_gazetteer(before.unionByName(added)).write.mode("overwrite").parquet(_batch_dir(newest, batch_id))

    q = (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    _run(q)
    last = spark.read.schema(GAZETTEER_TABLE).parquet(newest)
    return last.filter(F.col(_BATCH) == last.agg(F.max(_BATCH)).first()[0]).select("place", "label", "lat", "lon")


# ---------------------------------------------------------------- legs

# Parts that stops are stored in by artifact; a batch reads only those it touches.
STOP_BUCKETS = 64


def incremental_legs(stream: DataFrame, stops_dir: str, legs_dir: str, touched_dir: str,
                     checkpoint: str, buckets: int = STOP_BUCKETS) -> DataFrame:
    """Keep a legs table current while waypoints stream in.

    A new stop can fall anywhere in an artifact's history, so each batch
    recomputes the legs of the artifacts it touches, from all their stops so
    far, and writes them under the batch's folder; artifacts it does not touch
    keep the legs written earlier. The current table (``current_legs``) takes,
    per artifact, the legs of the latest batch that touched it.
    """
    spark = stream.sparkSession
    bucket = F.pmod(F.xxhash64("artifact_id"), F.lit(buckets)).cast("int").alias("bucket")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.select(*L.WAYPOINT_COLUMNS, bucket).write.mode("overwrite").partitionBy("bucket") \
            .parquet(_batch_dir(stops_dir, batch_id))
        touched = batch.select("artifact_id").distinct()
        touched.write.mode("overwrite").parquet(_batch_dir(touched_dir, batch_id))
        touched = spark.read.parquet(_batch_dir(touched_dir, batch_id))
        used = [r.bucket for r in touched.select(bucket).distinct().collect()]  # at most ``buckets``
        stops = spark.read.schema(f"{WAYPOINTS}, {_BATCH} bigint, bucket int").parquet(stops_dir) \
            .filter((F.col(_BATCH) <= batch_id) & F.col("bucket").isin(used)).select(*L.WAYPOINT_COLUMNS)
        affected = stops.join(touched, "artifact_id", "left_semi")
        L.movement_legs(affected).write.mode("overwrite").parquet(_batch_dir(legs_dir, batch_id))

    stops = stream.select(
        "artifact_id", "artifact_name", F.col("seq").cast("int").alias("seq"),
        F.col("year").cast("int").alias("year"), "lat", "lon", "image_link")
    q = stops.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).start()
    _run(q)
    return current_legs(spark, legs_dir, touched_dir)


def current_legs(spark: SparkSession, legs_dir: str, touched_dir: str) -> DataFrame:
    """Per artifact, the legs written by the latest batch that touched it."""
    touched = spark.read.parquet(touched_dir).groupBy("artifact_id").agg(F.max(_BATCH).alias(_BATCH))
    legs = spark.read.parquet(legs_dir)
    return legs.join(touched, ["artifact_id", _BATCH], "left_semi").select(*L.LEG_COLUMNS)
