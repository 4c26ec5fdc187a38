"""Files: CSV exports of each stage, folder scans and partitioned outputs.

All readers take explicit schemas (no inference) and read values that span
lines; all writers quote values holding commas, quotes or newlines, doubling
inner quotes, so a write followed by a read gives the same rows back.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A quoted empty value ("") reads as an empty string and an unquoted empty
# field as null: the null marker is a control character that never appears,
# so only truly empty fields become null.
_CSV_READ = {"header": "true", "multiLine": "true", "escape": '"', "quote": '"', "mode": "PERMISSIVE",
             "nullValue": "\u0001"}
_CSV_WRITE = {"header": "true", "escape": '"', "quote": '"',
              "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

# A line that is a whole record: fields without quotes, or quoted with inner
# quotes doubled. Carriage returns and lines of blanks are left to the whole-file reader.
_FIELD = r'(?:"(?:[^"\r]++|"")*+"|[^",\r]*+)'
_WHOLE_RECORD = rf"^(?![\x00-\x20]+\z){_FIELD}(?:,{_FIELD})*+\z"
_FILE_OPTIONS = {"pathGlobFilter", "recursiveFileLookup"}

_INDEX_COLUMN = re.compile(r"^(?:|Unnamed:.*|_c\d+)$")


def _one_record_per_line(spark: SparkSession, path: str | list[str], options: dict[str, str]) -> bool:
    lines = spark.read.options(**options).text(path, lineSep="\n")
    return lines.agg(F.bool_and(F.col("value").rlike(_WHOLE_RECORD))).first()[0] is not False


def read_csv(spark: SparkSession, path: str | list[str], schema: T.StructType | None = None,
             **options: str) -> DataFrame:
    """Headed CSV files at ``path`` (a file, a folder or a list), values spanning lines kept.

    Spark reads a file in one task if values may span lines. A pass over the
    lines first tells whether any does; if none does, large files are split.
    """
    if options.keys() <= _FILE_OPTIONS and _one_record_per_line(spark, path, options):
        options = {**options, "multiLine": "false"}
    reader = spark.read.options(**{**_CSV_READ, **options})
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_raw_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A raw source export with its fixed all-string schema.

    Quoted empty values stay empty strings, and unquoted empty fields are null.
    """
    return read_csv(spark, path, schema)


def read_stage_table(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Every CSV file of a stage's output folder, as one typed table."""
    return read_csv(spark, folder, schema, pathGlobFilter="*.csv")


def scan_matching_files(spark: SparkSession, root: str, pattern: str, schema: T.StructType) -> DataFrame:
    """Rows of every file under ``root`` whose base name matches ``pattern`` from its start.

    Like a prefix match: ``.*wiki.*\\.csv`` takes ``wiki_prepared.csv.bak`` too.
    The folder tree is listed by Spark, and the filter on the file-name
    metadata column prunes files before they are read. Rows carry
    ``file_name``, the base name of their file.
    """
    df = read_csv(spark, root, schema, recursiveFileLookup="true")
    named = df.select("*", F.col("_metadata.file_name").alias("file_name"))
    return named.filter(F.col("file_name").rlike(f"^(?:{pattern})"))


def drop_index_columns(df: DataFrame) -> DataFrame:
    """Drop leaked row-index columns: empty names, ``Unnamed: …`` and ``_c<digits>``."""
    return df.select(*[F.col(f"`{c}`") for c in df.columns if not _INDEX_COLUMN.match(c)])


def export_csv(df: DataFrame, folder: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as headed, quoted CSV files into ``folder``.

    Nested columns must be turned into JSON text first (``to_json``).
    """
    df.write.mode(mode).options(**_CSV_WRITE).csv(folder)


def read_written(spark: SparkSession, folder: str, schema: T.StructType | str) -> DataFrame:
    """The columns of ``schema`` in a Parquet folder; no rows if nothing was written there yet."""
    none = spark.createDataFrame([], schema)
    try:
        return spark.read.schema(none.schema).parquet(folder).select(*none.columns)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return none


def write_parquet(df: DataFrame, folder: str, mode: str = "errorifexists",
                  partition_by: list[str] | None = None) -> None:
    """Write ``df`` to a new folder, unless ``mode`` says otherwise."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(folder)


def write_by_source(prepared: DataFrame, folder: str) -> None:
    """Prepared records, one partition per source; a rerun replaces only its sources.

    Dynamic partition overwrite replaces the partitions present in the data
    and leaves the others as they were.
    """
    (prepared.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("source").parquet(folder))
