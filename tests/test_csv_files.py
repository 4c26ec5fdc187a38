"""CSV readers: large files are read in parts, values that span lines stay whole."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import types as T

from itinera.sources.files import export_csv, read_stage_table
from tests.helpers import bag

SCHEMA = T.StructType([T.StructField("name", T.StringType()), T.StructField("year", T.DoubleType())])


@pytest.mark.parametrize("name, parts", [('Axe, "old"', True), ("Axe\nof two lines", False), ('"\n"', False)])
def test_stage_files_are_split_unless_values_span_lines(spark, name, parts):
    folder = f"{tempfile.mkdtemp(prefix='csv-test-')}/stage"
    rows = [(f"Blade {i}", float(i)) for i in range(2000)] + [(name, 1650.0), (None, None)]
    export_csv(spark.createDataFrame(rows, SCHEMA).coalesce(1), folder)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        table = read_stage_table(spark, folder, SCHEMA)
        assert bag(table.collect()) == bag(rows)
        assert (table.rdd.getNumPartitions() > 1) == parts
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
