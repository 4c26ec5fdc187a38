"""Year readers, the brace-string import and geocoding."""

from __future__ import annotations

from pyspark.sql import functions as F

from itinera.functions.years import calendar_year, period_bounds, resolved_year
from itinera.operators.gazetteer import latest_gazetteer, upsert_gazetteer
from tests.helpers import bag

YEARS = [
    ("1650", 1650), ("the nineteenth century", 1850), ("3 May 1820", 1820), ("the 18th century", 1750),
    ("-0500-01-01T00:00:00Z", -500), ("2nd century BC", -150), ("200 AD", 200),
    ("the 6th millennium BC", -5500), ("1 BC", 0), ("1503-1506", 1504), ("c. 300 BC", -299),
    ("about 10,000 years ago", -7981), ("Today", 2019), ("3rd-dynasty", None), ("", None), (None, None),
    ("AD 1008", 1008), ("1000 to 1001 BC", -1000), ("102 years old", 1917), ("May 1709", 1709),
    ("2019-01-02 04:10:47.311677", 2019), ("1609-12-01", 1609), ("circa 1010 BCE", -1009),
    ("the twenty-first century", 2050), ("1169s", None), ("the reign of Vasko", None), ("-22 BC", None),
]


def test_year_table(spark):
    df = spark.createDataFrame(YEARS, "t string, want int")
    got = df.select("t", "want", resolved_year(F.col("t")).alias("y")).collect()
    bad = [(r.t, r.want, r.y) for r in got if r.want != r.y]
    assert not bad


def test_calendar_rejects_periods(spark):
    df = spark.createDataFrame([("200 AD",), ("the 18th century",), ("1650",), ("12",)], "t string")
    got = [r.y for r in df.select(calendar_year(F.col("t")).alias("y")).collect()]
    assert got == [None, None, 1650, None]
    b = spark.createDataFrame([("1503-1506",)], "t string").select(period_bounds(F.col("t")).alias("b")).first().b
    assert (b.year_lo, b.year_hi) == (1503, 1506)


LEGACY_SCHEMA = "artifact_name string, transitions string, image_link string, source_file string"


def test_upsert_is_idempotent(spark):
    gaz = spark.createDataFrame([("Varn", "GPE", 1.0, 1.0, 1), ("Kel", "FAC", None, None, 1)],
                                "place string, label string, lat double, lon double, version long")
    log = spark.createDataFrame([
        (1, " Varn", 2.0, 2.0, "OK", "2019-01-02 00:00:00"),
        (2, "Varn", 5.0, 5.0, "OK", "2019-01-01 00:00:00"),
        (3, "Kel", 1.0, 1.0, "OK", "2019-01-01 00:00:00"),
        (4, "New", 7.0, 7.0, "OK", "2019-01-01 00:00:00"),
        (5, "Gone", None, None, "ZERO_RESULTS", "2019-01-01 00:00:00"),
    ], "lookup_id long, address string, lat double, lon double, status string, looked_up_at string") \
        .withColumn("looked_up_at", F.to_timestamp("looked_up_at"))
    once = upsert_gazetteer(gaz, log)
    assert bag(once.collect()) == bag([
        ("Varn", "GPE", 1.0, 1.0, 1), ("Kel", "FAC", None, None, 1),
        ("Varn", "GPE", 2.0, 2.0, 2), ("Kel", "FAC", 1.0, 1.0, 2), ("New", None, 7.0, 7.0, 1)])
    twice = upsert_gazetteer(once, log)
    assert twice.count() == once.count()
    assert latest_gazetteer(once).filter("place = 'Varn'").first().version == 2
