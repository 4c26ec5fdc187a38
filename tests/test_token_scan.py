"""The sentence scan: the same dates as a plain search, and only runs that may be names."""

from __future__ import annotations

from pyspark.sql import functions as F

from itinera.functions.tokens import DATE, DATE_RE, RUN, name_slots, scan_text

TEXTS = [
    "In c. twenty-first century BC the axe left Old Rivel, about 1850 to 1900 AD.", "the 18th century", "1850", "",
    "12 May 1850\0c. modern day today", " +1850-02-03T10:00Z, 12,000 years ago; Rivel's Old Rivel Port", "AD", "No date.",
]


def test_scan_finds_all_dates_and_lists_only_names(spark):
    names = spark.createDataFrame([("Rivel",), ("Old Rivel",), ("Port",)], "place string")
    texts = spark.createDataFrame([(t,) for t in TEXTS], "text string")
    scanned = texts.select("text", scan_text(F.col("text"), 2, name_slots(names, "place")).alias("items")).collect()
    for text, items in scanned:
        assert [(i.cs, i.ce) for i in items if i.kind == DATE] == [m.span() for m in DATE_RE.finditer(text)]
    runs = sorted(text[i.cs:i.ce] for text, items in scanned for i in items if i.kind == RUN)
    assert runs == ["Old Rivel", "Old Rivel", "Port", "Rivel", "Rivel", "Rivel"]
