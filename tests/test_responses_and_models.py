"""Validation of stored responses, malformed pages, and models of one factory.

All bodies and spans are made up for the test.
"""

from itinera.operators import models, snapshots
from itinera.plans import text_jobs

GOOD = '{"query":{"pages":{"1":{"extract":"%s"}}}}'


def test_reasons_of_json_bodies(spark):
    bodies = {
        GOOD % "text": None,
        "\n " + GOOD % "text": None,
        '{"a":1,"a":2,"query":{"pages":{}}}': None,
        GOOD % "text" + " junk": "bad_json",
        GOOD % "text" + GOOD % "text": "bad_json",
        GOOD % "text" + "," + GOOD % "text": "bad_json",
        GOOD % "text" + "]": "bad_json",
        GOOD % "text" + "] junk": "bad_json",
        GOOD % "text" + "],[1": "bad_json",
        GOOD % "text" + ',"x"': "bad_json",
        GOOD % "text" + ',"x"]': "bad_json",
        GOOD.replace('"', "'") % "text": "bad_json",
        '{"query":{"pages":NaN}}': "bad_json",
        '{"query":{"pages":{"1":{"n":NaN}}}}': "bad_json",
        '{"query":{"pages":{"1":{"n":Infinity}}}}': "bad_json",
        '"{"': "bad_json",
        GOOD % "text,]}[{'NaN'": None,
        "[1]": "bad_json",
        "": "bad_json",
        (GOOD % "text")[:-3]: "bad_json",
        '{"query":{}}': "missing_field",
        None: "null_body",
    }
    rows = spark.createDataFrame([("page_text", b) for b in bodies], "kind string, body string")
    got = {r.body: r.reason for r in snapshots.with_reason(rows).collect()}
    assert got == bodies


def test_very_long_text_is_kept(spark):
    row = spark.sql("select 1L fetch_seq, 'u' url, 'page_text' kind, 't' request_key, timestamp'2019-01-01' fetched_at, "
                    """concat('{"query":{"pages":{"1":{"extract":"', repeat('a', 21000000), '"}}}}') body""")
    read = snapshots.extract_page_text(snapshots.latest_of_kind(row, "page_text"))
    assert read.selectExpr("length(text)").first()[0] == 21_000_000


def test_latest_of_kind_equals_filtered_latest(spark, small):
    rows = spark.read.parquet(f"{small}/snapshots.parquet")
    for kind in ("claims", "artifact_page"):
        want = snapshots.of_kind(snapshots.latest_snapshots(rows), kind).select("fetch_seq")
        got = snapshots.latest_of_kind(rows, kind).select("fetch_seq")
        assert sorted(got.collect()) == sorted(want.collect()) != []


def test_next_link_after_stray_section(spark):
    page = '<html><![foo[ x ]]><a class="next-page" href="/2">next</a></html>'
    pages = spark.createDataFrame([("/1", "collection_page", page)], "url string, kind string, body string")
    assert snapshots.extract_next_links(pages).first().next_url == "/2"


def _finder(word):
    """A factory of models that find one word."""
    return lambda: lambda texts: [[(t.index(word), t.index(word) + len(word), word)] for t in texts]


def test_models_of_one_function_stay_apart(spark):
    rows = spark.createDataFrame([("x", 0, "AAA and BBB")], "artifact_id string, sent_no int, sentence string").coalesce(1)
    for word in ("AAA", "BBB"):
        assert [r.label for r in models.tag_with_model(rows, _finder(word)).collect()] == [word]


def test_select_places(spark, small):
    tagged = text_jobs.tag_entities(spark, small)
    want = [r for r in tagged.collect() if r.label in ("GPE", "FAC")]
    assert sorted(text_jobs.select_places(spark, small).collect()) == sorted(want) != []
