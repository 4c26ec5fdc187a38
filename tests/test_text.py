"""Documents, sentences, mentions, entity spans and pair choice on hand-made rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from itinera.operators import documents as D
from itinera.operators import pairing as P
from itinera.operators import tagging as TG
from itinera.operators import transitions as TR
from itinera.plans import text_jobs
from tests.helpers import bag

WIKI = "category string, title string, text string, entity string, location string, inception string, image string, discovery string, country string"
MUSEUM = ("collection string, artifact_name string, artifact_link string, image_link string, text string, "
          "creation_info string, physical_characteristics string, acquired_by string, category string")
GAZ = "place string, label string, lat double, lon double, version long"


def docs_of(spark, texts):
    wiki = spark.createDataFrame([("c", t, x, "Q1", "", "", "", "", "") for t, x in texts], WIKI)
    return D.artifact_documents(wiki, spark.createDataFrame([], MUSEUM))


def test_clean_split_alias(spark):
    docs = docs_of(spark, [("Ard (plough)", "\n A\tB\nC. Bibliography X"), ("Two", "a. b.. c"), ("Null", None)])
    got = {r.artifact_id: (r.text, r.alias) for r in docs.collect()}
    assert got["wiki:Ard (plough)"] == ("AB. C.", "ard")
    assert got["wiki:Null"] == (None, "null")
    sentences = D.split_sentences(docs).filter("artifact_id = 'wiki:Two'").orderBy("sent_no")
    assert [r.sentence for r in sentences.collect()] == ["a.", " b.", "."]


def test_mentions_have_no_word_boundary(spark):
    docs = docs_of(spark, [("Qwv", "The statue paid taxes.")])
    m = D.match_mentions(D.split_sentences(docs, keep=("alias",))).collect()
    assert sorted((r.keyword, r.anchor_start, r.anchor_end) for r in m) == [("axe", 17, 20), ("statue", 4, 10)]


def test_places_take_whole_tokens_leftmost_longest(spark):
    gaz = spark.createDataFrame([("NATION_1", "GPE", 1.0, 1.0, 1), ("NATION_12", "GPE", 2.0, 2.0, 1),
                                 ("Varn", "GPE", 0.0, 0.0, 1), ("Varn Nova", "FAC", 0.0, 0.0, 1)], GAZ)
    s = spark.createDataFrame([("a", 0, "NATION_12 and NATION_12."), ("a", 1, "From Varn Nova to Varn in 1650.")],
                              "artifact_id string, sent_no int, sentence string")
    spans = TG.explode_spans(TG.tag_sentences(s, gaz)).collect()
    got = sorted((r.sent_no, r.char_start, r.text, r.label, r.tok_start, r.tok_end) for r in spans)
    assert got == [(0, 0, "NATION_12", "GPE", 0, 1), (0, 14, "NATION_12", "GPE", 2, 3),
                   (1, 5, "Varn Nova", "FAC", 1, 3), (1, 18, "Varn", "GPE", 4, 5), (1, 26, "1650", "DATE", 6, 7)]


MILOS = "In 1820 the statue left Milos and in 1871 it reached Paris."


def _mention_spans(spark):
    gaz = spark.createDataFrame([("Milos", "GPE", 1.0, 1.0, 1), ("Paris", "GPE", 2.0, 2.0, 1)], GAZ)
    return TR.mention_spans(docs_of(spark, [("Zzz", MILOS)]), gaz)


def test_mentions_meet_the_spans_of_their_sentence(spark, small):
    mentions = {(r.artifact_id, r.sent_no, r.keyword_no, r.anchor_start, r.anchor_end)
                for r in text_jobs.match_mentions(spark, small).collect()}
    spans = {}
    for r in text_jobs.tag_entities(spark, small).collect():
        spans.setdefault((r.artifact_id, r.sent_no), []).append((r.char_start, r.char_end, r.text, r.label))
    want = [(*m, tuple(sorted(spans[m[:2]]))) for m in mentions if m[:2] in spans]
    got = [(r.artifact_id, r.sent_no, r.keyword_no, r.anchor_start, r.anchor_end,
            tuple((x.char_start, x.char_end, x.text, x.label) for x in r.spans))
           for r in text_jobs._mention_spans(spark, small).collect()]
    assert len(want) > 100 and bag(got) == bag(want)


def test_pair_choice_default_and_legacy(spark):
    ms = _mention_spans(spark)
    best = P.best_pair(ms).first()
    assert (best.date_text, best.place_text, round(best.score, 6)) == ("1820", "Milos", 0.366667)
    legacy = P.best_pair_legacy(ms).first()
    assert (legacy.date_text, legacy.place_text) == ("1871", "Milos")
    scored = P.score_pairs(P.candidate_pairs(ms))
    assert scored.count() == 4
    paris = scored.filter("date_text = '1871' and place_text = 'Paris'").first()
    assert paris.legacy_eligible is False


def test_best_pair_equals_brute_force(spark, small):
    spans = text_jobs._mention_spans(spark, small)
    scored = P.score_pairs(P.candidate_pairs(spans)).filter("date_gap > 0 and place_gap > 0")
    brute = scored.groupBy("artifact_id", "sent_no", "keyword_no").agg(
        F.max_by(F.struct("date_text", "place_text"),
                 F.struct(F.round("score", 9), -F.col("date_char_start"), -F.col("place_char_start"))).alias("b"))
    got = P.best_pair(spans).select("artifact_id", "sent_no", "keyword_no", "date_text", "place_text")
    assert bag(got.collect()) == bag(brute.select("artifact_id", "sent_no", "keyword_no", "b.*").collect())
    eligible = P.score_pairs(P.candidate_pairs(spans)).filter("legacy_eligible")
    brute_legacy = eligible.groupBy("artifact_id", "sent_no", "keyword_no").agg(
        F.max_by(F.struct("date_text", "place_text"), F.struct("date_tok_start", "place_tok_start")).alias("b"))
    got_legacy = P.best_pair_legacy(spans).select("artifact_id", "sent_no", "keyword_no", "date_text", "place_text")
    assert bag(got_legacy.collect()) == bag(brute_legacy.select("artifact_id", "sent_no", "keyword_no", "b.*").collect())


def test_label_fields(spark):
    gaz = spark.createDataFrame([("Varn", "GPE", 1.0, 2.0, 1), ("Halvoran Museum", "FAC", 5.0, 6.0, 1)], GAZ)
    museum = spark.createDataFrame([
        ("c", "N", "/en/ark/1", "", "t", "Varn, 1650", "", "Gift, 1901; found 1850", "x"),
        ("c", "M", "https://collections.example.org/en/ark/2", None, None, None, "", None, "x"),
    ], MUSEUM)
    fields = TR.museum_fields(museum)
    first = TR.first_date(fields).collect()
    assert [(r.artifact_id, r.date_text) for r in first] == [("museum:https://collections.example.org/en/ark/1", "1901")]
    creation = TR.creation_from_label(fields, gaz).collect()
    assert [(r.date_text, r.place_text) for r in creation] == [("1650", "Varn")]
    current = TR.current_from_institution(fields, gaz).collect()
    assert sorted((r.lat, r.lon, r.date_text) for r in current) == [(5.0, 6.0, "2019-07-01")] * 2


def test_prepared_records_keep_artifacts_without_facts(spark):
    gaz = spark.createDataFrame([("Varn", "GPE", 1.0, 2.0, 1), ("Halvoran Museum", "FAC", 5.0, 6.0, 1)], GAZ)
    wiki = spark.createDataFrame([
        ("c", "A", "In 1650 the statue was moved to Varn.", "Q1", "Varn", "1600", "", "", "Varn"),
        ("c", "B", None, "Q2", "", "1700", "", "", ""),
    ], WIKI)
    facts = TR.source_facts(wiki, spark.createDataFrame([], MUSEUM), gaz)
    prepared = {r.artifact_id: r for r in TR.prepare_wiki(facts).collect()}
    assert [(t.seq, t.kind, t.date_text) for t in prepared["wiki:A"].transitions] == [
        (0, "creation", "1600"), (1, "narrative", "1650"), (2, "current", "2019-07-01")]
    assert prepared["wiki:B"].transitions == []


def test_waypoints_from_facts_equal_waypoints_from_prepared_records(spark, small):
    from itinera.sources.tables import read_table

    w, m, g = (read_table(spark, small, t) for t in ("wiki_raw", "museum_raw", "gazetteer"))
    facts = TR.source_facts(w, m, g)
    via_records = TR.prepared_waypoints(TR.prepare_sources(facts), g)
    direct = TR.waypoints_from_facts(facts, g)
    assert bag(direct.collect()) == bag(via_records.collect())
    numbered = TR.numbered_facts(facts).select("artifact_id", "seq", "kind", "date_text", "place_text")
    exploded = TR.explode_transitions(TR.prepare_sources(facts)) \
        .select("artifact_id", "seq", "kind", "date_text", "place_text")
    assert bag(numbered.collect()) == bag(exploded.collect())
