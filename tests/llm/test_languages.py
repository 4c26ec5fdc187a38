"""Held-out accuracy of languages, on texts made up for the test."""

import random

from itinera.llm import languages as m

WORDS = {
    "en": "the of and with that from this there which their would about".split(),
    "de": "der die und nicht eine über für auch werden können müßte schon".split(),
    "ru": "и что это как его только если когда чтобы который также очень".split(),
}


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(6)
    rows = [(i, " ".join(rng.choices(WORDS[lang], k=rng.randrange(5, 40))), lang)
            for i, lang in enumerate(rng.choices(list(WORDS), k=600))]
    odd = [(601, None, "en"), (602, "", "de"), (603, "12 !? 7", "en"), (604, "the " * 300_000, None), (605, "A.", None),
           (None, "der die", "de")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in m.language_report(docs).collect()}
    assert len(got) == len(rows) + len(odd)
    unseen = [got[i].lang_pred == lang for i, _, lang in rows if got[i].held_out]
    assert len(unseen) > 80 and sum(unseen) >= 0.98 * len(unseen)
    assert [got[i].lang_pred for i in (601, 602, 603, 604)] == ["und", "und", "und", "en"]
    assert got[605].lang_pred in WORDS and all(0 <= r.score <= 1 for r in got.values())


def test_without_known_languages(spark):
    docs = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    assert [tuple(r)[2:] for r in m.language_report(docs).collect()] == [("und", 0.0)]
    assert m.language_report(docs.limit(0)).count() == 0
