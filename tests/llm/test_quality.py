"""Held-out accuracy of quality scores, on texts made up for the test."""

import random

from itinera.llm import quality as m


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randrange(2, 9)))
    good = lambda: ". ".join(" ".join(word() for _ in range(9)).capitalize() for _ in range(rng.randrange(1, 9)))
    bad = lambda: " ".join(word() + rng.choice("#$%!") * 3 for _ in range(rng.randrange(9, 60)))
    labels = [(i, rng.randrange(2)) for i in range(800)]
    rows = [(i, good() if label else bad()) for i, label in labels]
    odd = [(900, None), (901, ""), (902, " \n"), (903, "x" * 500_000), (None, "a b")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string")
    table = spark.createDataFrame(labels + [(5000, 1), (900, None)], "doc_id long, quality int")
    got = {r.doc_id: r for r in m.quality_report(docs, table).collect()}
    assert len(got) == len(rows) + len(odd) and all(0 <= r.score <= 1 for r in got.values())
    unseen = [got[i].predicted == label for i, label in labels if got[i].held_out]
    assert len(unseen) > 100 and sum(unseen) >= 0.97 * len(unseen)
    assert m.quality_report(docs, table.limit(0)).count() == len(got)
    assert m.quality_report(docs.limit(0), table).count() == 0
