"""Benchmark hits against a brute-force window search on texts made up for the test."""

import random
import re

import pytest

from itinera.llm import decontaminate as d

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words_of(text):
    return WORD.findall((text or "").translate(LOWER))


def brute_force(text, items, window):
    words, hit, found = words_of(text), set(), set()
    for name, item in items:
        parts = words_of(item)
        size = min(window, len(parts))
        for i in range(len(parts) - size + 1 if parts else 0):
            for j in range(len(words) - size + 1):
                if words[j:j + size] == parts[i:i + size]:
                    hit |= set(range(j, j + size))
                    found.add(name)
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("per_automaton", [200_000, 30])
def test_hits_equal_brute_force(spark, monkeypatch, per_automaton):
    monkeypatch.setattr(d, "WORDS_PER_AUTOMATON", per_automaton)
    rng = random.Random(3)
    pick = lambda n: " ".join(rng.choice("a b C dé e-f 7".split()) for _ in range(n))
    items = [(str(i), pick(rng.choice([0, 2, 3, 5, 9, 14]))) for i in range(12)] + [("x", None)]
    texts = [None, "", "...", "a b " * 300, *(pick(rng.randrange(60)) for _ in range(60))]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)],
                                 "doc_id long, text string, N_Words int")
    bench = spark.createDataFrame(items, "item_id string, text string")
    rows = d.find_benchmark_hits(docs, bench, window=4).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert (row.n_words, row.n_hit, row["items"]) == brute_force(row.text, items, 4), row.text


def test_removal_keeps_clean_text(spark):
    item = " ".join(f"w{i}" for i in range(13))
    clean = "Nothing to see here.  Twice  spaced."
    long = "x, " * 200 + item.upper() + "! " + "y " * 200
    docs = spark.createDataFrame([(1, clean, "en"), (2, item, "en"), (3, long, None), (4, None, "en")],
                                 "doc_id long, text string, lang string")
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    kept = {r.doc_id: r.text for r in d.remove_benchmark_text(docs, bench).collect()}
    assert kept == {1: clean, 3: "x, " * 200 + "! " + "y " * 200, 4: None}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    bench = spark.createDataFrame([], "item_id long, text string")
    assert d.contamination_report(docs, bench).count() == 0
    one = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert [tuple(r)[:4] for r in d.contamination_report(one, bench).collect()] == [(1, 2, 0, 0)]
