"""Near words, forms and roots against plain definitions, on words made up for the test."""

import random
from collections import Counter

import pytest

from itinera.llm import spelling as s


def edits(word, letters):
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    made = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
    return (made | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}


def plain(words, least=5, count=3):
    n = {w: k for w, k in Counter(words).items() if k >= count and len(w) >= least}
    letters = {c for w in n for c in w}
    near = {w: edits(w, letters) & n.keys() for w in n}
    form = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: v if v and n[v] >= 2 * n[w] else None for w, v in form.items()}
    def root(w):
        return root(form[w]) if form[w] else w
    return {w: (n[w], len(near[w]), form[w], n.get(form[w]), root(w)) for w in n}


def sample(seed, size):
    rng = random.Random(seed)
    words = ["".join(rng.choice("abé") for _ in range(rng.randint(3, 9))) for _ in range(size)]
    return words * 2 + rng.choices(words, k=6 * size) + ["x" * 500] * 4 + ["x" * 501] * 8 + ["x" * 250 + "y" + "x" * 249] * 4


def test_sorted_scan_finds_every_pair():
    words = sorted({w for w in sample(1, 300) if len(w) < 100} | {"a", "", "ab"})
    letters = {c for w in words for c in w}
    want = {(i, j) for i, w in enumerate(words) for j, v in enumerate(words) if i < j and v in edits(w, letters)}
    assert set(s.near_pairs(words)) == want
    assert len(list(s.near_pairs(words))) == len(want)


@pytest.mark.parametrize("most", [20_000, 12])
def test_variants_equal_definition(spark, monkeypatch, most):
    """Also when large groups are split."""
    monkeypatch.setattr(s, "GROUP_WORDS", most)
    words = sample(2, 900)
    rows = [(w, n) for w, n in Counter(words[::2]).items()] + [(w, 1) for w in words[1::2]] + [(None, 9), ("", 9)]
    frame = spark.createDataFrame(rows, "word string, n long")
    got = s.spelling_variants(frame).select("word", "n", "n_near", "form", "form_n", "root").collect()
    assert {r[0]: tuple(r[1:]) for r in got} == plain(words)
    assert len(got) == len(plain(words))


def test_runs_of_latin_letters(spark, monkeypatch):
    monkeypatch.setattr(s, "_BATCH_ROWS", 2)
    rows = [(1, "Über-ÉTAT, l'Été2x ÷a L", 0), (None, None, 0), (3, "", 0), (4, "日本 12", 0), (4, "z " * 9, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Word long")
    got = s.letter_runs(docs)
    want = [(1, w, 1 + (w == "l")) for w in ("Über", "État", "l", "Été", "x", "÷a")] + [(4, "z", 9)]
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert s.spelling_variants(s.letter_runs(docs.limit(0))).count() == 0
