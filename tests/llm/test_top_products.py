"""Top inner products against a full sort, on vectors made up for the test."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from itinera.llm import top_products as m


@pytest.mark.parametrize("broadcast", [1 << 26, 0])
def test_equals_full_sort(spark, monkeypatch, broadcast):
    monkeypatch.setattr(m, "BLOCK", 50)
    monkeypatch.setattr(m, "QUERY_BLOCK", 3)
    monkeypatch.setattr(m, "BROADCAST_BYTES", broadcast)
    rng = random.Random(8)
    rows = [(i, [rng.gauss(0, 0.1 + (i % 7)) * (j < 3 or 0.1) for j in range(8)], i) for i in range(400)]
    rows += [(400 + i, [0.5] * 8, i) for i in range(60)] + [(500, None, 1), (520, [None] * 8, 1), (540, [math.inf] * 8, 1),
             (560, [math.nan] * 8, 1), (None, [1.0] * 8, 1), (580, [], 1), (600, [2.0], 1), (0, rows[0][1], 9)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score int")
    whole = {i: [math.floor(1024 * x) for x in v] for i, v, _ in rows
             if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    want = set()
    for q in (i for i in whole if i % 20 == 0):
        best = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:10]
        want |= {(q, r, i, -s) for r, (s, i) in enumerate(best, 1)}
    got = m.top_inner_products(table, F.col("vec_id") % 20 == 0).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_few_and_no_rows(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<float>")
    assert list(map(tuple, m.nearest_report(table).collect())) == [(0, 1, 1, 2 * 1024 * 1024)]
    assert m.nearest_report(table.limit(0)).count() == 0


def test_short_blocks_are_skipped():
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(2000, 8)) * np.geomspace(1000, 1, 2000)[:, None]
    vectors = vectors[np.argsort(-np.linalg.norm(vectors, axis=1))]
    scores = vectors[::100] @ vectors.T
    least = np.sort(scores[:, :100], axis=1)[:, -10]
    needed = m._needed_lengths(least, np.linalg.norm(vectors[::100], axis=1))
    skipped = 0
    for block in range(0, 2000, 100):
        short = needed > np.linalg.norm(vectors[block])
        assert (scores[short, block:block + 100] < least[short, None]).all()
        skipped += short.all()
    assert skipped >= 10
    assert m._needed_lengths(np.array([-np.inf, 0.0, 6.0]), np.array([0.0, 0.0, 2.0])).tolist() == [0, 0, 3]
