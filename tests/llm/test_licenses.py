"""Licence detection against a plain word search, on texts made up for the test."""

import random
import re

from pyspark.sql import functions as F

from itinera.llm import licenses as m
from itinera.llm.license_rules import NOTICES, PHRASES, signature_rules


def plain(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))
    places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
              if words[i:i + phrase.count(" ") + 1] == phrase.split()]
    first = [i for i, _ in places]
    return (len(words), len(places), min(first, default=None), max(first, default=None),
            ",".join(sorted({label for _, label in places})))


def test_places_equal_plain_search(spark):
    rng = random.Random(4)
    parts = ["GNU", "general", "Public", "License", "apache", "CC", "BY", "cc-by", "mit", "license,", "é", "...", "x\n", "MIT License"]
    texts = [None, "", " ", "--", "cc by", "The ", "ſ MİT license", "cc by " * 3000]
    texts += [" ".join(rng.choice(parts) for _ in range(rng.randrange(40))) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in m.license_report(docs).collect()}
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == plain(text), text
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_longer_notices_suppress_contained_ones(spark):
    assert sum(map(len, signature_rules().values())) > 300
    cases = {
        "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
        "under CC BY-NC 4.0 and the MIT License": ["cc-by-nc-4.0", "mit"],
        "SPDX-License-Identifier: GPL-3.0 or later": ["gpl-3.0"],
        "the GNU Lesser General Public License v2.1": ["lgpl-2.1"],
        "submit licenses": [],
        "The Apache helicopter landed.": [],
        "under Apache 2.0, or http://www.apache.org/licenses/LICENSE-2.0": ["apache-2.0", "apache-2.0"],
        "subject to the Mozilla Public License, v. 2.0.": ["mpl-2.0"],
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted, provided that the above copyright notice appears in all copies.": ["isc"],
        "the GNU General Public License as published by the Free Software Foundation, either version 3": ["gpl-3.0"],
        "https://creativecommons.org/licenses/by-sa/4.0/": ["cc-by-sa-4.0"],
    }
    docs = spark.createDataFrame([(t, 1) for t in cases], "text string, licenses int")
    for r in m.scan_licenses(docs).collect():
        assert [x.label for x in r.licenses] == cases[r.text]


def test_suppression_equals_plain_comparison(spark):
    rng = random.Random(7)
    rows = []
    for number in range(200):
        spans = [(a, a + rng.randrange(1, 6)) for a in (rng.randrange(12) for _ in range(rng.randrange(9)))]
        rows.append((number, [(a, b, i, f"l{i}", 1.0) for i, (a, b) in enumerate(spans)]))
    found = spark.createDataFrame(rows, f"id int, spans {m._INTERVALS}").select("spans", m._unsuppressed(F.col("spans")).alias("kept"))
    for r in found.collect():
        covers = lambda o, s: o.first <= s.first and s.after <= o.after and (
            (o.first, o.after) != (s.first, s.after) or o.priority < s.priority)
        assert sorted(r.kept) == sorted(s for s in r.spans if not any(covers(o, s) for o in r.spans))


def test_every_rule_can_pass_the_keyword_filter():
    for notice in NOTICES:
        assert f" {notice.keyword}" in f" {notice.pattern}", notice
