"""Fingerprints and groups against plain definitions, on texts made up for the test."""

import random
import re

import xxhash

from itinera.llm import simhash as s


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, max_bits):
    root = {k: k for k in prints}
    def find(k):
        while root[k] != k:
            k = root[k]
        return k
    keys = sorted(prints)
    for i in keys:
        for j in keys:
            if i < j and (prints[i] ^ prints[j]).bit_count() <= max_bits:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {k: find(k) for k in keys}


def test_report_equals_definition(spark):
    rng = random.Random(5)
    base = [" ".join(rng.choice(["a", "Bc", "é", "d.", "Zz"]) for _ in range(40)) for _ in range(12)]
    texts = [None, "", " \t\n", "one", "ONE", "two words", "x\x1cy z w v"]
    texts += [t.replace("é", "É", k) + " end" * k for t in base for k in range(5)] * 2
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in s.fingerprint_report(docs).collect()}
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == plain_components(prints, 4)


def test_links_of_close_fingerprints_in_parts(spark, monkeypatch):
    """Chains and dense groups connect, however a large group is dealt out."""
    monkeypatch.setattr(s, "GROUP_PART", 16)
    rng = random.Random(1)
    values = {0, 2**64 - 1}
    for _ in range(6):
        at = rng.getrandbits(64)
        for _ in range(60):
            for bit in rng.sample(range(64), rng.randint(1, 5)):
                at ^= 1 << bit
            values.add(at)
    centre = rng.getrandbits(64)
    values |= {centre ^ 1 << b ^ 1 << c for b in range(12) for c in range(20, 32)}
    prints = {v - (1 << 64) if v >> 63 else v: v for v in values}
    frame = spark.createDataFrame([(k,) for k in prints], "fingerprint long")
    roots = s.component_roots(s.linked_fingerprints(frame, 4)).collect()
    assert {k: k for k in prints} | {r.node: r.root for r in roots} == plain_components(prints, 4)


def test_one_document_of_each_group_stays(spark):
    long = " ".join(f"w{i}" for i in range(400))
    rows = [(5, long), (3, long), (3, long), (9, long + " end"), (None, "alone here"), (None, None), (7, "other")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("_x", s.F.lit(1))
    kept = s.drop_near_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == [(0, ""), (0, "alone here"), (3, long), (7, "other")]
    assert s.fingerprint_report(docs.limit(0)).count() == 0


def test_different_texts_under_one_id_stay(spark):
    long = " ".join(f"w{i}" for i in range(400))
    docs = spark.createDataFrame([(3, long), (3, "quite another text"), (4, long)], "doc_id long, text string")
    assert sorted(map(tuple, s.drop_near_duplicates(docs).collect())) == [(3, "quite another text"), (3, long)]
