"""Trie nodes against a plain trie, on conversations made up for the test."""

import hashlib
import random
import re
import zlib

from pyspark.sql import functions as F

from itinera.llm import conversation_trie as t


def plain_trie(conversations, opening):
    """``conversations``: turns by id; ``opening``: other id and number of turns by id."""
    rebuilt = {}
    for c, turns in conversations.items():
        base, cut = opening(c)
        rebuilt[c] = tuple(conversations.get(base, [])[:cut] + turns[cut:])
    nodes = {}
    for c, turns in rebuilt.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(turns[:d], []).append(c)
    rows = []
    for node, members in nodes.items():
        below = [v for v in nodes if v[:len(node)] == node]
        childless = [v for v in below if not any(len(w) == len(v) + 1 and w[:-1] == v for w in nodes)]
        saved = sum((len(nodes[v]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", v[-1][1])) for v in below if v)
        ends = ",".join(str(c) for c in sorted(members) if rebuilt[c] == node)
        rows.append((min(members), len(node), min(nodes[node[:-1]]) if node else None, len(members),
                     sum(len(v) == len(node) + 1 for v in below), len(childless), saved,
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows)


def sample():
    rng = random.Random(3)
    said = [("user", "Hi there"), ("assistant", "a b\tc"), (None, "x"), ("user", None), ("", ""), ("user", "é è f")]
    conversations = {c: [rng.choice(said[:2 + c % 5]) for _ in range(rng.randint(1, 6))] for c in range(0, 90) if c % 20 or c < 50}
    conversations |= {c: [said[0]] * 40 for c in (101, 102)} | {103: [said[0]] * 39 + [said[1]]}
    return {c * 1000 if c % 7 == 0 else c: turns for c, turns in conversations.items()}


def rows_of(conversations):
    rows = [(None if i == 0 else i * 3, r, c, text, "extra") for c, turns in conversations.items() for i, (r, text) in enumerate(turns)]
    random.Random(4).shuffle(rows)
    return rows


SCHEMA = "turn long, role string, conv_id long, text string, sum0 string"


def check(spark, opening, plain_opening, longest):
    conversations = sample()
    frame = spark.createDataFrame([*rows_of(conversations), (1, "user", None, "no id", "")], SCHEMA)
    got = sorted(map(tuple, t.conversation_trie(frame, opening, longest).collect()), key=lambda r: (r[0], r[1]))
    filled = {c: [(r or "", x or "") for r, x in turns] for c, turns in conversations.items()}
    assert got == plain_trie(filled, plain_opening)


def test_stored_conversations(spark):
    check(spark, None, lambda c: (c, 0), 0)


def test_rebuilt_conversations(spark, monkeypatch):
    monkeypatch.setattr(t, "_IDS_PER_PIECE", 3)
    check(spark, lambda c: (c - c % 20, F.crc32(c.cast("string")) % 4),
          lambda c: (c - c % 20, zlib.crc32(str(c).encode()) % 4), 3)


def test_conversation_over_many_partitions(spark):
    """A conversation that holds most rows is summed piece by piece."""
    turns = [("user", f"word {i % 7}") for i in range(400)]
    conversations = {5: turns, 6: turns[:250], 7: [turns[1]], 8: turns[:399]}
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    try:
        frame = spark.createDataFrame(rows_of(conversations), SCHEMA)
        stored = t._stored_sums(t._keyed(frame, 0).withColumn("words", F.lit(2).cast("long"))).collect()
        nodes = t.conversation_trie(frame).collect()
    finally:
        spark.conf.unset(name)
    assert sorted((r.conv_id, r.n, r.so_far) for r in stored) == [
        (c, i + 1, 2 * i + 2) for c, said in conversations.items() for i in range(len(said))]
    assert {r.sum0 for r in stored if r.conv_id == 6} == {r.sum0 for r in stored if r.conv_id == 5 and r.n <= 250}
    assert {(r.conv_id, r.depth, r.n_convs) for r in nodes if r.depth in (250, 251, 399, 400)} == {
        (5, 250, 3), (5, 251, 2), (5, 399, 2), (5, 400, 1)}


def test_equal_keys_of_different_turns_are_noticed(spark, monkeypatch):
    """Another seed is taken when the stored texts tell turns of one key apart."""
    keyed = t._keyed
    weak = lambda turns, seed: keyed(turns, seed) if seed else keyed(turns, 0).withColumns(
        {"key0": F.length("said.text") % 2, "key1": F.lit(7).cast("long")})
    monkeypatch.setattr(t, "_keyed", weak)
    check(spark, None, lambda c: (c, 0), 0)


def test_empty_table_has_no_node(spark):
    assert t.conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0
