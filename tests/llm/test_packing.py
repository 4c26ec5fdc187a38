"""Packings hold every token once and stay near the least number of sequences."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from itinera.llm import packing as p
from itinera.llm.tokens import default_tokenizer


@pytest.mark.parametrize("shape", ["uniform", "large", "small", "single", "none"])
def test_plan_uses_each_piece_once(shape):
    rng = np.random.default_rng(2)
    counts = np.zeros(1025, np.int64)
    if shape == "uniform":
        counts[1:] = rng.integers(0, 500, 1024)
    elif shape == "large":
        counts[520:700] = 50
    elif shape == "small":
        counts[1:100] = 1000
    elif shape == "single":
        counts[513] = 1
    plan = p.plan_sequences(counts)
    used = np.zeros(1025, np.int64)
    for times, lengths in plan:
        assert times > 0 and sum(lengths) <= 1024
        np.add.at(used, lengths, times)
    assert (used == counts).all()
    sequences = sum(times for times, _ in plan)
    least = max(-(-int(counts @ np.arange(1025)) // 1024), int(counts[513:].sum()))
    assert sequences <= 1.015 * least + 1


def test_documents_are_packed_whole(spark, small):
    texts = [None, "", "a b", "a b", "word " * 5000]
    own = spark.createDataFrame([(-1 - i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    docs = spark.read.parquet(os.path.join(small, "documents.parquet")).select("doc_id", "text").union(own)
    rows = p.pack_documents(docs.repartition(5)).collect()
    encode = Tokenizer.from_file(default_tokenizer())
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc_id, text in docs.collect():
        ids = np.array(encode.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        at = 0
        for n, r in enumerate(sorted(pieces.pop(doc_id), key=lambda r: r.piece)):
            assert (r.piece, r.start) == (n, at) and (n == 0 or r.length == 1024)
            at += r.length
            assert r.ids_crc32 == zlib.crc32(ids[r.start:at].tobytes())
        assert at == len(ids)
    assert not pieces
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 1024
    assert len(sequences) <= 1.01 * sum(r.length for r in rows) / 1024 + 1
    assert p.pack_documents(docs.limit(0)).count() == 0
