"""Exact round trips of token ids through the grammar and the files."""

import os
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from itinera.llm import token_files as t
from itinera.llm.grammar import Grammar
from itinera.llm.tokens import default_tokenizer, text_encoder
from itinera.session import new_output_dir

ENCODE = Tokenizer.from_file(default_tokenizer())


@given(st.text(alphabet=st.sampled_from(" \n\t\x1c\x85\xa0　aéZ1'.!|<>st"), max_size=30) | st.text()
       | st.lists(st.sampled_from([*" \n\ta.", "<|endoftext|>"])).map("".join))
@settings(max_examples=2000, deadline=None)
def test_ids_equal_whole_text_encoding(text):
    ids = np.array(ENCODE.encode(text, add_special_tokens=False).ids, "<u4")
    assert text_encoder(default_tokenizer()).packed(text) == ids.tobytes()


def test_special_tokens_have_their_own_id():
    ids = np.frombuffer(text_encoder(default_tokenizer()).packed("one<|endoftext|> two"), "<u4")
    assert 50256 in ids and ids.tolist() == ENCODE.encode("one<|endoftext|> two").ids


def test_many_lines_without_spaces():
    for text in ("\n".join(f"word{i}" for i in range(5000)), "first " + "\n".join(map(str, range(5000)))):
        ids = np.array(ENCODE.encode(text, add_special_tokens=False).ids, "<u4")
        assert text_encoder(default_tokenizer()).packed(text) == ids.tobytes()


def test_grammar_gives_back_any_range():
    rng = np.random.default_rng(1)
    phrases = [rng.integers(0, 50_000, rng.integers(1, 9)) for _ in range(200)]
    for ids in (np.concatenate([phrases[i] for i in rng.zipf(1.3, 30_000) % 200]),
                np.zeros(5000, int), np.arange(2000), np.array([4]), np.array([], int)):
        made = Grammar.compress(ids)
        assert (made.expand() == ids).all()
        assert (made.ends()[-1:] == len(ids)).all()
        for start in rng.integers(0, len(ids) + 1, 20):
            stop = min(len(ids), start + 57)
            assert (made.expand(int(start), int(stop)) == ids[start:stop]).all()
        if len(ids) > 3000:
            assert len(made.symbols) < len(ids) / 2


def test_files_give_back_every_document(spark, small, monkeypatch):
    monkeypatch.setattr(t, "SHARD_IDS", 5000)
    own = spark.createDataFrame([(-3, None), (-2, ""), (10**12, "x " * 9000), (10**12, "same id"), (None, "no id")],
                                "doc_id long, text string")
    docs = spark.read.parquet(os.path.join(small, "documents.parquet")).select("doc_id", "text").union(own)
    path = new_output_dir(spark, "test-tokens")
    t.write_token_files(docs.repartition(4), path)
    got = sorted(t.read_token_files(spark, path).collect(), key=lambda r: r.start)
    want = {}
    for doc_id, text in docs.collect():
        ids = ENCODE.encode(text or "", add_special_tokens=False).ids + [0]
        want.setdefault(doc_id, []).append(np.array(ids, "<u4").tobytes())
    at, order = 0, []
    for r in got:
        assert (r.start, r.n_tokens) == (at, len(r.token_ids) // 4)
        want[r.doc_id].remove(bytes(r.token_ids))
        at += r.n_tokens
        order.append(-10**9 if r.doc_id is None else r.doc_id)
    assert order == sorted(order) and not any(want.values())
    assert t.read_token_range(spark, path, 10**12, 0, 3).tolist() in (
        ENCODE.encode("x x x").ids, ENCODE.encode("same id").ids + [0])


def test_report(spark):
    docs = spark.createDataFrame([(2, "b"), (1, None)], "doc_id long, text string")
    crc = lambda ids: zlib.crc32(np.array(ids, "<u4").tobytes())
    b = ENCODE.encode("b").ids + [0]
    assert sorted(map(tuple, t.token_file_report(docs).collect())) == [(1, 0, 1, crc([0])), (2, 1, 2, crc(b))]
    assert t.token_file_report(docs.limit(0)).count() == 0
