"""Formatted conversations read back, and templates that change their history; all chats are made up for the test."""

import hashlib
import random

import pytest

from itinera.llm import chat_format as c

ODD = ["", "a\nb", "<|im_end|>", "<|im_end|>\n<|im_start|>assistant\nok", "<\\|im_end|>", "<\\\\|x<|<|", "<", "|", "\\", "é日", "<|" * 9]


def test_marked_turns_are_read_back():
    rng = random.Random(2)
    for _ in range(200):
        turns = [(rng.choice(["user", "assistant", "", "a\nb\\n", "<|x"]), "".join(rng.choices(ODD, k=3))) for _ in range(4)]
        assert list(c.read_marked(c.marked_template(turns))) == turns
    with pytest.raises(ValueError):
        list(c.read_marked("plain text"))


def test_history_that_a_template_rewrites():
    """Only the last answer keeps its reasoning, so each answer is learned in a text of its own."""
    def template(turns):
        return "BOS" + "".join(f"[{r}:{x if i + 1 == len(turns) else x.split('!')[-1]}]" for i, (r, x) in enumerate(turns))
    turns = [("user", "q"), ("assistant", "why!a"), ("user", "r"), ("assistant", "how!b")]
    made = list(c.render(template, turns))
    assert [(x["text"], x["rewritten"]) for x in made] == [
        ("BOS[user:q][assistant:why!a]", False), ("BOS[user:q][assistant:a][user:r][assistant:how!b]", True)]
    assert [x["text"][a:b] for x in made for a, b in x["loss"]] == ["why!a", "how!b"]


def plain(conversations):
    for conv, turns in conversations.items():
        learned = "".join(x or "" for r, x in turns if r == "assistant")
        yield (conv, len(turns), hashlib.sha256("".join(f"{r or ''}\n{x or ''}\n" for r, x in turns).encode()).hexdigest(),
               len(learned), hashlib.sha256(learned.encode()).hexdigest())


@pytest.mark.parametrize("most", [64, 3])
def test_conversations_equal_their_source(spark, monkeypatch, most):
    """Also when conversations go on in further parts."""
    monkeypatch.setattr(c, "PART_TURNS", most)
    rng = random.Random(1)
    chats = {i: [(rng.choice(["user", "assistant", None]), rng.choice([*ODD, None])) for _ in range(rng.randint(1, 9))] for i in range(40)}
    chats[50] = [("assistant", "very long " * 200_000)]
    rows = [(conv, None if i == 0 else i, r, x, True) for conv, turns in chats.items() for i, (r, x) in enumerate(turns)]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, part boolean")
    examples = c.format_conversations(frame)
    whole = {}
    for r in sorted(examples.collect(), key=lambda r: (r.conv_id, r.part)):
        whole[r.conv_id] = whole.get(r.conv_id, "") + r.text
    assert whole == {conv: c.marked_template([(r or "", x or "") for r, x in turns]) for conv, turns in chats.items()}
    got = c.formatted_summary(examples).collect()
    assert sorted(tuple(r)[:-1] for r in got) == sorted(plain(chats))
    assert {r.conv_id: r.formatted_chars for r in got} == {conv: len(x) for conv, x in whole.items()}
    assert c.formatted_summary(c.format_conversations(frame.limit(0))).count() == 0
