"""Tagging with a user-supplied named-entity model.

Trained models are large, slow to load and often cannot be pickled, so the
model is given as a zero-argument ``factory``. Each Python worker calls it
once and keeps the model for every later batch; ``mapInPandas`` hands it whole
Arrow batches of sentences. A model is any callable taking a list of texts and
returning, per text, a list of ``(char_start, char_end, label)`` spans.
"""

from __future__ import annotations

import bisect
import hashlib
from collections.abc import Callable, Sequence

import pandas as pd
import regex
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from itinera.functions.tokens import DATE_RE, tokenize

Model = Callable[[list[str]], list[list[tuple[int, int, str]]]]

_MODELS: dict[str, Model] = {}

SPAN_SCHEMA = "text string, label string, char_start int, char_end int, tok_start int, tok_end int"


def _model(factory: Callable[[], Model], key: str) -> Model:
    # Each task unpickles its own copy of the factory, while the worker process
    # (and this cache) lives across tasks.
    if key not in _MODELS:
        _MODELS[key] = factory()
    return _MODELS[key]


def tag_with_model(sentences: DataFrame, factory: Callable[[], Model],
                   keys: Sequence[str] = ("artifact_id", "sent_no")) -> DataFrame:
    """One row per span the model finds: ``keys`` + text, label and offsets.

    Only the key and sentence columns are sent to Python. Character offsets
    are the model's; token offsets follow the library's token rule.
    """
    keys = list(keys)
    # What the factory holds tells models apart, not its name.
    model_key = hashlib.sha256(cloudpickle.dumps(factory)).hexdigest()
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in sentences.select(*keys).schema.fields)

    def run(batches):
        model = _model(factory, model_key)
        for pdf in batches:
            texts = pdf["sentence"].fillna("").tolist()
            found = model(texts)
            rows = []
            for i, spans in enumerate(found):
                text = texts[i]
                toks = tokenize(text)
                starts = [s for s, _ in toks]
                ends = [e for _, e in toks]
                for cs, ce, label in spans:
                    rows.append([*(pdf[k].iat[i] for k in keys), text[cs:ce], label, cs, ce,
                                 bisect.bisect_right(starts, cs) - 1 if starts else 0,
                                 bisect.bisect_left(ends, ce) + 1])
            yield pd.DataFrame(rows, columns=[*keys, "text", "label", "char_start", "char_end",
                                              "tok_start", "tok_end"])

    return sentences.select(*keys, "sentence").mapInPandas(run, f"{schema}, {SPAN_SCHEMA}")


_PLACE_AFTER = regex.compile(
    r"(?<=\b(?:in|at|to|from|near|of)\s)(\p{Lu}[\p{L}\p{N}_]*(?:\s\p{Lu}[\p{L}\p{N}_]*)*)")


class RuleModel:
    """A small rule model: date phrases of the library's grammar, and capitalized
    word runs after a place preposition as GPE. It stands in for a trained model
    and shows the interface."""

    def __call__(self, texts: list[str]) -> list[list[tuple[int, int, str]]]:
        out = []
        for t in texts:
            dates = [(m.start(), m.end(), "DATE") for m in DATE_RE.finditer(t)]
            taken = [(s, e) for s, e, _ in dates]
            places = [(m.start(), m.end(), "GPE") for m in _PLACE_AFTER.finditer(t)
                      if not any(s < m.end() and m.start() < e for s, e in taken)]
            out.append(sorted(dates + places))
        return out


def rule_model() -> Model:
    return RuleModel()
