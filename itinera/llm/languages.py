"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1. A trigram binds its three
letters' vectors, each shifted by its place, into one product; a text bundles
(adds) its trigrams, a language bundles its texts. A document gets the
language whose profile has the largest cosine with its own vector.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from itinera.llm.batches import add_columns, column

DIMENSIONS = 1024
#: Expected number of training texts per language (all, where there are fewer).
TEXTS_PER_LANGUAGE = 10_000
#: Characters handled at once; longer texts are bundled piece by piece.
PIECE = 1 << 18

UNKNOWN = "und"


class LetterVectors:
    """Bundles trigrams of texts into vectors of ``DIMENSIONS`` numbers."""

    def __init__(self) -> None:
        # Place 0 is a word boundary: every character that isn't a letter.
        self._is_letter = np.array([chr(c).isalpha() for c in range(0x110000)])
        self._vectors: dict[int, np.ndarray] = {}

    def _letter(self, code: int) -> np.ndarray:
        if code not in self._vectors:
            drawn = np.random.default_rng((7, code)).integers(0, 2, DIMENSIONS, np.int8)
            self._vectors[code] = 2 * drawn - 1
        return self._vectors[code]

    def _trigrams(self, text: str) -> np.ndarray:
        codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4").astype(np.int64)
        codes[~self._is_letter[codes]] = 0
        codes = np.concatenate(([0], codes, [0]))
        codes = codes[np.concatenate(([True], (codes[1:] != 0) | (codes[:-1] != 0)))]
        return codes[:-2] << 42 | codes[1:-1] << 21 | codes[2:] if len(codes) > 2 else codes[:0]

    def _bundled(self, texts: list[str]) -> np.ndarray:
        grams = [self._trigrams(text) for text in texts]
        row = np.repeat(np.arange(len(texts)), [len(g) for g in grams])
        distinct, at = np.unique(np.concatenate(grams), return_inverse=True)
        counts = np.bincount(row * len(distinct) + at, minlength=len(texts) * len(distinct))
        bound = np.ones((len(distinct), DIMENSIONS), np.int8)
        for place, shift in enumerate((42, 21, 0)):
            letters, which = np.unique(distinct >> shift & 0x1FFFFF, return_inverse=True)
            table = np.array([np.roll(self._letter(c), place) for c in letters.tolist()],
                             np.int8).reshape(-1, DIMENSIONS)
            bound *= table[which]
        return counts.reshape(len(texts), -1).astype(np.float32) @ bound.astype(np.float32)

    def bundle(self, texts: list[str | None]) -> np.ndarray:
        """One vector of length 1 per text, zero for texts without letters."""
        pieces = [(i, text[a:a + PIECE]) for i, text in enumerate(texts) if text
                  for a in range(0, len(text), PIECE - 2)]
        out = np.zeros((len(texts), DIMENSIONS), np.float32)
        group: list[tuple[int, str]] = []
        size = 0
        for piece in [*pieces, None]:
            if group and (piece is None or len(group) == 128 or size + len(piece[1]) > PIECE):
                np.add.at(out, [i for i, _ in group], self._bundled([text for _, text in group]))
                group, size = [], 0
            if piece:
                group.append(piece)
                size += len(piece[1])
        norm = np.linalg.norm(out, axis=1, keepdims=True)
        return out / np.where(norm == 0, 1, norm)


@dataclass
class LanguageProfiles:
    """The learned languages and one vector of length 1 for each."""

    names: list[str]
    vectors: np.ndarray


def learn_profiles(docs: DataFrame, text: str = "text", language: str = "lang",
                   doc_id: str = "doc_id", usable: Column | None = None,
                   texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageProfiles:
    """Bundle texts of known language into one profile per language.

    Languages with more than ``texts_per_language`` texts are learned from a
    sample of about that size, picked by a hash of the id. Rows with a null
    language are not used, nor those where ``usable`` isn't true.
    """
    known = docs.filter(column(language).isNotNull())
    known = known if usable is None else known.filter(usable)
    sizes = known.groupBy(column(language).alias("_name")).agg(F.count(F.lit(1)).alias("_size"))
    share = F.lit(float(texts_per_language)) / F.col("_size")
    draw = F.pmod(F.xxhash64(column(doc_id)), F.lit(1_000_000)) / 1e6
    picked = (known.join(F.broadcast(sizes), column(language) == F.col("_name"))
              .filter(draw < share).select(column(text).alias("text"), "_name"))
    vector = T.StructType([T.StructField("vector", T.ArrayType(T.FloatType()))])

    def start():
        letters = LetterVectors()
        return lambda texts: [list(letters.bundle(texts))]

    bundled = (add_columns(picked, "text", vector, start)
               .select("_name", F.posexplode("vector").alias("place", "value"))
               .groupBy("_name", "place").agg(F.sum("value").alias("value")))
    rows = bundled.groupBy("_name").agg(F.array_sort(F.collect_list(F.struct("place", "value"))))
    learned = sorted(rows.select("_name", F.col(rows.columns[1])["value"]).collect())
    vectors = np.array([values for _, values in learned], np.float32).reshape(-1, DIMENSIONS)
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    return LanguageProfiles([name for name, _ in learned], vectors / np.where(length == 0, 1, length))


def identify_languages(docs: DataFrame, profiles: LanguageProfiles, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the cosine with its profile.

    Texts that are null or have no letter get ``und`` and score 0, as does
    every text when no language was learned. Columns of these names are replaced.
    """
    added = T.StructType([T.StructField("lang_pred", T.StringType()),
                          T.StructField("score", T.DoubleType())])
    names, vectors = profiles.names, profiles.vectors

    def start():
        letters = LetterVectors()

        def work(texts):
            made = letters.bundle(texts)
            if not names:
                return [[UNKNOWN] * len(texts), [0.0] * len(texts)]
            cosine = made @ vectors.T
            best = cosine.argmax(axis=1)
            known = made.any(axis=1)
            return [[names[i] if k else UNKNOWN for i, k in zip(best, known)],
                    np.clip(cosine.max(axis=1), 0, 1).astype(float) * known]
        return work

    return add_columns(docs, text, added, start)


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of the documents, by the CRC-32 of their id as text."""
    return F.coalesce(F.crc32(column(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def language_report(docs: DataFrame) -> DataFrame:
    """Each document's predicted language and score, learned from the other four fifths."""
    profiles = learn_profiles(docs, usable=~held_out())
    found = identify_languages(docs.select("doc_id", "text"), profiles)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
