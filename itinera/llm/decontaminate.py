"""Find and remove benchmark text in documents with a suffix automaton.

The words of all benchmark items form one generalised suffix automaton. Each
document's words stream through it; the automaton's state tells, after every
word, the longest run ending there that also stands in some item. Runs of a
full window mark their words as hit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from itinera.llm.batches import add_columns, alphanumeric_words

#: Words of benchmark items in one automaton. A larger benchmark is split into
#: several automata, each broadcast by itself, so memory stays bounded.
WORDS_PER_AUTOMATON = 200_000

_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

HITS = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("n_hit", T.LongType()),
    T.StructField("hit_spans", T.ArrayType(T.ArrayType(T.LongType()))),
    T.StructField("items", T.ArrayType(T.StringType())),
])


@dataclass
class SuffixAutomaton:
    """Generalised suffix automaton over item words, with items per window."""

    window: int
    next: list[dict] = field(default_factory=lambda: [{}])
    link: list[int] = field(default_factory=lambda: [-1])
    length: list[int] = field(default_factory=lambda: [0])
    vocabulary: dict[bytes, int] = field(default_factory=dict)
    #: Items whose window of full size ends in a state.
    full: dict[int, set] = field(default_factory=dict)
    #: Items shorter than a window, by the state of their whole text.
    short: dict[int, set] = field(default_factory=dict)
    shortest: int = 1 << 30

    @classmethod
    def build(cls, items: list[tuple[str, list[bytes]]], window: int) -> SuffixAutomaton:
        made = cls(window)
        coded = []
        for name, words in items:
            if words:
                ids = [made.vocabulary.setdefault(w, len(made.vocabulary) + 1) for w in words]
                coded.append((name, ids))
                last = 0
                for word in ids:
                    last = made._extend(last, word)
        for name, ids in coded:
            made._mark(name, ids)
        return made

    def _new(self, length: int, edges: dict, link: int) -> int:
        self.next.append(edges)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """Give the runs of ``target`` that end a match of ``state`` their own state."""
        copy = self._new(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        known = self.next[last].get(word)
        if known is not None:
            exact = self.length[known] == self.length[last] + 1
            return known if exact else self._split(last, word, known)
        new = self._new(self.length[last] + 1, {}, 0)
        state = last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            target = self.next[state][word]
            exact = self.length[target] == self.length[state] + 1
            self.link[new] = target if exact else self._split(state, word, target)
        return new

    def _mark(self, name: str, ids: list[int]) -> None:
        size = min(self.window, len(ids))
        self.shortest = min(self.shortest, size)
        marks = self.full if len(ids) >= self.window else self.short
        for state, length in self._walk(ids):
            if length >= size:
                marks.setdefault(self._shorten(state, size), set()).add(name)

    def _shorten(self, state: int, size: int) -> int:
        """The state of a match's last ``size`` words."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def _walk(self, ids) -> Iterator[tuple[int, int]]:
        """State and length of the longest match that ends at each word."""
        state = length = 0
        edges, link, longest = self.next, self.link, self.length
        for word in ids:
            while state and word not in edges[state]:
                state = link[state]
                length = longest[state]
            if word in edges[state]:
                state = edges[state][word]
                length += 1
            yield state, length

    def hits(self, words: list[bytes]) -> tuple[list[list[int]], set]:
        """Hit word ranges ``[start, end)``, merged, and the items that match."""
        get = self.vocabulary.get
        ids = np.fromiter((get(w, 0) for w in words), np.int64, len(words))
        # A match lies in a run of words that all occur in the benchmark.
        edge = np.flatnonzero(np.diff(np.concatenate(([0], ids != 0, [0]))))
        spans: list[list[int]] = []
        items: set = set()
        for first, end in edge.reshape(-1, 2):
            if end - first < self.shortest:
                continue
            for at, (state, length) in enumerate(self._walk(ids[first:end].tolist()), first + 1):
                start = at
                if length >= self.window:
                    start = at - length
                    items |= self.full.get(self._shorten(state, self.window), set())
                if self.short:
                    while state:
                        if (found := self.short.get(state)) and self.length[state] <= length:
                            items |= found
                            start = min(start, at - self.length[state])
                        state = self.link[state]
                if start < at:
                    while spans and spans[-1][1] >= start:
                        start = min(start, spans.pop()[0])
                    spans.append([int(start), int(at)])
        return spans, items


def _automata(benchmark: DataFrame, item: str, text: str, window: int) -> Iterator[SuffixAutomaton]:
    """Automata over blocks of items, read one after another from the cluster."""
    block: list[tuple[str, list[bytes]]] = []
    size = 0
    for row in benchmark.select(F.col(item).cast("string"), F.col(text)).toLocalIterator():
        words = alphanumeric_words(row[1])
        if block and size + len(words) > WORDS_PER_AUTOMATON:
            yield SuffixAutomaton.build(block, window)
            block, size = [], 0
        block.append((row[0], words))
        size += len(words)
    yield SuffixAutomaton.build(block, window)


def find_benchmark_hits(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                        item: str = "item_id", item_text: str = "text",
                        window: int = 13) -> DataFrame:
    """``docs`` with the words that also stand in benchmark items.

    Adds ``n_words``, ``n_hit``, ``hit_spans`` (merged ``[start, end)`` word
    ranges) and ``items`` (sorted ids). Columns of these names are replaced.
    Words are lower-cased runs of ASCII letters, digits and non-ASCII
    characters. An item shorter than ``window`` words counts as one window.
    Null and empty texts have no words and no hits; items without words never
    match; items without an id mark words but are not listed. Repeated rows
    are judged one by one.
    """
    spark = docs.sparkSession
    found = docs
    for number, automaton in enumerate(_automata(benchmark, item, item_text, window)):
        shared = spark.sparkContext.broadcast(automaton)
        again = number > 0

        def start(shared=shared):
            automaton = shared.value

            def work(texts):
                rows = []
                for value in texts:
                    words = alphanumeric_words(value)
                    spans, items = automaton.hits(words)
                    rows.append((len(words), sum(b - a for a, b in spans), spans,
                                 sorted(i for i in items if i is not None)))
                return [list(values) for values in zip(*rows)]
            return work

        if again:  # merge with what the automata before this one found
            earlier = found.withColumnsRenamed({"hit_spans": "_spans", "items": "_items"})
            found = _merged(add_columns(earlier, text, HITS, start))
        else:
            found = add_columns(found, text, HITS, start)
    return found


def _merged(found: DataFrame) -> DataFrame:
    """Union of two lists of hit spans and items in every row."""
    zero = F.array().cast("array<array<bigint>>")

    def join(spans, span):
        last = F.element_at(spans, -1)
        touching = (F.size(spans) > 0) & (F.try_element_at(F.try_element_at(spans, F.lit(-1)), F.lit(2)) >= span[0])
        longer = F.array(last[0], F.greatest(last[1], span[1]))
        return F.when(touching, F.concat(F.slice(spans, 1, F.size(spans) - 1), F.array(longer))) \
            .otherwise(F.concat(spans, F.array(span)))

    spans = F.aggregate(F.array_sort(F.concat("_spans", "hit_spans")), zero, join)
    return (found.withColumn("hit_spans", spans)
            .withColumn("items", F.array_sort(F.array_union("_items", "items")))
            .withColumn("n_hit", F.aggregate("hit_spans", F.lit(0).cast("bigint"),
                                             lambda n, s: n + s[1] - s[0]))
            .drop("_spans", "_items"))


def is_contaminated(min_share_inverse: int = 20):
    """True where at least one in ``min_share_inverse`` words is a hit."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * min_share_inverse >= F.col("n_words"))


def remove_benchmark_text(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                          **options) -> DataFrame:
    """``docs`` without contaminated documents and without the hit spans of others.

    A document goes when 5 % of its words or more are hits. From the others
    only the hit spans are cut; documents without hits stay as they are. The
    columns are those of ``docs``.
    """
    columns = docs.columns
    found = find_benchmark_hits(docs.withColumn("_text", F.col(text)), benchmark, text, **options)
    found = found.filter(~is_contaminated())
    return found.withColumn(text, _cut_words(F.col("_text"), F.col("hit_spans"))).select(*columns)


def _cut_words(text: Column, spans: Column) -> Column:
    """``text`` without the characters from each span's first to its last word."""
    parts = F.arrays_zip(F.split(text, _WORD).alias("between"),
                         F.regexp_extract_all(text, F.lit(_WORD), F.lit(0)).alias("word"))
    hit = lambda i: F.exists(spans, lambda s: (s[0] <= i) & (i < s[1]))
    inside = lambda i: F.exists(spans, lambda s: (s[0] < i) & (i < s[1]))
    cut = F.array_join(F.transform(parts, lambda part, i: F.concat(
        F.when(inside(i), "").otherwise(part["between"]),
        F.when(hit(i), "").otherwise(F.coalesce(part["word"], F.lit(""))))), "")
    return F.when(F.size(spans) > 0, cut).otherwise(text)


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: words, hits, matching items and the verdict."""
    found = find_benchmark_hits(docs.select("doc_id", "text"), benchmark)
    listed = F.array_join("items", ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(listed, 256).alias("items_sha256"),
                        is_contaminated().alias("contaminated"))
