"""Quality scores from gradient-boosted trees over document statistics.

Statistics of a text are binned into histograms, trees grow on the histograms'
gradient sums, and the finished forest is kept as flat arrays, so that a batch
of documents walks all trees level by level in numpy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from itinera.llm.batches import add_columns, column
from itinera.llm.languages import held_out

#: Expected number of labelled documents to learn from (all, where there are fewer).
TRAINING_ROWS = 20_000

#: What is measured of each text, in this order.
STATISTICS = (
    "bytes", "words", "bytes per word", "distinct word share", "longest word", "one-byte word share",
    "lines", "bytes per line", "repeated line share", "upper-case share", "digit share",
    "non-ASCII share", "white space share", "comma and period share", "other mark share",
    "commonest mark share", "words ending in a mark", "words without letters", "most repeated word share",
    "capitalised word share",
)

_CLASSES = np.zeros((256, 6), np.int64)  # upper, digit, non-ASCII, space, comma or period, other mark
for _b in range(256):
    _c = chr(_b)
    _kind = (2 if _b >= 128 else 0 if _c.isupper() else 1 if _c.isdigit() else 3 if _c.isspace()
             else 4 if _c in ",." else None if _c.isalpha() else 5)
    if _kind is not None:
        _CLASSES[_b, _kind] = 1
_MARKS = np.flatnonzero(_CLASSES[:, 5])
_LETTERS = bytes(b for b in range(256) if b >= 128 or chr(b).isalpha())


def measure(text: str | None) -> list[float]:
    """The ``STATISTICS`` of a whole text; all zero when it is null or empty."""
    data = (text or "").encode()
    words = data.split()
    if not words:
        return [float(len(data))] + [0.0] * (len(STATISTICS) - 1)
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    n, size = len(words), len(data)
    upper, digit, wide, space, stop, mark = (counts @ _CLASSES / size).tolist()
    lengths = list(map(len, words))
    tally: dict[bytes, int] = {}
    for word in words:
        tally[word] = tally.get(word, 0) + 1
    lines = data.split(b"\n")
    last = bytes(word[-1] for word in words)
    first = bytes(word[0] for word in words)
    bare = sum(times for word, times in tally.items() if word.translate(None, _LETTERS) == word)
    return [
        size, n, size / n, len(tally) / n, max(lengths), lengths.count(1) / n,
        len(lines), size / len(lines), 1 - len(set(lines)) / len(lines), upper, digit, wide, space, stop,
        mark, counts[_MARKS].max() / size, len(last.translate(None, _LETTERS)) / n, bare / n,
        max(tally.values()) / n, sum(map(first.count, range(65, 91))) / n,
    ]


@dataclass
class Forest:
    """Trees as flat arrays: a leaf points to itself, so every walk has equal depth."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    base: float

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        at = np.broadcast_to(self.roots, (len(x), len(self.roots)))
        row = np.arange(len(x))[:, None]
        for _ in range(self.depth):
            at = np.where(x[row, self.feature[at]] <= self.threshold[at], self.left[at], self.right[at])
        return 1 / (1 + np.exp(-(self.base + self.value[at].sum(axis=1))))


def fit_forest(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.15,
               bins: int = 64, least_weight: float = 2.0, ridge: float = 1.0) -> Forest:
    """Boost trees on the log loss; splits are found on histograms of binned values.

    Without rows every document scores one half.
    """
    share = np.clip(y.mean() if len(y) else 0.5, 0.01, 0.99)
    base = float(np.log(share / (1 - share)))
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) if len(y) else np.zeros(1)
            for column in x.T]
    binned = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, x.T)])
    feature, threshold, left, right, value, roots = [], [], [], [], [], []
    margin = np.full(len(y), base)

    def leaf(rows: np.ndarray) -> int:
        g, h = gradient[rows].sum(), weight[rows].sum()
        node = len(value)
        for store, item in ((feature, 0), (threshold, 0.0), (left, node), (right, node),
                            (value, -rate * g / (h + ridge))):
            store.append(item)
        margin[rows] += value[node]
        return node

    def grow(rows: np.ndarray, level: int) -> int:
        g, h = gradient[rows], weight[rows]
        best = (1e-6, 0, 0)
        if level < depth and h.sum() >= 2 * least_weight:
            whole = g.sum() ** 2 / (h.sum() + ridge)
            for f, codes in enumerate(binned):
                sum_g = np.cumsum(np.bincount(codes[rows], g, bins))[:-1]
                sum_h = np.cumsum(np.bincount(codes[rows], h, bins))[:-1]
                rest_g, rest_h = g.sum() - sum_g, h.sum() - sum_h
                gain = sum_g**2 / (sum_h + ridge) + rest_g**2 / (rest_h + ridge) - whole
                gain[(sum_h < least_weight) | (rest_h < least_weight)] = 0
                if gain.max() > best[0]:
                    best = (gain.max(), f, int(gain.argmax()))
        gain, f, cut = best
        if gain <= 1e-6:
            return leaf(rows)
        node = len(value)
        for store, item in ((feature, f), (threshold, cuts[f][cut]), (left, 0), (right, 0), (value, 0.0)):
            store.append(item)
        below = binned[f][rows] <= cut
        left[node] = grow(rows[below], level + 1)
        right[node] = grow(rows[~below], level + 1)
        return node

    for _ in range(trees):
        p = 1 / (1 + np.exp(-margin))
        gradient, weight = p - y, p * (1 - p)
        roots.append(grow(np.arange(len(y)), 0))
    return Forest(*map(np.array, (feature, threshold, left, right, value, roots)), depth, base)


def learn_quality(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id",
                  label: str = "quality", usable: Column | None = None,
                  training_rows: int = TRAINING_ROWS) -> Forest:
    """Fit trees on labelled documents; rows with a null label or id are not used.

    With more than ``training_rows`` labels, a sample of about that size is
    used, picked by a hash of the id. Only the statistics of the sampled texts
    reach the driver.
    """
    known = labels.filter(column(label).isNotNull() & column(doc_id).isNotNull())
    known = known if usable is None else known.filter(usable)
    share = training_rows / max(1, known.count())
    draw = F.pmod(F.xxhash64(column(doc_id)), F.lit(1_000_000)) / 1e6
    picked = (known.filter(draw < share)
              .groupBy(column(doc_id).alias("_id")).agg(F.max(column(label)).alias("_label")))
    # About ``training_rows`` rows at most, so the texts needn't be shuffled to meet them.
    rows = add_measures(docs.join(F.broadcast(picked), column(doc_id) == F.col("_id"))
                        .select(column(text).alias("text"), "_label"), "text").drop("text").toPandas()
    x = np.array(rows["statistics"].tolist(), float).reshape(-1, len(STATISTICS))
    return fit_forest(x, rows["_label"].to_numpy(float))


def add_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the array ``statistics`` (replaced if it exists)."""
    added = T.StructType([T.StructField("statistics", T.ArrayType(T.DoubleType()))])
    return add_columns(docs, text, added, lambda: lambda texts: [[measure(t) for t in texts]])


def score_quality(docs: DataFrame, forest: Forest, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability of good quality (replaced if it exists)."""
    added = T.StructType([T.StructField("score", T.DoubleType())])

    def start():
        def work(texts):
            return [forest.probability(np.array([measure(t) for t in texts], float))]
        return work

    return add_columns(docs, text, added, start)


def quality_report(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Each document's score and verdict, learned from four fifths of the labels."""
    forest = learn_quality(docs, labels, usable=~held_out())
    return (score_quality(docs.select("doc_id", "text"), forest)
            .select("doc_id", held_out().alias("held_out"), "score",
                    (F.col("score") >= threshold).cast("int").alias("predicted")))
