"""Spelling variants: every word's near words, its usual form and the form's root.

Two words are near when one inserted, deleted or replaced character turns one
into the other. Such an edit leaves the text before or behind the middle
untouched, so near words meet in groups that share half of their characters.
A group is one sorted list, which is scanned once for each of its words: the
rows of the edit matrix, three cells wide, stay valid for the characters that
neighbouring entries share, and all entries that begin with a prefix of more
than one edit are skipped together.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import product
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from itinera.llm.batches import column, lower_ascii
from itinera.session import checkpoint

#: Words of a group that one task holds; larger groups are split by more characters.
GROUP_WORDS = 20_000

#: Grouped words that a task scans; there are about four for each word.
_TASK_WORDS = 100_000
#: Rows that a worker hands over in one batch; a longer text makes a longer one.
_BATCH_ROWS = 100_000

_LAST = "\U0010ffff"


def letter_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_length: int = 1) -> DataFrame:
    """``doc_id, word, n``: every run of Latin letters in a document, with its occurrences.

    Runs of fewer than ``min_length`` letters are left out. Only A to Z are lower-cased. Null and empty texts have no runs; rows
    without an id or with a repeated one count like any other.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = re.compile(f"[A-Za-zÀ-ÿ]{{{min_length},}}")
        for batch in batches:
            rows, words, counts = [], [], []
            for row, value in enumerate(batch.column(1)):
                if found := Counter(letters.findall(lower_ascii(value.as_py()))):
                    rows += [row] * len(found)
                    words += found
                    counts += found.values()
                if len(words) > _BATCH_ROWS or row + 1 == batch.num_rows:
                    ids = batch.column(0).take(pa.array(rows, pa.int64()))
                    yield pa.RecordBatch.from_arrays([ids, pa.array(words, pa.string()), pa.array(counts, pa.int64())],
                                                     [doc_id, "word", "n"])
                    rows, words, counts = [], [], []

    kind = docs.select(column(doc_id)).schema.fields
    schema = StructType([*kind, StructField("word", StringType()), StructField("n", LongType())])
    return docs.select(column(doc_id), column(text)).mapInArrow(run, schema)


def _matrix_steps() -> list[int]:
    """The next band of three edit-matrix cells for each band and set of equal characters.

    A band is the number ``9x + 3y + z`` of its cells, counts above one being
    two. Bits 1, 2 and 4 tell whether the new character equals the one before,
    at and after the diagonal.
    """
    steps = []
    for (x, y, z), equal in product(product(range(3), repeat=3), range(8)):
        left = min(x + (not equal & 1), y + 1, 2)
        middle = min(y + (not equal & 2), z + 1, left + 1, 2)
        right = min(z + (not equal & 4), middle + 1, 2)
        steps.append(9 * left + 3 * middle + right)
    return steps


_STEPS, _SAME, _FAR = _matrix_steps(), 9 * 1 + 3 * 0 + 1, 26
#: Places around the diagonal where a band of one edit needs the word's own character.
_NEEDED = [[k - 1 for k, cell in enumerate((b // 9, b // 3 % 3, b % 3)) if cell == 1] for b in range(27)]
#: Bands whose cell for words of (one more, as many, one less) characters is exactly one edit.
_ONE_EDIT = {1: {b for b in range(27) if b // 9 == 1}, 0: {b for b in range(27) if b // 3 % 3 == 1},
             -1: {b for b in range(27) if b % 3 == 1}}


def near_pairs(words: list[str]) -> Iterator[tuple[int, int]]:
    """Positions ``i < j`` of all words of a sorted list that are one edit apart."""
    shared = [0, *(len(commonprefix(pair)) for pair in zip(words, words[1:]))]
    n = len(words)
    for i, word in enumerate(words):
        size, padded = len(word), word + "\0\0\0"
        # Up to what the next entry shares with it, the word is compared with itself.
        rows, j = [_SAME] * (size + 1), i + 1
        while j < n:
            other = words[j]
            at = shared[j]
            del rows[at + 1:]
            band = rows[at]
            for at in range(at, min(len(other), size + 2)):
                c = other[at]
                band = _STEPS[8 * band + (c == padded[at - 1]) + 2 * (c == padded[at]) + 4 * (c == padded[at + 1])]
                if band == _FAR:
                    break
                rows.append(band)
            if band == _FAR:
                # Behind this prefix only the characters that repeat the word's own can follow.
                after = [x for k in _NEEDED[rows[at]] if (x := padded[at + k]) > c]
                j = bisect_left(words, other[:at] + (min(after) if after else _LAST), j + 1, n)
            else:
                if band in _ONE_EDIT.get(len(other) - size, ()):
                    yield i, j
                j += 1


def _halves(short: Column, head: Column, tail: Column) -> Column:
    """The two ways to share more than ``head`` first and ``tail`` last characters.

    ``short`` is the length of the shorter word of a pair. Its edit lies either
    behind the middle of what is not shared yet, or before it.
    """
    middle = head + F.floor((short - head - tail) / 2).cast("int")
    return F.array(F.struct(short.alias("short"), middle.alias("head"), tail.alias("tail")),
                   F.struct(short.alias("short"), head.alias("head"), (short - middle).alias("tail")))


def _keyed(rows: DataFrame) -> DataFrame:
    """Rows with the characters that all words of their group share."""
    word = F.col("word")
    return rows.withColumn("key", F.concat(F.substring(word, F.lit(1), F.col("head")), F.lit(" "),
                                           F.when(F.col("tail") > 0, F.substring(word, -F.col("tail"), F.col("tail")))
                                           .otherwise("")))


def _groups(counts: DataFrame, min_length: int) -> DataFrame:
    """Lists of words that share half of their characters or more, none too long."""
    size, none = F.length("word"), F.lit(0)
    # A word is the shorter (or equal) one of some pairs and the longer one of others.
    shorts = F.filter(F.array(size, size - 1), lambda short: short >= min_length)
    ways = F.flatten(F.transform(shorts, lambda short: _halves(short, none, none)))
    rows = _keyed(counts.select("word", "n", F.inline(ways)))
    group, done = ["short", "head", "tail", "key"], None
    while True:
        large = (rows.groupBy(*group).agg(F.count(F.lit(1)).alias("size"))
                 .filter((F.col("size") > GROUP_WORDS) & (F.col("short") - F.col("head") - F.col("tail") > 1)))
        large = checkpoint(large.drop("size"))
        fits = rows if large.isEmpty() else rows.join(large, group, "left_anti")
        done = fits if done is None else done.unionByName(fits)
        if large.isEmpty():
            break
        split = rows.join(large, group, "left_semi")
        rows = checkpoint(_keyed(split.select(
            "word", "n", F.inline(_halves(F.col("short"), F.col("head"), F.col("tail"))))))
    # Scanning takes far longer than reading, so tasks are cut by words and not by bytes.
    tasks = 1 + 4 * counts.count() // _TASK_WORDS
    return (done.repartition(tasks, *group).groupBy(*group).agg(F.collect_list(F.struct("word", "n")).alias("members"))
            .filter(F.size("members") > 1).select("short", "head", "tail", "members"))


def _near_in_group(short: int, head: int, tail: int, members: dict[str, int]) -> Iterator[tuple]:
    """``(word, own n, near words, greatest n of them, the word that has it)``.

    Each pair counts in one group only, the one its first different character belongs to.
    """
    backwards = tail > head
    words = sorted(word[::-1] for word in members) if backwards else sorted(members)
    found: dict[str, list] = {}
    for i, j in near_pairs(words):
        one, other = (words[i][::-1], words[j][::-1]) if backwards else (words[i], words[j])
        if min(len(one), len(other)) == short:
            equal = len(commonprefix((one, other)))
            if equal >= head and (not tail or equal < short - tail):
                for word, near in ((one, other), (other, one)):
                    entry, rank = found.setdefault(word, [0, (1, "")]), (-members[near], near)
                    entry[0] += 1
                    entry[1] = min(entry[1], rank)
    for word, (n_near, (n, form)) in found.items():
        yield word, members[word], n_near, -n, form


_FOUND = "word string, n long, n_near long, form_n long, form string"
_FOUND_ARROW = pa.schema([("word", pa.string()), ("n", pa.int64()), ("n_near", pa.int64()),
                          ("form_n", pa.int64()), ("form", pa.string())])


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        short, head, tail, members = batch.columns
        offsets = members.offsets.to_pylist()
        words, counts = (column.to_pylist() for column in members.values.flatten())
        made = [row for s, h, t, a, b in zip(short.to_pylist(), head.to_pylist(), tail.to_pylist(), offsets, offsets[1:])
                for row in _near_in_group(s, h, t, dict(zip(words[a:b], counts[a:b])))]
        columns = list(zip(*made)) or [[]] * len(_FOUND_ARROW)
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _FOUND_ARROW)],
                                         schema=_FOUND_ARROW)


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: the last form that each word with a form leads to.

    A form is at least twice as frequent as its word, so chains are short, and
    each pass doubles the steps that a row has followed.
    """
    now = forms.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        onward = now.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        now = checkpoint(now.join(onward, "root", "left"))
        if now.filter("onward IS NOT NULL").isEmpty():
            return now.select("word", "root")
        now = now.select("word", F.coalesce("onward", "root").alias("root"))


def spelling_variants(words: DataFrame, min_length: int = 5, min_count: int = 3, times: int = 2) -> DataFrame:
    """``word, n, n_near, form, form_n, root`` of every frequent word.

    ``words`` holds ``word`` and its occurrences ``n``, in any number of rows
    per word; null words don't count. Words of fewer than ``min_length``
    characters or ``min_count`` occurrences take no part. ``form`` is the most
    frequent near word (ties: the first in code-point order) if it occurs at
    least ``times`` as often as the word (``times`` must be above 1), else
    null; ``root`` is the last word that forms lead to, or the word itself.
    """
    counts = checkpoint(words.filter(F.length("word") >= min_length).groupBy("word")
                        .agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count))
    near = _groups(counts, min_length).mapInArrow(_near_words, _FOUND)
    alone = counts.select("word", "n", F.lit(0).cast("long").alias("n_near"),
                          F.lit(None).cast("long").alias("form_n"), F.lit(None).cast("string").alias("form"))
    best = F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("rank"), "form"))).alias("best")
    merged = alone.union(near).groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best)
    usual = -F.col("best.rank") >= times * F.col("n")
    forms = checkpoint(merged.select("word", "n", "n_near", F.when(usual, F.col("best.form")).alias("form"),
                                     F.when(usual, -F.col("best.rank")).alias("form_n")))
    return forms.join(_roots(forms), "word", "left").withColumn("root", F.coalesce("root", "word"))
