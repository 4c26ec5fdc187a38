"""Find licence notices in texts with ordered signature rules.

All steps are column expressions: texts become lower-case words, a keyword
filter picks the rule families worth trying, their rules give word intervals,
and an interval inside another one, or equal to one of higher priority, is
suppressed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itinera.llm.batches import column, without
from itinera.llm.license_rules import PHRASES, Rule, signature_rules

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_INTERVALS = "array<struct<first:int,after:int,priority:int,label:string,score:double>>"
_RULES = "array<struct<priority:int,label:string,pattern:string,score:double>>"


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _matching(words: Column, rules: list[Rule]) -> Column:
    """The rules that occur in ``words``. Their patterns are literals, so each is compiled once."""
    return F.array_compact(F.array(*[F.when(words.rlike(r.pattern), F.struct(
        F.lit(r.priority).alias("priority"), F.lit(r.label).alias("label"),
        F.lit(r.pattern).alias("pattern"), F.lit(r.score).alias("score"))) for r in rules]))


def _intervals(words: Column, pattern: Column, priority: Column, label: Column, score: Column) -> Column:
    """Word intervals that ``pattern`` matches in ``words`` (spaced on both ends)."""
    found = F.regexp_extract_all(words, pattern, F.lit(0))
    between = F.split(words, pattern)
    start = F.struct(F.lit(-1).alias("at"), F.array().cast(_INTERVALS).alias("found"))

    def step(state, pair):
        first = (state["at"] + _spaces(pair["between"])).cast("int")
        after = (first + _spaces(pair["found"]) + 1).cast("int")
        new = F.struct(first.alias("first"), after.alias("after"), priority.alias("priority"),
                       label.alias("label"), score.alias("score"))
        return F.struct((after - 1).alias("at"), F.concat(state["found"], F.array(new)).alias("found"))

    pairs = F.arrays_zip(F.slice(between, 1, F.size(found)).alias("between"), found.alias("found"))
    return F.aggregate(pairs, start, step, lambda state: state["found"])


def _unsuppressed(intervals: Column) -> Column:
    """Intervals that lie in no other; of equal ones, that of highest priority."""
    order = F.array_sort(F.transform(intervals, lambda i: F.struct(
        i["first"].alias("first"), (-i["after"]).alias("before"), i["priority"].alias("priority"),
        i["label"].alias("label"), i["score"].alias("score"))))
    start = F.struct(F.lit(0).alias("reach"), F.array().cast(_INTERVALS).alias("kept"))

    def step(state, i):
        after = -i["before"]
        kept = F.struct(i["first"], after.alias("after"), i["priority"], i["label"], i["score"])
        longer = F.struct(after.alias("reach"), F.concat(state["kept"], F.array(kept)).alias("kept"))
        return F.when(after > state["reach"], longer).otherwise(state)

    return F.aggregate(order, start, step, lambda state: state["kept"])


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``phrases`` and ``licenses``.

    ``phrases`` lists every place of a well-known licence name, ``licenses``
    the detections of the signature rules after suppression. Both hold word
    intervals ``[first, after)`` with a label and a score. Words are lower-cased
    runs of ASCII letters, digits and non-ASCII characters. Null and empty texts
    have no words and empty lists. Columns of these names are replaced.
    """
    kept = without(docs, ["n_words", "phrases", "licenses", "_words"])
    spaced = F.concat(F.lit(" "), F.trim(F.regexp_replace(F.coalesce(column(text), F.lit("")), _BETWEEN_WORDS, " ")), F.lit(" "))
    rules = signature_rules()
    words = F.col("_words")
    phrases = _matching(words, [Rule(i, label, f"(?<= ){phrase}(?= )", 0.7) for i, (phrase, label) in enumerate(PHRASES.items())])
    notices = F.concat(*[F.when(F.contains(words, F.lit(f" {keyword}")), _matching(words, family)).otherwise(F.array().cast(_RULES))
                         for keyword, family in rules.items()])
    none = F.array().cast(_INTERVALS)

    def search(matching: Column) -> Column:
        return F.flatten(F.transform(matching, lambda r: _intervals(
            words, r["pattern"], r["priority"], r["label"], r["score"])))

    worded = (docs.select(*map(column, kept), spaced.alias("_spaced"))
              .withColumn("n_words", F.when(F.col("_spaced") == "  ", 0).otherwise(_spaces(F.col("_spaced")) - 1).cast("long"))
              # Only texts with a keyword are lower-cased and searched.
              .withColumn("_words", F.when(F.col("_spaced").rlike(f"(?i) (?:{'|'.join(rules)})"), F.translate("_spaced", _UPPER, _LOWER))))
    searched = F.col("_words").isNotNull()
    return worded.select(*map(column, kept), "n_words",
                         F.when(searched, search(phrases)).otherwise(none).alias("phrases"),
                         F.when(searched, _unsuppressed(search(notices))).otherwise(none).alias("licenses"))


def license_report(docs: DataFrame) -> DataFrame:
    """One row per document: words, places of licence names, and all labels."""
    found = scan_licenses(docs.select("doc_id", "text"))
    firsts = F.col("phrases")["first"].cast("array<bigint>")
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    base, rules = F.col("phrases")["label"], F.col("licenses")["label"]
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(firsts).alias("first_word"), F.array_max(firsts).alias("last_word"),
        joined(base).alias("base_labels"), joined(F.concat(base, rules)).alias("labels"),
        F.coalesce(F.array_max(F.concat(F.col("phrases")["score"], F.col("licenses")["score"])), F.lit(0.0)).alias("score"))
