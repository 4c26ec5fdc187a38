"""Choosing one (date, place) pair per keyword mention.

A mention's candidates are the date and place spans of its sentence. The
default rule takes the nearest date and, independently, the nearest trusted
place (distance times label priority); because the two choices are
independent, no pair product is ever built: each is an ``array_min`` over the
sentence's spans. The legacy rule (the last eligible pair wins) is also
separable, into two ``array_max`` calls. Only ``candidate_pairs`` and
``score_pairs`` list every pair, for audits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itinera import config

_KEY = ["artifact_id", "sent_no"]


def _priority_sql(priority: dict[str, int]) -> str:
    whens = " ".join(f"WHEN '{k}' THEN {v}" for k, v in priority.items())
    return f"CASE s.label {whens} END"


def _gap_sql(anchor_start: str = "anchor_start", anchor_end: str = "anchor_end") -> str:
    return f"greatest({anchor_start} - s.char_end, s.char_start - {anchor_end})"


def best_pair(mention_spans_df: DataFrame, priority: dict[str, int] = config.PLACE_PRIORITY) -> DataFrame:
    """Per mention, the nearest date and the nearest trusted place, both not touching it.

    Date: smallest ``(date_gap, char_start)``; place: smallest
    ``(priority * place_gap, char_start)``; gaps must be positive. The pair's
    score is ``1/date_gap + 1/(priority * place_gap)``.
    """
    gap, prio = _gap_sql(), _priority_sql(priority)
    best_date = F.expr(f"""array_min(filter(transform(filter(spans, s -> s.label = 'DATE'),
        s -> named_struct('gap', {gap}, 'char_start', s.char_start, 'text', s.text)), d -> d.gap > 0))""")
    best_place = F.expr(f"""array_min(filter(transform(filter(spans, s -> ({prio}) IS NOT NULL),
        s -> named_struct('w', ({prio}) * {gap}, 'char_start', s.char_start, 'text', s.text,
                          'label', s.label, 'gap', {gap}, 'priority', {prio})), p -> p.gap > 0))""")
    chosen = mention_spans_df.select(*_KEY, "keyword_no", best_date.alias("d"), best_place.alias("p"))
    return chosen.filter(F.col("d").isNotNull() & F.col("p").isNotNull()).select(
        *_KEY, "keyword_no",
        F.col("d.text").alias("date_text"), F.col("d.char_start").alias("date_char_start"),
        F.col("p.text").alias("place_text"), F.col("p.label").alias("place_label"),
        F.col("p.char_start").alias("place_char_start"),
        (F.lit(1.0) / F.col("d.gap") + F.lit(1.0) / (F.col("p.priority") * F.col("p.gap"))).alias("score"),
    )


def best_pair_legacy(mention_spans_df: DataFrame, priority: dict[str, int] = config.PLACE_PRIORITY) -> DataFrame:
    """Per mention, the eligible pair with the greatest (date tok_start, place tok_start).

    A span is ineligible when it starts at the anchor's character, or when its
    token start or token end equals the anchor's character offset (the old
    rule compares token and character offsets). Score size plays no part.
    """
    prio = _priority_sql(priority)
    ok = "s.char_start != anchor_start AND s.tok_start != anchor_start AND s.tok_end != anchor_start"
    d = F.expr(f"""array_max(transform(filter(spans, s -> s.label = 'DATE' AND {ok}),
        s -> named_struct('tok_start', s.tok_start, 'char_start', s.char_start, 'text', s.text)))""")
    p = F.expr(f"""array_max(transform(filter(spans, s -> ({prio}) IS NOT NULL AND {ok}),
        s -> named_struct('tok_start', s.tok_start, 'char_start', s.char_start, 'text', s.text)))""")
    chosen = mention_spans_df.select(*_KEY, "keyword_no", d.alias("d"), p.alias("p"))
    return chosen.filter(F.col("d").isNotNull() & F.col("p").isNotNull()).select(
        *_KEY, "keyword_no",
        F.col("d.text").alias("date_text"), F.col("d.char_start").alias("date_char_start"),
        F.col("p.text").alias("place_text"), F.col("p.char_start").alias("place_char_start"),
    )


def candidate_pairs(mention_spans_df: DataFrame, priority: dict[str, int] = config.PLACE_PRIORITY) -> DataFrame:
    """Every date x place pairing of each mention's sentence (an audit view).

    Spans starting at the mention's anchor are left out. Its size is the
    product of a sentence's dates and places per mention; the pair choices
    above never build it.
    """
    prio = _priority_sql(priority)
    dates = F.expr("filter(spans, s -> s.label = 'DATE' AND s.char_start != anchor_start)")
    places = F.expr(f"""transform(filter(spans, s -> ({prio}) IS NOT NULL AND s.char_start != anchor_start),
        s -> named_struct('s', s, 'priority', {prio}))""")
    x = mention_spans_df.select("*", F.explode(dates).alias("d")).select("*", F.explode(places).alias("pp"))
    return x.select(
        *_KEY, "keyword_no", "anchor_start", "anchor_end",
        F.col("d.text").alias("date_text"), F.col("d.char_start").alias("date_char_start"),
        F.col("d.char_end").alias("date_char_end"), F.col("d.tok_start").alias("date_tok_start"),
        F.col("d.tok_end").alias("date_tok_end"),
        F.col("pp.s.text").alias("place_text"), F.col("pp.s.label").alias("place_label"),
        F.col("pp.priority").alias("priority"),
        F.col("pp.s.char_start").alias("place_char_start"), F.col("pp.s.char_end").alias("place_char_end"),
        F.col("pp.s.tok_start").alias("place_tok_start"), F.col("pp.s.tok_end").alias("place_tok_end"),
    )


def score_pairs(candidates: DataFrame) -> DataFrame:
    """Candidate pairs with gaps, the default score and the legacy score."""
    a = F.col("anchor_start")
    date_gap = F.greatest(a - F.col("date_char_end"), F.col("date_char_start") - F.col("anchor_end"))
    place_gap = F.greatest(a - F.col("place_char_end"), F.col("place_char_start") - F.col("anchor_end"))
    c = candidates.withColumn("date_gap", date_gap.cast("int")).withColumn("place_gap", place_gap.cast("int"))
    score = F.when((F.col("date_gap") > 0) & (F.col("place_gap") > 0),
                   F.lit(1.0) / F.col("date_gap") + F.lit(1.0) / (F.col("priority") * F.col("place_gap")))
    d_dist = a - F.col("date_tok_end")
    p_dist = a - F.col("place_tok_end")
    eligible = ~(
        (F.col("date_tok_start") == a) | (F.col("date_tok_end") == a)
        | (F.col("place_tok_start") == a) | (F.col("place_tok_end") == a)
        | (d_dist == 0) | (p_dist == 0)
    )
    legacy = F.when(eligible, F.lit(1.0) / d_dist + p_dist.cast("double") / F.col("priority"))
    return c.withColumn("score", score).withColumn("legacy_eligible", eligible).withColumn("legacy_score", legacy)


def narrative_from_pairs(pairs: DataFrame) -> DataFrame:
    """One narrative fact per sentence and distinct pair, from its smallest keyword."""
    return (
        pairs.groupBy(*_KEY, "date_text", "place_text").agg(F.min("keyword_no").alias("keyword_no"))
        .select(*_KEY, "keyword_no", F.lit("narrative").alias("kind"), "date_text", "place_text")
    )


def midpoint_pair(tagged_fields: DataFrame, priority: dict[str, int] = config.PLACE_PRIORITY) -> DataFrame:
    """Pair of a whole field anchored at its middle (``floor(length / 2)``).

    Gaps are clamped to at least 1 since the midpoint is not a word. Input has
    ``artifact_id, field_len, spans``.
    """
    prio = _priority_sql(priority)
    gap = "greatest(greatest(a - s.char_end, s.char_start - a), 1)"
    d = F.expr(f"""array_min(transform(filter(spans, s -> s.label = 'DATE'),
        s -> named_struct('gap', {gap}, 'char_start', s.char_start, 'text', s.text)))""")
    p = F.expr(f"""array_min(transform(filter(spans, s -> ({prio}) IS NOT NULL),
        s -> named_struct('w', ({prio}) * {gap}, 'char_start', s.char_start, 'text', s.text)))""")
    x = tagged_fields.withColumn("a", F.floor(F.col("field_len") / 2).cast("int")) \
        .select("artifact_id", d.alias("d"), p.alias("p"))
    return x.filter(F.col("d").isNotNull() & F.col("p").isNotNull()).select(
        "artifact_id", F.lit("creation").alias("kind"),
        F.col("d.text").alias("date_text"), F.col("p.text").alias("place_text"),
    )
