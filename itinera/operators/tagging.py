"""Named-entity spans: date phrases and gazetteer places in sentences.

Dates come from the token scanner (``functions.tokens``). Places are whole
token runs equal to a gazetteer name, case-sensitive: of the runs of up to N
tokens (N is the longest name's token count) the scanner drops those that cannot
be a name, and the others are looked up with one equi-join against the distinct
``(place, label)`` rows, broadcast when the gazetteer's size allows. Per sentence, places overlapping a date are dropped
(dates win), and the rest are chosen left to right, leftmost then longest,
never overlapping, with an ``aggregate`` over the sorted candidates. Only the
candidate spans are shuffled, never the text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from itinera import config
from itinera.functions.tokens import TOKEN_PATTERN, name_slots, scan_text

SPAN_FIELDS = "char_start int, char_end int, tok_start int, tok_end int, text string, label string"
SPAN_COLUMNS = ["text", "label", "char_start", "char_end", "tok_start", "tok_end"]

# Greedy choice of places: drop places overlapping a date, sort by start and
# then longest first, and keep each place that starts at or after the end of
# the last kept one.
_RESOLVE = f"""
array_sort(concat(
  filter(spans, s -> s.label = 'DATE'),
  aggregate(
    array_sort(
      filter(spans, s -> s.label != 'DATE' AND NOT exists(spans, d -> d.label = 'DATE'
             AND d.char_start < s.char_end AND s.char_start < d.char_end)),
      (a, b) -> CASE WHEN a.tok_start != b.tok_start THEN IF(a.tok_start < b.tok_start, -1, 1)
                     WHEN a.tok_end != b.tok_end THEN IF(a.tok_end > b.tok_end, -1, 1)
                     WHEN a.label != b.label THEN IF(a.label < b.label, -1, 1)
                     ELSE 0 END),
    named_struct('last_end', -1, 'kept', cast(array() AS array<struct<{SPAN_FIELDS}>>)),
    (acc, p) -> IF(p.tok_start >= acc.last_end,
                   named_struct('last_end', p.tok_end, 'kept', concat(acc.kept, array(p))),
                   acc),
    acc -> acc.kept)
), (a, b) -> IF(a.char_start < b.char_start, -1, IF(a.char_start > b.char_start, 1, 0)))
"""


_DATES_ONLY = """
transform(items, d -> named_struct(
  'char_start', d.cs, 'char_end', d.ce, 'tok_start', d.ts, 'tok_end', d.te,
  'text', substring(sentence, d.cs + 1, d.ce - d.cs), 'label', 'DATE'))
"""


def place_names(gazetteer: DataFrame) -> DataFrame:
    """Distinct ``(place, label)`` rows of the gazetteer."""
    return gazetteer.select("place", "label").distinct()


@dataclass
class PlaceIndex:
    """What place matching needs from a gazetteer.

    ``names`` are the distinct ``(place, label)`` rows, marked for broadcast
    when their count is within the bound; ``max_tokens`` is the token count of
    the longest name; ``slots`` tells token runs that cannot be a name.
    """

    names: DataFrame
    max_tokens: int
    slots: bytes


def place_index(gazetteer: DataFrame) -> PlaceIndex:
    names = place_names(gazetteer)
    stats = names.agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.size(F.regexp_extract_all(F.col("place"), F.lit(TOKEN_PATTERN), 0))).alias("max_tokens"),
    ).first()
    lookup = F.broadcast(names) if stats["n"] <= config.BROADCAST_MAX_ROWS else names
    return PlaceIndex(lookup, max(int(stats["max_tokens"] or 0), 1), name_slots(names, "place"))


def _mention_items():
    """Keyword mentions in the form of token runs; ``ts`` holds the keyword's number."""
    return F.transform("mentions", lambda m: F.struct(
        F.lit(2).alias("kind"), m["keyword_no"].alias("ts"), F.lit(0).alias("te"),
        m["anchor_start"].alias("cs"), m["anchor_end"].alias("ce")))


def _span():
    return F.struct(
        F.col("cs").alias("char_start"), F.col("ce").alias("char_end"),
        F.col("ts").alias("tok_start"), F.col("te").alias("tok_end"),
        F.col("_text").alias("text"), F.col("label"),
    )


def tag_sentences(sentences: DataFrame, gazetteer: DataFrame | PlaceIndex | None,
                  keys: Sequence[str] = ("artifact_id", "sent_no")) -> DataFrame:
    """One row per sentence with a date or place: ``keys`` + ``spans`` (sorted by start).

    ``gazetteer`` may be a prepared ``PlaceIndex`` (to share it between
    several tagging steps of one job). With None only dates are tagged,
    without any shuffle.
    """
    return _tag(sentences, gazetteer, list(keys)).select(*keys, "spans")


def tag_mentions(sentences: DataFrame, gazetteer: DataFrame | PlaceIndex,
                 keys: Sequence[str] = ("artifact_id", "sent_no")) -> DataFrame:
    """One row per keyword mention in a tagged sentence: ``keys``, the mention and ``spans``.

    ``sentences`` has the array ``mentions``. Mentions travel with the candidate
    spans, so sentences are read once and never joined with their mentions.
    """
    tagged = _tag(sentences, gazetteer, list(keys), _mention_items())
    return tagged.select(*keys, "spans", F.inline("mentions"))


def _tag(sentences: DataFrame, gazetteer: DataFrame | PlaceIndex | None, keys: list[str],
         mentions: Column | None = None) -> DataFrame:
    carried = [] if mentions is None else [mentions.alias("_mentions")]
    if gazetteer is None:
        dates = sentences.select(*keys, "sentence", scan_text(F.col("sentence")).alias("items"))
        return dates.select(*keys, F.expr(_DATES_ONLY).alias("spans")).filter(F.size("spans") > 0)

    index = gazetteer if isinstance(gazetteer, PlaceIndex) else place_index(gazetteer)
    sc = sentences.select(*keys, "sentence", *carried,
                          scan_text(F.col("sentence"), index.max_tokens, index.slots).alias("_items"))
    items = F.concat("_items", "_mentions") if carried else F.col("_items")
    # From here on rows carry a run's own text, never the sentence.
    exploded = sc.select(*keys, "sentence", F.explode(items).alias("it")).select(
        *keys, "it.*", F.expr("substring(sentence, it.cs + 1, it.ce - it.cs)").alias("_text"))
    lookup = index.names.select(F.col("place").alias("_place"), F.col("label").alias("_label"))
    joined = exploded.join(lookup, (F.col("kind") == 1) & (F.col("_text") == F.col("_place")), "left")
    cands = joined.filter((F.col("kind") != 1) | F.col("_place").isNotNull()) \
        .withColumn("label", F.when(F.col("kind") == 0, F.lit("DATE")).otherwise(F.col("_label")))
    is_mention = F.col("kind") == 2
    mention = F.struct(F.col("ts").alias("keyword_no"), F.col("cs").alias("anchor_start"), F.col("ce").alias("anchor_end"))
    gathered = [F.collect_list(F.when(is_mention, mention)).alias("mentions")] if carried else []
    grouped = cands.groupBy(*keys).agg(F.collect_list(F.when(~is_mention, _span())).alias("spans"), *gathered)
    return (grouped.filter(F.size("spans") > 0)
            .select(*keys, F.expr(_RESOLVE).alias("spans"), *(["mentions"] if carried else [])))


def explode_spans(tagged: DataFrame, keys: Sequence[str] = ("artifact_id", "sent_no")) -> DataFrame:
    """One row per span: ``keys`` + text, label and offsets."""
    return tagged.select(*keys, F.explode("spans").alias("s")).select(*keys, *[F.col(f"s.{c}").alias(c) for c in SPAN_COLUMNS])


def select_dates(entities: DataFrame) -> DataFrame:
    return entities.filter(F.col("label") == "DATE")


def select_places(entities: DataFrame) -> DataFrame:
    """Spans that name a place proper: ``GPE`` or ``FAC``, not organisations."""
    return entities.filter(F.col("label").isin("GPE", "FAC"))


def prioritize_places(entities: DataFrame, priority: dict[str, int] = config.PLACE_PRIORITY) -> DataFrame:
    """Place spans with their label's priority (1 is most trusted); other labels dropped."""
    prio = F.try_element_at(F.create_map(*[F.lit(x) for kv in priority.items() for x in kv]), F.col("label"))
    return entities.withColumn("priority", prio.cast("int")).filter(F.col("priority").isNotNull())


def align_taggers(spans: DataFrame, taggers: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """What each tagger found at one place of a text, side by side.

    ``spans`` has ``keys`` (which name a text), ``tagger``, text, label and
    character offsets. Spans that overlap, directly or through others, share a
    row; ``char_start`` and ``char_end`` enclose them all. Each tagger has a
    column with its spans as ``text (label)`` in text order, null where it
    found nothing. Spans found twice count once.
    """
    ordered = Window.partitionBy(*keys).orderBy("char_start", "char_end")
    reached = F.max("char_end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("char_start") >= reached, F.lit(True)).cast("int")
    regions = spans.withColumn("_starts", starts).withColumn(
        "_region", F.sum("_starts").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))

    def found_by(tagger: str) -> Column:
        own = F.collect_set(F.when(F.col("tagger") == tagger, F.struct("char_start", "char_end", "text", "label")))
        shown = F.transform(F.array_sort(own), lambda s: F.concat(s["text"], F.lit(" ("), s["label"], F.lit(")")))
        return F.when(F.size(own) > 0, F.array_join(shown, ", ")).alias(tagger)

    return regions.groupBy(*keys, "_region").agg(
        F.min("char_start").alias("char_start"), F.max("char_end").alias("char_end"),
        *map(found_by, taggers)).drop("_region")
