"""Years from free-form date texts, as JVM column expressions.

Two readers, both on the trimmed, lower-cased whole text:

* calendar: ISO dates and timestamps (possibly signed), ``[D ]Month YYYY`` and
  bare 3- or 4-digit numbers give that year;
* period: eras, centuries, millennia, ranges, "n years ago" and "today" give an
  earliest and a latest year, collapsed to one year by flooring the midpoint.

Years use astronomical numbering (``n BC`` is ``1 - n``) and are ints, so deep
time works where timestamps do not. Anything unrecognized gives null. The
reference date is a parameter; no clock is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itinera import config
from itinera.functions.text import strip_ws

# English month names.
MONTHS = ("january", "february", "march", "april", "may", "june", "july",
          "august", "september", "october", "november", "december")

# Ordinal words with their numbers, for "the nineteenth century".
ORDINAL_WORDS = {
    "first": 1, "second": 2, "third": 3, "fourth": 4, "fifth": 5, "sixth": 6,
    "seventh": 7, "eighth": 8, "ninth": 9, "tenth": 10, "eleventh": 11,
    "twelfth": 12, "thirteenth": 13, "fourteenth": 14, "fifteenth": 15,
    "sixteenth": 16, "seventeenth": 17, "eighteenth": 18, "nineteenth": 19,
    "twentieth": 20, "twenty-first": 21,
}

_MONTH_RE = "|".join(MONTHS)
_ORD_WORD_RE = "|".join(sorted(ORDINAL_WORDS, key=len, reverse=True))

# Calendar forms, on the trimmed lower-cased text: groups 1 to 3 hold the year
# of an ISO date or timestamp, of "[D ]Month YYYY", and of a bare number.
CALENDAR_RE = (
    r"^(?:([+-]?\d{4,})-\d{2}-\d{2}(?:[t ]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?(?:z|[+-]\d{2}(?::?\d{2})?)?)?"
    rf"|(?:\d{{1,2}} )?(?:{_MONTH_RE}) (\d{{4}})"
    r"|(\d{3,4}))$"
)

# Period forms, on the text with prefixes, thousands commas and repeated
# spaces removed. Groups: 1 "n ad|ce", 2 "ad n", 3 "n bc|bce", 4-7 ordinal
# (digits, word, unit, era), 8-10 range (a, b, era), 11 "n years ago|old",
# 12 "today|modern day".
PERIOD_RE = (
    r"^(?:(\d+) (?:ad|ce)|ad (\d+)|(\d+) (?:bc|bce)"
    rf"|(?:(\d+)(?:st|nd|rd|th)|({_ORD_WORD_RE})) (century|millennium)(?: (ad|ce|bc|bce))?"
    r"|(\d+) ?(?:-|to) ?(\d+)(?: (ad|ce|bc|bce))?"
    r"|(\d+) years (?:ago|old)"
    r"|(today|modern day))$"
)
_SEP = "\u0002"
_HIT = "\u0001"


def _groups(t: Column, pattern: str, n: int) -> Column:
    """All ``n`` groups of a whole-text match in one pass; null when no match."""
    repl = _HIT + _SEP.join(f"${i}" for i in range(1, n + 1))
    out = F.regexp_replace(t, pattern, repl)
    return F.when(out.startswith(_HIT), F.split(F.substring(out, 2, 1 << 30), _SEP))


def _norm(text: Column) -> Column:
    return F.lower(strip_ws(text))


def calendar_text(text: Column) -> Column:
    return _norm(text)


def period_text(text: Column) -> Column:
    """The text as the period reader sees it: trimmed, lower-cased, single-spaced,
    without a leading the/about/circa/c. and without thousands commas."""
    t = F.regexp_replace(_norm(text), r"\s+", " ")
    t = F.regexp_replace(t, r"^(?:(?:the|about|circa) |c\. ?)+", "")
    return F.regexp_replace(t, r"(?<=\d),(?=\d{3}(?:\D|$))", "")


def calendar_year(text: Column, normalized: bool = False) -> Column:
    """Year of a calendar-style date text, else null."""
    g = _groups(text if normalized else calendar_text(text), CALENDAR_RE, 3)
    return F.concat_ws("", g).try_cast("int")


def period_bounds(text: Column, as_of_year: int = config.AS_OF.year, normalized: bool = False) -> Column:
    """``struct(year_lo, year_hi, year)`` of a period phrase; all null when unrecognized.

    With ``normalized`` the input is already the output of ``period_text``.
    """
    groups = _groups(text if normalized else period_text(text), PERIOD_RE, 12)
    # The lambda binds the groups once, so the regular expression runs once per
    # row however often the arithmetic below refers to them.
    return F.transform(F.array(groups), lambda g: _bounds_of_groups(g, as_of_year))[0]


def _bounds_of_groups(g: Column, as_of_year: int) -> Column:
    def num(i: int) -> Column:
        return F.nullif(g[i - 1], F.lit("")).try_cast("long")

    def has(i: int) -> Column:
        return g[i - 1] != ""

    words = F.create_map(*[x for k, v in ORDINAL_WORDS.items() for x in (F.lit(k), F.lit(v))])
    ord_n = F.coalesce(num(4), F.try_element_at(words, g[4]).cast("long"))
    unit = F.when(g[5] == "millennium", F.lit(1000)).otherwise(F.lit(100))
    ord_bc = g[6].isin("bc", "bce")
    r_bc = g[9].isin("bc", "bce")
    ra = F.when(r_bc, 1 - num(8)).otherwise(num(8))
    rb = F.when(r_bc, 1 - num(9)).otherwise(num(9))
    lo = (
        F.when(has(1), num(1)).when(has(2), num(2)).when(has(3), 1 - num(3))
        .when(has(6), F.when(ord_bc, 1 - unit * ord_n).otherwise(unit * (ord_n - 1) + 1))
        .when(has(8), F.least(ra, rb))
        .when(has(11), as_of_year - num(11))
        .when(has(12), F.lit(as_of_year))
    )
    hi = (
        F.when(has(1), num(1)).when(has(2), num(2)).when(has(3), 1 - num(3))
        .when(has(6), F.when(ord_bc, -unit * (ord_n - 1)).otherwise(unit * ord_n))
        .when(has(8), F.greatest(ra, rb))
        .when(has(11), as_of_year - num(11))
        .when(has(12), F.lit(as_of_year))
    )
    lo, hi = lo.try_cast("int"), hi.try_cast("int")
    return F.struct(lo.alias("year_lo"), hi.alias("year_hi"), representative_year(lo, hi).alias("year"))


def representative_year(lo: Column, hi: Column) -> Column:
    """``lo`` when equal to ``hi``, else the midpoint floored (down for negatives)."""
    return F.when(lo == hi, lo).otherwise(F.floor((lo.cast("long") + hi) / 2).cast("int"))


def period_year(text: Column, as_of_year: int = config.AS_OF.year) -> Column:
    return period_bounds(text, as_of_year)["year"]


def resolved_year(text: Column, as_of_year: int = config.AS_OF.year) -> Column:
    """The period reading when there is one, else the calendar reading."""
    return F.coalesce(period_year(text, as_of_year), calendar_year(text))


def year_table(texts: DataFrame, col: str = "date_text", as_of_year: int = config.AS_OF.year) -> DataFrame:
    """Both readings for each row of ``texts``: ``col, year_lo, year_hi, year_period,
    year_calendar, year``.

    Normalizing happens in its own projection, so each reader's many regular
    expressions run on a plain column and the generated code stays small.
    Meant for a table of distinct texts, which is then joined back.
    """
    n = texts.select(col, period_text(F.col(col)).alias("_p"), calendar_text(F.col(col)).alias("_c"))
    b = n.select(col, period_bounds(F.col("_p"), as_of_year, normalized=True).alias("_b"),
                 calendar_year(F.col("_c"), normalized=True).alias("year_calendar"))
    r = b.select(col, F.col("_b.year_lo").alias("year_lo"), F.col("_b.year_hi").alias("year_hi"),
                 F.col("_b.year").alias("year_period"), "year_calendar")
    return r.withColumn("year", F.coalesce("year_period", "year_calendar"))


def attach_years(df: DataFrame, col: str = "date_text", as_of_year: int = config.AS_OF.year,
                 name: str = "year") -> DataFrame:
    """Add ``name``, the resolved year of ``col``, as one compact JVM expression.

    Each reader is a single regular expression whose groups are bound once,
    so the per-row cost is a handful of matches and the plan keeps one pass
    over ``df``.
    """
    return df.withColumn(name, resolved_year(F.col(col), as_of_year))
