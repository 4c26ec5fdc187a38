"""Column expressions that read the museum site's stored HTML pages.

Pages are often broken (unclosed tags, markup inside scripts), so elements are
found by their start tags with regular expressions, after scripts, styles and
comments are removed. Attribute values are returned exactly as written.

Text content is read in two steps: ``without_tags`` cuts the markup, and
``decode_text`` decodes entities and tidies white space. Only short fragments
that hold an ``&`` are sent to Python for decoding; pages never are.
"""

from __future__ import annotations

import html

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_VALUE = r"""(?:"[^"]*+"|'[^']*+'|[^\s>"']++)"""
_END_OF_NAME = r"(?=[\s/>])"
# What follows a tag's name, up to its end.
_TO_END = r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+>"""
_HIDDEN = r"(?is)<!--.*?(?:-->|\z)|<(script|style)(?=[\s/>]).*?(?:</\1\s*>|\z)"


def _attributes_before(name: str) -> str:
    """Attributes of a start tag up to the one called ``name``."""
    return rf"(?:[\s/]+(?!(?i:{name})\s*=)[^\s=>/\"']++(?:\s*=\s*{_VALUE})?)*+[\s/]+(?i:{name})\s*=\s*"


def start_tag(tag: str, css_class: str | None = None) -> str:
    """Pattern of a start tag, if given only with ``css_class`` among its classes.

    Both are patterns: tag names match in any case, classes as written.
    """
    opening = rf"<(?i:{tag}){_END_OF_NAME}"
    if css_class is None:
        return opening + _TO_END
    listed = "|".join(rf"{q}(?:[^{q}]*\s)?(?:{css_class})(?:\s[^{q}]*)?{q}" for q in "\"'")
    return rf"{opening}{_attributes_before('class')}(?:{listed}|(?:{css_class})(?=[\s>])){_TO_END}"


def markup(body: Column) -> Column:
    """A page without comments, scripts and styles."""
    return F.regexp_replace(body, _HIDDEN, "")


def first_tag(page: Column, tag: str, css_class: str | None = None) -> Column:
    """The first such start tag; empty when there is none."""
    return F.regexp_extract(page, start_tag(tag, css_class), 0)


def attribute(element: Column, name: str) -> Column:
    """An attribute of the start tag that ``element`` begins with, as written, or null."""
    found = F.regexp_extract(element, rf"^<[^\s>/]+{_attributes_before(name)}({_VALUE})", 1)
    quoted = found.startswith('"') | found.startswith("'")
    return F.when(quoted, F.substring(found, F.lit(2), F.length(found) - 2)).when(found != "", found)


def elements(page: Column, tag: str, css_class: str | None = None) -> Column:
    """Each ``tag`` element from its start to its end tag or the next of its kind."""
    upto = rf"(?=<(?i:/?{tag}){_END_OF_NAME}|\z)"
    return F.regexp_extract_all(page, F.lit(rf"(?s){start_tag(tag, css_class)}.*?{upto}"), F.lit(0))


def items_of_lists(page: Column, css_class: str) -> Column:
    """The ``li`` elements inside ``ul`` elements of a class, lists within them included."""
    upto = rf"(?=<(?i:/?li|/?ul){_END_OF_NAME}|\z)"
    parts = F.regexp_extract_all(
        page, F.lit(rf"(?s){start_tag('ul')}|</(?i:ul)\s*>|{start_tag('li')}.*?{upto}"), F.lit(0))
    start = F.struct(F.lit(0).alias("depth"), F.array().cast("array<string>").alias("items"))

    def step(state: Column, part: Column) -> Column:
        depth, items = state["depth"], state["items"]
        opens = F.rlike(part, F.lit("^<(?i:ul)")) & ((depth > 0) | F.rlike(part, F.lit("^" + start_tag("ul", css_class))))
        is_item = F.rlike(part, F.lit("^<(?i:li)")) & (depth > 0)
        new_depth = F.when(opens, depth + 1).when(part.startswith("</"), F.greatest(depth - 1, F.lit(0))).otherwise(depth)
        return F.struct(new_depth.alias("depth"),
                        F.when(is_item, F.concat(items, F.array(part))).otherwise(items).alias("items"))

    return F.aggregate(parts, start, step, lambda state: state["items"])


def content(page: Column, tag: str, css_class: str | None = None, ends: str | None = None) -> Column:
    """What the first such element holds, markup included; null without one.

    It ends at its own end tag, elements of its kind inside it counted. One
    left open ends where an element with a class of ``ends`` starts, if given,
    else with ``page``.
    """
    opening = start_tag(tag, css_class)
    stop = rf"{start_tag('[a-z][^ />]*', ends)}|\z" if ends else r"\z"
    rest = F.regexp_extract(page, rf"(?s){opening}(.*?)(?:{stop})", 1)
    parts = F.regexp_extract_all(
        rest, F.lit(rf"(?s)(.*?)(<(?i:/?{tag}){_END_OF_NAME}[^>]*>|\z)"), F.lit(0))
    start = F.struct(F.lit(1).alias("depth"), F.lit(0).alias("used"))

    def step(state: Column, part: Column) -> Column:
        closes = F.rlike(part, F.lit(rf"</(?i:{tag})\s*>$"))
        opens = F.rlike(part, F.lit(rf"<(?i:{tag}){_END_OF_NAME}[^>]*>$"))
        depth = state["depth"]
        return F.when(depth == 0, state).otherwise(F.struct(
            F.when(closes, depth - 1).when(opens, depth + 1).otherwise(depth).alias("depth"),
            (state["used"] + 1).alias("used")))

    used = F.aggregate(parts, start, step, lambda state: state["used"])
    return F.when(F.rlike(page, F.lit(opening)), F.array_join(F.slice(parts, F.lit(1), used), ""))


def without_tags(fragment: Column) -> Column:
    """A fragment without its tags; a line break leaves a space."""
    spaced = F.regexp_replace(fragment, rf"<(?i:br){_END_OF_NAME}[^>]*>", " ")
    return F.regexp_replace(spaced, rf"<[a-zA-Z/!?](?:{_TO_END}|[^>]*>)", "")


@F.pandas_udf(T.StringType())
def _unescape(texts: pd.Series) -> pd.Series:
    return texts.map(html.unescape, na_action="ignore")


def decode_entities(text: Column) -> Column:
    """Decode HTML entities; only texts that hold any leave the JVM."""
    return F.coalesce(_unescape(F.when(text.contains("&"), text)), text)


def decode_text(rows: DataFrame, *columns: str) -> DataFrame:
    """Decode entities in ``columns``, make runs of white space one space, and trim."""
    space = r"(?U)[\s\x1C-\x1F]+"
    return rows.withColumns({
        c: F.trim(F.regexp_replace(decode_entities(F.col(c)), space, " ")) for c in columns})
