"""Column expressions for text: white space, bibliography cut, aliases."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from itinera import config


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` removes only spaces)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def empty_to_null(c: Column) -> Column:
    return F.when(c == "", F.lit(None)).otherwise(c)


def clean_text(c: Column, marker: str = config.BIBLIOGRAPHY) -> Column:
    """Cut before the first ``marker`` (case-sensitive), strip, newlines to ``". "``, drop tabs.

    The steps run in that order; null stays null.
    """
    cut = F.substring_index(c, marker, 1)
    return F.translate(F.replace(strip_ws(cut), F.lit("\n"), F.lit(". ")), "\t", "")


def title_alias(name: Column) -> Column:
    """A name as a lower-case keyword: one trailing ``" (...)"`` part removed, stripped."""
    return F.lower(strip_ws(F.regexp_replace(name, r" \([^()]*\)$", "")))
