"""Column expressions for the museum site's links."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from itinera import config


def absolutize(link: Column, base: str = config.SITE_BASE) -> Column:
    """Prefix ``base`` to a non-empty link that does not start with ``http``.

    Null, empty and absolute links stay as they are, so applying it twice
    changes nothing more. The check is case-sensitive.
    """
    return F.when(
        link.isNotNull() & (link != "") & ~link.startswith("http"), F.concat(F.lit(base), link)
    ).otherwise(link)


def strip_prefix(link: Column, base: str = config.SITE_BASE) -> Column:
    """Remove ``base`` from a link that starts with it (case-sensitive).

    A base repeated at the start is removed entirely, so the result never
    starts with it.
    """
    return F.regexp_replace(link, rf"^(?:\Q{base}\E)+", "")
