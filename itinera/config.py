"""Fixed values of the artifact-movement model.

Every job takes these as parameters with the defaults below, so a user can
point the library at another site, root category or reference date.
"""

from __future__ import annotations

import datetime as _dt

# The reference date of a run: "now" for current-location facts, the year of
# "today" and "n years ago" phrases, and the cap of the year slider.
AS_OF = _dt.date(2019, 7, 1)

# Words that mark a sentence as being about an artifact, in their fixed order;
# a keyword's position in this list is its keyword number.
KEYWORDS = (
    "statue", "tool", "portrait", "peisage", "treasure", "blade",
    "painting", "axe", "jewelry", "fresco", "arrow", "the work",
)

# How much a place label is trusted; lower is more trusted.
PLACE_PRIORITY = {"GPE": 1, "FAC": 2, "ORG": 3}

# The museum site's base URL, prefixed to relative links and removed from
# image links.
SITE_BASE = "https://collections.example.org"

# The museum that holds the catalogued objects.
INSTITUTION = "Halvoran Museum"

# Category walk: the root and the categories that are never listed or expanded.
ROOT_CATEGORY = "Category:Historical objects"
BANNED_CATEGORIES = (
    "Category:Replicas",
    "Category:Fictional objects",
    "Category:Forgeries",
    "Category:Lost objects",
    "Category:Modern reproductions",
    "Category:Objects in games",
)

# Year range the map shows by default, both ends inclusive.
YEAR_LO = 1500
YEAR_HI = 2019

# Marker that starts the bibliography section of an article.
BIBLIOGRAPHY = "Bibliography"

# Legacy file names of the two prepared sources and their id prefixes.
LEGACY_SOURCES = {"wiki_prepared.csv": "wiki", "museum_prepared.csv": "museum"}

# Largest dimension table (in rows) that jobs broadcast to every task; above
# it they fall back to shuffle joins.
BROADCAST_MAX_ROWS = 2_000_000
