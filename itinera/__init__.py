"""itinera: trace where historical artifacts have been, and when, with Spark.

The library turns stored museum pages, encyclopedia articles and knowledge-base
claims into typed tables, extracts dated places from their text and metadata,
resolves them to years and coordinates, and answers where each object came from
and where it went in any range of years.

Layout:

* ``sources``   – reading and writing tables and files (Parquet, CSV, folders).
* ``functions`` – column expressions and small per-row helpers (years, links,
  text cleaning, tokenizing, HTML reading).
* ``operators`` – DataFrame-to-DataFrame jobs that compose with
  ``DataFrame.transform``.
* ``plans``     – whole jobs over a folder of input tables, one per question.
* ``streaming`` – incremental jobs on Structured Streaming.
"""

__all__ = ["config"]
