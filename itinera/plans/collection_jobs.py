"""Collection jobs over the stored responses (``snapshots``), and the end-to-end
flow from stored responses to movements.

A job that reads the responses several times validates and writes them once,
partitioned by kind; its steps then read only the kinds they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itinera import config
from itinera.operators import catalog as C
from itinera.operators import graph as GR
from itinera.operators import legs as L
from itinera.operators import snapshots as S
from itinera.operators import transitions as TR
from itinera.session import checkpoint, new_output_dir
from itinera.sources.files import write_by_source, write_parquet
from itinera.sources.tables import read_table


def _snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "snapshots")


def _stored(spark: SparkSession, folder: str) -> DataFrame:
    """Usable responses, validated and written once for a job that reads them often."""
    return S.store_responses(_snapshots(spark, folder), new_output_dir(spark, "responses"))[1]


def quarantine_snapshots(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Validate every stored response; write all of them, bad ones apart from the
    others, and list the bad ones with their reason. Returns that list."""
    return S.store_responses(_snapshots(spark, folder), out or new_output_dir(spark, "snapshots"))[0]


def latest_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Per URL, the newest stored response that passes validation."""
    return S.latest_snapshots(_snapshots(spark, folder))


def extract_next_links(spark: SparkSession, folder: str) -> DataFrame:
    """The 'next page' link of every stored listing page (null at a chain's end)."""
    return S.extract_next_links(S.latest_of_kind(_snapshots(spark, folder), "collection_index", "collection_page"))


def extract_collections(spark: SparkSession, folder: str) -> DataFrame:
    """Collections named on the stored index pages, with their links, in page order."""
    return S.extract_collections(S.latest_of_kind(_snapshots(spark, folder), "collection_index"))


def extract_artifact_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Object cards (link, name, image) of the stored collection listing pages."""
    return S.extract_artifact_cards(S.latest_of_kind(_snapshots(spark, folder), "collection_page"))


def extract_artifact_details(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Object page fields; pages missing an element are written to a report."""
    details = checkpoint(S.extract_artifact_details(S.latest_of_kind(_snapshots(spark, folder), "artifact_page")))
    write_parquet(S.missing_details(details), out or new_output_dir(spark, "missing-details"))
    return details


def extract_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Article title and plain text from each latest stored text response."""
    return S.extract_page_text(S.latest_of_kind(_snapshots(spark, folder), "page_text"))


def extract_page_entity(spark: SparkSession, folder: str) -> DataFrame:
    """Article title and knowledge-base entity id from each latest properties response."""
    return S.extract_page_entity(S.latest_of_kind(_snapshots(spark, folder), "page_entity"))


def extract_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Knowledge-base claims as (entity, position, property, value) rows in response order."""
    return S.extract_claims(S.latest_of_kind(_snapshots(spark, folder), "claims"))


def pivot_claims(spark: SparkSession, folder: str) -> DataFrame:
    """The five kept claims per entity, each the value of its last occurrence."""
    return S.pivot_claims(extract_claims(spark, folder))


def extract_category_members(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (parent, child, member type) edges from all usable listing pages."""
    return S.extract_category_members(S.usable_snapshots(_snapshots(spark, folder)))


def _closure(usable: DataFrame) -> DataFrame:
    edges = S.extract_category_members(usable).filter(F.col("member_type") == "subcat")
    return GR.category_closure(edges)


def category_closure(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Reached categories with their shortest depth, written as the category list."""
    out = out or new_output_dir(spark, "categories")
    write_parquet(_closure(S.usable_snapshots(_snapshots(spark, folder))), out)
    return spark.read.parquet(out)


def categories_with_roots(spark: SparkSession, folder: str) -> DataFrame:
    """The category closure plus the root at depth 0, so the root's own pages are collected."""
    return GR.categories_with_roots(_closure(S.usable_snapshots(_snapshots(spark, folder))))


def pending_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Reached categories whose article listing has not been stored yet, for a resumed collection run."""
    usable = S.usable_snapshots(_snapshots(spark, folder))
    return C.pending_keys(GR.categories_with_roots(_closure(usable)), usable)


def fetch_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Everything an interrupted collection run still has to fetch, with past attempts."""
    usable = _stored(spark, folder)
    categories = checkpoint(GR.categories_with_roots(_closure(usable)))
    return C.fetch_queue(_snapshots(spark, folder), usable, S.newest_responses(usable), categories)


def build_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Articles of all reached categories with text and entity id, one row per title."""
    usable = _stored(spark, folder)
    return C.build_articles(GR.categories_with_roots(_closure(usable)), usable, S.newest_responses(usable))


def follow_pagination(spark: SparkSession, folder: str) -> DataFrame:
    """Pages of each listing chain, numbered from its start page to its end."""
    return C.follow_pagination(S.newest_responses(_stored(spark, folder)))


def raw_wiki_from_responses(spark: SparkSession, usable: DataFrame, latest: DataFrame, out: str) -> DataFrame:
    """Category list, article table and raw wiki table, each written under ``out``."""
    write_parquet(GR.categories_with_roots(_closure(usable)), f"{out}/categories")
    categories = spark.read.parquet(f"{out}/categories")
    write_parquet(C.build_articles(categories, usable, latest), f"{out}/articles")
    write_parquet(C.build_raw_wiki(spark.read.parquet(f"{out}/articles"), latest), f"{out}/wiki_raw")
    return spark.read.parquet(f"{out}/wiki_raw")


def museum_from_responses(spark: SparkSession, latest: DataFrame, out: str) -> DataFrame:
    """The raw museum table, written under ``out``."""
    write_parquet(C.build_museum_catalog(latest), f"{out}/museum_raw")
    return spark.read.parquet(f"{out}/museum_raw")


def build_raw_wiki(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The raw encyclopedia table (articles with five claims) from stored responses; stages written."""
    out = out or new_output_dir(spark, "wiki")
    _, usable = S.store_responses(_snapshots(spark, folder), out)
    return raw_wiki_from_responses(spark, usable, S.newest_responses(usable), out)


def build_museum_catalog(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The raw museum table from stored site pages, one row per collection, page and card."""
    out = out or new_output_dir(spark, "museum")
    _, usable = S.store_responses(_snapshots(spark, folder), out)
    return museum_from_responses(spark, S.newest_responses(usable), out)


def snapshot_flows(spark: SparkSession, folder: str, out: str | None = None,
                   lo: int = config.YEAR_LO, hi: int = config.YEAR_HI) -> DataFrame:
    """End to end: stored responses → raw tables → prepared records → waypoints →
    legs arriving between ``lo`` and ``hi``. Every stage is written under ``out``."""
    out = out or new_output_dir(spark, "snapshot-flows")
    gaz = read_table(spark, folder, "gazetteer")
    _, usable = S.store_responses(_snapshots(spark, folder), out)
    latest = S.newest_responses(usable)
    wiki = raw_wiki_from_responses(spark, usable, latest, out)
    museum = museum_from_responses(spark, latest, out)
    write_by_source(TR.prepare_sources(TR.source_facts(wiki, museum, gaz)), f"{out}/prepared")
    prepared = spark.read.parquet(f"{out}/prepared")
    write_parquet(TR.prepared_waypoints(prepared, gaz), f"{out}/waypoints")
    stops = spark.read.parquet(f"{out}/waypoints")
    write_parquet(L.movement_legs(stops), f"{out}/legs")
    return L.filter_year_range(spark.read.parquet(f"{out}/legs"), lo, hi)
