"""Collection jobs: stored responses to the raw encyclopedia and museum tables.

Encyclopedia: listings → category closure → article members of reached
categories → texts and entity ids → claims, pivoted per entity. Museum: index
pages → collections → pagination chains → object cards → object pages. Every
step is a join or an aggregate over tables extracted from the snapshots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itinera import config
from itinera.functions.links import absolutize
from itinera.operators import snapshots as S
from itinera.operators.graph import follow_chains

MUSEUM_RAW_ORDER = ["collection", "artifact_name", "artifact_link", "image_link", "text", "creation_info",
                    "physical_characteristics", "acquired_by", "category"]
WIKI_RAW_ORDER = ["category", "title", "text", "entity", "location", "inception", "image", "discovery", "country"]


def pending_keys(categories: DataFrame, usable: DataFrame) -> DataFrame:
    """Reached categories with no usable article listing yet (empty listings count as done)."""
    done = S.of_kind(usable, "category_pages").select(F.col("request_key").alias("category"))
    return categories.join(done, "category", "left_anti")


def _target():
    """What a stored response was asked for: a page's URL, or the key of a query."""
    return F.when(F.col("kind").isin(*S.HTML_KINDS), F.col("url")).otherwise(F.col("request_key")).alias("target")


def fetch_queue(snapshots: DataFrame, usable: DataFrame, latest: DataFrame, categories: DataFrame,
                base: str = config.SITE_BASE) -> DataFrame:
    """``kind, target, attempts``: what stored responses point to and none covers yet."""
    def wanted(rows: DataFrame, target: str, *kinds: str) -> DataFrame:
        return rows.select(F.explode(F.array(*map(F.lit, kinds))).alias("kind"), F.col(target).alias("target"))

    titles = S.extract_category_members(usable).filter(F.col("member_type") == "page") \
        .join(categories.select(F.col("category").alias("parent")), "parent", "left_semi") \
        .select(F.col("child").alias("title")).distinct()
    entities = S.extract_page_entity(latest).join(titles, "title", "left_semi")
    next_pages = S.extract_next_links(latest).join(latest.select("url", "kind"), "url") \
        .select("kind", F.col("next_url").alias("target"))
    links = wanted(S.extract_collections(latest), "href", "collection_page") \
        .unionByName(wanted(S.extract_artifact_cards(latest), "link", "artifact_page")).unionByName(next_pages) \
        .filter(F.col("target") != "").withColumn("target", absolutize(F.col("target"), base))
    queue = wanted(categories, "category", "subcategories", "category_pages") \
        .unionByName(wanted(titles, "title", "page_text", "page_entity")) \
        .unionByName(wanted(entities, "entity", "claims")).filter(F.col("target").isNotNull()) \
        .unionByName(links).distinct()
    tried = snapshots.groupBy("kind", _target()).agg(F.count(F.lit(1)).alias("attempts"))
    return queue.join(usable.select("kind", _target()), ["kind", "target"], "left_anti") \
        .join(tried, ["kind", "target"], "left").fillna(0, ["attempts"])


def _latest_by_title(df: DataFrame, col: str) -> DataFrame:
    return df.groupBy("title").agg(F.max_by(F.col(col), F.col("fetch_seq")).alias(col))


def build_articles(categories: DataFrame, usable: DataFrame, latest: DataFrame) -> DataFrame:
    """``category, title, text, entity``: one row per article of a reached category.

    The category is the listing page (usable, greatest ``fetch_seq``) of a
    reached category that lists the title; titles without text or entity id
    are dropped.
    """
    listings = S.of_kind(usable, "category_pages").select(
        F.col("request_key").alias("category"), "fetch_seq",
        F.explode(S.read_json("body", S._MEMBERS)["query"]["categorymembers"]).alias("m"),
    ).select("category", "fetch_seq", F.col("m.title").alias("title")).filter(F.col("title").isNotNull())
    reached = listings.join(categories.select("category"), "category", "left_semi")
    by_title = reached.groupBy("title").agg(F.max_by("category", "fetch_seq").alias("category"))
    texts = _latest_by_title(S.extract_page_text(latest), "text").filter(F.col("text").isNotNull())
    entities = _latest_by_title(S.extract_page_entity(latest), "entity").filter(F.col("entity").isNotNull())
    return by_title.join(texts, "title").join(entities, "title").select("category", "title", "text", "entity")


def build_raw_wiki(articles: DataFrame, latest: DataFrame) -> DataFrame:
    """Articles with their five kept claims (null when the entity has none)."""
    claims = S.pivot_claims(S.extract_claims(latest))
    return articles.join(claims, "entity", "left").select(*WIKI_RAW_ORDER)


def collection_seeds(latest: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Stored listing pages, their next links, and the collections of the index."""
    pages = S.of_kind(latest, "collection_index", "collection_page").select("url")
    return pages, S.extract_next_links(latest), S.extract_collections(latest)


def follow_pagination(latest: DataFrame) -> DataFrame:
    """Chains from every index page no index page links to, and from every stored
    collection link."""
    pages, links, collections = collection_seeds(latest)
    index = S.of_kind(latest, "collection_index").select("url")
    linked = links.join(index.select(F.col("url").alias("next_url")), "next_url", "left_semi") \
        .join(index.select(F.col("url").alias("src")), F.col("url") == F.col("src"), "left_semi") \
        .select(F.col("next_url").alias("url"))
    index_seeds = index.join(linked, "url", "left_anti").select(F.col("url").alias("seed"))
    coll_seeds = collections.filter(F.col("href").isNotNull()) \
        .join(pages.select(F.col("url").alias("href")), "href", "left_semi").select(F.col("href").alias("seed"))
    seeds = index_seeds.unionByName(coll_seeds).distinct()
    return follow_chains(seeds, links, pages)


def build_museum_catalog(latest: DataFrame, base: str = config.SITE_BASE) -> DataFrame:
    """One row per (collection link, listing page, card) with the object's details."""
    pages, links, collections = collection_seeds(latest)
    colls = collections.filter(F.col("href").isNotNull()).select("collection", F.col("href").alias("seed"))
    seeds = colls.select("seed").distinct().join(pages.select(F.col("url").alias("seed")), "seed", "left_semi")
    chains = follow_chains(seeds, links, pages)
    cards = S.extract_artifact_cards(latest).withColumnRenamed("url", "page_url")
    details = S.extract_artifact_details(latest).withColumnRenamed("url", "artifact_link")
    rows = (
        colls.join(chains, "seed")
        .join(cards, F.col("url") == F.col("page_url"))
        .withColumn("artifact_link", absolutize(F.col("link"), base))
        .join(details, "artifact_link")
    )
    return rows.select(
        "collection", F.col("name").alias("artifact_name"), "artifact_link", F.col("image").alias("image_link"),
        "text", "creation_info", "physical_characteristics", "acquired_by", F.col("department").alias("category"),
    )
