"""Stored web responses: validation, the latest usable response per URL, and
extraction of listings, texts, entities, claims and museum pages.

A snapshot row is ``fetch_seq, url, kind, request_key, body, fetched_at``.
JSON kinds are read with ``from_json`` against fixed schemas; HTML kinds with
the expressions of ``functions.html``. Order-dependent choices use
``fetch_seq`` or an explicit position, never row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itinera.functions import html as H
from itinera.session import checkpoint

JSON_KINDS = ("subcategories", "category_pages", "page_text", "page_entity", "claims")
HTML_KINDS = ("collection_index", "collection_page", "artifact_page")
# The part of a JSON response that must be there, as (outer, inner) field.
REQUIRED_FIELDS = {
    "subcategories": ("query", "categorymembers"),
    "category_pages": ("query", "categorymembers"),
    "page_text": ("query", "pages"),
    "page_entity": ("query", "pages"),
    "claims": ("results", "bindings"),
}
# Article texts may be longer than the JSON reader's default limit. Single quotes
# and NaN are no JSON.
_JSON_OPTIONS = {"maxStringLen": "2000000000", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
SNAPSHOT_COLUMNS = ["fetch_seq", "url", "kind", "request_key", "body", "fetched_at"]

_MEMBERS = "struct<query:struct<categorymembers:array<struct<title:string>>>>"
_PAGES = "struct<query:struct<pages:map<string,struct<extract:string,pageprops:struct<wikibase_item:string>>>>>"
_CLAIMS = "struct<results:struct<bindings:array<struct<wdLabel:struct<value:string>,ps_Label:struct<value:string>>>>>"


def read_json(body: Column | str, schema: str) -> Column:
    """Fields of a JSON body, whatever the length of its texts."""
    return F.from_json(body, schema, _JSON_OPTIONS)


def rejection_reason(kind: Column, body: Column) -> Column:
    """Why a stored response cannot be used, or null when it can.

    The first that applies: ``null_body``; ``bad_json`` (a JSON kind whose
    body is not one complete JSON object); ``missing_field`` (its required
    path is absent); ``truncated`` (an HTML kind without ``</html>``, any case).
    """
    # A body is one JSON value exactly when the list of it and its own digest has these two elements:
    # no body can close the list early and hold its digest, too.
    digest = F.sha2(body, 256)
    values = F.from_json(F.concat(F.lit("["), body, F.lit(',"'), digest, F.lit('"]')), "array<string>", _JSON_OPTIONS)
    is_object = F.coalesce((F.size(values) == 2) & (F.get(values, F.lit(1)) == digest) & body.rlike(r"^\s*\{"), F.lit(False))
    has_field = F.coalesce(*[
        F.when(kind == k, read_json(body, f"struct<{outer}:struct<{inner}:string>>")[outer][inner].isNotNull())
        for k, (outer, inner) in REQUIRED_FIELDS.items()])
    is_json = kind.isin(*JSON_KINDS)
    return (
        F.when(body.isNull(), F.lit("null_body"))
        .when(is_json & ~is_object, F.lit("bad_json"))
        .when(is_json & ~has_field, F.lit("missing_field"))
        .when(kind.isin(*HTML_KINDS) & ~F.lower(body).contains("</html>"), F.lit("truncated"))
    )


def with_reason(snapshots: DataFrame) -> DataFrame:
    return snapshots.withColumn("reason", rejection_reason(F.col("kind"), F.col("body")))


def quarantine_snapshots(snapshots: DataFrame) -> DataFrame:
    """``fetch_seq, url, kind, reason`` of every response that fails a check."""
    return with_reason(snapshots).filter(F.col("reason").isNotNull()).select("fetch_seq", "url", "kind", "reason")


def usable_snapshots(snapshots: DataFrame) -> DataFrame:
    """Every response that passes the checks, unchanged."""
    return with_reason(snapshots).filter(F.col("reason").isNull()).select(*SNAPSHOT_COLUMNS)


def store_responses(snapshots: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Validate responses once and write them under ``out``: (quarantine, usable).

    All responses go to ``responses``, partitioned by whether they are usable
    and by kind, so each later step reads only the kinds it needs. The rejected
    ones are also listed, without bodies, in ``quarantine``.
    """
    checked = with_reason(snapshots).withColumn("usable", F.col("reason").isNull())
    checked.write.partitionBy("usable", "kind").parquet(f"{out}/responses")
    stored = snapshots.sparkSession.read.schema(checked.schema).parquet(f"{out}/responses")
    rejected = stored.filter(~F.col("usable")).select("fetch_seq", "url", "kind", "reason")
    rejected.write.parquet(f"{out}/quarantine")
    return (snapshots.sparkSession.read.parquet(f"{out}/quarantine"),
            stored.filter(F.col("usable")).select(*SNAPSHOT_COLUMNS))


def newest_responses(usable: DataFrame) -> DataFrame:
    """Per URL, the usable response with the greatest ``fetch_seq``, lazily.

    The choice is made without bodies and checkpointed; a later filter on the
    kind reaches the scan, so only bodies of that kind are read and shuffled.
    """
    newest = checkpoint(usable.groupBy("url").agg(F.max("fetch_seq").alias("fetch_seq")).select("fetch_seq"))
    return usable.join(newest, "fetch_seq", "left_semi").select(*SNAPSHOT_COLUMNS)


def latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Per URL, the usable response with the greatest ``fetch_seq``.

    One aggregate with map-side combining, so a URL fetched many times costs
    no more than its share.
    """
    latest = usable_snapshots(snapshots).groupBy("url").agg(
        F.max_by(F.struct(*SNAPSHOT_COLUMNS), "fetch_seq").alias("r"))
    return latest.select("r.*")


def latest_of_kind(snapshots: DataFrame, *kinds: str) -> DataFrame:
    """The rows of ``latest_snapshots`` of some kinds.

    The newest response of each URL is found without its body; only bodies of
    the wanted kinds are shuffled.
    """
    usable = usable_snapshots(snapshots)
    newest = usable.groupBy("url").agg(F.max("fetch_seq").alias("fetch_seq")).select("fetch_seq")
    return of_kind(usable, *kinds).join(newest, "fetch_seq", "left_semi").select(*SNAPSHOT_COLUMNS)


def of_kind(snapshots: DataFrame, *kinds: str) -> DataFrame:
    return snapshots.filter(F.col("kind").isin(*kinds))


# ---------------------------------------------------------------- JSON kinds

def extract_category_members(usable: DataFrame) -> DataFrame:
    """``parent, child, member_type`` from every usable listing page, distinct."""
    rows = of_kind(usable, "subcategories", "category_pages").select(
        F.col("request_key").alias("parent"),
        F.when(F.col("kind") == "subcategories", F.lit("subcat")).otherwise(F.lit("page")).alias("member_type"),
        F.explode(read_json("body", _MEMBERS)["query"]["categorymembers"]).alias("m"),
    )
    return rows.filter(F.col("m.title").isNotNull()) \
        .select("parent", F.col("m.title").alias("child"), "member_type").distinct()


def _first_page(body: Column) -> Column:
    return F.try_element_at(F.map_values(read_json(body, _PAGES)["query"]["pages"]), F.lit(1))


def extract_page_text(latest: DataFrame) -> DataFrame:
    """``title, text, fetch_seq``: the extract of the first page in body order."""
    return of_kind(latest, "page_text").select(
        F.col("request_key").alias("title"), _first_page(F.col("body"))["extract"].alias("text"), "fetch_seq")


def extract_page_entity(latest: DataFrame) -> DataFrame:
    """``title, entity, fetch_seq``: the first page's knowledge-base id."""
    return of_kind(latest, "page_entity").select(
        F.col("request_key").alias("title"),
        _first_page(F.col("body"))["pageprops"]["wikibase_item"].alias("entity"), "fetch_seq")


def extract_claims(latest: DataFrame) -> DataFrame:
    """``entity, pos, property, value``: one row per binding, in response order."""
    rows = of_kind(latest, "claims").select(
        F.col("request_key").alias("entity"),
        F.posexplode(read_json("body", _CLAIMS)["results"]["bindings"]).alias("pos", "b"))
    return rows.select("entity", F.col("pos").cast("int"),
                       F.col("b.wdLabel.value").alias("property"), F.col("b.ps_Label.value").alias("value"))


# The five claims the project keeps, with their output column.
KEPT_CLAIMS = {"location": "location", "inception": "inception", "image": "image",
               "country": "country", "location of discovery": "discovery"}


def pivot_claims(claims: DataFrame, kept: dict[str, str] = KEPT_CLAIMS) -> DataFrame:
    """One row per entity; each kept property's value at its greatest ``pos``."""
    aggs = [F.max_by(F.when(F.col("property") == p, F.col("value")),
                     F.when(F.col("property") == p, F.col("pos"))).alias(c) for p, c in kept.items()]
    return claims.groupBy("entity").agg(*aggs).select(
        "entity", "location", "inception", "image", "country", "discovery")


# ---------------------------------------------------------------- HTML kinds

DETAIL_FIELDS = ["text", "department", "creation_info", "physical_characteristics", "acquired_by"]


def _pages(latest: DataFrame, *kinds: str) -> DataFrame:
    return of_kind(latest, *kinds).select("url", H.markup(F.col("body")).alias("page"))


def extract_next_links(latest: DataFrame) -> DataFrame:
    """``url, next_url`` for every stored listing page."""
    link = H.first_tag(F.col("page"), "a", "next-page")
    return _pages(latest, "collection_index", "collection_page").select(
        "url", H.attribute(link, "href").alias("next_url"))


def extract_collections(latest: DataFrame) -> DataFrame:
    """``url, pos, collection, href`` for each item of the index pages."""
    rows = _pages(latest, "collection_index").select(
        "url", F.posexplode(H.items_of_lists(F.col("page"), "list-items-1")).alias("pos", "item"))
    return H.decode_text(rows.select(
        "url", "pos", H.without_tags(H.content(F.col("item"), "h2")).alias("collection"),
        H.attribute(H.first_tag(F.col("item"), "a"), "href").alias("href")), "collection")


def extract_artifact_cards(latest: DataFrame) -> DataFrame:
    """``url, pos, link, name, image`` for each object card of the listing pages."""
    rows = _pages(latest, "collection_page").select(
        "url", F.posexplode(H.elements(F.col("page"), "a", "roll-4")).alias("pos", "card"))
    image = H.first_tag(F.col("card"), "img")
    return rows.select(
        "url", "pos", H.attribute(F.col("card"), "href").alias("link"), H.attribute(image, "alt").alias("name"),
        H.attribute(image, "src").alias("image")).withColumn("name", H.decode_entities(F.col("name")))


def extract_artifact_details(latest: DataFrame) -> DataFrame:
    """``url, text, department, creation_info, physical_characteristics, acquired_by``."""
    page, ends = F.col("page"), "department|box-cartel"
    parts = _pages(latest, "artifact_page").select(
        "url", H.content(page, "div", "col-desc", ends).alias("text"),
        H.content(page, "p", "department", ends).alias("department"),
        H.elements(H.content(page, "div", "box-cartel", ends), "li").alias("labels"))
    labels = [F.get("labels", F.lit(i)).alias(c) for i, c in enumerate(DETAIL_FIELDS[2:])]
    plain = parts.select("url", "text", "department", *labels)
    return H.decode_text(plain.withColumns({c: H.without_tags(F.col(c)) for c in DETAIL_FIELDS}), *DETAIL_FIELDS)


def missing_details(details: DataFrame) -> DataFrame:
    """Object pages lacking an element, with the missing field names."""
    missing = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in DETAIL_FIELDS]), lambda x: x.isNotNull())
    return details.select("url", missing.alias("missing")).filter(F.size("missing") > 0)
