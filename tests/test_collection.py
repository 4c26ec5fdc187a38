"""Stored responses: validation, extraction, graph walks and the HTML reader."""

from __future__ import annotations

import pytest

from itinera.operators import graph as GR
from itinera.operators import snapshots as S
from tests import page_reader as H
from tests.helpers import bag

SNAP = "fetch_seq long, url string, kind string, request_key string, body string, fetched_at timestamp"


def _read_pages(spark, **pages):
    """Rows that each extraction finds in pages given by kind."""
    snaps = spark.createDataFrame([(i, kind, kind, kind, body, None) for i, (kind, body) in enumerate(pages.items())], SNAP)
    return {name: [tuple(r)[1:] for r in extract(snaps).orderBy(*extract(snaps).columns[:2]).collect()]
            for name, extract in (("next", S.extract_next_links), ("collections", S.extract_collections),
                                  ("cards", S.extract_artifact_cards), ("details", S.extract_artifact_details))}


def test_pages_are_read_despite_scripts_and_unclosed_tags(spark):
    got = _read_pages(
        spark,
        collection_index=(
            '<html><body><script>var x = "<a class=\'next-page\' href=\'bad\'>";</script><![if x [ y ]]>'
            '<!-- <a class="next-page" href="old"> --><a title="class=next-page" href="/no">no</a>'
            '<ul class="list-items-1"><li><h2>Hall &amp; Rooms</h2><a href="/c/1">x</a><li><h2>Other<br>Wing</h2>'
            '</ul><ul><li><h2>Menu</h2></ul><a href="/p?a=1&amp;b=2" class="x next-page">next</a></body></html>'),
        collection_page=('<a class="roll-4" href="/o/1"><b>A > B</b><img src="/i/1.jpg" alt="A &lt;b&gt;  C"></a>'
                         '<a class="roll-40" href="/o/9"></a><A CLASS=roll-4 HREF=/o/2></A>'),
        artifact_page=('<div class="col-desc"><div><p>One.<br>Two&nbsp;</p></div> 3 < 4</div> after '
                       '<p class="department">Dept<div class="box-cartel"><ul><li>Varn, 1650<li>H. 3 cm</ul></div>'
                       '<script>x="</p>"</script>'))
    assert got["next"] == [("/p?a=1&amp;b=2",), (None,)]
    assert got["collections"] == [(0, "Hall & Rooms", "/c/1"), (1, "Other Wing", None)]
    assert got["cards"] == [(0, "/o/1", "A <b>  C", "/i/1.jpg"), (1, "/o/2", None, None)]
    assert got["details"] == [("One. Two 3 < 4", "Dept", "Varn, 1650", "H. 3 cm", None)]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_page_extraction_matches_a_plain_reader(spark, data_root, name):
    latest = S.latest_snapshots(spark.read.parquet(f"{data_root}/{name}/snapshots.parquet"))
    pages = {kind: [(r.url, r.body) for r in S.of_kind(latest, kind).collect()] for kind in S.HTML_KINDS}
    listings = pages["collection_index"] + pages["collection_page"]
    assert bag(S.extract_next_links(latest).collect()) == bag((u, H.next_link(b)) for u, b in listings)
    assert bag(S.extract_collections(latest).collect()) == bag(
        (u, i, *c) for u, b in pages["collection_index"] for i, c in enumerate(H.collections(b)))
    assert bag(S.extract_artifact_cards(latest).collect()) == bag(
        (u, i, *c) for u, b in pages["collection_page"] for i, c in enumerate(H.cards(b)))
    assert bag(S.extract_artifact_details(latest).collect()) == bag((u, *H.details(b)) for u, b in pages["artifact_page"])


def test_quarantine_reasons_and_latest(spark):
    rows = [
        (1, "u1", "claims", "Q1", None, None),
        (2, "u2", "claims", "Q2", "<html>error</html>", None),
        (3, "u3", "page_text", "T", '{"query": {}}', None),
        (4, "u4", "artifact_page", "A", "<html><body>cut", None),
        (5, "u5", "claims", "Q5", '{"results": {"bindings": []}}', None),
        (6, "u5", "claims", "Q5", '{"results": {"bindings": [{"wdLabel": {"value": "country"}}]}}', None),
        (7, "u5", "claims", "Q5", '{"results": {"bindings": [', None),
    ]
    snaps = spark.createDataFrame(rows, SNAP)
    got = {r.fetch_seq: r.reason for r in S.quarantine_snapshots(snaps).collect()}
    assert got == {1: "null_body", 2: "bad_json", 3: "missing_field", 4: "truncated", 7: "bad_json"}
    latest = S.latest_snapshots(snaps).collect()
    assert [(r.url, r.fetch_seq) for r in latest] == [("u5", 6)]


def test_pivot_takes_last_value(spark):
    claims = spark.createDataFrame([("Q", 0, "country", "Egypt"), ("Q", 1, "country", "Sudan"),
                                    ("Q", 2, "material", "gold"), ("Q", 3, "location of discovery", "Nile")],
                                   "entity string, pos int, property string, value string")
    r = S.pivot_claims(claims).first()
    assert (r.country, r.discovery, r.location) == ("Sudan", "Nile", None)


def test_category_closure_skips_banned_and_ends_on_cycles(spark):
    edges = spark.createDataFrame([("R", "A"), ("R", "X"), ("A", "B"), ("B", "A"), ("X", "B"), ("X", "C")],
                                  "parent string, child string")
    got = GR.category_closure(edges, root="R", banned=("X",)).collect()
    assert bag(got) == bag([("A", 1), ("B", 2)])
    cyc = spark.createDataFrame([("R", "A"), ("A", "R")], "parent string, child string")
    assert bag(GR.category_closure(cyc, root="R", banned=()).collect()) == bag([("A", 1), ("R", 2)])
    with_root = GR.categories_with_roots(GR.category_closure(cyc, root="R", banned=()), roots=("R",))
    assert bag(with_root.collect()) == bag([("A", 1), ("R", 0)])


def test_chains_stop_at_loops_and_unstored_pages(spark):
    links = spark.createDataFrame([("p1", "p2"), ("p2", "p3"), ("p3", "p1"), ("q1", "missing")],
                                  "url string, next_url string")
    pages = spark.createDataFrame([("p1",), ("p2",), ("p3",), ("q1",)], "url string")
    seeds = spark.createDataFrame([("p1",), ("q1",)], "seed string")
    got = GR.follow_chains(seeds, links, pages).collect()
    assert bag(got) == bag([("p1", 0, "p1"), ("p1", 1, "p2"), ("p1", 2, "p3"), ("q1", 0, "q1")])


def test_long_chains_take_few_rounds(spark, monkeypatch):
    links = spark.range(1000).selectExpr("concat('p', id) url", "concat('p', if(id = 999, 400, id + 1)) next_url")
    seeds = spark.createDataFrame([("p0",), ("p990",)], "seed string")
    stored = []
    monkeypatch.setattr(GR, "checkpoint", lambda df: stored.append(df) or df.checkpoint())
    got = {(r.seed, r.page_no): r.url for r in GR.follow_chains(seeds, links, links.select("url")).collect()}
    want = {("p0", i): f"p{i}" for i in range(1000)}
    want |= {("p990", i): f"p{990 + i if i < 10 else 390 + i}" for i in range(600)}
    assert got == want
    assert len(stored) < 30


def test_pagination_matches_brute_force(spark, data_root):
    import os

    import duckdb

    from itinera.plans import collection_jobs

    folder = os.path.join(data_root, "sf0.01")
    rows = duckdb.sql(
        f"select url, kind, body from read_parquet('{folder}/snapshots.parquet') "
        "where kind in ('collection_page', 'collection_index') and body is not null "
        "and contains(lower(body), '</html>') order by fetch_seq").fetchall()
    latest = {u: (k, b) for u, k, b in rows}
    nxt = {u: H.next_link(b) for u, (k, b) in latest.items()}
    index = [u for u, (k, _) in latest.items() if k == "collection_index"]
    linked = {nxt[u] for u in index if nxt[u] in index}
    seeds = {u for u in index if u not in linked}
    seeds |= {h for u in index for _, h in H.collections(latest[u][1]) if h in latest}
    want = []
    for s in seeds:
        chain = [s]
        while nxt.get(chain[-1]) in latest and nxt[chain[-1]] not in chain:
            chain.append(nxt[chain[-1]])
        want += [(s, i, u) for i, u in enumerate(chain)]
    got = collection_jobs.follow_pagination(spark, folder).collect()
    assert bag(got) == bag(want)


def test_category_closure_matches_brute_force(spark, data_root):
    import json
    import os
    from collections import deque

    import duckdb

    from itinera import config
    from itinera.plans import collection_jobs

    folder = os.path.join(data_root, "sf0.01")
    rows = duckdb.sql(f"select request_key, body from read_parquet('{folder}/snapshots.parquet') "
                      "where kind = 'subcategories' and body is not null").fetchall()
    edges = {}
    for parent, body in rows:
        try:
            doc = json.loads(body)
        except ValueError:
            continue
        members = doc.get("query", {}).get("categorymembers") if isinstance(doc, dict) else None
        if not isinstance(members, list):
            continue
        for m in members:
            if isinstance(m, dict) and m.get("title") is not None:
                edges.setdefault(parent, set()).add(m["title"])
    banned = set(config.BANNED_CATEGORIES)
    depth, queue = {}, deque([(config.ROOT_CATEGORY, 0)])
    seen_root = False
    while queue:
        node, d = queue.popleft()
        for child in sorted(edges.get(node, ())):
            if child in banned or child in depth:
                continue
            if child == config.ROOT_CATEGORY and seen_root:
                continue
            depth[child] = d + 1
            seen_root = seen_root or child == config.ROOT_CATEGORY
            queue.append((child, d + 1))
    got = collection_jobs.category_closure(spark, folder).collect()
    assert bag(got) == bag(depth.items())


def test_museum_catalog_matches_brute_force(spark, data_root):
    import os

    import duckdb

    from itinera import config
    from itinera.plans import collection_jobs

    folder = os.path.join(data_root, "sf0.01")
    rows = duckdb.sql(
        f"select url, kind, body from read_parquet('{folder}/snapshots.parquet') "
        "where kind in ('collection_page', 'collection_index', 'artifact_page') and body is not null "
        "and contains(lower(body), '</html>') order by fetch_seq").fetchall()
    latest = {u: (k, b) for u, k, b in rows}
    nxt = {u: H.next_link(b) for u, (k, b) in latest.items() if k != "artifact_page"}
    listing = {u for u, (k, _) in latest.items() if k != "artifact_page"}

    def chain(seed):
        pages = [seed]
        while nxt.get(pages[-1]) in listing and nxt[pages[-1]] not in pages:
            pages.append(nxt[pages[-1]])
        return pages

    want = []
    for u, (k, b) in latest.items():
        if k != "collection_index":
            continue
        for name, href in H.collections(b):
            if href is None or href not in listing:
                continue
            for page in chain(href):
                if latest[page][0] != "collection_page":
                    continue
                for link, card_name, image in H.cards(latest[page][1]):
                    absolute = link if link is None or link.startswith("http") or link == "" else config.SITE_BASE + link
                    if absolute in latest and latest[absolute][0] == "artifact_page":
                        text, dept, creation, physical, acquired = H.details(latest[absolute][1])
                        want.append((name, card_name, absolute, image, text, creation, physical, acquired, dept))
    got = collection_jobs.build_museum_catalog(spark, folder).collect()
    assert len(want) > 0
    assert bag(got) == bag(want)


def test_articles_match_brute_force(spark, data_root):
    import json
    import os
    from collections import deque

    import duckdb

    from itinera import config
    from itinera.plans import collection_jobs

    folder = os.path.join(data_root, "sf0.01")
    rows = duckdb.sql(f"select fetch_seq, url, kind, request_key, body from read_parquet('{folder}/snapshots.parquet') "
                      "where kind in ('subcategories', 'category_pages', 'page_text', 'page_entity') "
                      "and body is not null order by fetch_seq").fetchall()
    need = {"subcategories": ("query", "categorymembers"), "category_pages": ("query", "categorymembers"),
            "page_text": ("query", "pages"), "page_entity": ("query", "pages")}
    usable = []
    for seq, url, kind, key, body in rows:
        try:
            doc = json.loads(body)
        except ValueError:
            continue
        if not isinstance(doc, dict) or not body.lstrip().startswith("{"):
            continue
        a, b = need[kind]
        if not isinstance(doc.get(a), dict) or doc[a].get(b) is None:
            continue
        usable.append((seq, url, kind, key, doc))
    edges = {}
    for _, _, kind, key, doc in usable:
        if kind == "subcategories":
            for m in doc["query"]["categorymembers"]:
                if isinstance(m, dict) and m.get("title") is not None:
                    edges.setdefault(key, set()).add(m["title"])
    banned = set(config.BANNED_CATEGORIES)
    reached, queue = {config.ROOT_CATEGORY}, deque([config.ROOT_CATEGORY])
    seen = set()
    while queue:
        node = queue.popleft()
        for child in edges.get(node, ()):
            if child not in banned and child not in seen:
                seen.add(child)
                reached.add(child)
                queue.append(child)
    category = {}
    for seq, _, kind, key, doc in usable:
        if kind == "category_pages" and key in reached:
            for m in doc["query"]["categorymembers"]:
                if isinstance(m, dict) and m.get("title") is not None:
                    category[m["title"]] = key
    latest = {}
    for seq, url, kind, key, doc in usable:
        latest[url] = (seq, kind, key, doc)
    text, entity = {}, {}
    for seq, kind, key, doc in sorted(latest.values(), key=lambda r: r[0]):
        if kind not in ("page_text", "page_entity"):
            continue
        pages = doc["query"]["pages"]
        first = next(iter(pages.values()), None) if isinstance(pages, dict) else None
        if kind == "page_text":
            text[key] = first.get("extract") if isinstance(first, dict) else None
        elif kind == "page_entity":
            props = first.get("pageprops") if isinstance(first, dict) else None
            entity[key] = props.get("wikibase_item") if isinstance(props, dict) else None
    want = [(category[t], t, text[t], entity[t]) for t in category
            if text.get(t) is not None and entity.get(t) is not None]
    got = collection_jobs.build_articles(spark, folder).collect()
    assert len(want) > 0
    assert bag(got) == bag(want)


def test_pending_keys_are_reached_categories_without_a_usable_listing(spark, data_root):
    import os

    from itinera.operators import snapshots as S
    from itinera.plans import collection_jobs

    folder = os.path.join(data_root, "sf0.01")
    reached = {r.category: r.depth for r in collection_jobs.categories_with_roots(spark, folder).collect()}
    snaps = spark.read.parquet(os.path.join(folder, "snapshots.parquet"))
    listed = {r.request_key for r in S.usable_snapshots(snaps).filter("kind = 'category_pages'").collect()}
    want = [(c, d) for c, d in reached.items() if c not in listed]
    got = collection_jobs.pending_keys(spark, folder).collect()
    assert bag(got) == bag(want)
