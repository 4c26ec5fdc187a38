"""Whole jobs compared with plain Python over their inputs and first steps."""

from __future__ import annotations

import os
import re
import tempfile
from collections import Counter, defaultdict

import pytest

from itinera import config
from itinera.functions.years import year_table
from itinera.operators import snapshots as S
from itinera.operators.tagging import align_taggers
from itinera.operators.transitions import implausible_facts, museum_fields
from itinera.plans import collection_jobs, map_jobs, prepare_jobs, text_jobs
from itinera.sources.files import write_by_source
from tests.helpers import bag


@pytest.fixture(scope="module")
def folder(data_root):
    """The tables with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root, "odd")


def _legs(stops, journey=lambda r: r.artifact_id):
    """Each stop after its journey's first, with the coordinates before it."""
    journeys = defaultdict(list)
    for r in stops:
        journeys[journey(r)].append(r)
    for name, rows in journeys.items():
        rows.sort(key=lambda r: (r.year, r.artifact_id, r.seq))
        yield from ((name, b, a) for a, b in zip(rows, rows[1:]))


def test_joint_flows_join_an_object_with_its_article(spark, folder):
    names = defaultdict(list)
    for r in text_jobs.title_aliases(spark, folder).collect():
        names[r.alias].append(r.artifact_id)
    same = {max(ids): min(ids) for ids in names.values()
            if len(ids) == 2 and min(ids).startswith("museum:") and max(ids).startswith("wiki:")}
    stops = prepare_jobs.prepared_waypoints(spark, folder).collect()
    want = [(name, b.artifact_id, b.seq, b.year, b.lat, b.lon, a.lat, a.lon)
            for name, b, a in _legs(stops, lambda r: same.get(r.artifact_id, r.artifact_id))]
    assert bag(prepare_jobs.joint_flows(spark, folder).collect()) == bag(want)


def test_fact_coverage_adds_up(spark, folder):
    got = {(r.source, r.kind): r for r in prepare_jobs.fact_coverage(spark, folder).collect()}
    facts = prepare_jobs.explode_transitions(spark, folder).collect()
    assert {k: r.n_facts for k, r in got.items()} == Counter((r.source, r.kind) for r in facts)
    kind = {(r.artifact_id, r.seq): (r.source, r.kind) for r in facts}
    mapped = defaultdict(list)
    for r in prepare_jobs.prepared_waypoints(spark, folder).collect():
        mapped[kind[r.artifact_id, r.seq]].append(r.artifact_id)
    for k, r in got.items():
        assert (r.n_mapped, r.n_artifacts) == (len(mapped[k]), len(set(mapped[k])))
        assert r.n_mapped <= min(r.n_dated, r.n_placed)


def test_fetch_queue_lists_what_is_missing(spark, folder):
    snaps = spark.read.parquet(f"{folder}/snapshots.parquet")
    usable, latest = S.usable_snapshots(snaps), S.latest_snapshots(snaps).checkpoint()
    categories = {r.category for r in collection_jobs.categories_with_roots(spark, folder).collect()}
    titles = {r.child for r in S.extract_category_members(usable).collect()
              if r.member_type == "page" and r.parent in categories}
    want = {(k, c) for c in categories for k in ("subcategories", "category_pages")}
    want |= {(k, t) for t in titles for k in ("page_text", "page_entity")}
    want |= {("claims", r.entity) for r in S.extract_page_entity(latest).collect() if r.entity and r.title in titles}
    kind = {r.url: r.kind for r in latest.select("url", "kind").collect()}
    links = [("collection_page", r.href) for r in S.extract_collections(latest).collect()]
    links += [("artifact_page", r.link) for r in S.extract_artifact_cards(latest).collect()]
    links += [(kind[r.url], r.next_url) for r in S.extract_next_links(latest).collect()]
    want |= {(k, link if link.startswith("http") else config.SITE_BASE + link) for k, link in links if link}

    def target(r):
        return r.kind, r.url if r.kind in S.HTML_KINDS else r.request_key

    tried = Counter(map(target, snaps.select("kind", "url", "request_key").collect()))
    covered = set(map(target, usable.select("kind", "url", "request_key").collect()))
    got = collection_jobs.fetch_queue(spark, folder).collect()
    assert bag(got) == bag((*t, tried[t]) for t in want - covered)


def test_one_source_gives_the_same_records_as_both(spark, folder):
    both = bag(map(str, r) for r in prepare_jobs.prepare_sources(spark, folder).collect())
    apart = [*prepare_jobs.prepare_wiki(spark, folder).collect(), *prepare_jobs.prepare_museum(spark, folder).collect()]
    assert bag(map(str, r) for r in apart) == both
    plan = prepare_jobs.prepare_wiki(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    assert "artifact_link" not in plan


def test_snapshot_flows_follow_the_stored_stages(spark, folder):
    out = tempfile.mkdtemp(prefix="flows-test-") + "/run"
    got = collection_jobs.snapshot_flows(spark, folder, out).collect()
    raw = {"wiki_raw": collection_jobs.build_raw_wiki(spark, folder), "museum_raw": collection_jobs.build_museum_catalog(spark, folder)}
    for name, rows in raw.items():
        assert bag(spark.read.parquet(f"{out}/{name}").collect()) == bag(rows.collect())
    stops = spark.read.parquet(f"{out}/waypoints").collect()
    want = [(b.artifact_id, b.seq, b.year, a.lat, a.lon) for _, b, a in _legs(stops)
            if config.YEAR_LO <= b.year <= config.YEAR_HI]
    assert bag((r.artifact_id, r.seq, r.year, r.lat_start, r.lon_start) for r in got) == bag(want)


def test_museum_links_and_csv_export_keep_every_row(spark, folder):
    links = spark.read.parquet(f"{folder}/museum_raw.parquet").select("artifact_link", "image_link").collect()
    short = [(a, i if i is None else i.removeprefix(config.SITE_BASE)) for a, i in links]
    assert bag(text_jobs.strip_link_prefix(spark, folder).collect()) == bag(short)
    stops = spark.read.parquet(f"{folder}/waypoints.parquet")
    assert bag(map_jobs.export_waypoints_csv(spark, folder).collect()) == bag(stops.collect())


def test_spans_by_label(spark, folder):
    spans = text_jobs.tag_entities(spark, folder).collect()
    dates = text_jobs.select_dates(spark, folder)
    assert bag(dates.collect()) == bag([s[c] for c in dates.columns] for s in spans if s.label == "DATE")
    ranked = text_jobs.prioritize_places(spark, folder).collect()
    assert Counter((r.label, r.priority) for r in ranked) == Counter(
        (s.label, config.PLACE_PRIORITY[s.label]) for s in spans if s.label in config.PLACE_PRIORITY)
    seen = text_jobs.compare_taggers(spark, folder).collect()
    assert any(r.rules and not r.gazetteer for r in seen) or any(r.gazetteer and not r.rules for r in seen)
    texts = defaultdict(list)
    for r in seen:
        assert r.rules or r.gazetteer
        texts[r.artifact_id, r.field].append((r.char_start, r.char_end))
    for rows in texts.values():
        rows.sort()
        assert all(a[1] <= b[0] for a, b in zip(rows, rows[1:]))


def test_taggers_meet_where_their_spans_overlap(spark):
    """Spans are made up for the test."""
    spans = [(1, "a", "Varn", "GPE", 3, 7), (1, "b", "Varn Nova", "LOC", 3, 12), (1, "a", "Nova", "GPE", 8, 12),
             (1, "a", "Nova", "GPE", 8, 12), (1, "b", "1900", "DATE", 12, 16), (2, "b", "Oss", "GPE", 0, 3)]
    got = align_taggers(spark.createDataFrame(spans, "id int, tagger string, text string, label string, char_start int, char_end int"),
                        ["a", "b"], ["id"])
    assert bag(got.collect()) == bag([(1, 3, 12, "Varn (GPE), Nova (GPE)", "Varn Nova (LOC)"),
                                      (1, 12, 16, None, "1900 (DATE)"), (2, 0, 3, None, "Oss (GPE)")])


def test_a_sentence_tells_each_date_and_place_once(spark, folder):
    first = {}
    for r in text_jobs.best_pair(spark, folder).collect():
        pair = r.artifact_id, r.sent_no, r.date_text, r.place_text
        first[pair] = min(first.get(pair, r.keyword_no), r.keyword_no)
    got = text_jobs.narrative_transitions(spark, folder).collect()
    assert bag(got) == bag((a, n, k, "narrative", d, p) for (a, n, d, p), k in first.items())


def test_writing_one_source_again_leaves_the_other(spark):
    out = tempfile.mkdtemp(prefix="sources-test-")
    table = lambda *rows: spark.createDataFrame(rows, "id int, source string")
    write_by_source(table((1, "wiki"), (2, "museum")), out)
    write_by_source(table((3, "wiki")), out)
    assert bag(spark.read.parquet(out).select("id", "source").collect()) == bag([(3, "wiki"), (2, "museum")])


def test_tagging_without_broadcast_shuffles_no_sentences(spark, folder, monkeypatch):
    want = bag(text_jobs.tag_entities(spark, folder).collect())
    monkeypatch.setattr(config, "BROADCAST_MAX_ROWS", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        tagged = text_jobs.tag_entities(spark, folder)
        assert bag(tagged.collect()) == want
        plan = tagged._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    joined = plan[plan.index("SortMergeJoin"):]
    # A sentence may be read below the join, but is no column of its input.
    assert not re.search(r"[\[ ]sentence#\d+[,\]]", joined[:joined.index("Generate")])


def test_implausible_facts_lie_outside_their_artifacts_time(spark, folder):
    """Against a plain walk over each artifact's facts and the years of their texts."""
    facts = prepare_jobs.explode_transitions(spark, folder).collect()
    texts = spark.createDataFrame([(t,) for t in {r.date_text for r in facts}], "date_text string")
    years = {r.date_text: (r.year_calendar, r.year_calendar) if r.year_lo is None else (r.year_lo, r.year_hi)
             for r in year_table(texts).collect()}
    created = defaultdict(list)
    for r in facts:
        if r.kind == "creation" and years[r.date_text][0] is not None:
            created[r.artifact_id].append(years[r.date_text][0])
    want = []
    for r in facts:
        lo, hi = years[r.date_text]
        early = lo is not None and r.kind != "creation" and created[r.artifact_id] and hi < min(created[r.artifact_id])
        if lo is not None and (lo > 2019 or early):
            want.append((r.artifact_id, r.seq, r.kind, r.date_text, r.place_text, "future" if lo > 2019 else "before_creation"))
    assert want and bag(prepare_jobs.implausible_facts(spark, folder).collect()) == bag(want)


def test_facts_before_creation_and_after_today(spark):
    rows = [("a", 0, "creation", "6th century"), ("a", 1, "narrative", "540"), ("a", 2, "narrative", "400 AD"),
            ("a", 3, "current", "3100"), ("b", 0, "narrative", "400 AD"), ("a", 4, "narrative", "no date"), ("a", 5, "narrative", None)]
    facts = spark.createDataFrame([(*r, None) for r in rows], "artifact_id string, seq int, kind string, date_text string, place_text string")
    got = {(r.artifact_id, r.seq): r.reason for r in implausible_facts(facts).collect()}
    assert got == {("a", 2): "before_creation", ("a", 3): "future"}
