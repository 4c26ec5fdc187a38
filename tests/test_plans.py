"""Physical plans: no Cartesian products, Python only where it must run, and
scans that read only the needed columns."""

from __future__ import annotations

import pytest

from itinera.operators import documents as D
from itinera.plans import collection_jobs, map_jobs, text_jobs
from itinera.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    map_jobs.movement_legs, map_jobs.previous_stop, map_jobs.chronology, map_jobs.artifact_origins,
     text_jobs.clean_text, text_jobs.match_mentions,
])
def test_jvm_only_plans_without_products(spark, small, job):
    plan = _plan(job(spark, small))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_responses_are_filtered_by_kind_before_bodies_move(spark, small):
    plan = _plan(collection_jobs.extract_next_links(spark, small))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    scans = [line for line in plan.split("\n") if "FileScan" in line]
    bodies_moved = [line for line in scans if "In(kind" in line]
    assert len(scans) == 2 and len(bodies_moved) == 1


def test_tagging_runs_python_only_for_the_token_scan(spark, small):
    plan = _plan(text_jobs.best_pair(spark, small))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert plan.count("ArrowEvalPython") == 1


def test_keyword_offsets_are_found_only_in_sentences_that_hold_one(spark, small):
    docs = D.artifact_documents(read_table(spark, small, "wiki_raw"), read_table(spark, small, "museum_raw"))
    plan = _plan(D.mentioning_sentences(D.split_sentences(docs, keep=("alias",))))
    filters = [line for line in plan.split("\n") if "Filter" in line]
    assert any("the work" in line for line in filters) and not any("instr(" in line for line in filters)
