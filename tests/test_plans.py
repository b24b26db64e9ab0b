"""Plan shape: jobs stay in the JVM (no Python evaluation), filters reach the
Parquet scans, and row-level data never meets a single-partition window."""

from __future__ import annotations

import re

import pytest

from brewlens.plans import catalog, reports, requests, stored_lists

JOBS = [catalog.beer_leaderboard, catalog.beer_rating_profile, catalog.style_leaderboard,
        catalog.brewery_profile, reports.user_taste_profile, reports.review_quality_report,
        reports.dangling_references, reports.deletion_impact, requests.beer_catalog_pages,
        requests.beer_detail_requests, requests.leaderboard_pages, requests.review_history,
        requests.review_history_pages, requests.review_detail_requests,
        requests.recommendation_pages, requests.list_request_envelopes,
        stored_lists.recommendation_shortfall, stored_lists.compact_recommendations]

PYTHON_NODES = re.compile(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas|"
                          r"PythonUDF|FlatMapCoGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, small_root, job):
    assert not PYTHON_NODES.search(_plan(job(spark, small_root)))


def test_request_filters_reach_the_scan(spark, small_root):
    plan = _plan(requests.review_detail_requests(spark, small_root))
    assert "EqualTo(route,beer_review_detail)" in plan


def test_history_is_not_numbered_in_one_partition(spark, small_root):
    df = requests.review_history(spark, small_root)
    # A task numbers whole users, whose rows are dealt by user; those with very many
    # reviews are numbered from a checkpoint of range-partitioned data instead.
    plan = _plan(df)
    for window in re.finditer(r"Window \[.*", plan):
        assert "_n" in window.group(0)
        assert "windowspecdefinition(user_id" in window.group(0)
    assert "SinglePartition" not in plan


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_cartesian_products(spark, small_root, job):
    plan = _plan(job(spark, small_root))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
