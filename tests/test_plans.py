"""Physical-plan properties that matter at scale."""

from __future__ import annotations

import re

import pytest

from dispatchlens import jobs
from dispatchlens.plans import master as m
from dispatchlens.sources.raw import Sources
from tests.conftest import table_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

LAZY_JOBS = [
    jobs.excluded_orders, jobs.state_late_ranking, jobs.top_states, jobs.cohort_comparison, jobs.delivery_kpis,
    jobs.state_map_data, jobs.city_scorecard, jobs.monthly_late_trend, jobs.review_by_status, jobs.review_box_stats,
    jobs.delay_histogram, jobs.delay_summary, jobs.approx_delay_quantiles, jobs.category_scorecard,
    jobs.top_categories, jobs.state_category_scorecard, jobs.phase_means, jobs.dominant_phase,
    jobs.phase_means_by_state, jobs.null_profile, jobs.cleaning_funnel, jobs.delivery_status_counts,
    jobs.seller_scorecard, jobs.promise_window_scorecard, jobs.repeat_buyer_late_exposure,
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", LAZY_JOBS, ids=[j.__name__ for j in LAZY_JOBS])
def test_no_python_evaluation(spark, job):
    plan = plan_of(job(spark, table_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_trend_runs_python_only_over_aggregated_bins(spark):
    plan = plan_of(jobs.review_trend(spark, table_dir("sf0.001")))
    assert "FlatMapGroupsInPandas" in plan
    below = plan.split("FlatMapGroupsInPandas", 1)[1]
    assert "HashAggregate" in below


def read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: struct<([^>]*)>", plan)


def test_scans_read_only_needed_columns(spark):
    plan = plan_of(jobs.state_late_ranking(spark, table_dir("sf0.001")))
    schemas = " ".join(read_schemas(plan))
    assert "review_comment_message" not in schemas
    assert "customer_unique_id" not in schemas
    assert "order_approved_at" not in schemas


def test_reports_without_location_skip_the_buyers(spark):
    plan = plan_of(jobs.review_by_status(spark, table_dir("sf0.001")))
    assert "buyers.parquet" not in plan


def test_order_level_builds_have_no_window(spark):
    src = Sources(spark, table_dir("sf0.001"))
    cat = m.delivered_cat_from_sources(
        src.shop_orders, src.order_reviews, src.buyers, src.order_lines, src.products, src.category_names
    )
    plan = plan_of(cat)
    assert "Window" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


# Tables whose rows may repeat (identical copies, many rows per key).
REPEATING = ("shop_orders", "order_reviews", "buyers", "order_lines")

COPY_SAFE_JOBS = [
    jobs.build_delivered, jobs.state_late_ranking, jobs.category_scorecard, jobs.state_category_scorecard,
    jobs.seller_scorecard, jobs.freight_by_delivery_class, jobs.orphan_reviews, jobs.orphan_order_lines,
    jobs.orders_without_buyer, jobs.reviews_per_order, jobs.duplicate_review_ids, jobs.order_status_counts,
    jobs.phase_means, jobs.review_by_status, jobs.repeat_buyer_late_exposure,
]


def _ancestors(lines: list[str], i: int):
    depth = len(lines[i]) - len(lines[i].lstrip(" :+-"))
    for j in range(i - 1, -1, -1):
        d = len(lines[j]) - len(lines[j].lstrip(" :+-"))
        if d < depth:
            depth = d
            yield lines[j].lstrip(" :+-")


@pytest.mark.parametrize("job", COPY_SAFE_JOBS, ids=[j.__name__ for j in COPY_SAFE_JOBS])
def test_repeated_rows_are_collapsed_before_any_shuffle(spark, job):
    """Every scan of a table with repeats reaches a partial aggregate before a hash shuffle."""
    df = job(spark, table_dir("sf0.001"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = df._jdf.queryExecution().executedPlan().toString().split("\n")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    scans = [i for i, l in enumerate(lines) if "FileScan parquet" in l and any(f"/{t}.parquet" in l for t in REPEATING)]
    for i in scans:
        for node in _ancestors(lines, i):
            if node.startswith(("HashAggregate", "SortAggregate", "ObjectHashAggregate", "BroadcastExchange")):
                break
            assert not node.startswith("Exchange hashpartitioning"), lines[i]


def test_first_lines_of_orders_are_shuffled_once(spark):
    """They meet the orders in the shuffle that collapses their copies; the orders are shuffled once, too."""
    df = jobs.orphan_order_lines(spark, table_dir("sf0.001"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = plan_of(df).split("\n")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    shuffles = {
        table: sorted(
            sum(node.startswith("Exchange") for node in _ancestors(lines, i))
            for i, line in enumerate(lines) if "FileScan parquet" in line and f"/{table}.parquet" in line
        )
        for table in ("order_lines", "shop_orders")
    }
    assert shuffles == {"order_lines": [1, 2], "shop_orders": [1]}
