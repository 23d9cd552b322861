"""Reports without an exact SQL answer, checked against brute-force answers."""

from __future__ import annotations

import math

import pyspark.sql.functions as F
import pytest

from dispatchlens import jobs
from dispatchlens.plans import master as m
from dispatchlens.plans import states as st
from dispatchlens.plans.report import order_counts, phase_sums, slice_report
from dispatchlens.sources.raw import Sources
from tests.compare import assert_frames_match, duck
from tests.conftest import table_dir


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_approx_delay_quantiles_within_rank_error(spark, tables):
    data = table_dir(tables)
    delays = sorted(
        r.delivery_delay_days
        for r in jobs.delivered_of(Sources(spark, data), located=False)
        .where(F.col("delivery_delay_days").isNotNull())
        .select("delivery_delay_days")
        .collect()
    )
    n = len(delays)
    got = {r.quantile: r.delay_days for r in jobs.approx_delay_quantiles(spark, data).collect()}
    assert set(got) == {0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99}
    for q, v in got.items():
        positions = [i for i, d in enumerate(delays) if d == v]
        assert positions, f"{v} does not occur"
        target = q * (n - 1)
        assert min(abs(p - target) for p in positions) <= 0.01 * n


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_approx_distinct_buyers_close_to_exact(spark, tables):
    data = table_dir(tables)
    exact = dict(duck(data).sql(
        "SELECT customer_state, count(DISTINCT customer_unique_id) FROM buyers "
        "WHERE customer_state IS NOT NULL GROUP BY 1"
    ).fetchall())
    got = {r.customer_state: r.n_buyers for r in jobs.approx_distinct_buyers_by_state(spark, data).collect()}
    assert set(got) == set(exact)
    for state, n in exact.items():
        allowed = 2 if n < 40 else 0.05 * n
        assert abs(got[state] - n) <= allowed, (state, got[state], n)


def test_slice_report_agrees_with_the_reports(spark):
    src = Sources(spark, table_dir("odd"))
    delivered = m.build_delivered(m.build_master(src.shop_orders, src.order_reviews, src.buyers))
    cat = m.build_delivered_cat(delivered, src.order_lines, src.products, src.category_names)
    phases = m.build_phases(delivered)
    chosen, classes = ["SP", "MG", "BA"], ["On Time", "Late", "Super Late"]
    report = slice_report(spark, order_counts(cat), phase_sums(phases), states=chosen, statuses=classes).cache()

    kpis = st.delivery_kpis(delivered, chosen, classes).first().asDict()
    got = {r.metric: r.value for r in report.where("section = 'kpis'").collect()}
    for k, v in kpis.items():
        assert (got[k] is None and v is None) or math.isclose(got[k], v, rel_tol=1e-12), k

    card = st.state_scorecard(delivered.where(F.col("customer_state").isin(*chosen)))
    long = report.where("section = 'states'").groupBy("key").pivot("metric").agg(F.first("value"))
    expected = card.select(
        F.col("customer_state").alias("key"),
        *[F.col(c).cast("double").alias(c) for c in ["avg_delay_days", "avg_review", "late_orders", "pct_late", "total_orders"]],
    )
    assert_frames_match(long.select(*expected.columns).toPandas(), expected.toPandas())

    bins = report.where("section = 'delay_bins' AND metric = 'n_orders'").agg(F.sum("value")).first()[0]
    in_range = delivered.where(
        F.col("customer_state").isin(*chosen) & F.col("review_score").isNotNull()
        & (F.col("delivery_delay_days") > -40) & (F.col("delivery_delay_days") <= 98)
    ).count()
    assert bins == in_range
    report.unpersist()
