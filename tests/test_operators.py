"""Operators on small hand-built tables, including awkward rows."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from dispatchlens.functions.timestamps import parse_timestamp
from dispatchlens.operators.checks import GrainError, RowCounts, check_one_row_per_key
from dispatchlens.operators.dedup import earliest_review
from dispatchlens.operators.filters import delivered_filter, excluded_filter, slice_orders
from dispatchlens.operators.lowess import lowess_trend, lowess_values
from dispatchlens.operators.shaping import preview_rows
from dispatchlens.plans.master import first_products
from dispatchlens.operators.stats import box_stats, describe_column, pearson
from dispatchlens.plans import phases, reviews, states

REVIEW_DDL = "review_id string, order_id string, review_score int, review_creation_date string"


def test_earliest_review_prefers_dated_then_smallest_id(spark):
    rows = [
        ("r3", "o1", 3, None),
        ("r2", "o1", 2, "2018-01-02 00:00:00"),
        ("r1", "o1", 1, "2018-01-01 00:00:00"),
        ("rb", "o2", 4, "2018-01-05 00:00:00"),
        ("ra", "o2", 5, "2018-01-05 00:00:00"),
        ("rz", "o3", None, "N/A"),
        ("ra", "o2", 5, "2018-01-05 00:00:00"),  # an identical repeated row
    ]
    got = {r.order_id: (r.review_id, r.review_score) for r in earliest_review(spark.createDataFrame(rows, REVIEW_DDL)).collect()}
    assert got == {"o1": ("r1", 1), "o2": ("ra", 5), "o3": ("rz", None)}


def test_first_line_is_smallest_item(spark):
    df = spark.createDataFrame(
        [("o1", 2, "p2"), ("o1", 1, "p1"), ("o1", 1, "p1"), ("o2", 3, "p9")],
        "order_id string, order_item_id long, product_id string",
    )
    assert {r.order_id: r.product_id for r in first_products(df).collect()} == {"o1": "p1", "o2": "p9"}


def test_delivered_and_excluded_partition_the_orders(spark):
    ts = dt.datetime(2018, 1, 1)
    df = spark.createDataFrame(
        [("a", "canceled", ts), ("b", "shipped", ts), ("c", None, ts), ("d", "delivered", None), ("e", "unavailable", None)],
        "order_id string, order_status string, order_delivered_customer_date timestamp_ntz",
    )
    kept = {r.order_id for r in delivered_filter(df).collect()}
    dropped = {r.order_id for r in excluded_filter(df).collect()}
    assert kept == {"b", "c"}
    assert dropped == {"a", "d", "e"}
    assert {r.order_id for r in excluded_filter(df, status_only=True).collect()} == {"a", "e"}


def test_slice_orders_empty_list_and_null_state(spark):
    df = spark.createDataFrame(
        [("SP", "On Time"), (None, "Late"), ("RJ", "Super Late")], "customer_state string, delivery_status string"
    )
    assert slice_orders(df, [], None).count() == 0
    assert slice_orders(df, None, None).count() == 3
    assert slice_orders(df, ["SP", "RJ"], ["On Time"]).count() == 1


def test_delivery_kpis_empty_selection(spark):
    df = spark.createDataFrame(
        [("SP", "On Time", 5, -2)], "customer_state string, delivery_status string, review_score int, delivery_delay_days long"
    )
    row = states.delivery_kpis(df, states=["AC"]).first()
    assert row.total_orders == 0
    assert row.pct_on_time is None and row.avg_review is None


def test_cohort_mean_is_unweighted(spark):
    df = spark.createDataFrame([("AM", 10.0), ("RR", 30.0), ("SP", 5.0)], "customer_state string, pct_late double")
    row = states.cohort_comparison(df).first()
    assert row.remote_pct_late == 20.0 and row.core_pct_late == 5.0 and row.ratio == 4.0


def test_review_by_status_median_and_missing_class(spark):
    df = spark.createDataFrame(
        [("On Time", s) for s in (1, 2, 4, 5)] + [("Super Late", None)],
        "delivery_status string, review_score int",
    )
    rows = {r.delivery_status: r for r in reviews.review_by_status(spark, df).collect()}
    assert rows["On Time"].median_score == 3.0 and rows["On Time"].n_orders == 4
    assert rows["Late"].avg_score is None and rows["Late"].n_orders is None
    assert rows["Super Late"].avg_score is None


def test_box_stats_whiskers_never_inside_box(spark):
    scores = [1, 4, 4, 4, 5, 5, 5, 5]
    df = spark.createDataFrame([("g", s) for s in scores], "g string, v int")
    row = box_stats(df, "g", "v").first()
    q1, q3 = np.quantile(scores, [0.25, 0.75])
    assert (row.q1, row.q3) == (q1, q3)
    assert row.whisker_low == 4.0 and row.whisker_high == 5.0 and row.n_outliers == 1


def test_describe_column_empty_and_single(spark):
    empty = spark.createDataFrame([], "v long")
    row = describe_column(empty, "v").first()
    assert row.n == 0 and row.mean is None and row.p50 is None
    one = spark.createDataFrame([(7,)], "v long")
    row = describe_column(one, "v").first()
    assert row.n == 1 and row.std is None and row.p25 == 7.0


def test_pearson_constant_variable_is_null(spark):
    df = spark.createDataFrame([(1, 3), (2, 3), (3, 3)], "x long, y int")
    assert pearson(df, "x", "y").first().pearson_r is None
    df = spark.createDataFrame([(1, 1), (2, 2), (3, 3)], "x long, y int")
    assert pearson(df, "x", "y").first().pearson_r == pytest.approx(1.0)


def _dominant(spark, deltas):
    df = spark.createDataFrame(
        [(label, i + 1, d) for i, (label, d) in enumerate(deltas)], "phase string, phase_rank int, delta_days double"
    )
    return phases.dominant_phase(df).first()


def test_dominant_phase_ties_go_to_earlier_phase(spark):
    row = _dominant(spark, [("Payment Processing", 0.1), ("Warehouse → Carrier", 2.0), ("Carrier → Customer (Transit)", 2.0)])
    assert (row.phase, row.delta_days, row.action) == ("Warehouse → Carrier", 2.0, "audit_fulfilment")
    row = _dominant(spark, [("Payment Processing", None), ("Warehouse → Carrier", None), ("Carrier → Customer (Transit)", None)])
    assert (row.phase, row.delta_days, row.action) == (None, None, None)


def test_dominant_phase_two_needs_strictly_larger_transit(spark):
    means = spark.createDataFrame(
        [("On Time", 1.0, 1.0), ("Super Late", 3.0, 3.0)], "delivery_status string, warehouse_days double, transit_days double"
    )
    row = phases.dominant_phase_two(means).first()
    assert (row.phase, row.delta_days) == ("Warehouse → Carrier", 2.0)
    only_on_time = means.where(F.col("delivery_status") == "On Time")
    row = phases.dominant_phase_two(only_on_time).first()
    assert (row.phase, row.delta_days, row.action) == (None, None, None)


def test_grain_check_fails_on_duplicated_keys(spark):
    stored = spark.createDataFrame([("a",), ("a",), ("b",)], "order_id string")
    source = spark.createDataFrame([("a",), ("b",)], "order_id string")
    with pytest.raises(GrainError):
        check_one_row_per_key("test table", stored, source, "order_id")
    check_one_row_per_key("test table", stored.distinct(), source, "order_id")


def test_rows_counted_during_a_write_show_a_join_that_multiplies(spark, tmp_path):
    orders = spark.createDataFrame([("a",), ("b",)], "order_id string")
    failed = []
    for copies in (1, 2):
        notes = spark.createDataFrame([("a", "x")] * copies, "order_id string, note string")
        rows = RowCounts()
        rows.after(rows.before(orders).join(notes, "order_id", "left")).write.parquet(f"{tmp_path}/{copies}")
        rows.check(lambda found=copies: failed.append(found))
    assert failed == [2]


def brute_force_lowess(x, y, frac=2.0 / 3.0, iters=3):
    """Direct transcription of the LOWESS definition, one point at a time."""
    n = len(x)
    k = int(np.floor(frac * n + 1e-10))
    rw = [1.0] * n
    fit = list(y)
    for it in range(iters + 1):
        new = []
        for i in range(n):
            d = sorted(abs(x[j] - x[i]) for j in range(n))
            h = d[k - 1] if k >= 1 else 0.0
            if h <= 0:
                new.append(y[i])
                continue
            w = [((1 - (abs(x[j] - x[i]) / h) ** 3) ** 3 if abs(x[j] - x[i]) < h else 0.0) * rw[j] for j in range(n)]
            sw = sum(w)
            if sw <= 0:
                new.append(y[i])
                continue
            mx = sum(w[j] * x[j] for j in range(n)) / sw
            my = sum(w[j] * y[j] for j in range(n)) / sw
            sxx = sum(w[j] * (x[j] - mx) ** 2 for j in range(n))
            sxy = sum(w[j] * (x[j] - mx) * (y[j] - my) for j in range(n))
            new.append(my + (sxy / sxx) * (x[i] - mx) if sxx > 0 else my)
        fit = new
        if it == iters:
            break
        res = [y[i] - fit[i] for i in range(n)]
        s = float(np.median([abs(r) for r in res]))
        if s <= 0:
            break
        rw = [(1 - (r / (6 * s)) ** 2) ** 2 if abs(r) < 6 * s else 0.0 for r in res]
    return fit


def test_lowess_reproduces_a_line_and_damps_an_outlier():
    x = np.arange(20, dtype=float)
    y = 2.0 * x + 1.0
    assert np.allclose(lowess_values(x, y), y)
    y2 = y.copy()
    y2[10] += 50.0
    fit = lowess_values(x, y2)
    assert abs(fit[10] - y[10]) < 1.0


def test_lowess_matches_brute_force():
    rng = np.random.default_rng(7)
    x = np.sort(rng.uniform(-30, 80, 40))
    y = 4.5 - 0.03 * x + rng.normal(0, 0.3, 40)
    y[5] += 3
    assert np.allclose(lowess_values(x, y), brute_force_lowess(list(x), list(y)), atol=1e-12)
    for n in (1, 2, 3):
        assert np.allclose(lowess_values(x[:n], y[:n]), brute_force_lowess(list(x[:n]), list(y[:n])))


def test_lowess_trend_per_group(spark):
    rows = [("a", float(i), float(i)) for i in range(10)] + [("b", float(i), 5.0) for i in range(6)]
    df = spark.createDataFrame(rows, "g string, x double, y double")
    out = lowess_trend(df, "x", "y", by=["g"]).collect()
    assert len(out) == 16
    assert all(abs(r.trend - r.y) < 1e-9 for r in out)


def test_preview_is_a_top_k_with_nulls_last(spark):
    df = spark.createDataFrame([(3, "c", 1.0), (1, "a", 2.0), (1, "b", 0.5), (2, "d", 9.0)], "k long, s string, v double")
    assert [tuple(r) for r in preview_rows(df, ["k"], 2).collect()] == [(1, "a", 2.0), (1, "b", 0.5)]
    gaps = spark.createDataFrame([(None, 1), (2, 2)], "k int, v int")
    assert [r.k for r in preview_rows(gaps, ["k"], 2).collect()] == [2, None]
    plan = preview_rows(df, ["k"], 2)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_parse_timestamps_accepts_text_and_timestamps(spark):
    df = spark.sql(
        "SELECT '2017-10-15 00:00:00' AS a, timestamp_ntz'2018-01-10 23:59:59' AS b, 'N/A' AS c"
    )
    parsed = df.select(*[parse_timestamp(c).alias(c) for c in df.columns])
    row = parsed.first()
    assert (row.a, row.b, row.c) == (dt.datetime(2017, 10, 15), dt.datetime(2018, 1, 10, 23, 59, 59), None)
    assert dict(parsed.dtypes)["a"] == "timestamp_ntz"
