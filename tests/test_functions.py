"""Column functions on hand-built rows with hand-computed answers."""

from __future__ import annotations

import datetime as dt

import pytest

from dispatchlens.functions import (
    category_label,
    classify_delay,
    delay_bin,
    delay_days,
    elapsed_seconds,
    feature_key,
    parse_timestamp,
    percentage,
    phase_label,
    recommended_action,
    round_half_even,
    score_label,
    severity_band,
)
from dispatchlens.plans.master import PHASE_TIMESTAMPS, build_phases


def one_column(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_parse_timestamp_accepts_only_real_calendar_times(spark):
    values = [
        "2018-01-10 00:00:00", "2016-02-29 12:00:00", "2017-10-15 00:00:00",
        "2018-02-30 00:00:00", "2018-13-01 00:00:00", "0000-00-00 00:00:00", "0000-01-01 00:00:00",
        "N/A", "", "2018-01-10", " 2018-01-10 00:00:00", "2018-01-10 24:00:00", None,
    ]
    got = [r.t for r in one_column(spark, values, "s string").select(parse_timestamp("s").alias("t")).collect()]
    assert got[:3] == [
        dt.datetime(2018, 1, 10), dt.datetime(2016, 2, 29, 12), dt.datetime(2017, 10, 15),
    ]
    assert got[3:] == [None] * (len(values) - 3)


def test_elapsed_seconds_ignores_session_zone(spark):
    # 2017-10-15 00:00 does not exist in America/Sao_Paulo (the test session zone).
    df = spark.createDataFrame([("2017-10-15 00:00:00", "2017-10-15 12:00:00")], "a string, b string")
    row = df.select(elapsed_seconds(parse_timestamp("a"), parse_timestamp("b")).alias("s")).first()
    assert row.s == 43200


@pytest.mark.parametrize(
    "delivered,estimated,days,status",
    [
        ("2018-01-09 12:00:00", "2018-01-10 00:00:00", -1, "On Time"),
        ("2018-01-10 00:00:00", "2018-01-10 00:00:00", 0, "On Time"),
        ("2018-01-10 23:59:59", "2018-01-10 00:00:00", 0, "On Time"),
        ("2018-01-11 00:00:00", "2018-01-10 00:00:00", 1, "Late"),
        ("2018-01-15 23:59:59", "2018-01-10 00:00:00", 5, "Late"),
        ("2018-01-16 00:00:00", "2018-01-10 00:00:00", 6, "Super Late"),
        ("2018-01-11 06:00:00", "2018-01-10 18:00:00", 0, "On Time"),
        ("2018-01-11 06:00:00", None, None, "Super Late"),
    ],
)
def test_delay_days_and_class(spark, delivered, estimated, days, status):
    df = spark.createDataFrame([(delivered, estimated)], "d string, e string")
    row = df.select(delay_days(parse_timestamp("d"), parse_timestamp("e")).alias("days")).select(
        "days", classify_delay("days").alias("status")
    ).first()
    assert (row.days, row.status) == (days, status)


def test_round_half_even_on_scaled_double(spark):
    df = one_column(spark, [4.125, 1.015, 0.545, -0.004, 2.5, None], "x double")
    rows = df.select(round_half_even("x", 2).alias("r2"), round_half_even("x", 0).alias("r0")).collect()
    assert [r.r2 for r in rows] == [4.12, 1.01, 0.55, 0.0, 2.5, None]
    assert [r.r0 for r in rows][:5] == [4.0, 1.0, 1.0, 0.0, 2.0]
    # Never a negative zero.
    assert str(rows[3].r2) == "0.0"


def test_percentage_of_zero_total_is_null(spark):
    df = spark.createDataFrame([(1, 4), (0, 0)], "p long, t long")
    assert [r.v for r in df.select(percentage("p", "t").alias("v")).collect()] == [25.0, None]


@pytest.mark.parametrize(
    "lo,hi,width,cases",
    [
        (-30, 78, 2, {-30: None, -29: 0, -28: 0, 0: 14, 1: 15, 78: 53, 79: None}),
        (-40, 98, 3, {-40: None, -39: 0, 0: 13, 98: 45, 99: None}),
    ],
)
def test_delay_bins_are_right_closed(spark, lo, hi, width, cases):
    df = one_column(spark, list(cases), "d long")
    got = {r.d: r.b for r in df.select("d", delay_bin("d", lo, hi, width).alias("b")).collect()}
    assert got == cases


def test_category_label(spark):
    values = ["bed_bath_2", "a-b_3d", "3d-printing_tools", None, "ÁGUA_fria", "ABC_def"]
    got = [r.l for r in one_column(spark, values, "s string").select(category_label("s").alias("l")).collect()]
    assert got == ["Bed Bath 2", "A-B 3D", "3D-Printing Tools", "Unknown", "Água Fria", "Abc Def"]


def test_severity_band_edges(spark):
    df = one_column(spark, [10.0, 10.1, 20.0, 20.1], "p double")
    assert [r.s for r in df.select(severity_band("p").alias("s")).collect()] == [
        "low", "medium", "medium", "high",
    ]


def test_feature_key_prefers_sigla_then_uf(spark):
    df = spark.createDataFrame(
        [({"sigla": "SP"},), ({"uf": "RJ"},), ({"sigla": "MG", "uf": "XX"},), ({"name": "x"},), ({"sigla": None, "uf": "BA"},)],
        "p map<string,string>",
    )
    assert [r.k for r in df.select(feature_key("p").alias("k")).collect()] == ["SP", "RJ", "MG", "", None]


def test_score_phase_and_action_labels(spark):
    df = spark.createDataFrame([(1, "processing_days"), (5, "transit_days"), (None, "other")], "s int, p string")
    rows = df.select(
        score_label("s").alias("sl"), phase_label("p").alias("pl"),
        recommended_action(phase_label("p")).alias("a"),
    ).collect()
    assert [(r.sl, r.pl, r.a) for r in rows] == [
        ("1", "Payment Processing", "check_payment_approval"),
        ("5", "Carrier → Customer (Transit)", "review_carrier_terms"),
        (None, None, None),
    ]


def test_half_a_second_backwards_is_a_negative_phase(spark):
    stages = [("a", "10:00:00.5", "10:00:00"), ("b", "10:00:00", "10:00:00.5"), ("c", "10:00:00", "10:00:00")]
    day = "2018-01-01 "
    rows = [(k, day + bought, day + approved, day + "11:00:00", day + "12:00:00") for k, bought, approved in stages]
    delivered = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in ("order_id", *PHASE_TIMESTAMPS))).selectExpr(
        "order_id", *[f"CAST({c} AS timestamp_ntz) AS {c}" for c in PHASE_TIMESTAMPS]
    )
    found = {r.order_id: r.processing_days for r in build_phases(delivered).collect()}
    assert found == {"b": 0.5 / 86400, "c": 0.0}
