"""Promises, backlog, review words, risk, master refresh, CSV exports and outlines on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from dispatchlens import jobs
from dispatchlens.plans import updates
from dispatchlens.plans.comments import comment_word_counts, late_review_words
from dispatchlens.plans.master import add_delay, distinct_orders
from dispatchlens.plans.promises import fulfilment_backlog, promise_by_state
from dispatchlens.plans.risk import fit_late_risk, order_features, score_late_risk
from dispatchlens.sources.schemas import BUYERS, ORDER_LINES, ORDER_REVIEWS, PRODUCTS, SHOP_ORDERS
from dispatchlens.sources.sinks import new_version, publish, published


def orders(spark, *rows):
    """Orders from (id, status, purchase, approval, carrier, delivery, estimate)."""
    return spark.createDataFrame([(r[0], f"c-{r[0]}", *r[1:]) for r in rows], SHOP_ORDERS)


def at(day: int, time: str = "12:00:00", month: int = 3) -> str:
    return f"2018-{month:02d}-{day:02d} {time}"


def test_a_promise_is_needed_that_nineteen_of_twenty_orders_meet(spark):
    fast = [(f"f{k}", "delivered", at(1, "23:00:00"), None, None, at(3, "01:00:00"), at(5, "00:00:00")) for k in range(19)]
    slow = ("s", "delivered", at(1), None, None, at(20), None)

    def needed(*rows):
        located = add_delay(distinct_orders(orders(spark, *rows))).selectExpr("*", "'SP' AS customer_state")
        return [tuple(r) for r in promise_by_state(located).collect()]

    assert needed(*fast, slow) == [("SP", 20, 2, 4.0, 95.0)]
    assert needed(*fast[:18], slow)[0][2] == 19


def test_backlog_judges_each_day_at_its_end(spark):
    rows = orders(
        spark,
        # approved on the 2nd, handed over on the 4th, delivered on the 6th, promised for the 3rd at midnight
        ("a", "delivered", at(1), at(2), at(4), at(6, "00:00:00"), at(3, "00:00:00")),
        # bought on the last day, never approved; promised for noon of the 5th, so late from the 6th
        ("b", None, at(6), "N/A", None, None, at(5)),
        # left out: canceled, or delivered without a delivery time
        ("c", "canceled", at(1), None, None, None, None),
        ("d", "delivered", at(9), None, None, None, None),
        # delivered on the day of purchase: never open at midnight
        ("e", "shipped", at(1), None, None, at(1, "13:00:00"), None),
    )
    found = [tuple(r) for r in fulfilment_backlog(distinct_orders(rows)).orderBy("day").collect()]
    expected = [(1, 1, 1, 0, 0, 0), (2, 1, 0, 1, 0, 0), (3, 1, 0, 1, 0, 1), (4, 1, 0, 0, 1, 1), (5, 1, 0, 0, 1, 1), (6, 1, 1, 0, 0, 1)]
    assert found == [(dt.date(2018, 3, day), *counts) for day, *counts in expected]
    assert fulfilment_backlog(distinct_orders(rows.limit(0))).count() == 0


def reviews(spark, *rows):
    """Reviews from (id, order, creation date, message)."""
    return spark.createDataFrame([(i, o, 3, None, message, day, None) for i, o, day, message in rows], ORDER_REVIEWS)


def test_words_of_the_first_review_count_once_an_order(spark):
    late, early = (at(9), at(1, "00:00:00")), (at(2), at(5, "00:00:00"))
    bought = orders(spark, *[(o, "delivered", at(1), None, None, *when) for o, when in (("l", late), ("p", early), ("q", early), ("n", early))])
    written = reviews(
        spark, ("r1", "l", at(10), "Atrasou! ATRASOU, não"), ("r2", "l", at(11), "ignored"),
        ("r3", "p", at(3), "não2chegou"), ("r4", "q", at(3), "ok"), ("r5", "n", at(3), "10!"),
    )
    found = {r[0]: tuple(r)[1:] for r in late_review_words(comment_word_counts(bought, written)).collect()}
    assert found == {
        "atrasou": (1, 0, 100.0, 0.0, None), "não": (1, 1, 100.0, 50.0, 2.0),
        "chegou": (0, 1, 0.0, 50.0, 0.0), "ok": (0, 1, 0.0, 50.0, 0.0),
    }


def test_risk_depends_only_on_what_is_known_at_purchase(spark):
    past = [(f"p{k}", "delivered", at(1), None, None, at(8), at(20 if k % 2 else 4, "00:00:00")) for k in range(40)]

    def scores(status, delivered):
        new = [("short", status, at(1, month=7), None, None, delivered, at(4, month=7)), ("long", None, at(1, month=7), None, None, None, at(20, month=7))]
        located = distinct_orders(orders(spark, *past, *new)).selectExpr("*", "'SP' AS customer_state")
        features = order_features(located, spark.createDataFrame([], ORDER_LINES), spark.createDataFrame([], PRODUCTS))
        return {r[0]: tuple(r)[1:] for r in score_late_risk(fit_late_risk(features, at(1, month=6)), features, at(1, month=6)).collect()}

    first = scores("delivered", at(30, month=7))
    assert first["short"][0] > 0.8 > 0.2 > first["long"][0]
    assert (first["short"][1], first["long"][1]) == (True, None)
    # A delivery time before the cutoff, which runs backwards, changes nothing either.
    assert scores("shipped", at(1, month=2))["short"][0] == first["short"][0]


def test_risk_is_scored_after_the_session_observed_a_metric(spark):
    spark.range(1).observe(Observation(), F.count("*").alias("rows")).collect()
    rows = orders(spark, ("old", "delivered", at(1), None, None, at(8), at(4)), ("new", None, at(1, month=7), None, None, None, at(4, month=7)))
    located = distinct_orders(rows).selectExpr("*", "'SP' AS customer_state")
    features = order_features(located, spark.createDataFrame([], ORDER_LINES), spark.createDataFrame([], PRODUCTS))
    scored = score_late_risk(fit_late_risk(features, at(1, month=6)), features, at(1, month=6)).collect()
    assert [(r.order_id, 0 < r.late_probability < 1) for r in scored] == [("new", True)]


def test_refresh_replaces_and_adds_orders_or_leaves_the_master(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "master")
    none, buyers = spark.createDataFrame([], ORDER_REVIEWS), spark.createDataFrame([("c-a", "u", "1", "x", "SP")], BUYERS)
    updates.store_master(spark, path, orders(spark, ("a", "shipped", *[at(1)] * 5), ("b", "shipped", *[at(1)] * 5)), none, buyers)
    update = orders(spark, ("a", "delivered", *[at(2)] * 5), ("a", "delivered", *[at(2)] * 5), ("n", None, at(3), None, None, None, None))

    def master():
        return sorted(map(tuple, updates.stored_master(spark, path).collect()))

    before = master()
    with monkeypatch.context() as patched:
        def fail(*_):
            raise RuntimeError("stopped before the new master took effect")
        patched.setattr(updates, "_publish_months", fail)
        with pytest.raises(RuntimeError):
            updates.refresh_master(spark, path, update, none, buyers)
    assert master() == before
    changes = updates.refresh_master(spark, path, update, none, buyers).collect()
    assert {r.order_id: (r.order_status, r.customer_state, r.change) for r in changes} == {
        "a": ("delivered", "SP", "updated"), "b": ("shipped", None, "unchanged"), "n": (None, None, "added"),
    }
    after = master()
    updates.refresh_master(spark, path, update, none, buyers)
    assert master() == after and len(after) == 3


def test_refresh_writes_only_the_months_it_touches(spark, tmp_path):
    path = str(tmp_path / "master")
    none, buyers = spark.createDataFrame([], ORDER_REVIEWS), spark.createDataFrame([], BUYERS)
    bought = {"a": "2018-01-05 10:00:00", "b": "2018-02-05 10:00:00", "c": "2018-03-05 10:00:00", "d": None}

    def export(**purchases):
        return orders(spark, *((k, "created", when, None, None, None, None) for k, when in purchases.items()))

    updates.store_master(spark, path, export(**bought), none, buyers)
    before = updates.master_months(spark, path)
    assert set(before) == {"2018-01", "2018-02", "2018-03", "none"}
    moved = {"b": "2018-04-01 00:00:00", "e": "2018-01-31 00:00:00"}  # b leaves February, which is then empty
    changes = {r.order_id: r.change for r in updates.refresh_master(spark, path, export(**moved), none, buyers).collect()}
    assert changes == {"a": "unchanged", "b": "updated", "c": "unchanged", "d": "unchanged", "e": "added"}
    after = updates.master_months(spark, path)
    assert set(after) == {"2018-01", "2018-03", "2018-04", "none"}
    assert {k for k in after if after[k] == before.get(k)} == {"2018-03", "none"}
    assert {r.order_id for r in updates.stored_master(spark, path).collect()} == {"a", "b", "c", "d", "e"}
    updates.refresh_master(spark, path, export(), none, buyers)
    assert updates.master_months(spark, path) == after


def test_the_last_published_version_is_in_force(spark, tmp_path):
    path = str(tmp_path / "table")
    assert published(spark, path) is None
    for _ in range(3):
        version = new_version(path)
        publish(spark, path, version)
        assert published(spark, path) == version


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_reports_start_from_csv_exports(spark, tmp_path, ending):
    files = {
        "shop_orders": [
            "order_status,order_id,customer_id,order_purchase_timestamp,order_approved_at,order_delivered_carrier_date,order_delivered_customer_date,order_estimated_delivery_date",
            *['delivered,o1,c1,2018-03-01 10:00:00,,"NA",2018-03-09 10:00:00,2018-03-05 00:00:00'] * 2,
            "null,o2,c2,2018-02-30 10:00:00,,,,",
        ],
        "order_reviews": ["review_id,order_id,review_score,review_comment_message", 'r1,o1,x," two\r\nlines, ""quoted"" "'],
        "buyers": ["﻿customer_id,customer_zip_code_prefix,customer_state,customer_city", "c1,00123,SP,NA "],
        "order_lines": ["order_id,order_item_id,price", "o1,1,2.50"],
        "products": ["product_id", "p1"],
        "category_names": ["product_category_name,product_category_name_english", "a,b"],
    }
    for name, lines in files.items():
        (tmp_path / f"{name}.csv").write_bytes((ending.join(lines) + ending).encode())
    report = {(r[0], r[1]): tuple(r)[2:] for r in jobs.ingest_csv_exports(spark, str(tmp_path)).collect()}
    assert report["shop_orders", "order_status"] == (2, 1, 1, 9)
    assert report["shop_orders", "order_purchase_timestamp"] == (2, 1, 1, None)
    assert report["order_reviews", "review_score"] == (1, 1, 0, None)
    assert report["order_reviews", "review_comment_message"] == (1, 0, 1, len(' two\r\nlines, "quoted" '))
    assert report["buyers", "customer_zip_code_prefix"] == (1, 0, 1, 5)
    assert report["buyers", "customer_city"] == (1, 0, 1, 3)
    typed = jobs.typed_dir(spark, str(tmp_path))
    bad = {t: spark.read.parquet(f"{typed}/../quarantine/{t}").count() for t in ("shop_orders", "order_reviews", "buyers")}
    assert bad == {"shop_orders": 1, "order_reviews": 1, "buyers": 0}
    assert [(r.customer_state, r.late_orders) for r in jobs.state_late_ranking(spark, typed).collect()] == [("SP", 1)]


def test_outlines_are_read_with_their_extents(spark, tmp_path):
    ring = [[-46.5, -23.0], [-45.0, -22.5, 7.0], [-46.5, -23.0]]
    features = [
        {"type": "Feature", "id": "1", "properties": {"sigla": "SP"}, "geometry": {"coordinates": [[ring]], "type": "MultiPolygon"}},
        {"type": "Feature", "id": "2", "properties": {"sigla": None, "uf": "RJ"}, "geometry": {"type": "Point", "coordinates": [1, 2e1]}},
        {"type": "Feature", "id": "3", "properties": {"uf": "AM"}, "geometry": None},
        None,
        {"type": "Feature", "id": "4", "properties": {}, "geometry": {"type": "Polygon", "coordinates": []}},
    ]
    path = tmp_path / "states.geojson"
    path.write_text(json.dumps({"features": features, "type": "FeatureCollection"}, indent=2))
    found = {r.feature_id: r for r in jobs.load_state_outlines(spark, str(path)).collect()}
    assert {k: tuple(r)[1:3] + tuple(r)[4:] for k, r in found.items()} == {
        "1": ("SP", "MultiPolygon", 3, -46.5, -23.0, -45.0, -22.5),
        "2": (None, "Point", 1, 1.0, 20.0, 1.0, 20.0),
        "3": ("AM", None, 0, None, None, None, None),
        "4": ("", "Polygon", 0, None, None, None, None),
    }
    assert json.loads(found["1"].geometry) == features[0]["geometry"] and found["3"].geometry is None
