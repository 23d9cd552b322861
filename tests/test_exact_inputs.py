"""Reports on small tables with expected rows written by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from dispatchlens import jobs
from dispatchlens.functions.timestamps import is_invalid_timestamp, parse_timestamp
from dispatchlens.plans.master import attach_categories
from dispatchlens.plans.phases import dominant_phase_two
from dispatchlens.plans.profiling import orphan_order_lines
from dispatchlens.plans.states import city_scorecard, monthly_late_trend
from dispatchlens.sources.raw import bind_declared
from dispatchlens.streaming.queries import read_table_stream


@pytest.mark.parametrize("ending", ["\r", "\n", "\r\n"])
def test_a_final_line_break_makes_a_timestamp_invalid(spark, ending):
    df = spark.createDataFrame([("2018-01-10 00:00:00" + ending,)], "t string")
    assert tuple(df.select(parse_timestamp("t"), is_invalid_timestamp("t")).first()) == (None, True)


def test_stored_timestamps_keep_fractions_of_a_second(spark):
    stored = spark.sql("SELECT 'o' AS order_id, timestamp_ntz'2018-01-10 00:00:00.75' AS order_approved_at")
    row = bind_declared(stored, "shop_orders").select(parse_timestamp("order_approved_at"), is_invalid_timestamp("order_approved_at")).first()
    assert tuple(row) == (dt.datetime(2018, 1, 10, 0, 0, 0, 750_000), False)


def test_equal_one_decimal_deltas_blame_the_warehouse(spark):
    means = spark.createDataFrame(
        [("On Time", 1.1, 0.0), ("Super Late", 3.3, 2.2)], "delivery_status string, warehouse_days double, transit_days double"
    )
    row = dominant_phase_two(means).first()
    assert "arehouse" in row["phase"] and row["delta_days"] == 2.2


def delivered(spark, rows):
    return spark.createDataFrame(
        rows,
        "order_id string, order_purchase_timestamp timestamp_ntz, customer_state string, customer_city string, "
        "delivery_status string, delivery_delay_days int, review_score int",
    )


def test_orders_without_purchase_time_belong_to_no_month(spark):
    may = dt.datetime(2018, 5, 31, 23, 59, 59)
    rows = [("a", may, "SP", "x", "Late", 2, 4), ("b", may, "SP", "x", "On Time", -1, None), ("c", None, "SP", "x", "Late", 9, 1)]
    found = monthly_late_trend(delivered(spark, rows)).collect()
    assert [tuple(r) for r in found] == [("2018-05", 2, 1, 50.0, 0.5, 4.0)]


def test_city_names_lose_every_kind_of_white_space(spark):
    rows = [(str(k), None, "SP", city, "On Time", 0, 5) for k, city in enumerate(["Itu", "itu ", " ITU\t"])]
    assert [(r["city"], r["total_orders"]) for r in city_scorecard(delivered(spark, rows)).collect()] == [("itu", 3)]


def test_streams_read_only_their_own_table(spark, tmp_path):
    for name, n in (("shop_orders.parquet", 3), ("shop_orders.parquet_old", 5)):
        spark.range(n).selectExpr("cast(id as string) AS order_id").write.parquet(f"{tmp_path}/{name}")
    stream = read_table_stream(spark, f"{tmp_path}/shop_orders.parquet", "shop_orders")
    query = stream.writeStream.format("memory").queryName("own_table").option("checkpointLocation", f"{tmp_path}/c").start()
    query.processAllAvailable()
    query.stop()
    assert spark.table("own_table").count() == 3


def test_the_first_line_decides_the_category_however_many_products_are_frequent(spark):
    orders = spark.range(2000).selectExpr("cast(id as string) AS order_id")
    lines = spark.range(4000).selectExpr(
        "cast(id % 2000 as string) AS order_id", "id div 2000 + 1 AS order_item_id",
        "concat('p', (id % 2000) % 100 + 100 * (id div 2000)) AS product_id",
    )
    products = spark.range(150).selectExpr("concat('p', id) AS product_id", "concat('c', id % 3) AS product_category_name")
    names = spark.createDataFrame([("c0", "toys"), ("c1", "books"), ("c0", "toys")], "product_category_name string, product_category_name_english string")
    found = attach_categories(orders, lines.union(lines), products, names)
    got = {r["order_id"]: r["product_category_name_english"] for r in found.collect()}
    assert got == {str(k): ["Toys", "Books", "Unknown"][k % 100 % 3] for k in range(2000)} and found.count() == 2000
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Range (0, 4000") == 2  # once per side of the union


def test_preview_shows_the_first_orders_once(spark, tmp_path):
    for name, schema in (("order_reviews", "order_id string, review_id string"), ("buyers", "customer_id string")):
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    ids = [f"o{k}" for k in (7, 3, 3, 9, 1, 5, 8)]
    spark.createDataFrame([(i, "c") for i in ids], "order_id string, customer_id string").write.parquet(f"{tmp_path}/shop_orders.parquet")
    assert [r["order_id"] for r in jobs.preview_rows(spark, str(tmp_path)).collect()] == ["o1", "o3", "o5", "o7", "o8"]


ORPHANS = [("gone", 1), ("gone", 2), ("gone", None), ("gone too", 3), (None, 1), (None, 2), (None, None)]


@pytest.mark.parametrize("threshold", ["-1", "10m"])
@pytest.mark.parametrize("orders,lines,expected", [
    (["a", "a", "b", None], [("a", 1), ("a", 2), ("b", 2), ("b", None), *ORPHANS], ORPHANS),
    (["a"], [("a", 1), ("gone", 1)], [("gone", 1)]),
    (["a"], [("a", 2), ("gone", 2)], [("gone", 2)]),
    ([], ORPHANS, ORPHANS),
    (["a"], [], []),
])
def test_orphan_lines_with_missing_and_repeated_keys(spark, threshold, orders, lines, expected):
    """Each line is given three times; a line without an order_id belongs to no order."""
    shop_orders = spark.createDataFrame([(o,) for o in orders], "order_id string")
    order_lines = spark.createDataFrame(
        [(o, i, f"p{i}", 1.5) for o, i in lines] * 3, "order_id string, order_item_id bigint, product_id string, price double"
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    try:
        found = orphan_order_lines(order_lines, shop_orders)
        rows = [tuple(r) for r in found.collect()]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert found.columns == ["order_id", "order_item_id", "product_id", "price"]
    assert sorted(rows, key=str) == sorted([(o, i, f"p{i}", 1.5) for o, i in expected], key=str)
