"""The order master and the tables derived from it.

``build_master``        one row per order: order columns with parsed
                        timestamps, the score of its earliest review and its
                        buyer's state and city.
``build_delivered``     orders that reached the buyer, with whole days late
                        and an On Time / Late / Super Late class.
``build_delivered_cat`` delivered orders with the product and cleaned English
                        category label of their first order line.
``build_phases``        per delivered order, days in payment processing,
                        warehouse and transit; negative phases dropped.

Plan shape: orders are deduplicated on ``order_id`` and the earliest review
is an aggregate on ``order_id``, so both sides of the review join arrive
hash-partitioned on the same key and the join needs no further exchange;
the first-line category is attached on the same partitioning, and the buyer
join on ``customer_id`` comes last.  Every raw table that may hold repeated
rows passes a map-side partial aggregate before its first shuffle, so a
large group of identical copies is collapsed where it is read.  Buyers and
products grow with the orders and are joined with shuffle joins; adaptive
execution splits a product that a large share of the orders has.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispatchlens.functions.delivery import classify_delay, delay_days, seconds_to_days
from dispatchlens.functions.labels import PHASE_COLUMNS, category_label
from dispatchlens.functions.timestamps import elapsed_seconds, parse_timestamp
from dispatchlens.operators.dedup import earliest_review
from dispatchlens.operators.filters import delivered_filter, drop_incomplete, valid_phase_filter
from dispatchlens.operators.joins import translate_categories

# The five stage timestamps of an order, in stage order.
ORDER_TIMESTAMPS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

MASTER_COLUMNS = (
    "order_id",
    "customer_id",
    "order_status",
    *ORDER_TIMESTAMPS,
    "review_score",
    "customer_state",
    "customer_city",
)

DELIVERED_COLUMNS = (*MASTER_COLUMNS, "delivery_delay_days", "delivery_status")

DELIVERED_CAT_COLUMNS = (*DELIVERED_COLUMNS, "product_id", "product_category_name_english")

# Stage timestamps that bound the three fulfilment phases.
PHASE_TIMESTAMPS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
)

PHASES_OUTPUT = (
    "order_id",
    "customer_state",
    "customer_city",
    "order_purchase_timestamp",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
    "delivery_status",
    "delivery_delay_days",
    "review_score",
    *PHASE_COLUMNS,
)


def distinct_orders(shop_orders: DataFrame) -> DataFrame:
    """One row per order_id with its timestamps parsed to ``timestamp_ntz``.

    Rows sharing an order_id are identical copies, so keeping any one of them
    is exact; deduplicating on the key alone hashes one column, not eight.
    """
    return shop_orders.dropDuplicates(["order_id"]).select(
        "order_id",
        "customer_id",
        "order_status",
        *[parse_timestamp(c).alias(c) for c in ORDER_TIMESTAMPS],
    )


def distinct_buyers(buyers: DataFrame) -> DataFrame:
    """One row per customer_id (repeated rows are identical copies)."""
    return buyers.select("customer_id", "customer_state", "customer_city").dropDuplicates(
        ["customer_id"]
    )


def as_is(df: DataFrame) -> DataFrame:
    return df


def orders_with_review(
    shop_orders: DataFrame, order_reviews: DataFrame, counted: Callable[[DataFrame], DataFrame] = as_is
) -> DataFrame:
    """Distinct orders with the score of their earliest review (null when none).

    Both inputs are reduced per ``order_id`` before the join, so the result
    stays hash-partitioned on ``order_id``: further order-level joins (such
    as the order's category) add no exchange on this side.  ``counted`` may
    observe the distinct orders on their way.
    """
    reviews = earliest_review(order_reviews).select("order_id", "review_score")
    return counted(distinct_orders(shop_orders)).join(reviews, "order_id", "left")


def with_buyer_location(orders: DataFrame, buyers: DataFrame) -> DataFrame:
    """Add the buyer's ``customer_state`` and ``customer_city`` (null without a buyer record)."""
    return orders.join(distinct_buyers(buyers), "customer_id", "left")


def build_master(
    shop_orders: DataFrame, order_reviews: DataFrame, buyers: DataFrame, counted: Callable[[DataFrame], DataFrame] = as_is
) -> DataFrame:
    """One row per distinct order with its first review's score and buyer location."""
    return with_buyer_location(orders_with_review(shop_orders, order_reviews, counted), buyers).select(
        *MASTER_COLUMNS
    )


def _present(df: DataFrame, cols) -> list[str]:
    have = set(df.columns)
    return [c for c in cols if c in have]


def _present_after_delay(df: DataFrame) -> list[str]:
    have = set(df.columns) | {"delivery_delay_days", "delivery_status"}
    return [c for c in DELIVERED_COLUMNS if c in have]


def add_delay(df: DataFrame) -> DataFrame:
    """Add ``delivery_delay_days`` and ``delivery_status``."""
    days = delay_days("order_delivered_customer_date", "order_estimated_delivery_date")
    return df.withColumn("delivery_delay_days", days).withColumn(
        "delivery_status", classify_delay("delivery_delay_days")
    )


def build_delivered(master: DataFrame) -> DataFrame:
    """Orders that reached the buyer, with delay in whole days and class.

    Works on the full master and on order-level frames without the buyer
    columns (reports that never read state or city skip the buyer join).
    """
    return add_delay(delivered_filter(master)).select(*_present_after_delay(master))


def first_products(order_lines: DataFrame) -> DataFrame:
    """``order_id`` and the ``product_id`` of each order's first line.

    A partial aggregate reduces the lines, copies included, before they move.
    """
    first = F.min(F.struct("order_item_id", "product_id"))
    return order_lines.groupBy("order_id").agg(first["product_id"].alias("product_id"))


def attach_categories(
    orders: DataFrame, order_lines: DataFrame, products: DataFrame, category_names: DataFrame
) -> DataFrame:
    """Add ``product_id`` and the cleaned category label of each order's first line.

    Lines are reduced to one per order and matched to the given orders before
    any product is looked up, so lines of other orders never meet the
    catalogue.  Adaptive execution splits a product that many orders share.
    Orders without a line, product, category or translation are labelled
    'Unknown'.
    """
    catalogue = translate_categories(
        products.select("product_id", "product_category_name"), category_names
    ).select("product_id", "product_category_name_english")
    return (
        orders.join(first_products(order_lines), "order_id", "left")
        .join(catalogue, "product_id", "left")
        .withColumn("product_category_name_english", category_label("product_category_name_english"))
    )


def build_delivered_cat(
    delivered: DataFrame,
    order_lines: DataFrame,
    products: DataFrame,
    category_names: DataFrame,
) -> DataFrame:
    """Delivered orders with the cleaned category label of their first line."""
    return attach_categories(delivered, order_lines, products, category_names).select(
        *DELIVERED_CAT_COLUMNS
    )


def delivered_cat_from_sources(
    shop_orders: DataFrame,
    order_reviews: DataFrame,
    buyers: DataFrame,
    order_lines: DataFrame,
    products: DataFrame,
    category_names: DataFrame,
    counted: Callable[[DataFrame], DataFrame] = as_is,
) -> DataFrame:
    """``build_delivered_cat`` straight from the raw tables, with one shuffle fewer.

    The category (an ``order_id`` join) is attached while the delivered
    orders are still partitioned on ``order_id``; the buyer location (a
    ``customer_id`` join) comes last.  Outer joins are never reordered by the
    optimizer, so the order is chosen here.  Same rows as
    ``build_delivered_cat(build_delivered(build_master(...)), ...)``.
    """
    delivered = counted(build_delivered(orders_with_review(shop_orders, order_reviews)))
    with_cat = attach_categories(delivered, order_lines, products, category_names)
    return with_buyer_location(with_cat, buyers).select(*DELIVERED_CAT_COLUMNS)


def phase_seconds(delivered: DataFrame) -> DataFrame:
    """Delivered orders with all four stage timestamps and three phase lengths in seconds."""
    complete = drop_incomplete(delivered, PHASE_TIMESTAMPS)
    return complete.select(
        "*",
        elapsed_seconds("order_purchase_timestamp", "order_approved_at").alias("processing_seconds"),
        elapsed_seconds("order_approved_at", "order_delivered_carrier_date").alias("warehouse_seconds"),
        elapsed_seconds("order_delivered_carrier_date", "order_delivered_customer_date").alias(
            "transit_seconds"
        ),
    )


# Phase lengths in seconds, in phase order.
SECONDS_COLUMNS = ("processing_seconds", "warehouse_seconds", "transit_seconds")


def with_phase_days(df: DataFrame) -> DataFrame:
    """Add the three phase lengths as fractional days."""
    return df.select(
        "*",
        *[seconds_to_days(s).alias(d) for s, d in zip(SECONDS_COLUMNS, PHASE_COLUMNS)],
    )


def build_phases(delivered: DataFrame, keep_seconds: bool = False) -> DataFrame:
    """Per delivered order, days in processing, warehouse and transit.

    Orders missing any stage timestamp are dropped, and so is the whole order
    when any phase is negative; a phase of exactly 0 is kept.  With
    ``keep_seconds`` the exact lengths in seconds are kept as well, for
    aggregates that must not depend on summation order.
    """
    valid = valid_phase_filter(phase_seconds(delivered), SECONDS_COLUMNS)
    out = with_phase_days(valid)
    cols = _present(out, PHASES_OUTPUT) + (list(SECONDS_COLUMNS) if keep_seconds else [])
    return out.select(*cols)


def negative_phases(delivered: DataFrame) -> DataFrame:
    """Complete-timestamp delivered orders with a phase that runs backwards."""
    secs = phase_seconds(delivered)
    backwards = F.lit(False)
    for c in SECONDS_COLUMNS:
        backwards = backwards | (F.col(c) < 0)
    return with_phase_days(secs.where(backwards)).select("order_id", *PHASE_COLUMNS)


# --- Reference SQL (DuckDB) ------------------------------------------------------
# The same tables stated independently in SQL over the raw tables registered
# as views under their own names; the tests compare each job with it.


def sql_timestamp(col: str) -> str:
    """DuckDB expression parsing timestamp text as the jobs do (null when invalid)."""
    return (
        f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')"
        f" AND substr({col}, 1, 4) <> '0000' THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') END"
    )


def sql_seconds(start: str, end: str) -> str:
    """DuckDB whole seconds from ``start`` to ``end``."""
    return f"((epoch_us({end}) - epoch_us({start})) // 1000000)"


def sql_category_label(col: str) -> str:
    """DuckDB form of the category label cleaning."""
    runs = f"regexp_extract_all(replace({col}, '_', ' '), '(\\p{{L}}+|\\P{{L}}+)')"
    fix = "lambda x: CASE WHEN regexp_matches(x, '^\\p{L}') THEN upper(x[1]) || lower(x[2:]) ELSE x END"
    return f"CASE WHEN {col} IS NULL THEN 'Unknown' ELSE array_to_string(list_transform({runs}, {fix}), '') END"


MASTER_CTES = f"""
raw_orders AS (SELECT DISTINCT * FROM shop_orders),
typed_orders AS (
  SELECT order_id, customer_id, order_status,
         {sql_timestamp('order_purchase_timestamp')} AS order_purchase_timestamp,
         {sql_timestamp('order_approved_at')} AS order_approved_at,
         {sql_timestamp('order_delivered_carrier_date')} AS order_delivered_carrier_date,
         {sql_timestamp('order_delivered_customer_date')} AS order_delivered_customer_date,
         {sql_timestamp('order_estimated_delivery_date')} AS order_estimated_delivery_date
  FROM raw_orders),
review_rank AS (
  SELECT order_id, review_score,
         row_number() OVER (PARTITION BY order_id
                            ORDER BY {sql_timestamp('review_creation_date')} ASC NULLS LAST, review_id ASC) AS rn
  FROM order_reviews),
first_review AS (SELECT order_id, review_score FROM review_rank WHERE rn = 1),
buyer AS (SELECT DISTINCT customer_id, customer_state, customer_city FROM buyers),
master AS (
  SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp, o.order_approved_at,
         o.order_delivered_carrier_date, o.order_delivered_customer_date, o.order_estimated_delivery_date,
         CAST(r.review_score AS INTEGER) AS review_score, b.customer_state, b.customer_city
  FROM typed_orders o
  LEFT JOIN first_review r ON r.order_id = o.order_id
  LEFT JOIN buyer b ON b.customer_id = o.customer_id)
"""

DELIVERED_CTES = MASTER_CTES + f""",
delivered_days AS (
  SELECT *,
         CAST(floor({sql_seconds('order_estimated_delivery_date', 'order_delivered_customer_date')} / 86400.0)
              AS BIGINT) AS delivery_delay_days
  FROM master
  WHERE order_delivered_customer_date IS NOT NULL
    AND (order_status IS NULL OR order_status NOT IN ('canceled', 'unavailable'))),
delivered AS (
  SELECT *, CASE WHEN delivery_delay_days <= 0 THEN 'On Time'
                 WHEN delivery_delay_days <= 5 THEN 'Late'
                 ELSE 'Super Late' END AS delivery_status
  FROM delivered_days)
"""

DELIVERED_CAT_CTES = DELIVERED_CTES + f""",
line_rank AS (
  SELECT order_id, product_id, row_number() OVER (PARTITION BY order_id ORDER BY order_item_id) AS rn
  FROM (SELECT DISTINCT order_id, order_item_id, product_id FROM order_lines)),
first_line AS (SELECT order_id, product_id FROM line_rank WHERE rn = 1),
names AS (SELECT DISTINCT product_category_name, product_category_name_english FROM category_names),
product_en AS (
  SELECT p.product_id, n.product_category_name_english AS en
  FROM products p LEFT JOIN names n ON n.product_category_name = p.product_category_name),
delivered_cat AS (
  SELECT d.*, l.product_id, {sql_category_label('pe.en')} AS product_category_name_english
  FROM delivered d
  LEFT JOIN first_line l ON l.order_id = d.order_id
  LEFT JOIN product_en pe ON pe.product_id = l.product_id)
"""

PHASES_CTES = DELIVERED_CTES + f""",
phase_secs AS (
  SELECT *,
         {sql_seconds('order_purchase_timestamp', 'order_approved_at')} AS processing_seconds,
         {sql_seconds('order_approved_at', 'order_delivered_carrier_date')} AS warehouse_seconds,
         {sql_seconds('order_delivered_carrier_date', 'order_delivered_customer_date')} AS transit_seconds
  FROM delivered
  WHERE order_purchase_timestamp IS NOT NULL AND order_approved_at IS NOT NULL
    AND order_delivered_carrier_date IS NOT NULL AND order_delivered_customer_date IS NOT NULL),
phases AS (
  SELECT *,
         CAST(processing_seconds AS DOUBLE) / 86400.0 AS processing_days,
         CAST(warehouse_seconds AS DOUBLE) / 86400.0 AS warehouse_days,
         CAST(transit_seconds AS DOUBLE) / 86400.0 AS transit_days
  FROM phase_secs
  WHERE processing_seconds >= 0 AND warehouse_seconds >= 0 AND transit_seconds >= 0)
"""

BUILD_MASTER_SQL = f"WITH {MASTER_CTES} SELECT * FROM master"

BUILD_DELIVERED_SQL = f"WITH {DELIVERED_CTES} SELECT * FROM delivered"

BUILD_DELIVERED_CAT_SQL = f"WITH {DELIVERED_CAT_CTES} SELECT * FROM delivered_cat"

BUILD_PHASES_SQL = f"""WITH {PHASES_CTES}
SELECT order_id, customer_state, customer_city, order_purchase_timestamp, order_delivered_customer_date,
       order_estimated_delivery_date, delivery_status, delivery_delay_days, review_score,
       processing_days, warehouse_days, transit_days
FROM phases"""

NEGATIVE_PHASE_ORDERS_SQL = f"""WITH {PHASES_CTES}
SELECT order_id,
       CAST(processing_seconds AS DOUBLE) / 86400.0 AS processing_days,
       CAST(warehouse_seconds AS DOUBLE) / 86400.0 AS warehouse_days,
       CAST(transit_seconds AS DOUBLE) / 86400.0 AS transit_days
FROM phase_secs
WHERE processing_seconds < 0 OR warehouse_seconds < 0 OR transit_seconds < 0"""

EXCLUDED_ORDERS_SQL = f"""WITH {MASTER_CTES}
SELECT order_id, order_status, order_purchase_timestamp, order_delivered_customer_date, customer_state
FROM master
WHERE order_status IN ('canceled', 'unavailable') OR order_delivered_customer_date IS NULL"""
