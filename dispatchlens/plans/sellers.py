"""Who hands over late, and which promises are kept.

``seller_scorecard`` brings the warehouse phase down to the seller: the
order lines carry each seller's deadline to hand the goods to the carrier
(``shipping_limit_date``), so an order whose carrier handover came after the
deadline was late on the seller's side, whatever happened in transit.

``promise_window_scorecard`` groups orders by how long the promised
delivery window was, to show whether long promises are kept more often than
short ones.

``freight_by_delivery_class`` compares what buyers paid for shipping across
the delivery classes, to show whether paid freight buys punctuality.

``repeat_buyer_late_exposure`` follows persons with several delivered
orders: how many were let down by a late delivery, and how their scores
before, at and after the first late delivery compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlens.functions.delivery import SECONDS_PER_DAY, is_late
from dispatchlens.functions.numeric import percentage
from dispatchlens.functions.timestamps import elapsed_seconds, parse_timestamp
from dispatchlens.operators.joins import complete_statuses
from dispatchlens.plans.master import DELIVERED_CTES as _DELIVERED
from dispatchlens.plans.master import sql_seconds, sql_timestamp
from dispatchlens.plans.states import sql_pct


def seller_orders(order_lines: DataFrame, delivered: DataFrame) -> DataFrame:
    """One row per (seller, delivered order) with the seller's earliest deadline.

    The lines are first reduced per (order, seller) with a map-side partial
    aggregate, so repeated copies of a line never travel together to one
    task; the much smaller result is then joined to the delivered orders.
    """
    deadlines = (
        order_lines.groupBy("order_id", "seller_id")
        .agg(F.min(parse_timestamp("shipping_limit_date")).alias("deadline"))
    )
    orders = delivered.select(
        "order_id",
        F.col("order_delivered_carrier_date").alias("handover"),
        "delivery_status",
        "review_score",
    )
    return deadlines.join(orders, "order_id", "inner")


def seller_scorecard(order_lines: DataFrame, delivered: DataFrame) -> DataFrame:
    """Per seller: delivered orders, late share, late carrier handovers, mean score.

    ``late_handovers`` counts orders handed to the carrier after the
    seller's earliest shipping deadline in that order; ``pct_late_handover``
    is taken over the orders where both times are known.  Unrounded.
    """
    per_order = seller_orders(order_lines, delivered)
    known = F.col("handover").isNotNull() & F.col("deadline").isNotNull()
    return (
        per_order.groupBy("seller_id")
        .agg(
            F.count(F.lit(1)).alias("n_orders"),
            F.count_if(is_late("delivery_status")).alias("late_orders"),
            F.count_if(known).alias("_known"),
            F.count_if(known & (F.col("handover") > F.col("deadline"))).alias("late_handovers"),
            F.avg("review_score").alias("avg_review"),
        )
        .select(
            "seller_id",
            "n_orders",
            "late_orders",
            percentage("late_orders", "n_orders").alias("pct_late"),
            "late_handovers",
            percentage("late_handovers", "_known").alias("pct_late_handover"),
            "avg_review",
        )
    )


def promise_window_scorecard(delivered: DataFrame) -> DataFrame:
    """Late share, mean delay and mean score per promised window in whole weeks.

    ``promised_days`` is the floor of the days from purchase to the promised
    date; ``promise_week`` = floor(promised_days / 7), so week 2 holds
    promises of 14 to 20 days.  Orders without a promised date are left out.
    """
    seconds = elapsed_seconds("order_purchase_timestamp", "order_estimated_delivery_date")
    days = F.floor(seconds / F.lit(SECONDS_PER_DAY))
    return (
        delivered.withColumn("promise_week", F.floor(days / F.lit(7)).cast("bigint"))
        .where(F.col("promise_week").isNotNull())
        .groupBy("promise_week")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.count_if(is_late("delivery_status")).alias("late_orders"),
            F.avg("delivery_delay_days").alias("avg_delay_days"),
            F.avg("review_score").alias("avg_review"),
        )
        .select(
            "promise_week",
            (F.col("promise_week") * 7).alias("min_promised_days"),
            "total_orders",
            "late_orders",
            percentage("late_orders", "total_orders").alias("pct_late"),
            "avg_delay_days",
            "avg_review",
        )
        .orderBy("promise_week")
    )


def order_payments(order_lines: DataFrame) -> DataFrame:
    """Per order: number of distinct lines, total item price and total freight.

    Identical repeated lines count once.  Both steps are aggregates with a
    map-side partial stage, so a large group of repeated lines is collapsed
    before it is shuffled; the result comes out partitioned on ``order_id``
    for the join with the delivered orders.
    """
    per_line = order_lines.groupBy("order_id", "order_item_id").agg(
        F.first("price").alias("price"), F.first("freight_value").alias("freight_value")
    )
    return per_line.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("price").alias("order_price"),
        F.sum("freight_value").alias("order_freight"),
    )


def freight_by_delivery_class(spark: SparkSession, order_lines: DataFrame, delivered: DataFrame) -> DataFrame:
    """Per delivery class: orders with lines, mean freight and price per order, freight share.

    ``freight_share`` is total freight / (total price + total freight) * 100
    over the class.  Always three rows; a class without orders has 0 orders
    and null measures.  Unrounded.
    """
    paid = delivered.select("order_id", "delivery_status").join(order_payments(order_lines), "order_id", "inner")
    stats = paid.groupBy("delivery_status").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.avg("order_freight").alias("avg_freight"),
        F.avg("order_price").alias("avg_price"),
        F.sum("order_freight").alias("_freight"),
        F.sum("order_price").alias("_price"),
    )
    return complete_statuses(spark, stats).select(
        "delivery_status",
        F.coalesce("n_orders", F.lit(0).cast("bigint")).alias("n_orders"),
        "avg_freight",
        "avg_price",
        percentage("_freight", F.col("_price") + F.col("_freight")).alias("freight_share"),
    )


def repeat_buyer_late_exposure(delivered: DataFrame, buyers: DataFrame) -> DataFrame:
    """One row: repeat buyers, those let down by a late delivery, and their scores around it.

    A person is a ``customer_unique_id`` (orders without a buyer record are
    left out); repeat buyers have at least two delivered orders.  For each
    repeat buyer the first late delivery is the earliest purchase among their
    Late or Super Late orders.  ``avg_score_before``, ``avg_score_at`` and
    ``avg_score_after`` are the mean scores of the orders purchased before,
    at and after that time, over all repeat buyers with a late delivery.

    Persons are counted from the per-person figures; only the orders of those
    who had a late delivery are read again for the scores.
    """
    persons = buyers.select("customer_id", "customer_unique_id").dropDuplicates(["customer_id"])
    orders = delivered.select(
        "order_id", "customer_id", "order_purchase_timestamp", "delivery_status", "review_score"
    ).join(persons, "customer_id", "inner")
    late = is_late("delivery_status")
    per_person = (
        orders.groupBy("customer_unique_id")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.min(F.when(late, F.col("order_purchase_timestamp"))).alias("_first_late"),
        )
        .where(F.col("_n") >= 2)
    )
    counts = per_person.agg(
        F.count(F.lit(1)).alias("repeat_buyers"), F.count("_first_late").alias("let_down_buyers")
    )
    ts, first = F.col("order_purchase_timestamp"), F.col("_first_late")
    score = F.col("review_score")
    scores = orders.join(per_person.where(first.isNotNull()), "customer_unique_id").agg(
        F.avg(F.when(ts < first, score)).alias("avg_score_before"),
        F.avg(F.when(ts == first, score)).alias("avg_score_at"),
        F.avg(F.when(ts > first, score)).alias("avg_score_after"),
    )
    both = counts.unionByName(scores, allowMissingColumns=True)
    return both.agg(*[F.max(c).alias(c) for c in both.columns])


# --- Reference SQL (DuckDB) ------------------------------------------------------

SELLER_SCORECARD_SQL = f"""WITH {_DELIVERED},
per_order AS (
  SELECT l.seller_id, l.order_id, min({sql_timestamp('l.shipping_limit_date')}) AS deadline,
         any_value(d.order_delivered_carrier_date) AS handover, any_value(d.delivery_status) AS delivery_status,
         any_value(d.review_score) AS review_score
  FROM order_lines l JOIN delivered d ON d.order_id = l.order_id
  GROUP BY l.seller_id, l.order_id)
SELECT seller_id, count(*) AS n_orders,
       count(*) FILTER (WHERE delivery_status IN ('Late', 'Super Late')) AS late_orders,
       {sql_pct("count(*) FILTER (WHERE delivery_status IN ('Late', 'Super Late'))", 'count(*)')} AS pct_late,
       count(*) FILTER (WHERE handover IS NOT NULL AND deadline IS NOT NULL AND handover > deadline) AS late_handovers,
       {sql_pct("count(*) FILTER (WHERE handover IS NOT NULL AND deadline IS NOT NULL AND handover > deadline)",
                "count(*) FILTER (WHERE handover IS NOT NULL AND deadline IS NOT NULL)")} AS pct_late_handover,
       avg(review_score) AS avg_review
FROM per_order GROUP BY seller_id"""

PROMISE_WINDOW_SCORECARD_SQL = f"""WITH {_DELIVERED},
w AS (
  SELECT CAST(floor(floor({sql_seconds('order_purchase_timestamp', 'order_estimated_delivery_date')} / 86400.0) / 7.0)
              AS BIGINT) AS promise_week, *
  FROM delivered)
SELECT promise_week, promise_week * 7 AS min_promised_days, count(*) AS total_orders,
       count(*) FILTER (WHERE delivery_status IN ('Late', 'Super Late')) AS late_orders,
       {sql_pct("count(*) FILTER (WHERE delivery_status IN ('Late', 'Super Late'))", 'count(*)')} AS pct_late,
       avg(delivery_delay_days) AS avg_delay_days, avg(review_score) AS avg_review
FROM w WHERE promise_week IS NOT NULL GROUP BY promise_week"""

FREIGHT_BY_DELIVERY_CLASS_SQL = f"""WITH {_DELIVERED},
lines AS (SELECT DISTINCT order_id, order_item_id, price, freight_value FROM order_lines),
paid AS (
  SELECT d.delivery_status, sum(l.price) AS order_price, sum(l.freight_value) AS order_freight
  FROM lines l JOIN delivered d ON d.order_id = l.order_id
  GROUP BY d.order_id, d.delivery_status),
agg AS (
  SELECT delivery_status, count(*) AS n_orders, avg(order_freight) AS avg_freight, avg(order_price) AS avg_price,
         sum(order_freight) AS f, sum(order_price) AS p
  FROM paid GROUP BY delivery_status)
SELECT st.delivery_status, coalesce(a.n_orders, 0) AS n_orders, a.avg_freight, a.avg_price,
       {sql_pct('a.f', 'a.p + a.f')} AS freight_share
FROM (VALUES ('On Time', 1), ('Late', 2), ('Super Late', 3)) AS st(delivery_status, status_rank)
LEFT JOIN agg a ON a.delivery_status = st.delivery_status"""

REPEAT_BUYER_LATE_EXPOSURE_SQL = f"""WITH {_DELIVERED},
persons AS (SELECT DISTINCT customer_id, customer_unique_id FROM buyers),
o AS (
  SELECT d.order_id, p.customer_unique_id AS person, d.order_purchase_timestamp AS ts,
         d.delivery_status IN ('Late', 'Super Late') AS late, d.review_score
  FROM delivered d JOIN persons p ON p.customer_id = d.customer_id),
pp AS (
  SELECT person, min(ts) FILTER (WHERE late) AS first_late
  FROM o GROUP BY person HAVING count(*) >= 2),
r AS (SELECT o.*, pp.first_late FROM o JOIN pp ON pp.person = o.person)
SELECT count(DISTINCT person) AS repeat_buyers,
       count(DISTINCT person) FILTER (WHERE first_late IS NOT NULL) AS let_down_buyers,
       avg(review_score) FILTER (WHERE ts < first_late) AS avg_score_before,
       avg(review_score) FILTER (WHERE ts = first_late) AS avg_score_at,
       avg(review_score) FILTER (WHERE ts > first_late) AS avg_score_after
FROM r"""
