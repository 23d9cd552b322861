"""What to promise, and what is still waiting.

``promise_by_state``    the shortest delivery promise a given share of each
                        state's orders would have met.
``fulfilment_backlog``  per calendar day, the orders waiting in each phase and
                        those past their promised date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dispatchlens.operators.filters import EXCLUDED_STATUSES
from dispatchlens.plans.master import DELIVERED_CTES, MASTER_CTES


def promise_by_state(delivered: DataFrame, target: float = 95) -> DataFrame:
    """The shortest promise, in calendar days, that ``target`` percent of a state's orders would have met.

    Orders are first counted per state and number of days taken; the running
    share is then read off that small table, so no state is sorted as a whole.
    """
    purchased = F.to_date("order_purchase_timestamp")
    taken = F.date_diff(F.to_date("order_delivered_customer_date"), purchased)
    promised = F.date_diff(F.to_date("order_estimated_delivery_date"), purchased)
    by_days = (
        delivered.where("customer_state is not null and order_purchase_timestamp is not null")
        .groupBy("customer_state", taken.alias("days"))
        .agg(
            F.count("*").alias("orders"),
            F.count_if(F.col("delivery_status") == "On Time").alias("on_time"),
            F.sum(promised).alias("promised"),
            F.count(promised).alias("with_promise"),
        )
    )
    state = Window.partitionBy("customer_state")
    running = F.sum("orders").over(state.orderBy("days"))
    enough = running * 100 >= F.sum("orders").over(state) * F.lit(target)
    total = F.sum("orders")
    return (
        by_days.withColumn("enough", enough)
        .groupBy("customer_state")
        .agg(
            total.alias("total_orders"),
            F.min(F.when(F.col("enough"), F.col("days"))).cast("bigint").alias("needed_days"),
            F.try_divide(F.sum("promised"), F.sum("with_promise")).alias("promised_days"),
            (F.sum("on_time") / total * 100).alias("pct_on_time"),
        )
    )


# The figures of the backlog, each the number of orders inside an interval of days.
BACKLOG_COLUMNS = ("open_orders", "awaiting_approval", "in_warehouse", "in_transit", "overdue")


def _changes(counter: str, start: Column, end: Column) -> Column:
    """+1 on the first day an order counts for ``counter`` and -1 on the first day it no longer does.

    An interval without a start, or ending where it starts, changes nothing;
    one without an end stays open.
    """
    counts = start.isNotNull() & (end.isNull() | (start < end))

    def change(day: Column, by: int) -> Column:
        return F.struct(day.alias("day"), F.lit(counter).alias("counter"), F.lit(by).alias("change"))

    return F.array(F.when(counts, change(start, 1)), F.when(counts & end.isNotNull(), change(end, -1)))


def fulfilment_backlog(orders: DataFrame) -> DataFrame:
    """Orders waiting in each phase at the end of every day, and those a day or more past their promise.

    Each order contributes a few changes (entering and leaving a phase), which
    are summed per day; running totals over the days give the backlog.  So the
    work grows with the orders and not with the days they stay open, and the
    final window sees one row per day.
    """
    delivered = F.col("order_delivered_customer_date")
    status = F.coalesce("order_status", F.lit(""))
    counted = orders.where(
        F.col("order_purchase_timestamp").isNotNull()
        & ~status.isin(*EXCLUDED_STATUSES)
        & ~((status == "delivered") & delivered.isNull())
    )
    bought, done = F.to_date("order_purchase_timestamp"), F.to_date(delivered)
    # greatest() skips nulls, so a step that has not happened is tested first.
    approved, carried, estimate = (
        F.col(c) for c in ("order_approved_at", "order_delivered_carrier_date", "order_estimated_delivery_date")
    )
    approval = F.when(approved.isNotNull(), F.greatest(bought, F.to_date(approved)))
    transit = F.when(carried.isNotNull(), F.greatest(bought, F.to_date(carried)))
    # The first midnight 24 hours or more after the estimate ends this day.
    broken = F.date_add(F.to_date(estimate - F.expr("interval 1 microsecond")), 1)
    late = F.when(estimate.isNotNull(), F.greatest(bought, broken))
    purchase = F.struct(bought.alias("day"), F.lit("purchases").alias("counter"), F.lit(1).alias("change"))
    changes = F.concat(
        F.array(purchase),
        _changes("open_orders", bought, done),
        _changes("in_warehouse", approval, F.least(transit, done)),
        _changes("in_transit", transit, done),
        _changes("overdue", late, done),
    )
    per_day = (
        counted.select(F.inline(F.array_compact(changes)))
        .groupBy("day")
        .pivot("counter", ["purchases", "open_orders", "in_warehouse", "in_transit", "overdue"])
        .agg(F.sum("change"))
        .na.fill(0)
    )
    days = Window.orderBy("day")
    last = F.max(F.when(F.col("purchases") > 0, F.col("day"))).over(Window.partitionBy())
    totals = per_day.select(
        "day",
        F.least(F.date_sub(F.lead("day").over(days), 1), last).alias("until"),
        last.alias("last"),
        *[F.sum(c).over(days).alias(c) for c in BACKLOG_COLUMNS if c != "awaiting_approval"],
    )
    waiting = F.col("open_orders") - F.col("in_warehouse") - F.col("in_transit")
    return (
        totals.where("day <= last")
        .withColumn("awaiting_approval", waiting)
        .select(F.explode(F.sequence("day", "until")).alias("day"), *BACKLOG_COLUMNS)
    )


# --- Reference SQL (DuckDB) ------------------------------------------------------

PROMISE_BY_STATE_SQL = f"""WITH {DELIVERED_CTES},
located AS (
  SELECT *, CAST(order_delivered_customer_date AS DATE) - CAST(order_purchase_timestamp AS DATE) AS days,
         CAST(order_estimated_delivery_date AS DATE) - CAST(order_purchase_timestamp AS DATE) AS promised
  FROM delivered WHERE customer_state IS NOT NULL AND order_purchase_timestamp IS NOT NULL),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY customer_state ORDER BY days) AS place,
         count(*) OVER (PARTITION BY customer_state) AS n
  FROM located)
SELECT customer_state, count(*) AS total_orders,
       CAST(min(days) FILTER (WHERE place * 100 >= n * 95) AS BIGINT) AS needed_days,
       avg(promised) AS promised_days,
       count(*) FILTER (WHERE delivery_status = 'On Time') / count(*) * 100 AS pct_on_time
FROM placed GROUP BY customer_state"""

FULFILMENT_BACKLOG_SQL = f"""WITH {MASTER_CTES},
counted AS (
  SELECT * FROM master
  WHERE order_purchase_timestamp IS NOT NULL
    AND (order_status IS NULL OR order_status NOT IN ('canceled', 'unavailable'))
    AND NOT (order_status IS NOT DISTINCT FROM 'delivered' AND order_delivered_customer_date IS NULL)),
days AS (
  SELECT CAST(unnest(generate_series(
           CAST(min(CAST(order_purchase_timestamp AS DATE)) AS TIMESTAMP),
           CAST(max(CAST(order_purchase_timestamp AS DATE)) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
  FROM counted),
waiting AS (
  SELECT day, day + INTERVAL 1 DAY AS midnight, c.* FROM days JOIN counted c
    ON c.order_purchase_timestamp < day + INTERVAL 1 DAY
   AND (c.order_delivered_customer_date IS NULL OR c.order_delivered_customer_date >= day + INTERVAL 1 DAY)),
phased AS (
  SELECT *, CASE WHEN order_delivered_carrier_date < midnight THEN 'transit'
                 WHEN order_approved_at < midnight THEN 'warehouse' ELSE 'approval' END AS phase
  FROM waiting)
SELECT d.day, count(p.order_id) AS open_orders,
       count(*) FILTER (WHERE phase = 'approval') AS awaiting_approval,
       count(*) FILTER (WHERE phase = 'warehouse') AS in_warehouse,
       count(*) FILTER (WHERE phase = 'transit') AS in_transit,
       count(*) FILTER (WHERE order_estimated_delivery_date + INTERVAL 1 DAY <= midnight) AS overdue
FROM days d LEFT JOIN phased p ON p.day = d.day GROUP BY d.day"""
