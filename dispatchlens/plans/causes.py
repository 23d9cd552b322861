"""Why orders are late, where late orders pile up, and what lateness costs in review scores."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispatchlens.functions.delivery import DELIVERY_STATUSES, LATE_STATUSES, is_late, seconds_to_days
from dispatchlens.functions.labels import PHASE_COLUMNS, PHASE_LABELS, UNKNOWN_CATEGORY
from dispatchlens.functions.numeric import percentage
from dispatchlens.plans.master import DELIVERED_CAT_CTES, PHASES_CTES, SECONDS_COLUMNS
from dispatchlens.plans.states import purchase_month

EXCESS_COLUMNS = ("processing_excess", "warehouse_excess", "transit_excess")
ON_TIME = DELIVERY_STATUSES[0]
TRAITS = ("customer_state", "product_category_name_english", "purchase_month", "purchase_weekday")


def late_order_causes(phases: DataFrame) -> DataFrame:
    """For every late order, how much longer than usual each phase took, and what held it up.

    ``phases`` is the phase table with its exact seconds.  A phase's usual
    length is its median over the punctual orders of the same state.  The
    cause is the phase with the largest excess, the earlier one on a tie; an
    order no slower than usual was promised too early.
    """
    usual = phases.where(F.col("delivery_status") == ON_TIME).groupBy("customer_state").agg(
        *[F.median(s).alias(f"usual_{s}") for s in SECONDS_COLUMNS]
    )
    excess = [seconds_to_days(F.col(s).cast("double") - F.col(f"usual_{s}")).alias(e) for s, e in zip(SECONDS_COLUMNS, EXCESS_COLUMNS)]
    compared = phases.where(is_late("delivery_status")).join(usual, "customer_state", "left").select(
        "order_id", "customer_state", "delivery_status", *excess
    )
    largest = F.greatest(*EXCESS_COLUMNS)
    cause = F.when(largest <= 0, "Promise")
    for column, phase in zip(EXCESS_COLUMNS, PHASE_COLUMNS):
        cause = cause.when(F.col(column) == largest, PHASE_LABELS[phase])
    return compared.withColumn("cause", cause)


def late_review_effect(delivered_cat: DataFrame) -> DataFrame:
    """Score points that late orders lose, plainly and against punctual orders of the same state, category and month.

    Always one row per late class.  Orders are counted and their scores summed
    per state, category and month first; all figures follow from these sums.
    """
    alike = ("customer_state", "product_category_name_english", "month")
    score = F.when(F.col("review_score").isNotNull(), F.col("delivery_status"))
    sums = (
        delivered_cat.withColumn("month", purchase_month("order_purchase_timestamp"))
        .groupBy(*alike)
        .agg(*[
            figure for k, status in enumerate(DELIVERY_STATUSES)
            for figure in (F.count_if(score == status).alias(f"n{k}"), F.coalesce(F.sum(F.when(score == status, F.col("review_score"))), F.lit(0)).alias(f"s{k}"))
        ])
    )
    known = reduce(Column.__and__, [F.col(c).isNotNull() for c in alike]) & (F.col(alike[1]) != UNKNOWN_CATEGORY)
    matched = known & (F.col("n0") > 0)

    def mean(total: str, n: str) -> Column:
        return F.try_divide(F.sum(total).cast("double"), F.sum(n))

    def class_figures(k: int, status: str) -> Column:
        orders = F.coalesce(F.sum(F.when(matched, F.col(f"n{k}"))), F.lit(0))
        lost = F.sum(F.when(matched, F.col(f"n{k}") * F.col("s0") / F.col("n0") - F.col(f"s{k}")))
        return F.struct(
            F.lit(status).alias("delivery_status"), F.coalesce(F.sum(f"n{k}"), F.lit(0)).alias("n_orders"),
            (mean("s0", "n0") - mean(f"s{k}", f"n{k}")).alias("plain_gap"), orders.alias("matched_orders"),
            F.try_divide(lost, orders).alias("matched_gap"),
        )

    rows = F.array(*[class_figures(k, status) for k, status in enumerate(DELIVERY_STATUSES) if status in LATE_STATUSES])
    return sums.agg(rows.alias("rows")).select(F.inline("rows"))


def late_hotspots(delivered_cat: DataFrame, min_orders: int = 50, z: float = 3) -> DataFrame:
    """Combinations of state, category, month and weekday with more late orders than their single traits explain.

    Each combination of one to four traits is held against the worst of those
    with one trait fewer; it is reported when its late orders exceed that rate
    by ``z`` standard deviations.  Orders are counted per full combination
    once, and the counts are added up for the others.
    """
    category = F.nullif(F.col("product_category_name_english"), F.lit(UNKNOWN_CATEGORY))
    bought = F.col("order_purchase_timestamp")
    counts = (
        delivered_cat.select(
            "customer_state", category.alias(TRAITS[1]), purchase_month("order_purchase_timestamp").alias(TRAITS[2]),
            (F.weekday(bought) + 1).alias(TRAITS[3]), is_late("delivery_status").alias("is_late"),
        )
        .groupBy(*TRAITS).agg(F.count("*").alias("n"), F.count_if("is_late").alias("late"))
    )
    fixed = [F.grouping(t) == 0 for t in TRAITS]
    missing = reduce(Column.__or__, [F.col(f"fixed{k}") & F.col(t).isNull() for k, t in enumerate(TRAITS)])
    segments = (
        counts.cube(*TRAITS)
        .agg(F.sum("n").alias("total_orders"), F.sum("late").alias("late_orders"), *[f.alias(f"fixed{k}") for k, f in enumerate(fixed)])
        .where(~missing & (F.col("total_orders") >= min_orders))
        .withColumn("pct_late", percentage("late_orders", "total_orders"))
    )

    def name(free: str | None = None) -> Column:
        """A segment's fixed traits as text, without the one set free."""
        return F.to_json(F.struct(*[F.col(t) for t in TRAITS if t != free]))

    freed = F.array_compact(F.array(*[F.when(F.col(t).isNotNull(), name(t)) for t in TRAITS]))
    wider = segments.select(name().alias("wider"), F.col("pct_late").alias("wider_pct"))
    base = (
        segments.select(name().alias("segment"), F.explode(freed).alias("wider")).join(wider, "wider")
        .groupBy("segment").agg(F.max("wider_pct").alias("base_pct_late"))
    )
    rate, n = F.col("base_pct_late") / 100, F.col("total_orders")
    return (
        segments.withColumn("segment", name()).join(base, "segment")
        .where(F.col("late_orders") > n * rate + z * F.sqrt(n * rate * (1 - rate)))
        .select(*TRAITS, "total_orders", "late_orders", "pct_late", "base_pct_late")
    )


# --- Reference SQL (DuckDB) ------------------------------------------------------

_EXCESS = ", ".join(f"(p.{s} - u.{s}) / 86400.0 AS {e}" for s, e in zip(SECONDS_COLUMNS, EXCESS_COLUMNS))
LATE_ORDER_CAUSES_SQL = f"""WITH {PHASES_CTES},
usual AS (SELECT customer_state, {", ".join(f"median({s}) AS {s}" for s in SECONDS_COLUMNS)}
          FROM phases WHERE delivery_status = 'On Time' AND customer_state IS NOT NULL GROUP BY customer_state),
excess AS (SELECT p.order_id, p.customer_state, p.delivery_status, {_EXCESS}
           FROM phases p LEFT JOIN usual u ON u.customer_state = p.customer_state WHERE p.delivery_status <> 'On Time')
SELECT *, CASE WHEN processing_excess IS NULL THEN NULL
               WHEN greatest(processing_excess, warehouse_excess, transit_excess) <= 0 THEN 'Promise'
               WHEN processing_excess >= greatest(warehouse_excess, transit_excess) THEN 'Payment Processing'
               WHEN warehouse_excess >= transit_excess THEN 'Warehouse → Carrier'
               ELSE 'Carrier → Customer (Transit)' END AS cause
FROM excess"""

LATE_REVIEW_EFFECT_SQL = f"""WITH {DELIVERED_CAT_CTES},
scored AS (SELECT *, strftime(order_purchase_timestamp, '%Y-%m') AS month FROM delivered_cat WHERE review_score IS NOT NULL),
punctual AS (SELECT customer_state AS st, product_category_name_english AS label, month AS mo, avg(review_score) AS usual
             FROM scored WHERE delivery_status = 'On Time' AND product_category_name_english <> 'Unknown' GROUP BY ALL)
SELECT c.delivery_status, count(s.order_id) AS n_orders,
       (SELECT avg(review_score) FROM scored WHERE delivery_status = 'On Time') - avg(s.review_score) AS plain_gap,
       count(p.usual) AS matched_orders, avg(p.usual - s.review_score) AS matched_gap
FROM (VALUES ('Late'), ('Super Late')) c(delivery_status)
LEFT JOIN scored s ON s.delivery_status = c.delivery_status
LEFT JOIN punctual p ON p.st = s.customer_state AND p.label = s.product_category_name_english AND p.mo = s.month
GROUP BY c.delivery_status"""

_FREED = " UNION ALL ".join(
    f"SELECT id, {', '.join('NULL' if t == free else t for t in TRAITS)} FROM found WHERE {free} IS NOT NULL" for free in TRAITS
)
LATE_HOTSPOTS_SQL = f"""WITH {DELIVERED_CAT_CTES},
traits AS (SELECT customer_state, nullif(product_category_name_english, 'Unknown') AS product_category_name_english,
                  strftime(order_purchase_timestamp, '%Y-%m') AS purchase_month,
                  CAST(isodow(order_purchase_timestamp) AS INTEGER) AS purchase_weekday, delivery_status <> 'On Time' AS late
           FROM delivered_cat),
cubed AS (SELECT {", ".join(TRAITS)}, {", ".join(f"grouping({t}) AS g{k}" for k, t in enumerate(TRAITS))},
                 count(*) AS total_orders, count(*) FILTER (late) AS late_orders FROM traits GROUP BY CUBE ({", ".join(TRAITS)})),
found AS (SELECT *, row_number() OVER () AS id, late_orders / total_orders * 100.0 AS pct_late FROM cubed
          WHERE total_orders >= 50 AND {" AND ".join(f"(g{k} = 1 OR {t} IS NOT NULL)" for k, t in enumerate(TRAITS))}),
freed(id, a, b, c, d) AS ({_FREED}),
base AS (SELECT f.id, max(w.pct_late) AS base_pct_late FROM freed f JOIN found w
         ON {" AND ".join(f"w.{t} IS NOT DISTINCT FROM f.{k}" for k, t in zip("abcd", TRAITS))} GROUP BY f.id)
SELECT {", ".join(TRAITS)}, total_orders, late_orders, pct_late, base_pct_late
FROM found JOIN base USING (id)
WHERE late_orders > total_orders * base_pct_late / 100
      + 3 * sqrt(total_orders * base_pct_late / 100 * (1 - base_pct_late / 100))"""
