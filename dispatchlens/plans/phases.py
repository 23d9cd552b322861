"""Which fulfilment phase adds the time.

Phase means are computed from exact whole-second sums, so a mean does not
depend on the order in which partitions are added; the rounded means then
feed the deltas exactly as displayed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlens.functions.delivery import DELIVERY_STATUSES, SECONDS_PER_DAY
from dispatchlens.functions.labels import PHASE_COLUMNS, PHASE_LABELS, recommended_action
from dispatchlens.functions.numeric import round_half_even
from dispatchlens.operators.joins import complete_statuses
from dispatchlens.plans.master import PHASES_CTES as _PHASES
from dispatchlens.plans.master import SECONDS_COLUMNS
from dispatchlens.plans.states import sql_round


def _mean_days(seconds_col: str) -> Column:
    return F.sum(seconds_col).cast("double") / F.count(F.lit(1)).cast("double") / F.lit(
        float(SECONDS_PER_DAY)
    )


def phase_means(spark: SparkSession, phases: DataFrame, digits: int = 2) -> DataFrame:
    """Mean phase days per class, rounded; always three rows.

    ``phases`` must carry the whole-second columns (``build_phases`` with
    ``keep_seconds=True``).  A class with no order has null means and 0 orders.
    """
    stats = phases.groupBy("delivery_status").agg(
        F.count(F.lit(1)).alias("n_orders"),
        *[round_half_even(_mean_days(s), digits).alias(d) for s, d in zip(SECONDS_COLUMNS, PHASE_COLUMNS)],
    )
    return complete_statuses(spark, stats).select(
        "delivery_status",
        F.coalesce("n_orders", F.lit(0).cast("bigint")).alias("n_orders"),
        *PHASE_COLUMNS,
    )


def _phase_rows(wide: DataFrame, keep: Sequence[str]) -> DataFrame:
    # Unpivot the three phase columns to (phase, days) rows, keeping nulls.
    parts = ", ".join(
        f"'{PHASE_LABELS[c]}', {i + 1}, `{c}`" for i, c in enumerate(PHASE_COLUMNS)
    )
    stacked = F.expr(f"stack(3, {parts}) AS (phase, phase_rank, days)")
    return wide.select(*keep, stacked)


def phase_long(means: DataFrame) -> DataFrame:
    """Nine (class, phase, days) rows for the stacked phase chart."""
    return _phase_rows(means.withColumn("_rank", F.array_position(
        F.array(*[F.lit(s) for s in DELIVERY_STATUSES]), F.col("delivery_status"))),
        ["delivery_status", "_rank"],
    ).orderBy("_rank", "phase_rank").select("delivery_status", "phase", "days")


def _status_value(status: str, col: str) -> Column:
    return F.max(F.when(F.col("delivery_status") == status, F.col(col)))


def phase_deltas(means: DataFrame, digits: int = 2) -> DataFrame:
    """Per phase: Super Late rounded mean minus On Time rounded mean, re-rounded."""
    on_time, super_late = DELIVERY_STATUSES[0], DELIVERY_STATUSES[2]
    wide = means.agg(*[
        round_half_even(_status_value(super_late, c) - _status_value(on_time, c), digits).alias(c)
        for c in PHASE_COLUMNS
    ])
    return _phase_rows(wide, []).select(
        "phase", F.col("phase_rank").cast("int").alias("phase_rank"), F.col("days").alias("delta_days")
    ).orderBy("phase_rank")


def dominant_phase(deltas: DataFrame) -> DataFrame:
    """The phase with the largest delta; ties go to the earlier phase.

    One row of nulls when no delta is known.
    """
    known = deltas.where(F.col("delta_days").isNotNull())
    best = known.agg(
        F.max_by("phase", F.struct(F.col("delta_days"), -F.col("phase_rank"))).alias("phase"),
        F.max("delta_days").alias("delta_days"),
    )
    return best.withColumn("action", recommended_action("phase"))


def dominant_phase_two(means_one_decimal: DataFrame) -> DataFrame:
    """Warehouse or transit as the main delay driver, from 1-decimal means.

    Transit wins only when its delta is strictly larger.  All null when
    either delta is unknown.
    """
    on_time, super_late = DELIVERY_STATUSES[0], DELIVERY_STATUSES[2]
    w = _status_value(super_late, "warehouse_days") - _status_value(on_time, "warehouse_days")
    t = _status_value(super_late, "transit_days") - _status_value(on_time, "transit_days")
    # The difference of two 1-decimal means can miss its decimal by a rounding error.
    deltas = means_one_decimal.agg(round_half_even(w, 1).alias("w"), round_half_even(t, 1).alias("t"))
    known = F.col("w").isNotNull() & F.col("t").isNotNull()
    transit = PHASE_LABELS["transit_days"]
    warehouse = PHASE_LABELS["warehouse_days"]
    phase = F.when(known, F.when(F.col("t") > F.col("w"), F.lit(transit)).otherwise(F.lit(warehouse)))
    return deltas.select(
        phase.alias("phase"),
        F.when(known, F.greatest("t", "w")).alias("delta_days"),
    ).withColumn("action", recommended_action("phase"))


def phase_means_by_state(phases: DataFrame) -> DataFrame:
    """Unrounded mean phase days per (state, class) observed."""
    return (
        phases.where(F.col("customer_state").isNotNull())
        .groupBy("customer_state", "delivery_status")
        .agg(
            F.count(F.lit(1)).alias("n_orders"),
            *[_mean_days(s).alias(d) for s, d in zip(SECONDS_COLUMNS, PHASE_COLUMNS)],
        )
    )


# --- Reference SQL (DuckDB) ------------------------------------------------------


def _means_sql(digits: int) -> str:
    return f"""
phase_agg AS (
  SELECT delivery_status, count(*) AS n,
         {sql_round('CAST(sum(processing_seconds) AS DOUBLE) / count(*) / 86400.0', digits)} AS processing_days,
         {sql_round('CAST(sum(warehouse_seconds) AS DOUBLE) / count(*) / 86400.0', digits)} AS warehouse_days,
         {sql_round('CAST(sum(transit_seconds) AS DOUBLE) / count(*) / 86400.0', digits)} AS transit_days
  FROM phases GROUP BY delivery_status),
means AS (
  SELECT st.delivery_status, st.status_rank, coalesce(a.n, 0) AS n_orders,
         a.processing_days, a.warehouse_days, a.transit_days
  FROM (VALUES ('On Time', 1), ('Late', 2), ('Super Late', 3)) AS st(delivery_status, status_rank)
  LEFT JOIN phase_agg a ON a.delivery_status = st.delivery_status)
"""


PHASE_MEANS_SQL = f"""WITH {_PHASES}, {_means_sql(2)}
SELECT delivery_status, n_orders, processing_days, warehouse_days, transit_days FROM means"""

PHASE_LONG_SQL = f"""WITH {_PHASES}, {_means_sql(2)}
SELECT delivery_status, 'Payment Processing' AS phase, processing_days AS days FROM means
UNION ALL SELECT delivery_status, 'Warehouse → Carrier', warehouse_days FROM means
UNION ALL SELECT delivery_status, 'Carrier → Customer (Transit)', transit_days FROM means"""

_DELTAS = f"""
wide AS (
  SELECT max(processing_days) FILTER (WHERE delivery_status = 'Super Late')
           - max(processing_days) FILTER (WHERE delivery_status = 'On Time') AS p,
         max(warehouse_days) FILTER (WHERE delivery_status = 'Super Late')
           - max(warehouse_days) FILTER (WHERE delivery_status = 'On Time') AS w,
         max(transit_days) FILTER (WHERE delivery_status = 'Super Late')
           - max(transit_days) FILTER (WHERE delivery_status = 'On Time') AS t
  FROM means),
deltas AS (
  SELECT 'Payment Processing' AS phase, 1 AS phase_rank, {sql_round('p', 2)} AS delta_days FROM wide
  UNION ALL SELECT 'Warehouse → Carrier', 2, {sql_round('w', 2)} FROM wide
  UNION ALL SELECT 'Carrier → Customer (Transit)', 3, {sql_round('t', 2)} FROM wide)
"""

PHASE_DELTAS_SQL = f"""WITH {_PHASES}, {_means_sql(2)}, {_DELTAS}
SELECT phase, CAST(phase_rank AS INTEGER) AS phase_rank, delta_days FROM deltas"""

DOMINANT_PHASE_SQL = f"""WITH {_PHASES}, {_means_sql(2)}, {_DELTAS},
best AS (
  SELECT phase, delta_days FROM deltas WHERE delta_days IS NOT NULL
  ORDER BY delta_days DESC, phase_rank ASC LIMIT 1)
SELECT b.phase, b.delta_days,
       CASE b.phase WHEN 'Payment Processing' THEN 'check_payment_approval'
                    WHEN 'Warehouse → Carrier' THEN 'audit_fulfilment'
                    WHEN 'Carrier → Customer (Transit)' THEN 'review_carrier_terms' END AS action
FROM (SELECT 1 AS one) o LEFT JOIN best b ON TRUE"""

DOMINANT_PHASE_TWO_SQL = f"""WITH {_PHASES}, {_means_sql(1)},
wt AS (
  SELECT max(warehouse_days) FILTER (WHERE delivery_status = 'Super Late')
           - max(warehouse_days) FILTER (WHERE delivery_status = 'On Time') AS w,
         max(transit_days) FILTER (WHERE delivery_status = 'Super Late')
           - max(transit_days) FILTER (WHERE delivery_status = 'On Time') AS t
  FROM means)
SELECT CASE WHEN w IS NULL OR t IS NULL THEN NULL
            WHEN t > w THEN 'Carrier → Customer (Transit)' ELSE 'Warehouse → Carrier' END AS phase,
       CASE WHEN w IS NULL OR t IS NULL THEN NULL ELSE {sql_round('greatest(t, w)', 1)} END AS delta_days,
       CASE WHEN w IS NULL OR t IS NULL THEN NULL
            WHEN t > w THEN 'review_carrier_terms' ELSE 'audit_fulfilment' END AS action
FROM wt"""

PHASE_MEANS_BY_STATE_SQL = f"""WITH {_PHASES}
SELECT customer_state, delivery_status, count(*) AS n_orders,
       CAST(sum(processing_seconds) AS DOUBLE) / count(*) / 86400.0 AS processing_days,
       CAST(sum(warehouse_seconds) AS DOUBLE) / count(*) / 86400.0 AS warehouse_days,
       CAST(sum(transit_seconds) AS DOUBLE) / count(*) / 86400.0 AS transit_days
FROM phases WHERE customer_state IS NOT NULL GROUP BY customer_state, delivery_status"""
