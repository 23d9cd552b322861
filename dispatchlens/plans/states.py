"""Where deliveries are late: state, city and month reports.

All reports aggregate the delivered orders by a small key (27 states, a few
thousand cities, tens of months), so Spark plans a partial aggregate before
the shuffle and only one row per key and task crosses the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dispatchlens.functions.delivery import DELIVERY_STATUSES, is_late
from dispatchlens.functions.labels import severity_band
from dispatchlens.functions.numeric import percentage, round_half_even
from dispatchlens.operators.filters import slice_orders
from dispatchlens.operators.joins import state_geo_join
from dispatchlens.plans.master import DELIVERED_CTES as _DELIVERED

# Remote northern states and core southern states compared by the cohort report.
REMOTE_STATES = ("AM", "RR", "AC", "AP", "RO", "PA", "TO", "MA")
CORE_STATES = ("SP", "RJ", "MG", "PR", "RS", "SC")

# Output columns of the state scorecard.
STATE_SCORECARD_COLUMNS = (
    "customer_state", "total_orders", "late_orders", "avg_delay_days", "avg_review", "pct_late",
)


def _late_measures(total_name: str = "total_orders", late_name: str = "late_orders") -> list[Column]:
    return [
        F.count(F.lit(1)).alias(total_name),
        F.count_if(is_late("delivery_status")).alias(late_name),
    ]


def state_scorecard(delivered: DataFrame) -> DataFrame:
    """Per state: orders, late orders (Late and Super Late), mean delay, mean score, late %.

    Orders without a state are in no row.  Mean delay is rounded to 1
    decimal, mean score to 2 and the late percentage to 1, half to even.
    """
    return (
        delivered.where(F.col("customer_state").isNotNull())
        .groupBy("customer_state")
        .agg(
            *_late_measures(),
            F.avg("delivery_delay_days").alias("_delay"),
            F.avg("review_score").alias("_review"),
        )
        .select(
            "customer_state",
            "total_orders",
            "late_orders",
            round_half_even("_delay", 1).alias("avg_delay_days"),
            round_half_even("_review", 2).alias("avg_review"),
            round_half_even(percentage("late_orders", "total_orders"), 1).alias("pct_late"),
        )
    )


def _worst_first() -> Window:
    # The ranking runs over the scorecard (one row per state), never over orders.
    return Window.orderBy(F.desc("pct_late"), F.asc("customer_state"))


def state_late_ranking(state_stats: DataFrame) -> DataFrame:
    """States by late percentage, worst first; ties broken by state code."""
    return (
        state_stats.withColumn("rank", F.row_number().over(_worst_first()).cast("int"))
        .select("rank", "customer_state", "total_orders", "late_orders", "pct_late")
        .orderBy("rank")
    )


def top_states(state_stats: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` states with the highest late percentage, ranked 1 to n."""
    return (
        state_stats.orderBy(F.desc("pct_late"), F.asc("customer_state"))
        .limit(n)
        .withColumn("rank", F.row_number().over(_worst_first()).cast("int"))
        .select(
            "rank", "customer_state", "total_orders", "late_orders", "pct_late",
            "avg_delay_days", "avg_review",
        )
        .orderBy("rank")
    )


def worst_late_rate(state_stats: DataFrame) -> DataFrame:
    """One row: the largest state late percentage (null without states)."""
    return state_stats.agg(F.max("pct_late").alias("max_pct_late"))


def _cohort_mean(states: Sequence[str]) -> Column:
    # Plain mean of the rounded state rates, summed as whole tenths so the
    # result does not depend on the order rows are added in.
    tenths = F.rint(F.col("pct_late") * 10).cast("bigint")
    inside = F.col("customer_state").isin(*states) & F.col("pct_late").isNotNull()
    return F.try_divide(
        F.sum(F.when(inside, tenths)).cast("double"), F.count_if(inside).cast("double")
    ) / F.lit(10.0)


def cohort_comparison(
    state_stats: DataFrame,
    remote: Sequence[str] = REMOTE_STATES,
    core: Sequence[str] = CORE_STATES,
) -> DataFrame:
    """Unweighted mean late % of the remote and core states, and their ratio."""
    return state_stats.agg(
        _cohort_mean(remote).alias("remote_pct_late"),
        _cohort_mean(core).alias("core_pct_late"),
    ).select(
        "remote_pct_late",
        "core_pct_late",
        F.when(F.col("core_pct_late") != 0, F.col("remote_pct_late") / F.col("core_pct_late")).alias(
            "ratio"
        ),
    )


def cohort_rows(comparison: DataFrame) -> DataFrame:
    """The two cohort means as labelled rows, rounded to 1 decimal."""
    long = comparison.select(
        F.expr(
            "stack(2, 'Remote/Northern', remote_pct_late, 'Core/Southern', core_pct_late)"
            " AS (cohort, avg_pct_late)"
        )
    )
    return long.select("cohort", round_half_even("avg_pct_late", 1).alias("avg_pct_late"))


def _kpi_measures() -> list[Column]:
    total = F.count(F.lit(1))
    def share(s: str) -> Column:
        return percentage(F.count_if(F.col("delivery_status") == s), total)

    return [
        total.alias("total_orders"),
        share(DELIVERY_STATUSES[0]).alias("pct_on_time"),
        share(DELIVERY_STATUSES[1]).alias("pct_late_1_5d"),
        share(DELIVERY_STATUSES[2]).alias("pct_super_late"),
        F.avg("review_score").alias("avg_review"),
        F.avg("delivery_delay_days").alias("avg_delay_days"),
    ]


def delivery_kpis(
    delivered: DataFrame,
    states: Sequence[str] | None = None,
    statuses: Sequence[str] | None = DELIVERY_STATUSES,
) -> DataFrame:
    """Headline figures for one selection of states and delivery classes.

    ``pct_late_1_5d`` is the 'Late' class alone (1 to 5 days).  Unrounded.
    An empty selection gives ``total_orders`` 0 and nulls.
    """
    return slice_orders(delivered, states, statuses).agg(*_kpi_measures())


def delivery_kpis_by_state(delivered: DataFrame) -> DataFrame:
    """The headline figures per state, over all three classes."""
    return (
        delivered.where(F.col("customer_state").isNotNull())
        .groupBy("customer_state")
        .agg(*_kpi_measures())
    )


def state_map_data(state_stats: DataFrame, features: DataFrame) -> DataFrame:
    """State late percentages matched to outline features, with a severity band."""
    return state_geo_join(state_stats, features).select(
        "customer_state",
        "feature_id",
        "geometry",
        "pct_late",
        severity_band("pct_late").alias("severity"),
    )


def state_status_matrix(delivered: DataFrame) -> DataFrame:
    """Delivered orders per state and class (observed pairs only)."""
    return (
        delivered.where(F.col("customer_state").isNotNull())
        .groupBy("customer_state", "delivery_status")
        .agg(F.count(F.lit(1)).alias("n_orders"))
    )


def normalise_city(city: Column | str) -> Column:
    """City name without surrounding white space of any kind, lower-cased (accents kept)."""
    c = F.col(city) if isinstance(city, str) else city
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def city_scorecard(delivered: DataFrame) -> DataFrame:
    """Late share and mean score per (state, normalised city); unrounded."""
    return (
        delivered.where(F.col("customer_state").isNotNull() & F.col("customer_city").isNotNull())
        .withColumn("city", normalise_city("customer_city"))
        .groupBy("customer_state", "city")
        .agg(*_late_measures(), F.avg("review_score").alias("avg_review"))
        .select(
            "customer_state", "city", "total_orders", "late_orders",
            percentage("late_orders", "total_orders").alias("pct_late"),
            "avg_review",
        )
    )


def purchase_month(ts: Column | str) -> Column:
    """'yyyy-MM' of a wall-clock timestamp, read from its fields (no zone shift)."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.format_string("%04d-%02d", F.year(t), F.month(t))


def monthly_late_trend(delivered: DataFrame) -> DataFrame:
    """Late share, mean delay and mean score per purchase month; unrounded.

    Orders without a valid purchase time belong to no month.
    """
    return (
        delivered.where(F.col("order_purchase_timestamp").isNotNull())
        .withColumn("purchase_month", purchase_month("order_purchase_timestamp"))
        .groupBy("purchase_month")
        .agg(
            *_late_measures(),
            F.avg("delivery_delay_days").alias("avg_delay_days"),
            F.avg("review_score").alias("avg_review"),
        )
        .select(
            "purchase_month", "total_orders", "late_orders",
            percentage("late_orders", "total_orders").alias("pct_late"),
            "avg_delay_days", "avg_review",
        )
        .orderBy("purchase_month")
    )


# --- Reference SQL (DuckDB) ------------------------------------------------------

def sql_round(expr: str, digits: int) -> str:
    """DuckDB half-to-even rounding on the scaled double, without -0.0."""
    scale = 10 ** digits
    return f"(round_even(CAST(({expr}) AS DOUBLE) * {scale}, 0) / {scale} + 0.0)"


def sql_pct(part: str, total: str) -> str:
    return f"(CASE WHEN ({total}) = 0 THEN NULL ELSE CAST(({part}) AS DOUBLE) / ({total}) * 100 END)"


_STATE_AGG = f"""
state_agg AS (
  SELECT customer_state, count(*) AS total_orders,
         count(*) FILTER (WHERE delivery_status IN ('Late', 'Super Late')) AS late_orders,
         avg(delivery_delay_days) AS mean_delay, avg(review_score) AS mean_review
  FROM delivered WHERE customer_state IS NOT NULL GROUP BY customer_state),
state_card AS (
  SELECT customer_state, total_orders, late_orders,
         {sql_round('mean_delay', 1)} AS avg_delay_days,
         {sql_round('mean_review', 2)} AS avg_review,
         {sql_round(sql_pct('late_orders', 'total_orders'), 1)} AS pct_late
  FROM state_agg)
"""

STATE_SCORECARD_SQL = f"WITH {_DELIVERED}, {_STATE_AGG} SELECT * FROM state_card"

STATE_LATE_RANKING_SQL = f"""WITH {_DELIVERED}, {_STATE_AGG}
SELECT CAST(row_number() OVER (ORDER BY pct_late DESC, customer_state ASC) AS INTEGER) AS rank,
       customer_state, total_orders, late_orders, pct_late
FROM state_card"""

TOP_STATES_SQL = f"""WITH {_DELIVERED}, {_STATE_AGG}, ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY pct_late DESC, customer_state ASC) AS INTEGER) AS rank, *
  FROM state_card)
SELECT rank, customer_state, total_orders, late_orders, pct_late, avg_delay_days, avg_review
FROM ranked WHERE rank <= 10"""

WORST_LATE_RATE_SQL = f"WITH {_DELIVERED}, {_STATE_AGG} SELECT max(pct_late) AS max_pct_late FROM state_card"

_COHORTS = f"""
cohorts AS (
  SELECT avg(pct_late) FILTER (WHERE customer_state IN ('AM','RR','AC','AP','RO','PA','TO','MA')) AS remote_pct_late,
         avg(pct_late) FILTER (WHERE customer_state IN ('SP','RJ','MG','PR','RS','SC')) AS core_pct_late
  FROM state_card)
"""

COHORT_COMPARISON_SQL = f"""WITH {_DELIVERED}, {_STATE_AGG}, {_COHORTS}
SELECT remote_pct_late, core_pct_late,
       CASE WHEN core_pct_late = 0 THEN NULL ELSE remote_pct_late / core_pct_late END AS ratio
FROM cohorts"""

COHORT_ROWS_SQL = f"""WITH {_DELIVERED}, {_STATE_AGG}, {_COHORTS}
SELECT 'Remote/Northern' AS cohort, {sql_round('remote_pct_late', 1)} AS avg_pct_late FROM cohorts
UNION ALL
SELECT 'Core/Southern', {sql_round('core_pct_late', 1)} FROM cohorts"""

_KPI_SELECT = f"""
count(*) AS total_orders,
{sql_pct("count(*) FILTER (WHERE delivery_status = 'On Time')", 'count(*)')} AS pct_on_time,
{sql_pct("count(*) FILTER (WHERE delivery_status = 'Late')", 'count(*)')} AS pct_late_1_5d,
{sql_pct("count(*) FILTER (WHERE delivery_status = 'Super Late')", 'count(*)')} AS pct_super_late,
avg(review_score) AS avg_review,
avg(delivery_delay_days) AS avg_delay_days
"""

DELIVERY_KPIS_SQL = f"WITH {_DELIVERED} SELECT {_KPI_SELECT} FROM delivered"

DELIVERY_KPIS_BY_STATE_SQL = f"""WITH {_DELIVERED}
SELECT customer_state, {_KPI_SELECT} FROM delivered WHERE customer_state IS NOT NULL GROUP BY customer_state"""

STATE_MAP_DATA_SQL = f"""WITH {_DELIVERED}, {_STATE_AGG},
features AS (SELECT unnest(features) AS f FROM state_shapes),
keyed AS (
  SELECT CASE WHEN map_contains(f.properties, 'sigla') THEN map_extract_value(f.properties, 'sigla')
              WHEN map_contains(f.properties, 'uf') THEN map_extract_value(f.properties, 'uf')
              ELSE '' END AS state_key,
         f.id AS feature_id, f.geometry AS geometry
  FROM features)
SELECT s.customer_state, k.feature_id, k.geometry, s.pct_late,
       CASE WHEN s.pct_late > 20 THEN 'high' WHEN s.pct_late > 10 THEN 'medium' ELSE 'low' END AS severity
FROM state_card s JOIN keyed k ON k.state_key = s.customer_state"""

STATE_STATUS_MATRIX_SQL = f"""WITH {_DELIVERED}
SELECT customer_state, delivery_status, count(*) AS n_orders
FROM delivered WHERE customer_state IS NOT NULL GROUP BY customer_state, delivery_status"""

CITY_SCORECARD_SQL = f"""WITH {_DELIVERED}, c AS (
  SELECT customer_state, lower(regexp_replace(customer_city, '^\\s+|\\s+$', '', 'g')) AS city,
         delivery_status, review_score
  FROM delivered WHERE customer_state IS NOT NULL AND customer_city IS NOT NULL)
SELECT customer_state, city, count(*) AS total_orders,
       count(*) FILTER (WHERE delivery_status IN ('Late', 'Super Late')) AS late_orders,
       {sql_pct("count(*) FILTER (WHERE delivery_status IN ('Late', 'Super Late'))", 'count(*)')} AS pct_late,
       avg(review_score) AS avg_review
FROM c GROUP BY customer_state, city"""

MONTHLY_LATE_TREND_SQL = f"""WITH {_DELIVERED}
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS purchase_month, count(*) AS total_orders,
       count(*) FILTER (WHERE delivery_status IN ('Late', 'Super Late')) AS late_orders,
       {sql_pct("count(*) FILTER (WHERE delivery_status IN ('Late', 'Super Late'))", 'count(*)')} AS pct_late,
       avg(delivery_delay_days) AS avg_delay_days, avg(review_score) AS avg_review
FROM delivered WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1"""
