"""Every table behind the dashboard for one selection, as one long table.

The order mart is first counted by state, class, category label, review score
and days late, and the phase mart summed by state and class.  How large these
two tables get depends on the number of labels and days, not of orders, and
every figure of the dashboard follows from them.  They do not depend on the
selection: stored once, they serve all sections of all selections.

The result has ``(section, key, metric, value)`` rows: the KPIs, state table,
review tables, delay bins with their trend line, top categories, phase means
and the dominant phase.  The sections use the dashboard's variants: 3-day
delay bins, 1-decimal phase means and the warehouse-or-transit verdict.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlens.functions.delivery import DELIVERY_STATUSES, is_late
from dispatchlens.functions.labels import PHASE_COLUMNS, PHASE_LABELS
from dispatchlens.functions.numeric import bin_midpoint, delay_bin, percentage, round_half_even
from dispatchlens.operators.filters import known_category_filter, slice_orders
from dispatchlens.operators.joins import complete_statuses
from dispatchlens.operators.lowess import lowess_trend
from dispatchlens.plans import categories as cat
from dispatchlens.plans import reviews as rv
from dispatchlens.plans.phases import dominant_phase_two

REPORT_COLUMNS = ("section", "key", "metric", "value")

COUNTED_BY = (
    "customer_state", "delivery_status", "product_category_name_english", "review_score", "delivery_delay_days",
)


def melt(df: DataFrame, section: str, key: Column, metrics: Sequence[str]) -> DataFrame:
    """Rows of ``df`` as (section, key, metric, value) with values as doubles."""
    parts = ", ".join(f"'{m}', CAST(`{m}` AS DOUBLE)" for m in metrics)
    stacked = F.expr(f"stack({len(metrics)}, {parts}) AS (metric, value)")
    return df.select(F.lit(section).alias("section"), key.cast("string").alias("key"), stacked)


def order_counts(orders_cat: DataFrame) -> DataFrame:
    """The order mart as numbers of orders by everything the dashboard groups or averages."""
    return orders_cat.groupBy(*COUNTED_BY).agg(F.count("*").alias("orders"))


def phase_sums(phases: DataFrame) -> DataFrame:
    """The phase mart as orders and total days per phase, by state and class."""
    return phases.groupBy("customer_state", "delivery_status").agg(
        F.count("*").alias("orders"), *[F.sum(c).alias(c) for c in PHASE_COLUMNS]
    )


def _orders(where: Column | None = None) -> Column:
    """Number of orders, those for which ``where`` holds."""
    counted = F.col("orders") if where is None else F.when(where, F.col("orders"))
    return F.coalesce(F.sum(counted), F.lit(0))


def _mean(column: str) -> Column:
    """Mean of ``column`` over the orders that have it."""
    return F.try_divide(F.sum(F.col(column) * F.col("orders")), _orders(F.col(column).isNotNull()))


def kpis(counts: DataFrame) -> DataFrame:
    """Headline figures of the selection."""
    shares = zip(DELIVERY_STATUSES, ("pct_on_time", "pct_late_1_5d", "pct_super_late"))
    return counts.agg(
        _orders().alias("total_orders"),
        *[percentage(_orders(F.col("delivery_status") == status), _orders()).alias(name) for status, name in shares],
        _mean("review_score").alias("avg_review"),
        _mean("delivery_delay_days").alias("avg_delay_days"),
    )


def late_figures(counts: DataFrame, by: str) -> DataFrame:
    """Orders, late orders, mean delay and score, and late percentage per value of ``by``."""
    late = _orders(is_late("delivery_status"))
    return counts.groupBy(by).agg(
        _orders().alias("total"),
        late.alias("late"),
        round_half_even(_mean("delivery_delay_days"), 1).alias("avg_delay_days"),
        round_half_even(_mean("review_score"), 2).alias("avg_review"),
        round_half_even(percentage(late, _orders()), 1).alias("pct_late"),
    )


def delay_trend(reviewed: DataFrame) -> DataFrame:
    """Mean score per 3-day delay bin with the smoothed trend through the bins."""
    low, high, width = rv.THREE_DAY_BINS
    bins = (
        reviewed.withColumn("delay_bin", delay_bin("delivery_delay_days", low, high, width))
        .where("delay_bin is not null")
        .groupBy("delay_bin")
        .agg(_mean("review_score").alias("avg_review"), _orders().alias("n_orders"))
        .withColumn("delay_midpoint", bin_midpoint("delay_bin", low, width))
    )
    return lowess_trend(bins, "delay_midpoint", "avg_review")


def phase_means(spark: SparkSession, sums: DataFrame) -> DataFrame:
    """Mean phase days per class to one decimal; always three rows."""
    means = [round_half_even(F.try_divide(F.sum(c), F.sum("orders")), 1).alias(c) for c in PHASE_COLUMNS]
    return complete_statuses(spark, sums.groupBy("delivery_status").agg(*means))


def slice_report(
    spark: SparkSession,
    orders: DataFrame,
    phases: DataFrame,
    states: Sequence[str] | None = None,
    statuses: Sequence[str] | None = DELIVERY_STATUSES,
    min_orders: int = 50,
    top_n: int = 20,
) -> DataFrame:
    """The dashboard's sections for one selection of states and classes.

    ``orders`` holds the :func:`order_counts` of the order mart and ``phases``
    the :func:`phase_sums` of the phase mart, best as stored tables, for every
    section reads them.  ``states=None`` means every state (null states
    included); an empty list selects nothing.
    """
    counts = slice_orders(orders, states, statuses)
    reviewed = counts.where("review_score is not null")
    by_status = reviewed.groupBy("delivery_status").agg(_mean("review_score").alias("avg_score"), _orders().alias("n_orders"))
    by_score = reviewed.groupBy("delivery_status", "review_score").agg(_orders().alias("n_orders"))
    by_state = late_figures(counts.where("customer_state is not null"), "customer_state")
    by_label = late_figures(known_category_filter(counts), "product_category_name_english")
    means = phase_means(spark, slice_orders(phases, states, statuses))
    labelled = ", ".join(f"'{PHASE_LABELS[c]}', `{c}`" for c in PHASE_COLUMNS)
    long = means.select("delivery_status", F.expr(f"stack({len(PHASE_COLUMNS)}, {labelled}) AS (phase, days)"))
    headline = kpis(counts)
    sections = [
        melt(headline, "kpis", F.lit("selection"), headline.columns),
        melt(
            by_state.withColumnsRenamed({"total": "total_orders", "late": "late_orders"}), "states",
            F.col("customer_state"), ["total_orders", "late_orders", "avg_delay_days", "avg_review", "pct_late"],
        ),
        melt(complete_statuses(spark, by_status), "review_by_status", F.col("delivery_status"), ["avg_score", "n_orders"]),
        melt(by_score, "score_distribution", F.concat_ws("|", "delivery_status", "review_score"), ["n_orders"]),
        melt(
            delay_trend(reviewed), "delay_bins", F.col("delay_bin"),
            ["delay_midpoint", "avg_review", "n_orders", "trend"],
        ),
        melt(
            cat.top_categories(by_label, top_n, min_orders), "top_categories",
            F.col("product_category_name_english"), ["rank", "total", "late", "avg_review", "pct_late"],
        ),
        melt(long, "phases", F.concat_ws("|", "delivery_status", "phase"), ["days"]),
        melt(dominant_phase_two(means), "dominant_phase", F.coalesce("phase", F.lit("none")), ["delta_days"]),
    ]
    return reduce(DataFrame.unionByName, sections)
