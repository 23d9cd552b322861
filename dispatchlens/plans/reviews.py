"""How review scores move with delivery delay.

Inputs are the delivered orders.  Every report is a grouped aggregate over
a small key (class, score, delay bin); the trend line is fitted through the
bin means, whose number is fixed by the bin parameters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dispatchlens.functions.delivery import DELIVERY_STATUSES
from dispatchlens.functions.labels import score_label
from dispatchlens.functions.numeric import bin_midpoint, delay_bin
from dispatchlens.operators.joins import complete_statuses
from dispatchlens.operators.lowess import lowess_trend
from dispatchlens.operators.stats import box_stats, describe_column, pearson
from dispatchlens.plans.master import DELIVERED_CTES as _DELIVERED

# Delay bins of the review charts: (lo, hi, width), bins closed on the right.
# The standard chart uses 2-day bins, the dashboard 3-day bins.
TWO_DAY_BINS = (-30, 78, 2)
THREE_DAY_BINS = (-40, 98, 3)

# Percentiles reported by the approximate delay quantiles.
QUANTILES = (0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99)


def _reviewed(delivered: DataFrame) -> DataFrame:
    return delivered.where(F.col("review_score").isNotNull())


def review_by_status(spark: SparkSession, delivered: DataFrame) -> DataFrame:
    """Mean, exact median and count of scores per class; always three rows."""
    stats = (
        _reviewed(delivered)
        .groupBy("delivery_status")
        .agg(
            F.avg("review_score").alias("avg_score"),
            F.median(F.col("review_score").cast("double")).alias("median_score"),
            F.count(F.lit(1)).alias("n_orders"),
        )
    )
    return complete_statuses(spark, stats).select(
        "delivery_status", "avg_score", "median_score", "n_orders"
    )


def overall_review(delivered: DataFrame) -> DataFrame:
    """Mean of the non-null scores and how many there are."""
    return delivered.agg(
        F.avg("review_score").alias("avg_review"),
        F.count("review_score").alias("n_reviewed"),
    )


def score_distribution(delivered: DataFrame) -> DataFrame:
    """Orders per (class, score) pair that occurs, with the score as text."""
    return (
        _reviewed(delivered)
        .groupBy("delivery_status", "review_score")
        .agg(F.count(F.lit(1)).alias("n_orders"))
        .select(
            "delivery_status", "review_score",
            score_label("review_score").alias("score_label"), "n_orders",
        )
    )


def review_by_delay_bin(delivered: DataFrame, bins: Sequence[int] = TWO_DAY_BINS) -> DataFrame:
    """Mean score and order count per non-empty delay bin, with the bin's midpoint."""
    lo, hi, width = bins
    return (
        _reviewed(delivered)
        .withColumn("delay_bin", delay_bin("delivery_delay_days", lo, hi, width))
        .where(F.col("delay_bin").isNotNull())
        .groupBy("delay_bin")
        .agg(F.avg("review_score").alias("avg_review"), F.count(F.lit(1)).alias("n_orders"))
        .select(
            "delay_bin",
            bin_midpoint("delay_bin", lo, width).alias("delay_midpoint"),
            "avg_review",
            "n_orders",
        )
        .orderBy("delay_bin")
    )


def review_trend(delivered: DataFrame, bins: Sequence[int] = TWO_DAY_BINS) -> DataFrame:
    """The delay-bin means with a robust LOWESS trend through them."""
    points = review_by_delay_bin(delivered, bins)
    return lowess_trend(points, "delay_midpoint", "avg_review").select(
        "delay_bin", "delay_midpoint", "avg_review", "n_orders", "trend"
    ).orderBy("delay_bin")


def review_gap(by_status: DataFrame) -> DataFrame:
    """Score points Super Late orders lose against On Time orders."""
    on_time, super_late = DELIVERY_STATUSES[0], DELIVERY_STATUSES[2]
    return by_status.agg(
        F.max(F.when(F.col("delivery_status") == on_time, F.col("avg_score"))).alias("on_time_avg"),
        F.max(F.when(F.col("delivery_status") == super_late, F.col("avg_score"))).alias("super_late_avg"),
    ).withColumn("gap", F.col("on_time_avg") - F.col("super_late_avg"))


def review_box_stats(delivered: DataFrame) -> DataFrame:
    """Box-plot figures of scores per class that has at least one score."""
    return box_stats(_reviewed(delivered), "delivery_status", "review_score")


def delay_score_correlation(delivered: DataFrame) -> DataFrame:
    """Pearson correlation of delay and score over orders that have both."""
    return pearson(delivered, "delivery_delay_days", "review_score")


def delay_summary(delivered: DataFrame) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of whole days late."""
    return describe_column(delivered, "delivery_delay_days")


def approx_delay_quantiles(
    delivered: DataFrame, qs: Sequence[float] = QUANTILES, accuracy: int = 10_000
) -> DataFrame:
    """Approximate delay percentiles with rank error at most ``n / accuracy``.

    ``percentile_approx`` keeps a mergeable sketch per task, so the cost is
    one pass and a few kilobytes per task whatever the row count.  Each
    answer is a delay that occurs in the data.
    """
    pct = F.array(*[F.lit(float(q)) for q in qs])
    sketch = delivered.where(F.col("delivery_delay_days").isNotNull()).agg(
        F.percentile_approx("delivery_delay_days", pct, accuracy).alias("v")
    )
    return sketch.select(F.posexplode("v").alias("i", "delay_days")).select(
        F.element_at(pct, F.col("i") + 1).alias("quantile"),
        F.col("delay_days").cast("bigint").alias("delay_days"),
    )


def delay_histogram(delivered: DataFrame, max_bins: int = 80) -> DataFrame:
    """Orders per delay bin and class; all classes share the same bins.

    The bins start at the smallest delay and have width
    ``ceil((max - min + 1) / max_bins)``, closed on the left.  The orders are
    first counted per (whole-day delay, class): at most three rows per day of
    the delay range, however many orders there are.  The range and the bins
    are then taken from that small table (the range through a window over
    it), so the order pipeline runs once.
    """
    counts = (
        delivered.where(F.col("delivery_delay_days").isNotNull())
        .groupBy("delivery_delay_days", "delivery_status")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    everything = Window.partitionBy()
    lo = F.min("delivery_delay_days").over(everything)
    hi = F.max("delivery_delay_days").over(everything)
    width = F.floor((hi - lo + F.lit(max_bins)) / F.lit(max_bins)).cast("bigint")
    binned = counts.select(
        "delivery_status",
        "_n",
        width.alias("_width"),
        (lo + F.floor((F.col("delivery_delay_days") - lo) / width) * width).cast("bigint").alias("bin_start"),
    )
    return (
        binned.groupBy("bin_start", "_width", "delivery_status")
        .agg(F.sum("_n").cast("bigint").alias("n_orders"))
        .select(
            "bin_start",
            (F.col("bin_start") + F.col("_width")).cast("bigint").alias("bin_end"),
            "delivery_status",
            "n_orders",
        )
    )


# --- Reference SQL (DuckDB) ------------------------------------------------------

_STATUSES = "(VALUES ('On Time', 1), ('Late', 2), ('Super Late', 3)) AS st(delivery_status, status_rank)"

REVIEW_BY_STATUS_SQL = f"""WITH {_DELIVERED}, agg AS (
  SELECT delivery_status, avg(review_score) AS avg_score,
         quantile_cont(CAST(review_score AS DOUBLE), 0.5) AS median_score, count(*) AS n_orders
  FROM delivered WHERE review_score IS NOT NULL GROUP BY delivery_status)
SELECT st.delivery_status, a.avg_score, a.median_score, a.n_orders
FROM {_STATUSES} LEFT JOIN agg a ON a.delivery_status = st.delivery_status"""

OVERALL_REVIEW_SQL = f"""WITH {_DELIVERED}
SELECT avg(review_score) AS avg_review, count(review_score) AS n_reviewed FROM delivered"""

SCORE_DISTRIBUTION_SQL = f"""WITH {_DELIVERED}
SELECT delivery_status, review_score, CAST(review_score AS VARCHAR) AS score_label, count(*) AS n_orders
FROM delivered WHERE review_score IS NOT NULL GROUP BY delivery_status, review_score"""


def _bins_sql(lo: int, hi: int, width: int) -> str:
    return f"""WITH {_DELIVERED}, b AS (
  SELECT CAST(ceil((delivery_delay_days - ({lo})) / {float(width)}) - 1 AS INTEGER) AS delay_bin, review_score
  FROM delivered
  WHERE review_score IS NOT NULL AND delivery_delay_days > {lo} AND delivery_delay_days <= {hi})
SELECT delay_bin, CAST(delay_bin AS DOUBLE) * {float(width)} + ({lo}) + {width / 2.0} AS delay_midpoint,
       avg(review_score) AS avg_review, count(*) AS n_orders
FROM b GROUP BY delay_bin"""


REVIEW_BY_DELAY_BIN_SQL = _bins_sql(*TWO_DAY_BINS)

REVIEW_BY_DELAY_BIN_WIDE_SQL = _bins_sql(*THREE_DAY_BINS)

REVIEW_GAP_SQL = f"""WITH {_DELIVERED}, a AS (
  SELECT avg(review_score) FILTER (WHERE delivery_status = 'On Time') AS on_time_avg,
         avg(review_score) FILTER (WHERE delivery_status = 'Super Late') AS super_late_avg
  FROM delivered WHERE review_score IS NOT NULL)
SELECT on_time_avg, super_late_avg, on_time_avg - super_late_avg AS gap FROM a"""

REVIEW_BOX_STATS_SQL = f"""WITH {_DELIVERED}, s AS (
  SELECT delivery_status, CAST(review_score AS DOUBLE) AS v FROM delivered WHERE review_score IS NOT NULL),
q AS (
  SELECT delivery_status, count(*) AS n_orders, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
         quantile_cont(v, 0.75) AS q3
  FROM s GROUP BY delivery_status),
w AS (
  SELECT q.*, q3 - q1 AS iqr,
         least((SELECT min(v) FROM s WHERE s.delivery_status = q.delivery_status AND v >= q1 - 1.5 * (q3 - q1)), q1) AS whisker_low,
         greatest((SELECT max(v) FROM s WHERE s.delivery_status = q.delivery_status AND v <= q3 + 1.5 * (q3 - q1)), q3) AS whisker_high
  FROM q)
SELECT delivery_status, n_orders, q1, median, q3, iqr, whisker_low, whisker_high,
       (SELECT count(*) FROM s WHERE s.delivery_status = w.delivery_status
          AND (v < w.whisker_low OR v > w.whisker_high)) AS n_outliers
FROM w"""

DELAY_SCORE_CORRELATION_SQL = f"""WITH {_DELIVERED}, p AS (
  SELECT CAST(delivery_delay_days AS DOUBLE) AS x, CAST(review_score AS DOUBLE) AS y
  FROM delivered WHERE delivery_delay_days IS NOT NULL AND review_score IS NOT NULL)
SELECT count(*) AS n,
       CASE WHEN count(*) < 2 OR var_pop(x) = 0 OR var_pop(y) = 0 THEN NULL ELSE corr(x, y) END AS pearson_r
FROM p"""

DELAY_SUMMARY_SQL = f"""WITH {_DELIVERED}, d AS (
  SELECT CAST(delivery_delay_days AS DOUBLE) AS v FROM delivered WHERE delivery_delay_days IS NOT NULL)
SELECT count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
       max(v) AS max
FROM d"""

DELAY_HISTOGRAM_SQL = f"""WITH {_DELIVERED}, k AS (
  SELECT delivery_delay_days AS d, delivery_status FROM delivered WHERE delivery_delay_days IS NOT NULL),
r AS (SELECT min(d) AS lo, CAST(ceil((max(d) - min(d) + 1) / 80.0) AS BIGINT) AS width FROM k),
b AS (SELECT (SELECT lo FROM r) + CAST(floor((d - (SELECT lo FROM r)) / CAST((SELECT width FROM r) AS DOUBLE))
                AS BIGINT) * (SELECT width FROM r) AS bin_start,
             (SELECT width FROM r) AS width, delivery_status FROM k)
SELECT bin_start, bin_start + width AS bin_end, delivery_status, count(*) AS n_orders
FROM b GROUP BY bin_start, width, delivery_status"""
