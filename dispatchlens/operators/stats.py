"""Exact descriptive statistics, computed as Spark aggregates.

Quantiles use Spark's exact ``percentile`` aggregate (linear interpolation
between order statistics, position ``q * (n - 1)``).  Its buffer is a
value -> count map, so memory grows with the number of distinct values, not
rows: whole-day delays and 1-5 scores have only a few hundred at most.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(value: Column | str, qs: Sequence[float], frequency: Column | str | None = None) -> Column:
    """Array of exact quantiles of ``value`` (as doubles)."""
    v = F.col(value) if isinstance(value, str) else value
    pct = F.array(*[F.lit(float(q)) for q in qs])
    if frequency is None:
        return F.percentile(v.cast("double"), pct)
    f = F.col(frequency) if isinstance(frequency, str) else frequency
    return F.percentile(v.cast("double"), pct, f)


def describe_column(df: DataFrame, col: str) -> DataFrame:
    """One row: n, mean, sample std, min, p25, p50, p75, max of non-null ``col``.

    All measures but ``n`` are null when there is no value; ``std`` is null
    for a single value.
    """
    v = F.col(col)
    return df.where(v.isNotNull()).agg(
        F.count(v).alias("n"),
        F.avg(v.cast("double")).alias("mean"),
        F.stddev_samp(v.cast("double")).alias("std"),
        F.min(v).cast("double").alias("min"),
        exact_quantiles(v, (0.25, 0.5, 0.75)).alias("_q"),
        F.max(v).cast("double").alias("max"),
    ).select(
        "n", "mean", "std", "min",
        F.col("_q")[0].alias("p25"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p75"),
        "max",
    )


def box_stats(df: DataFrame, group: str, value: str, whis: float = 1.5) -> DataFrame:
    """Box-plot figures of ``value`` per ``group``.

    Quartiles are exact; whiskers are the furthest values within ``whis``
    IQR of the box and never inside it; outliers are values beyond the
    whiskers.  The data is reduced once to a (group, value, count) frequency
    table; quartiles, whiskers and outlier counts are window aggregates over
    that table partitioned by group, so the input is read once and only the
    frequency table is shuffled.  Meant for values with few distinct values
    (review scores): the table has one row per distinct value of a group.
    """
    freq = (
        df.where(F.col(value).isNotNull())
        .groupBy(group, value)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    per_group = Window.partitionBy(group)
    v = F.col(value).cast("double")
    quartiles = freq.select(
        group, value, "_n",
        F.sum("_n").over(per_group).alias("n_orders"),
        exact_quantiles(value, (0.25, 0.5, 0.75), "_n").over(per_group).alias("_q"),
    ).select(
        group, value, "_n", "n_orders",
        F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"),
    ).withColumn("iqr", F.col("q3") - F.col("q1"))
    low_fence = F.col("q1") - F.lit(whis) * F.col("iqr")
    high_fence = F.col("q3") + F.lit(whis) * F.col("iqr")
    whiskers = quartiles.select(
        "*",
        F.least(F.min(F.when(v >= low_fence, v)).over(per_group), F.col("q1")).alias("whisker_low"),
        F.greatest(F.max(F.when(v <= high_fence, v)).over(per_group), F.col("q3")).alias("whisker_high"),
    )
    beyond = (v < F.col("whisker_low")) | (v > F.col("whisker_high"))
    counted = whiskers.select(
        "*", F.sum(F.when(beyond, F.col("_n")).otherwise(F.lit(0))).over(per_group).cast("bigint").alias("n_outliers")
    )
    figures = ["n_orders", "q1", "median", "q3", "iqr", "whisker_low", "whisker_high", "n_outliers"]
    # Every row of a group carries the same figures; keep one (no new shuffle:
    # the rows are already partitioned by group).
    return counted.groupBy(group).agg(*[F.first(c).alias(c) for c in figures])


def pearson(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row: n pairs with both values and their Pearson correlation.

    Null when fewer than two pairs or when either variable is constant.
    Built from Spark's one-pass, shift-stable co-moment aggregates; the final
    division is a ``try_divide`` so a zero variance gives null rather than an
    error under ANSI arithmetic (where ``corr`` itself would raise).
    """
    both = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    xd, yd = F.col(x).cast("double"), F.col(y).cast("double")
    stats = both.agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_samp(xd, yd).alias("_cov"),
        F.var_samp(xd).alias("_vx"),
        F.var_samp(yd).alias("_vy"),
    )
    denom = F.sqrt(F.col("_vx")) * F.sqrt(F.col("_vy"))
    r = F.when((F.col("_vx") > 0) & (F.col("_vy") > 0), F.try_divide(F.col("_cov"), denom))
    return stats.select("n", F.when(F.col("n") >= 2, r).alias("pearson_r"))
