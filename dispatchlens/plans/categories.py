"""Which product categories arrive late, and how complete the labels are."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dispatchlens.functions.delivery import is_late
from dispatchlens.functions.labels import UNKNOWN_CATEGORY
from dispatchlens.functions.numeric import percentage, round_half_even
from dispatchlens.operators.filters import known_category_filter, min_volume_filter
from dispatchlens.plans.master import DELIVERED_CAT_CTES as _DELIVERED_CAT
from dispatchlens.plans.states import sql_pct, sql_round

LABEL = "product_category_name_english"


def _translated_names(category_names: DataFrame) -> DataFrame:
    return (
        category_names.where(F.col("product_category_name").isNotNull())
        .select("product_category_name")
        .distinct()
        .withColumn("_translated", F.lit(True))
    )


def translation_coverage(products: DataFrame, category_names: DataFrame) -> DataFrame:
    """Products whose category has a translation, all products, and the share."""
    names = _translated_names(category_names)
    return (
        products.select("product_category_name")
        .join(names, "product_category_name", "left")
        .agg(
            F.count_if(F.coalesce(F.col("_translated"), F.lit(False))).alias("translated_products"),
            F.count(F.lit(1)).alias("total_products"),
        )
        .withColumn("pct_translated", percentage("translated_products", "total_products"))
    )


def untranslated_categories(products: DataFrame, category_names: DataFrame) -> DataFrame:
    """Categories used by products that have no translation, with product counts."""
    names = _translated_names(category_names)
    return (
        products.where(F.col("product_category_name").isNotNull())
        .join(names, "product_category_name", "left_anti")
        .groupBy("product_category_name")
        .agg(F.count(F.lit(1)).alias("n_products"))
    )


def translation_pairs(category_names: DataFrame) -> DataFrame:
    """Distinct (source name, English name) pairs with both present."""
    return (
        category_names.where(
            F.col("product_category_name").isNotNull() & F.col(LABEL).isNotNull()
        )
        .select("product_category_name", LABEL)
        .distinct()
    )


def category_coverage(delivered_cat: DataFrame) -> DataFrame:
    """Delivered orders, how many got a known label, and the number of labels."""
    return delivered_cat.agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count_if(F.col(LABEL) != F.lit(UNKNOWN_CATEGORY)).alias("n_known"),
        F.count_distinct(LABEL).alias("n_labels"),
    )


def category_scorecard(delivered_cat: DataFrame) -> DataFrame:
    """Per known label: orders, late orders, mean score (2 dp) and late % (1 dp)."""
    return (
        known_category_filter(delivered_cat)
        .groupBy(LABEL)
        .agg(
            F.count(F.lit(1)).alias("total"),
            F.count_if(is_late("delivery_status")).alias("late"),
            F.avg("review_score").alias("_review"),
        )
        .select(
            LABEL,
            "total",
            "late",
            round_half_even("_review", 2).alias("avg_review"),
            round_half_even(percentage("late", "total"), 1).alias("pct_late"),
        )
    )


def top_categories(cat_stats: DataFrame, n: int = 20, min_orders: int = 50) -> DataFrame:
    """The ``n`` latest labels among those with at least ``min_orders`` orders.

    Ties on the late percentage are broken by label, ascending.
    """
    order = [F.desc("pct_late"), F.asc(LABEL)]
    return (
        min_volume_filter(cat_stats, min_orders)
        .orderBy(*order)
        .limit(n)
        # The window runs over the n kept rows only.
        .withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
        .select("rank", LABEL, "total", "late", "avg_review", "pct_late")
        .orderBy("rank")
    )


def state_category_scorecard(delivered_cat: DataFrame) -> DataFrame:
    """Late share and mean score per (state, known label); unrounded."""
    return (
        known_category_filter(delivered_cat.where(F.col("customer_state").isNotNull()))
        .groupBy("customer_state", LABEL)
        .agg(
            F.count(F.lit(1)).alias("total"),
            F.count_if(is_late("delivery_status")).alias("late"),
            F.avg("review_score").alias("avg_review"),
        )
        .select(
            "customer_state", LABEL, "total", "late",
            percentage("late", "total").alias("pct_late"), "avg_review",
        )
    )


# --- Reference SQL (DuckDB) ------------------------------------------------------

TRANSLATION_COVERAGE_SQL = """
SELECT count(*) FILTER (WHERE product_category_name IN (SELECT product_category_name FROM category_names))
         AS translated_products,
       count(*) AS total_products,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE product_category_name IN
                        (SELECT product_category_name FROM category_names)) AS DOUBLE) / count(*) * 100 END
         AS pct_translated
FROM products"""

UNTRANSLATED_CATEGORIES_SQL = """
SELECT product_category_name, count(*) AS n_products
FROM products
WHERE product_category_name IS NOT NULL
  AND product_category_name NOT IN (SELECT product_category_name FROM category_names
                                    WHERE product_category_name IS NOT NULL)
GROUP BY product_category_name"""

TRANSLATION_PAIRS_SQL = """
SELECT DISTINCT product_category_name, product_category_name_english FROM category_names
WHERE product_category_name IS NOT NULL AND product_category_name_english IS NOT NULL"""

CATEGORY_COVERAGE_SQL = f"""WITH {_DELIVERED_CAT}
SELECT count(*) AS n_orders,
       count(*) FILTER (WHERE product_category_name_english <> 'Unknown') AS n_known,
       count(DISTINCT product_category_name_english) AS n_labels
FROM delivered_cat"""

_CATEGORY_CARD = f"""
cat_agg AS (
  SELECT product_category_name_english, count(*) AS total,
         count(*) FILTER (WHERE delivery_status IN ('Late', 'Super Late')) AS late,
         avg(review_score) AS mean_review
  FROM delivered_cat WHERE product_category_name_english NOT IN ('Unknown', 'unknown')
  GROUP BY product_category_name_english),
cat_card AS (
  SELECT product_category_name_english, total, late,
         {sql_round('mean_review', 2)} AS avg_review,
         {sql_round(sql_pct('late', 'total'), 1)} AS pct_late
  FROM cat_agg)
"""

CATEGORY_SCORECARD_SQL = f"WITH {_DELIVERED_CAT}, {_CATEGORY_CARD} SELECT * FROM cat_card"

TOP_CATEGORIES_SQL = f"""WITH {_DELIVERED_CAT}, {_CATEGORY_CARD}, ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY pct_late DESC, product_category_name_english ASC) AS INTEGER) AS rank, *
  FROM cat_card WHERE total >= 50)
SELECT rank, product_category_name_english, total, late, avg_review, pct_late FROM ranked WHERE rank <= 20"""

STATE_CATEGORY_SCORECARD_SQL = f"""WITH {_DELIVERED_CAT}
SELECT customer_state, product_category_name_english, count(*) AS total,
       count(*) FILTER (WHERE delivery_status IN ('Late', 'Super Late')) AS late,
       {sql_pct("count(*) FILTER (WHERE delivery_status IN ('Late', 'Super Late'))", 'count(*)')} AS pct_late,
       avg(review_score) AS avg_review
FROM delivered_cat
WHERE customer_state IS NOT NULL AND product_category_name_english <> 'Unknown'
GROUP BY customer_state, product_category_name_english"""
