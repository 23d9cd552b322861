"""Joins of the delivery analysis and the small dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlens.functions.delivery import DELIVERY_STATUSES

def status_dimension(spark: SparkSession) -> DataFrame:
    """The three delivery classes with their display rank (1 to 3), as a literal table."""
    rows = F.array(*[
        F.struct(F.lit(s).alias("delivery_status"), F.lit(i + 1).alias("status_rank"))
        for i, s in enumerate(DELIVERY_STATUSES)
    ])
    return spark.range(1).select(F.inline(rows))


def complete_statuses(spark: SparkSession, stats: DataFrame) -> DataFrame:
    """Always three class rows: an absent class gets null measures.

    ``stats`` is an aggregate keyed by ``delivery_status``, a three-valued
    column, so it has at most three rows and is broadcast into the join with
    the literal class table.
    """
    return (
        status_dimension(spark)
        .join(F.broadcast(stats), "delivery_status", "left")
        .orderBy("status_rank")
    )


def translate_categories(products: DataFrame, category_names: DataFrame) -> DataFrame:
    """Add ``product_category_name_english``; null when untranslated.

    Repeated translation rows count once.
    """
    names = category_names.select(
        "product_category_name", "product_category_name_english"
    ).dropDuplicates(["product_category_name"])
    return products.join(names, "product_category_name", "left")


def state_geo_join(state_stats: DataFrame, features: DataFrame) -> DataFrame:
    """Match state metrics to map features on the feature's state key."""
    return state_stats.join(features, state_stats["customer_state"] == features["state_key"], "inner")
