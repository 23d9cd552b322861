"""Picking one row per key.

The picker is an aggregation (``min`` of an ordered struct) rather than a
``row_number`` window: the aggregate combines map-side before the shuffle,
so an order with very many reviews costs one partial row per task
instead of one sorted partition, and the result comes out hash-partitioned
on ``order_id``, ready for the join with the orders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispatchlens.functions.timestamps import parse_timestamp


def earliest_review(reviews: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """One review per order: earliest creation date, undated last, then smallest id.

    Returns ``order_id, review_id, review_score, review_creation_date`` and the
    columns named in ``also``, with the date parsed to ``timestamp_ntz``.  Repeated identical rows do not
    matter, and the winner does not depend on row order.
    """
    created = parse_timestamp("review_creation_date")
    ranked = F.struct(
        created.isNull().alias("undated"),
        created.alias("review_creation_date"),
        F.col("review_id"),
        F.col("review_score"),
        *[F.col(c) for c in also],
    )
    return (
        reviews.groupBy("order_id")
        .agg(F.min(ranked).alias("r"))
        .select(
            "order_id",
            F.col("r.review_id").alias("review_id"),
            F.col("r.review_score").alias("review_score"),
            F.col("r.review_creation_date").alias("review_creation_date"),
            *[F.col(f"r.{c}").alias(c) for c in also],
        )
    )
