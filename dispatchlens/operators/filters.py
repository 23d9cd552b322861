"""Row filters of the delivery analysis."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Order statuses that never count as delivered, whatever their dates say.
EXCLUDED_STATUSES = ("canceled", "unavailable")


def delivered_predicate(exclude: Sequence[str] = EXCLUDED_STATUSES) -> Column:
    """Reached the buyer: a delivery date and a status outside ``exclude``.

    A null status is kept (it is not one of the excluded values), and any
    other status such as 'shipped' is kept too.
    """
    excluded = F.coalesce(F.col("order_status").isin(*exclude), F.lit(False))
    return ~excluded & F.col("order_delivered_customer_date").isNotNull()


def delivered_filter(master: DataFrame, exclude: Sequence[str] = EXCLUDED_STATUSES) -> DataFrame:
    """Orders that reached the buyer."""
    return master.where(delivered_predicate(exclude))


def excluded_filter(
    master: DataFrame, exclude: Sequence[str] = EXCLUDED_STATUSES, status_only: bool = False
) -> DataFrame:
    """The complement of :func:`delivered_filter`.

    With ``status_only`` only the status is tested, so orders that were
    never delivered but carry another status are not listed.
    """
    if status_only:
        return master.where(F.coalesce(F.col("order_status").isin(*exclude), F.lit(False)))
    return master.where(~delivered_predicate(exclude))


def drop_incomplete(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any of ``cols``."""
    return df.dropna(how="any", subset=list(cols))


def valid_phase_filter(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop rows where any phase duration is negative; zero is kept."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & (F.col(c) >= 0)
    return df.where(cond)


def slice_orders(
    df: DataFrame,
    states: Sequence[str] | None = None,
    statuses: Sequence[str] | None = None,
) -> DataFrame:
    """Dashboard selection by state and delivery class.

    ``None`` means no filter on that column.  An empty list selects nothing,
    and a null state never matches a list.
    """
    cond = F.lit(True)
    if states is not None:
        cond = cond & (F.col("customer_state").isin(*states) if states else F.lit(False))
    if statuses is not None:
        cond = cond & (F.col("delivery_status").isin(*statuses) if statuses else F.lit(False))
    return df.where(F.coalesce(cond, F.lit(False)))


def known_category_filter(df: DataFrame, col: str = "product_category_name_english") -> DataFrame:
    """Remove orders whose category label is 'Unknown'."""
    return df.where(~F.col(col).isin("Unknown", "unknown"))


def min_volume_filter(stats: DataFrame, min_orders: int, col: str = "total") -> DataFrame:
    """Keep groups with at least ``min_orders`` orders."""
    return stats.where(F.col(col) >= min_orders)
