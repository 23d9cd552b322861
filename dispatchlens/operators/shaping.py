"""Deterministic previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def preview_rows(df: DataFrame, order_by: Sequence[str], n: int) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order, nulls last, ties broken by the remaining columns.

    Planned as a top-k (each task keeps its best ``n`` rows), so the preview
    never sorts or collects the whole table.
    """
    rest = [c for c in df.columns if c not in order_by]
    return df.orderBy(*[F.asc_nulls_last(c) for c in [*order_by, *rest]]).limit(n)
