"""Row-count checks that guard the joins' grain."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


class GrainError(AssertionError):
    """A join changed the number of rows it should have kept."""


def expect_row_count(what: str, expected: int, actual: int) -> None:
    """Fail when a table does not have the expected number of rows."""
    if expected != actual:
        raise GrainError(f"{what}: expected {expected} rows, found {actual}")


def check_one_row_per_key(what: str, stored: DataFrame, source_keys: DataFrame, key: str) -> None:
    """Fail unless ``stored`` has exactly one row per distinct key of ``source_keys``.

    Rows, distinct keys of the stored table and distinct keys of the source
    are counted in one job (the source count runs as a scalar subquery).
    """
    expected = source_keys.agg(F.count_distinct(key)).scalar()
    row = stored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(key).alias("keys"),
        expected.alias("expected"),
    ).first()
    expect_row_count(what, row["expected"], row["rows"])
    expect_row_count(f"{what} (distinct {key})", row["expected"], row["keys"])


class RowCounts:
    """Counts the rows at two places of one plan while it is written, so that no table is read again.

    ``before`` marks a table with one row per key and ``after`` what joins
    that keep all its rows made of it: equal counts mean one row per key still.
    """

    def __init__(self) -> None:
        self._before, self._after = Observation(), Observation()

    def before(self, df: DataFrame) -> DataFrame:
        return df.observe(self._before, F.count(F.lit(1)).alias("rows"))

    def after(self, df: DataFrame) -> DataFrame:
        return df.observe(self._after, F.count(F.lit(1)).alias("rows"))

    def check(self, recount: Callable[[], None]) -> None:
        """Call after the write; ``recount`` is the exact check, which fails if the tables are wrong.

        It only runs when the counts differ: tasks repeated after the loss of an
        executor may have counted rows twice.
        """
        written = self._after.get["rows"]
        # Spark drops the joins of an empty table from the plan, and the count before them too.
        if written == 0 or self._before.get["rows"] != written:
            recount()
