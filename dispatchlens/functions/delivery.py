"""Delay against the promised date and the three delivery classes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dispatchlens.functions.timestamps import _col, elapsed_seconds

# Delivery classes in display order; their position is the class's rank.
DELIVERY_STATUSES = ("On Time", "Late", "Super Late")
# Classes counted as late in scorecards (the headline KPI counts 'Late' alone).
LATE_STATUSES = ("Late", "Super Late")

SECONDS_PER_DAY = 86400


def delay_days(delivered: Column | str, estimated: Column | str) -> Column:
    """Whole days from the promised date to delivery, floored.

    12 hours early is -1 and 23:59:59 after a midnight estimate is 0.  Null
    when either timestamp is null.
    """
    seconds = elapsed_seconds(estimated, delivered)
    return F.floor(seconds.cast("double") / F.lit(SECONDS_PER_DAY)).cast("bigint")


def classify_delay(days: Column | str, on_time: int = 0, late: int = 5) -> Column:
    """'On Time' up to ``on_time`` days, 'Late' up to ``late``, else 'Super Late'.

    A null delay (no promised date) fails both tests and is 'Super Late'.
    """
    d = _col(days)
    return (
        F.when(d <= on_time, F.lit(DELIVERY_STATUSES[0]))
        .when(d <= late, F.lit(DELIVERY_STATUSES[1]))
        .otherwise(F.lit(DELIVERY_STATUSES[2]))
    )


def is_late(status: Column | str) -> Column:
    """True for 'Late' and 'Super Late'."""
    return _col(status).isin(*LATE_STATUSES)


def seconds_to_days(seconds: Column | str) -> Column:
    """Fractional days from seconds, as a double."""
    return _col(seconds).cast("double") / F.lit(float(SECONDS_PER_DAY))
