"""Alerts for open orders that break their delivery promise, raised as time passes.

Order events (purchase, approval, handover to the carrier, delivery) arrive as
a stream.  Each open order is remembered with the moment it becomes overdue; a
timer fires when the stream's clock, the latest event of any order, reaches
that moment, so an order about which nothing more is heard still raises its
alert.  An order is forgotten when it is delivered in time or its alert is out.

Orders share states and timers in groups: calling Python once for each order
would take far longer than judging it.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from dispatchlens.functions.timestamps import elapsed_seconds

PURCHASED, APPROVED, HANDED_OVER, DELIVERED = "purchased", "approved", "handed_over", "delivered"

EVENT_SCHEMA = (
    "order_id string, event string, event_time timestamp_ntz, "
    "customer_id string, order_estimated_delivery_date timestamp_ntz"
)
ALERT_SCHEMA = "order_id string, customer_id string, overdue_since timestamp_ntz, phase string"

# Stands for a time that has not come, or a promise without a date.
NEVER = 2**63 - 1

# Of an open order: purchase seen, buyer, moment it becomes overdue and first time of each later stage (microseconds),
# and the clock's time (milliseconds) after which it is overdue or, without a purchase, forgotten.
_ORDER = {
    "bought": "boolean", "customer_id": "string", "due": "long",
    APPROVED: "long", HANDED_OVER: "long", DELIVERED: "long", "timer": "long",
}
_STATE = ", ".join(f"{name} array<{kind}>" for name, kind in {"order_id": "string", **_ORDER}.items())


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _micros(wall_clock: Column) -> Column:
    """Microseconds since 1970 on the wall clock, whatever the session's time zone."""
    return (elapsed_seconds(_epoch(), wall_clock) * 1_000_000).cast("long")


def _wall_clock(micros: str) -> Column:
    seconds = (F.col(micros).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    return _epoch() + F.make_dt_interval(secs=seconds)


def _judge_orders(stray_ms: int):
    """The state transition of a group of orders; ``stray_ms`` is how long events without a purchase are kept."""

    def judge(_: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        orders = {order: dict(zip(_ORDER, known)) for order, *known in zip(*state.get)} if state.exists else {}
        for rows in () if state.hasTimedOut else batches:
            for order, event, at, buyer, due in zip(*(rows[c].tolist() for c in ("order_id", "event", "at", "customer_id", "due"))):
                if order not in orders:
                    orders[order] = dict(zip(_ORDER, (False, None, NEVER, NEVER, NEVER, NEVER, 0)))
                found = orders[order]
                if event in (APPROVED, HANDED_OVER, DELIVERED):
                    found[event] = min(found[event], at)
                elif event == PURCHASED and not found["bought"]:
                    # The clock stands a millisecond before the latest event, and a timer fires once the clock is past it.
                    found.update(bought=True, customer_id=buyer, due=due, timer=-(-due // 1000) - 2)
                if not found["bought"]:
                    found["timer"] = max(found["timer"], at // 1000 + stray_ms)
        clock, still_open, alerts = state.getCurrentWatermarkMs(), {}, []
        for order, found in orders.items():
            due = found["due"]
            if found["bought"] and (due == NEVER or found[DELIVERED] < due):
                continue
            if found["timer"] >= clock:
                still_open[order] = found
            elif found["bought"]:
                phase = (
                    "in_transit" if found[HANDED_OVER] < due else "in_warehouse" if found[APPROVED] < due else "awaiting_approval"
                )
                alerts.append((order, found["customer_id"], due, phase))
        if still_open:
            state.update((list(still_open), *([found[c] for found in still_open.values()] for c in _ORDER)))
            state.setTimeoutTimestamp(max(min(found["timer"] for found in still_open.values()), 1))
        elif state.exists:
            state.remove()
        if alerts:
            yield pd.DataFrame(alerts, columns=["order_id", "customer_id", "due", "phase"])

    return judge


def overdue_alerts(
    events: DataFrame, max_delay: str = "1 millisecond", stray: timedelta = timedelta(days=30), groups: int = 1024
) -> DataFrame:
    """One alert per order that is not delivered within 24 hours after its promised date.

    ``events`` is a stream with the columns of ``EVENT_SCHEMA``; the purchase
    carries the buyer and the promised date.  ``phase`` tells where the order
    was when it became overdue; later events change nothing.  An order without
    a promised date, or not yet overdue at the latest event, has no alert.
    Rows without an order or a time are ignored; of repeated events the first
    counts.

    By default events are expected in the order of their times.  Where they
    come later than others by up to ``max_delay``, alerts wait that long, and
    events still later are ignored.  An order's other events may come before
    its purchase by up to ``stray``; then they are forgotten.

    Orders are followed in ``groups`` of about equal size, chosen by a hash of
    their ids.  A task holds the open orders of one group and those in its new
    events; a checkpoint can only be resumed with the same number of groups.
    """
    at = _micros(F.col("event_time"))
    timed = (
        events.where("order_id is not null and event_time is not null")
        .select(
            "order_id", "event", "customer_id", at.alias("at"), F.timestamp_micros(at).alias("clock"),
            F.coalesce(_micros(F.col("order_estimated_delivery_date") + F.expr("INTERVAL 24 HOURS")), F.lit(NEVER)).alias("due"),
            F.pmod(F.hash("order_id"), F.lit(groups)).alias("order_group"),
        )
        .withWatermark("clock", max_delay)
    )
    alerts = timed.groupBy("order_group").applyInPandasWithState(
        _judge_orders(int(stray.total_seconds() * 1000)), "order_id string, customer_id string, due long, phase string",
        _STATE, "append", GroupStateTimeout.EventTimeTimeout,
    )
    return alerts.select("order_id", "customer_id", _wall_clock("due").alias("overdue_since"), "phase")


def overdue_alerts_stream(events: DataFrame, checkpoint: str, output: str, once: bool = True) -> StreamingQuery:
    """Append the alerts to the table at ``output``.

    Progress, states and timers are in the checkpoint, and the table lists the
    files of each finished batch, so a restart neither loses nor repeats alerts.
    """
    writer = overdue_alerts(events).writeStream.format("parquet").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start(output)


def read_alerts(spark: SparkSession, output: str) -> DataFrame:
    """All alerts raised so far."""
    return spark.read.schema(ALERT_SCHEMA).parquet(output)
