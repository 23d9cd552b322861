"""Overdue alerts: raised by the clock, once each, with restarts between the events."""

from __future__ import annotations

import datetime as dt

from dispatchlens.streaming.alerts import EVENT_SCHEMA, overdue_alerts_stream, read_alerts


def at(day, hour=0, second=0):
    return dt.datetime(2018, 3, day, hour, 0, second)


def feed(spark, tmp_path, events):
    """Append events as new files, run the stream until it has caught up, and return all alerts so far."""
    source, out = str(tmp_path / "events"), str(tmp_path / "alerts")
    rows = [(*e, None, None) if len(e) == 3 else e for e in events]
    spark.createDataFrame(rows, EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(source)
    stream = spark.readStream.schema(EVENT_SCHEMA).parquet(source)
    overdue_alerts_stream(stream, str(tmp_path / "checkpoint"), out).awaitTermination()
    return sorted((r.order_id, r.customer_id, r.overdue_since, r.phase) for r in read_alerts(spark, out).collect())


def test_alerts_are_raised_by_the_clock_and_once(spark, tmp_path):
    # Made-up orders, all promised for 5 March and so overdue from 6 March, but for "open-ended" and "later".
    first = [(o, "purchased", at(1), f"buyer of {o}", at(5))
             for o in ("silent", "approved", "sent", "in time", "just late", "last second", "twice")]
    first += [("twice", "purchased", at(1), "buyer of twice", at(5)), ("open-ended", "purchased", at(1), "b", None),
              ("later", "purchased", at(1), "b", at(20)), (None, "purchased", at(1), "b", at(5)),
              ("approved", "approved", at(2)), ("sent", "approved", at(2)), ("sent", "handed_over", at(3)),
              ("early", "approved", at(3)), ("in time", "delivered", at(4))]
    assert feed(spark, tmp_path, first) == []
    second = [("early", "purchased", at(4), "buyer of early", at(5)), ("last second", "delivered", at(5, 23, 59))]
    assert feed(spark, tmp_path, second) == []
    # The clock reaches 6 March with one order's delivery; every other open order is overdue at that moment.
    overdue = {"silent": "awaiting_approval", "approved": "in_warehouse", "sent": "in_transit",
               "just late": "awaiting_approval", "twice": "awaiting_approval", "early": "in_warehouse"}
    expected = sorted((o, f"buyer of {o}", at(6), phase) for o, phase in overdue.items())
    assert feed(spark, tmp_path, [("just late", "delivered", at(6))]) == expected
    # What happens afterwards changes no alert and raises none again.
    later = [("silent", "approved", at(7)), ("silent", "delivered", at(8)), ("sent", "delivered", at(9))]
    assert feed(spark, tmp_path, later) == expected


def test_late_handover_in_the_same_batch_does_not_count(spark, tmp_path):
    events = [("o", "purchased", at(1), "b", at(5)), ("o", "handed_over", at(6)), ("o", "delivered", at(7)),
              ("promised too early", "purchased", at(9), "c", at(2))]
    assert feed(spark, tmp_path, events) == [("o", "b", at(6), "awaiting_approval"),
                                             ("promised too early", "c", at(3), "awaiting_approval")]


def test_no_events(spark, tmp_path):
    assert feed(spark, tmp_path, []) == []


def test_many_open_orders_share_few_states(spark, tmp_path):
    # Made-up orders: every third is delivered in time, the others never.
    source, out = str(tmp_path / "events"), str(tmp_path / "alerts")
    bought = [(f"o{k}", "purchased", at(1), f"b{k}", at(5)) for k in range(3000)]
    spark.createDataFrame(bought + [(f"o{k}", "delivered", at(2), None, None) for k in range(0, 3000, 3)], EVENT_SCHEMA).write.parquet(source)

    def run():
        stream = overdue_alerts_stream(spark.readStream.schema(EVENT_SCHEMA).parquet(source), str(tmp_path / "checkpoint"), out)
        stream.awaitTermination()
        return stream.lastProgress["stateOperators"][0]["numRowsTotal"]

    assert 0 < run() <= 1024
    spark.createDataFrame([("last", "delivered", at(6), None, None)], EVENT_SCHEMA).write.mode("append").parquet(source)
    assert run() == 1
    found = sorted((r.order_id, r.customer_id, r.overdue_since, r.phase) for r in read_alerts(spark, out).collect())
    assert found == sorted((f"o{k}", f"b{k}", at(6), "awaiting_approval") for k in range(3000) if k % 3)
