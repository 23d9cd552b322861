"""Structured Streaming versions of the running reports.

Order or review rows arrive as an append-only stream of Parquet files.  Each
query keeps its running state in Spark's state store and commits progress
to a checkpoint folder, so a restart resumes where it stopped without
losing or double counting rows.  Results are written by ``foreachBatch``
with overwrites keyed by the batch, which makes a replayed batch harmless.
Alerts for overdue orders are appended to a table that lists the files of
each finished batch; their state is removed when an order is settled.

For large state (one entry per order ever seen) configure the RocksDB state
store provider (``spark.sql.streaming.stateStore.providerClass``) so state
lives on local disk rather than the executor heap.
"""

from dispatchlens.streaming.alerts import overdue_alerts_stream, read_alerts
from dispatchlens.streaming.queries import (
    earliest_review_stream,
    read_table_stream,
    state_scorecard_stream,
    status_counts_stream,
)

__all__ = [
    "earliest_review_stream",
    "overdue_alerts_stream",
    "read_alerts",
    "read_table_stream",
    "state_scorecard_stream",
    "status_counts_stream",
]
