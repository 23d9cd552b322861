"""The three streaming queries."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dispatchlens.functions.delivery import is_late
from dispatchlens.functions.numeric import percentage, round_half_even
from dispatchlens.functions.timestamps import parse_timestamp
from dispatchlens.operators.dedup import earliest_review
from dispatchlens.operators.filters import delivered_predicate
from dispatchlens.plans.master import ORDER_TIMESTAMPS, add_delay, sql_timestamp
from dispatchlens.plans.states import STATE_SCORECARD_SQL
from dispatchlens.sources.raw import bind_declared
from dispatchlens.sources.schemas import RAW_SCHEMAS
from dispatchlens.sources.sinks import write_table


# Files per micro-batch: a backlog is processed as a series of bounded batches.
MAX_FILES_PER_TRIGGER = 1000


def read_table_stream(
    spark: SparkSession, table_path: str, name: str, max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER
) -> DataFrame:
    """Stream the Parquet files of one table in arrival order, bound to its declared schema.

    ``table_path`` may be a single Parquet file or a folder of part files;
    files that appear later are picked up as new micro-batches, at most
    ``max_files_per_trigger`` files per batch.  The stream takes the schema
    the files are stored with (raw text or typed timestamps), or the
    declared raw schema while no file exists yet.
    """
    # A pattern makes the stream accept a single file; this one matches only the table's own name.
    path = table_path.rstrip("/")
    pattern = f"{path[:-1]}[{path[-1]}]"
    try:
        schema = spark.read.parquet(pattern).schema
    except AnalysisException:
        schema = RAW_SCHEMAS[name]
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return bind_declared(reader.parquet(pattern), name)


def _overwrite_snapshot(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        write_table(batch, path)

    return write


def _start(df: DataFrame, mode: str, sink, checkpoint: str, once: bool) -> StreamingQuery:
    writer = (
        df.writeStream.outputMode(mode)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def status_counts_stream(
    orders: DataFrame, checkpoint: str, output: str, once: bool = True
) -> StreamingQuery:
    """Running count of distinct orders per raw status (null status included).

    Orders are deduplicated on ``order_id`` in the state store, so a copy
    arriving much later is not counted again.  The result (one row per
    status) is small, so every batch overwrites it whole.
    """
    counts = (
        orders.dropDuplicates(["order_id"])
        .groupBy("order_status")
        .agg(F.count(F.lit(1)).alias("n_orders"))
    )
    return _start(counts, "complete", _overwrite_snapshot(output), checkpoint, once)


def state_scorecard_stream(
    orders: DataFrame,
    first_reviews: DataFrame,
    buyers: DataFrame,
    checkpoint: str,
    output: str,
    once: bool = True,
) -> StreamingQuery:
    """State scorecard kept current as order rows arrive.

    ``first_reviews`` (order_id, review_score: the earliest review of each
    order) and ``buyers`` (one row per customer_id) are static reference
    tables joined to each micro-batch.  The stream keeps exact sums and counts per state; every
    batch writes the rounded scorecard computed from them.
    """
    parsed = orders.dropDuplicates(["order_id"]).select(
        "order_id", "customer_id", "order_status",
        *[parse_timestamp(c).alias(c) for c in ORDER_TIMESTAMPS],
    )
    enriched = (
        parsed.join(first_reviews.select("order_id", "review_score"), "order_id", "left")
        .join(buyers.select("customer_id", "customer_state"), "customer_id", "left")
        .where(delivered_predicate())
    )
    sums = (
        add_delay(enriched)
        .where(F.col("customer_state").isNotNull())
        .groupBy("customer_state")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.count_if(is_late("delivery_status")).alias("late_orders"),
            F.sum("delivery_delay_days").alias("delay_sum"),
            F.count("delivery_delay_days").alias("delay_n"),
            F.sum("review_score").alias("score_sum"),
            F.count("review_score").alias("score_n"),
        )
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        write_table(scorecard_from_sums(batch), output)

    return _start(sums, "complete", write, checkpoint, once)


def scorecard_from_sums(sums: DataFrame) -> DataFrame:
    """The rounded state scorecard from per-state sums and counts."""
    def mean(total: str, n: str):
        return F.try_divide(F.col(total).cast("double"), F.col(n).cast("double"))

    return sums.select(
        "customer_state",
        "total_orders",
        "late_orders",
        round_half_even(mean("delay_sum", "delay_n"), 1).alias("avg_delay_days"),
        round_half_even(mean("score_sum", "score_n"), 2).alias("avg_review"),
        round_half_even(percentage("late_orders", "total_orders"), 1).alias("pct_late"),
    )


def earliest_review_stream(
    reviews: DataFrame, checkpoint: str, output: str, once: bool = True
) -> StreamingQuery:
    """The earliest review of each order, maintained as reviews arrive.

    The state store keeps the current winner per order; each batch emits
    only the orders whose winner changed (update mode) and writes them as
    that batch's slice of a change log, replacing the slice if the batch is
    replayed.  :func:`current_earliest_reviews` folds the log: the winner is
    a minimum, so the latest change of an order is also its smallest.
    """
    best = earliest_review(reviews)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_table(batch, f"{output}/batch={batch_id}")

    return _start(best, "update", write, checkpoint, once)


def current_earliest_reviews(spark: SparkSession, output: str) -> DataFrame:
    """Fold the change log written by :func:`earliest_review_stream`."""
    log = spark.read.parquet(output)
    ranked = F.struct(
        F.col("review_creation_date").isNull().alias("undated"),
        "review_creation_date", "review_id", "review_score",
    )
    return log.groupBy("order_id").agg(F.min(ranked).alias("r")).select(
        "order_id", "r.review_id", "r.review_score", "r.review_creation_date"
    )


# --- Reference SQL (DuckDB): the batch answers each stream converges to ---------

STREAMING_STATUS_COUNTS_SQL = """
SELECT order_status, count(DISTINCT order_id) AS n_orders FROM shop_orders GROUP BY order_status"""

STREAMING_STATE_SCORECARD_SQL = STATE_SCORECARD_SQL

STREAMING_EARLIEST_REVIEW_SQL = f"""WITH ranked AS (
  SELECT order_id, review_id, review_score, {sql_timestamp('review_creation_date')} AS review_creation_date,
         row_number() OVER (PARTITION BY order_id
                            ORDER BY {sql_timestamp('review_creation_date')} ASC NULLS LAST, review_id ASC) AS rn
  FROM order_reviews)
SELECT order_id, review_id, review_score, review_creation_date FROM ranked WHERE rn = 1"""
