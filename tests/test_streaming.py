"""Streaming jobs: restarts resume without losing or double counting rows."""

from __future__ import annotations

import pyspark.sql.functions as F
from pyspark.sql import Window

from dispatchlens.operators.dedup import earliest_review
from dispatchlens.plans import master as m
from dispatchlens.plans import states as st
from dispatchlens.sources.raw import read_raw_table
from dispatchlens.streaming import (
    earliest_review_stream,
    read_table_stream,
    state_scorecard_stream,
    status_counts_stream,
)
from dispatchlens.streaming.queries import current_earliest_reviews
from tests.compare import assert_frames_match
from tests.conftest import table_dir


def split_into_files(spark, df, folder, parts):
    """Write ``df`` as ``parts`` Parquet files, in stored order, one per call."""
    indexed = df.withColumn("_row", F.monotonically_increasing_id())
    n = indexed.count()
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    ranked = indexed.withColumn("_rank", F.row_number().over(Window.orderBy("_row")) - 1)
    for i in range(parts):
        (ranked.where((F.col("_rank") >= bounds[i]) & (F.col("_rank") < bounds[i + 1]))
         .drop("_row", "_rank").coalesce(1).write.mode("append").parquet(folder))


def test_status_counts_survive_restart_and_late_copies(spark, tmp_path):
    data = table_dir("odd")
    orders = read_raw_table(spark, data, "shop_orders")
    src = str(tmp_path / "orders")
    split_into_files(spark, orders, src, 2)
    ck, out = str(tmp_path / "ck"), str(tmp_path / "out")
    status_counts_stream(read_table_stream(spark, src, "shop_orders", 1), ck, out).awaitTermination()
    # New files arrive after a stop: more rows, and copies of rows already counted.
    split_into_files(spark, orders, src, 2)
    status_counts_stream(read_table_stream(spark, src, "shop_orders", 1), ck, out).awaitTermination()
    expected = m.distinct_orders(orders).groupBy("order_status").agg(F.count(F.lit(1)).alias("n_orders"))
    assert_frames_match(spark.read.parquet(out).toPandas(), expected.toPandas())


def test_state_scorecard_stream_equals_batch(spark, tmp_path):
    data = table_dir("odd")
    orders = read_raw_table(spark, data, "shop_orders")
    reviews = read_raw_table(spark, data, "order_reviews")
    buyers = m.distinct_buyers(read_raw_table(spark, data, "buyers"))
    ck, out = str(tmp_path / "ck"), str(tmp_path / "out")
    first = earliest_review(reviews).select("order_id", "review_score")
    # The first run sees the early half of the rows; after a stop the rest
    # arrives (with copies of rows already counted) and a second run resumes.
    src = str(tmp_path / "orders")
    early = orders.limit(1500)
    split_into_files(spark, early, src, 2)
    state_scorecard_stream(read_table_stream(spark, src, "shop_orders", 1), first, buyers, ck, out).awaitTermination()
    split_into_files(spark, orders, src, 2)
    state_scorecard_stream(read_table_stream(spark, src, "shop_orders", 1), first, buyers, ck, out).awaitTermination()
    expected = st.state_scorecard(m.build_delivered(m.build_master(orders, reviews, buyers)))
    assert_frames_match(spark.read.parquet(out).toPandas(), expected.toPandas())


def test_earliest_review_stream_replaces_with_late_earlier_reviews(spark, tmp_path):
    # Made-up reviews: a later file brings an earlier review for o1.
    ddl = ("review_id string, order_id string, review_score int, review_comment_title string, "
           "review_comment_message string, review_creation_date string, review_answer_timestamp string")
    src = str(tmp_path / "reviews")
    spark.createDataFrame(
        [("r5", "o1", 5, None, None, "2018-03-01 00:00:00", None), ("r9", "o2", 2, None, None, None, None)], ddl
    ).coalesce(1).write.mode("append").parquet(src)
    ck, out = str(tmp_path / "ck"), str(tmp_path / "changes")
    earliest_review_stream(read_table_stream(spark, src, "order_reviews", 1), ck, out).awaitTermination()
    spark.createDataFrame(
        [("r1", "o1", 1, None, None, "2018-02-01 00:00:00", None), ("r0", "o2", 4, None, None, "N/A", None),
         ("r7", "o3", None, None, None, "2018-01-01 00:00:00", None)], ddl
    ).coalesce(1).write.mode("append").parquet(src)
    earliest_review_stream(read_table_stream(spark, src, "order_reviews", 1), ck, out).awaitTermination()
    got = {r.order_id: (r.review_id, r.review_score) for r in current_earliest_reviews(spark, out).collect()}
    assert got == {"o1": ("r1", 1), "o2": ("r0", 4), "o3": ("r7", None)}


def test_earliest_review_stream_on_odd_tables(spark, tmp_path):
    data = table_dir("odd")
    reviews = read_raw_table(spark, data, "order_reviews")
    src = str(tmp_path / "reviews")
    split_into_files(spark, reviews, src, 3)
    ck, out = str(tmp_path / "ck"), str(tmp_path / "changes")
    earliest_review_stream(read_table_stream(spark, src, "order_reviews", 1), ck, out).awaitTermination()
    assert_frames_match(current_earliest_reviews(spark, out).toPandas(), earliest_review(reviews).toPandas())
