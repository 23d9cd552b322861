"""Results that must not depend on partitioning, shuffle width or grain."""

from __future__ import annotations

import pyspark.sql.functions as F

from dispatchlens.operators.filters import excluded_filter
from dispatchlens.plans import master as m
from dispatchlens.plans import phases as ph
from dispatchlens.plans import states as st
from dispatchlens.sources.raw import Sources
from tests.compare import assert_frames_match
from tests.conftest import table_dir


def _reports(spark, orders, reviews, buyers):
    delivered = m.build_delivered(m.build_master(orders, reviews, buyers))
    phases = m.build_phases(delivered, keep_seconds=True)
    return {
        "scorecard": st.state_scorecard(delivered).toPandas(),
        "cohorts": st.cohort_comparison(st.state_scorecard(delivered)).toPandas(),
        "phase_means": ph.phase_means(spark, phases, 2).toPandas(),
        "by_state": ph.phase_means_by_state(phases).toPandas(),
    }


def test_results_survive_repartitioning_and_shuffle_width(spark):
    src = Sources(spark, table_dir("odd"))
    base = _reports(spark, src.shop_orders, src.order_reviews, src.buyers)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        shuffled = _reports(
            spark,
            src.shop_orders.repartition(7, F.rand(1)),
            src.order_reviews.repartition(5, F.rand(2)),
            src.buyers.repartition(2),
        )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for name in base:
        # Exact: the means are built from whole-second and whole-tenth sums.
        assert_frames_match(shuffled[name], base[name], tol=0.0)


def test_delivered_and_excluded_partition_the_master(spark):
    src = Sources(spark, table_dir("odd"))
    master = m.build_master(src.shop_orders, src.order_reviews, src.buyers)
    delivered = m.build_delivered(master).select("order_id")
    excluded = excluded_filter(master).select("order_id")
    assert delivered.intersect(excluded).count() == 0
    assert delivered.union(excluded).distinct().count() == master.count()


def test_phases_sum_to_the_lead_time(spark):
    src = Sources(spark, table_dir("odd"))
    delivered = m.build_delivered(m.build_master(src.shop_orders, src.order_reviews, src.buyers))
    phases = m.build_phases(delivered, keep_seconds=True)
    total = F.col("processing_seconds") + F.col("warehouse_seconds") + F.col("transit_seconds")
    lead = (F.col("order_delivered_customer_date") - F.col("order_purchase_timestamp")).cast("bigint")
    assert phases.where(total != lead).count() == 0
    shares = st.delivery_kpis_by_state(delivered).select(
        (F.col("pct_on_time") + F.col("pct_late_1_5d") + F.col("pct_super_late")).alias("s")
    )
    assert shares.where(F.abs(F.col("s") - 100) > 1e-9).count() == 0
