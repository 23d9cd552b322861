"""Refresh every report in one batch run.

Running the reports one by one repeats the order-level work (de-duplication
and the review, category and buyer joins) for each of them.  A scheduled
refresh does it once: the delivered orders, with buyer location and category
label, are written to the output folder and read back, the state scorecard
likewise, and every report is derived from those stored tables.  Reports that
only need the raw tables (translation, profiling and data-quality checks) read
them directly.  Each report is written to ``<out_dir>/<report>``, replacing
the previous refresh; the result is a manifest of row counts read back from
the written reports.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlens.plans import categories as cat
from dispatchlens.plans import master as m
from dispatchlens.plans import phases as ph
from dispatchlens.plans import profiling as pr
from dispatchlens.plans import reviews as rv
from dispatchlens.plans import sellers as se
from dispatchlens.plans import states as st
from dispatchlens.session import output_root
from dispatchlens.sources.geo import explode_features
from dispatchlens.sources.raw import Sources
from dispatchlens.sources.schemas import RAW_SCHEMAS
from dispatchlens.sources.sinks import write_table


def report_plans(
    spark: SparkSession, src: Sources, delivered: DataFrame, scorecard: DataFrame
) -> dict[str, Callable[[], DataFrame]]:
    """Every report as a lazy plan over the stored base tables (or the raw tables)."""
    phases = m.build_phases(delivered, keep_seconds=True)
    means2 = ph.phase_means(spark, phases, 2)
    by_status = rv.review_by_status(spark, delivered)
    return {
        "state_scorecard": lambda: scorecard,
        "state_late_ranking": lambda: st.state_late_ranking(scorecard),
        "top_states": lambda: st.top_states(scorecard),
        "worst_late_rate": lambda: st.worst_late_rate(scorecard),
        "cohort_comparison": lambda: st.cohort_comparison(scorecard),
        "cohort_rows": lambda: st.cohort_rows(st.cohort_comparison(scorecard)),
        "state_map_data": lambda: st.state_map_data(scorecard, explode_features(src.state_shapes)),
        "delivery_kpis": lambda: st.delivery_kpis(delivered),
        "delivery_kpis_by_state": lambda: st.delivery_kpis_by_state(delivered),
        "state_status_matrix": lambda: st.state_status_matrix(delivered),
        "city_scorecard": lambda: st.city_scorecard(delivered),
        "monthly_late_trend": lambda: st.monthly_late_trend(delivered),
        "review_by_status": lambda: by_status,
        "overall_review": lambda: rv.overall_review(delivered),
        "score_distribution": lambda: rv.score_distribution(delivered),
        "review_by_delay_bin": lambda: rv.review_by_delay_bin(delivered, rv.TWO_DAY_BINS),
        "review_by_delay_bin_wide": lambda: rv.review_by_delay_bin(delivered, rv.THREE_DAY_BINS),
        "review_trend": lambda: rv.review_trend(delivered, rv.TWO_DAY_BINS),
        "review_trend_wide": lambda: rv.review_trend(delivered, rv.THREE_DAY_BINS),
        "review_gap": lambda: rv.review_gap(by_status),
        "review_box_stats": lambda: rv.review_box_stats(delivered),
        "delay_score_correlation": lambda: rv.delay_score_correlation(delivered),
        "delay_summary": lambda: rv.delay_summary(delivered),
        "approx_delay_quantiles": lambda: rv.approx_delay_quantiles(delivered),
        "delay_histogram": lambda: rv.delay_histogram(delivered),
        "delivery_status_counts": lambda: pr.delivery_status_counts(spark, delivered),
        "distinct_counts": lambda: pr.distinct_counts(delivered, src.products),
        "cleaning_funnel": lambda: pr.cleaning_funnel(src.order_reviews, m.distinct_orders(src.shop_orders)),
        "distinct_states": lambda: pr.distinct_states(delivered),
        "category_coverage": lambda: cat.category_coverage(delivered),
        "category_scorecard": lambda: cat.category_scorecard(delivered),
        "top_categories": lambda: cat.top_categories(cat.category_scorecard(delivered)),
        "state_category_scorecard": lambda: cat.state_category_scorecard(delivered),
        "phase_means": lambda: means2,
        "phase_long": lambda: ph.phase_long(means2),
        "phase_deltas": lambda: ph.phase_deltas(means2),
        "dominant_phase": lambda: ph.dominant_phase(ph.phase_deltas(means2)),
        "dominant_phase_two": lambda: ph.dominant_phase_two(ph.phase_means(spark, phases, 1)),
        "phase_means_by_state": lambda: ph.phase_means_by_state(phases),
        "negative_phase_orders": lambda: m.negative_phases(delivered),
        "seller_scorecard": lambda: se.seller_scorecard(src.order_lines, delivered),
        "promise_window_scorecard": lambda: se.promise_window_scorecard(delivered),
        "freight_by_delivery_class": lambda: se.freight_by_delivery_class(spark, src.order_lines, delivered),
        "repeat_buyer_late_exposure": lambda: se.repeat_buyer_late_exposure(delivered, src.buyers),
        "translation_coverage": lambda: cat.translation_coverage(src.products, src.category_names),
        "untranslated_categories": lambda: cat.untranslated_categories(src.products, src.category_names),
        "translation_pairs": lambda: cat.translation_pairs(src.category_names),
        "reviews_per_order": lambda: pr.reviews_per_order(src.order_reviews),
        "order_status_counts": lambda: pr.order_status_counts(src.shop_orders),
        "duplicate_review_ids": lambda: pr.duplicate_review_ids(src.order_reviews),
        "orphan_reviews": lambda: pr.orphan_reviews(src.order_reviews, src.shop_orders),
        "orphan_order_lines": lambda: pr.orphan_order_lines(src.order_lines, src.shop_orders),
        "orders_without_buyer": lambda: pr.orders_without_buyer(src.shop_orders, src.buyers),
        "approx_distinct_buyers_by_state": lambda: pr.approx_distinct_buyers_by_state(src.buyers),
        "table_shapes": lambda: pr.table_shapes(
            {name: src.stored_table(name) for name in RAW_SCHEMAS}
        ),
    }


def refresh_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every report under ``out_dir`` and return (report, row_count) as read back.

    ``out_dir`` defaults to ``reports`` under the session's shared output
    folder for ``data_dir``.
    """
    out = (out_dir or f"{output_root(spark, data_dir)}/reports").rstrip("/")
    src = Sources(spark, data_dir)
    base = f"{out}/_base"
    write_table(
        m.delivered_cat_from_sources(
            src.shop_orders, src.order_reviews, src.buyers, src.order_lines, src.products, src.category_names
        ),
        f"{base}/delivered",
    )
    delivered = spark.read.parquet(f"{base}/delivered")
    write_table(st.state_scorecard(delivered), f"{base}/state_scorecard")
    scorecard = spark.read.parquet(f"{base}/state_scorecard")
    manifest = None
    for name, plan in report_plans(spark, src, delivered, scorecard).items():
        path = f"{out}/{name}"
        write_table(plan(), path)
        part = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("report"), "row_count"
        )
        manifest = part if manifest is None else manifest.unionByName(part)
    return manifest
