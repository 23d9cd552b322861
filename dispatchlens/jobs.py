"""One entry point per report: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` is a folder holding the raw tables as Parquet (one
``<table>.parquet`` per table).  Jobs whose output is a stored table write it
under the session's shared checkpoint folder (see :mod:`dispatchlens.session`)
and return the table read back, which also cuts the lineage; the others
return a lazy DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from dispatchlens.operators.checks import RowCounts, check_one_row_per_key
from dispatchlens.operators.shaping import preview_rows as first_rows
from dispatchlens.operators.filters import excluded_filter
from dispatchlens.plans import categories as cat
from dispatchlens.plans import causes as ca
from dispatchlens.plans import comments as cm
from dispatchlens.plans import ingest as ing
from dispatchlens.plans import marts as mt
from dispatchlens.plans import master as m
from dispatchlens.plans import phases as ph
from dispatchlens.plans import profiling as pr
from dispatchlens.plans import promises as pm
from dispatchlens.plans import report as rp
from dispatchlens.plans import reviews as rv
from dispatchlens.plans import risk
from dispatchlens.plans import sellers as se
from dispatchlens.plans import spans as sp
from dispatchlens.plans import states as st
from dispatchlens.session import output_root
from dispatchlens.sources.geo import explode_features, outline_extents, read_geojson
from dispatchlens.sources.raw import Sources, bind_declared, read_csv_text
from dispatchlens.sources.schemas import RAW_SCHEMAS
from dispatchlens import refresh
from dispatchlens import streaming as sm
from dispatchlens.operators.dedup import earliest_review
from dispatchlens.sources.sinks import new_version, path_exists, publish, table_complete, write_table
from dispatchlens.streaming.alerts import EVENT_SCHEMA, overdue_alerts_stream, read_alerts
from dispatchlens.streaming.queries import current_earliest_reviews


def _store(
    spark: SparkSession, df: DataFrame, data_dir: str, name: str, check: Callable[[DataFrame], None] | None = None
) -> DataFrame:
    """Publish a named table under the job output folder and read it back.

    A table that fails its ``check`` is not published: the last good one stays.
    """
    path = f"{output_root(spark, data_dir)}/tables/{name}"
    version = new_version(path)
    write_table(df, version)
    stored = spark.read.parquet(version)
    if check:
        check(stored)
    publish(spark, path, version)
    return stored


# --- lazy building blocks shared by the reports ------------------------------


def master_of(src: Sources) -> DataFrame:
    """Lazy order master (one row per order, with review score and buyer location)."""
    return m.build_master(src.shop_orders, src.order_reviews, src.buyers)


def delivered_of(src: Sources, located: bool = True) -> DataFrame:
    """Delivered orders; without ``located`` the buyer join (and its shuffle) is skipped.

    Reports that never read ``customer_state`` or ``customer_city`` use the
    unlocated form: same rows, one shuffle join fewer.
    """
    if located:
        return m.build_delivered(master_of(src))
    return m.build_delivered(m.orders_with_review(src.shop_orders, src.order_reviews))


def delivered_cat_of(src: Sources, located: bool = True) -> DataFrame:
    """Delivered orders with category labels; without ``located`` the buyer join is skipped."""
    if located:
        return m.delivered_cat_from_sources(
            src.shop_orders, src.order_reviews, src.buyers, src.order_lines, src.products, src.category_names
        )
    return m.attach_categories(
        delivered_of(src, located=False), src.order_lines, src.products, src.category_names
    )


def phases_of(src: Sources, keep_seconds: bool = False, located: bool = True) -> DataFrame:
    """Per-order phase durations of the delivered orders."""
    return m.build_phases(delivered_of(src, located), keep_seconds=keep_seconds)


def state_stats_of(src: Sources) -> DataFrame:
    """Lazy state scorecard over the delivered orders."""
    return st.state_scorecard(delivered_of(src))


# --- order master and derived tables ------------------------------------------


def build_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the order master and check it has one row per distinct order."""
    src, rows = Sources.load(spark, data_dir), RowCounts()
    master = m.build_master(src.shop_orders, src.order_reviews, src.buyers, counted=rows.before)
    return _store(
        spark, rows.after(master), data_dir, "master",
        lambda stored: rows.check(lambda: check_one_row_per_key("order master", stored, src.shop_orders, "order_id")),
    )


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5, order_by: str = "order_id") -> DataFrame:
    """The first ``n`` orders of the order master by one column, with all columns; nulls come last."""
    return first_rows(master_of(Sources.load(spark, data_dir)), [order_by], n)


def build_delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the delivered-orders table."""
    return _store(spark, delivered_of(Sources.load(spark, data_dir)), data_dir, "delivered")


def build_delivered_cat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write delivered orders with category labels; check one row per delivered order.

    Delivered orders are counted before they get their category and place, and
    again as they are written.
    """
    src, rows = Sources.load(spark, data_dir), RowCounts()
    delivered = delivered_of(src, located=False)
    labelled = m.delivered_cat_from_sources(
        src.shop_orders, src.order_reviews, src.buyers, src.order_lines, src.products, src.category_names, counted=rows.before
    )
    return _store(
        spark, rows.after(labelled), data_dir, "delivered_cat",
        lambda stored: rows.check(lambda: check_one_row_per_key("delivered orders with category", stored, delivered, "order_id")),
    )


def build_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the per-order phase table."""
    return _store(spark, phases_of(Sources.load(spark, data_dir)), data_dir, "phases")


def excluded_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Master rows left out of the delivery analysis: canceled/unavailable or never delivered."""
    master = master_of(Sources.load(spark, data_dir))
    return excluded_filter(master).select(
        "order_id", "order_status", "order_purchase_timestamp",
        "order_delivered_customer_date", "customer_state",
    )


# --- states ---------------------------------------------------------------------


def state_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the state scorecard table."""
    src = Sources.load(spark, data_dir)
    return _store(spark, state_stats_of(src), data_dir, "state_scorecard")


def state_late_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """States ranked by late percentage, worst first (rank 1), ties by state code."""
    return st.state_late_ranking(state_stats_of(Sources.load(spark, data_dir)))


def top_states(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` states with the highest late percentage, with their scorecard columns."""
    return st.top_states(state_stats_of(Sources.load(spark, data_dir)), n)


def worst_late_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: the highest state late percentage (top of the map's colour scale)."""
    return st.worst_late_rate(state_stats_of(Sources.load(spark, data_dir)))


def cohort_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean late % of remote northern vs core southern states, and their ratio."""
    return st.cohort_comparison(state_stats_of(Sources.load(spark, data_dir)))


def cohort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two cohort means as labelled rows for a bar chart, rounded to 1 decimal."""
    return st.cohort_rows(st.cohort_comparison(state_stats_of(Sources.load(spark, data_dir))))


def delivery_kpis(spark: SparkSession, data_dir: str, states=None, statuses=st.DELIVERY_STATUSES) -> DataFrame:
    """Headline figures for a selection of states and delivery classes (default: everything)."""
    return st.delivery_kpis(delivered_of(Sources.load(spark, data_dir)), states, statuses)


def delivery_kpis_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headline figures computed per customer state."""
    return st.delivery_kpis_by_state(delivered_of(Sources.load(spark, data_dir)))


def state_map_data(spark: SparkSession, data_dir: str, outlines: str | None = None) -> DataFrame:
    """State late percentages matched to outline features, with a severity band.

    ``outlines`` names a GeoJSON file to use instead of the ``state_shapes`` table.
    """
    src = Sources.load(spark, data_dir)
    shapes = read_geojson(spark, outlines) if outlines else src.state_shapes
    return st.state_map_data(state_stats_of(src), explode_features(shapes))


def state_status_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered orders per (state, delivery class) pair that occurs."""
    return st.state_status_matrix(delivered_of(Sources.load(spark, data_dir)))


def city_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late share and mean score per state and normalised city (trimmed, lower case)."""
    return st.city_scorecard(delivered_of(Sources.load(spark, data_dir)))


def monthly_late_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late share, mean delay and mean score per purchase month ('yyyy-MM')."""
    return st.monthly_late_trend(delivered_of(Sources.load(spark, data_dir), located=False))


# --- reviews ----------------------------------------------------------------------


def review_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, exact median and count of review scores per delivery class (three rows)."""
    return rv.review_by_status(spark, delivered_of(Sources.load(spark, data_dir), located=False))


def overall_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean review score of delivered orders and how many scores there are."""
    return rv.overall_review(delivered_of(Sources.load(spark, data_dir), located=False))


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered orders per (class, score) pair, with the score as text."""
    return rv.score_distribution(delivered_of(Sources.load(spark, data_dir), located=False))


def review_by_delay_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score per 2-day delay bin in (-30, 78], with bin midpoints and sizes."""
    return rv.review_by_delay_bin(delivered_of(Sources.load(spark, data_dir), located=False), rv.TWO_DAY_BINS)


def review_by_delay_bin_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score per 3-day delay bin in (-40, 98] (the dashboard's bins)."""
    return rv.review_by_delay_bin(delivered_of(Sources.load(spark, data_dir), located=False), rv.THREE_DAY_BINS)


def review_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2-day bin means with a robust LOWESS trend through them."""
    return rv.review_trend(delivered_of(Sources.load(spark, data_dir), located=False), rv.TWO_DAY_BINS)


def review_trend_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 3-day bin means with a robust LOWESS trend through them."""
    return rv.review_trend(delivered_of(Sources.load(spark, data_dir), located=False), rv.THREE_DAY_BINS)


def review_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score points Super Late orders lose against On Time orders."""
    return rv.review_gap(rv.review_by_status(spark, delivered_of(Sources.load(spark, data_dir), located=False)))


def review_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures of scores per delivery class: quartiles, whiskers, outliers."""
    return rv.review_box_stats(delivered_of(Sources.load(spark, data_dir), located=False))


def delay_score_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of days late and review score."""
    return rv.delay_score_correlation(delivered_of(Sources.load(spark, data_dir), located=False))


def delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of days late."""
    return rv.delay_summary(delivered_of(Sources.load(spark, data_dir), located=False))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate delay percentiles (1 % to 99 %) with rank error at most 0.01 % of n."""
    return rv.approx_delay_quantiles(delivered_of(Sources.load(spark, data_dir), located=False))


def delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered orders per delay bin (at most 80 shared bins) and delivery class."""
    return rv.delay_histogram(delivered_of(Sources.load(spark, data_dir), located=False))


# --- categories -------------------------------------------------------------------


def translation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many products have a category with an English translation."""
    src = Sources.load(spark, data_dir)
    return cat.translation_coverage(src.products, src.category_names)


def untranslated_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories used by products that have no translation, with product counts."""
    src = Sources.load(spark, data_dir)
    return cat.untranslated_categories(src.products, src.category_names)


def translation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (source, English) category name pairs available for labelling."""
    return cat.translation_pairs(Sources.load(spark, data_dir).category_names)


def category_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered orders, how many got a known category label, and the number of labels."""
    return cat.category_coverage(delivered_cat_of(Sources.load(spark, data_dir), located=False))


def category_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per known category label: orders, late orders, mean score (2 dp), late % (1 dp)."""
    return cat.category_scorecard(delivered_cat_of(Sources.load(spark, data_dir)))


def top_categories(spark: SparkSession, data_dir: str, n: int = 20, min_orders: int = 50) -> DataFrame:
    """The ``n`` latest categories among those with at least ``min_orders`` orders."""
    stats = cat.category_scorecard(delivered_cat_of(Sources.load(spark, data_dir), located=False))
    return cat.top_categories(stats, n, min_orders)


def state_category_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late share and mean score per (state, category label)."""
    return cat.state_category_scorecard(delivered_cat_of(Sources.load(spark, data_dir)))


# --- phases -------------------------------------------------------------------------


def phase_means(spark: SparkSession, data_dir: str, digits: int = 2) -> DataFrame:
    """Mean days in processing, warehouse and transit per delivery class, rounded."""
    phases = phases_of(Sources.load(spark, data_dir), keep_seconds=True, located=False)
    return ph.phase_means(spark, phases, digits)


def phase_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phase means as nine (class, phase, days) rows for the stacked chart."""
    return ph.phase_long(phase_means(spark, data_dir))


def phase_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extra days each phase adds for Super Late orders over On Time orders."""
    return ph.phase_deltas(phase_means(spark, data_dir, 2), 2)


def dominant_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phase adding the most time to Super Late orders, with its action."""
    return ph.dominant_phase(ph.phase_deltas(phase_means(spark, data_dir, 2), 2))


def dominant_phase_two(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse or transit as the main delay driver, from 1-decimal means."""
    return ph.dominant_phase_two(phase_means(spark, data_dir, 1))


def phase_means_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded mean phase days per (state, delivery class)."""
    return ph.phase_means_by_state(phases_of(Sources.load(spark, data_dir), keep_seconds=True))


def negative_phase_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered orders whose stage timestamps run backwards (dropped from phases)."""
    return m.negative_phases(delivered_of(Sources.load(spark, data_dir), located=False))


# --- profiling and data quality -------------------------------------------------------


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows (repeats included) and top-level columns of each raw table as stored."""
    return pr.table_shapes({name: spark.read.parquet(f"{data_dir}/{name}.parquet") for name in RAW_SCHEMAS})


def reviews_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many orders have one, two, three ... distinct reviews."""
    return pr.reviews_per_order(Sources.load(spark, data_dir).order_reviews)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and present counts for every column of the order master."""
    return pr.null_profile(master_of(Sources.load(spark, data_dir)))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct states, raw categories and cleaned category labels."""
    src = Sources.load(spark, data_dir)
    return pr.distinct_counts(delivered_cat_of(src), src.products)


def order_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders per non-null raw order status."""
    return pr.order_status_counts(Sources.load(spark, data_dir).shop_orders)


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts through the cleaning steps, from raw reviews to valid phase rows."""
    src = Sources.load(spark, data_dir)
    return pr.cleaning_funnel(src.order_reviews, m.distinct_orders(src.shop_orders))


def distinct_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer states a dashboard user can pick."""
    return pr.distinct_states(delivered_of(Sources.load(spark, data_dir)))


def delivery_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered orders per delivery class (0 when none) and each class's share."""
    return pr.delivery_status_counts(spark, delivered_of(Sources.load(spark, data_dir), located=False))


def duplicate_review_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review ids attached to more than one order."""
    return pr.duplicate_review_ids(Sources.load(spark, data_dir).order_reviews)


def orphan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews naming an order that is not in the orders table."""
    src = Sources.load(spark, data_dir)
    return pr.orphan_reviews(src.order_reviews, src.shop_orders)


def orphan_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines naming an order that is not in the orders table."""
    src = Sources.load(spark, data_dir)
    return pr.orphan_order_lines(src.order_lines, src.shop_orders)


def orders_without_buyer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose customer_id has no buyer record."""
    src = Sources.load(spark, data_dir)
    return pr.orders_without_buyer(src.shop_orders, src.buyers)


# Raw tables holding timestamp text.
QUARANTINED_TABLES = ("shop_orders", "order_reviews", "order_lines")


def invalid_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List invalid timestamp texts and copy the offending raw rows to quarantine."""
    src = Sources.load(spark, data_dir)
    quarantined = {}
    for name in QUARANTINED_TABLES:
        bad = pr.rows_with_invalid_timestamps(name, src.table(name)).distinct()
        path = f"{output_root(spark, data_dir)}/quarantine/timestamps/{name}"
        write_table(bad, path)
        quarantined[name] = spark.read.parquet(path)
    return pr.invalid_timestamps(quarantined)


def approx_distinct_buyers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct persons per state (HyperLogLog++, 1 % relative error)."""
    return pr.approx_distinct_buyers_by_state(Sources.load(spark, data_dir).buyers)


# --- sellers and promises ---------------------------------------------------------


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller: delivered orders, late share, handovers after the shipping deadline, mean score."""
    src = Sources.load(spark, data_dir)
    return se.seller_scorecard(src.order_lines, delivered_of(src, located=False))


def promise_window_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late share, mean delay and mean score per promised delivery window in weeks."""
    return se.promise_window_scorecard(delivered_of(Sources.load(spark, data_dir), located=False))


def freight_by_delivery_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean freight and price per order, and the freight share of the total paid, per delivery class."""
    src = Sources.load(spark, data_dir)
    return se.freight_by_delivery_class(spark, src.order_lines, delivered_of(src, located=False))


def repeat_buyer_late_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat buyers, those let down by a late delivery, and their scores before, at and after it."""
    src = Sources.load(spark, data_dir)
    return se.repeat_buyer_late_exposure(delivered_of(src, located=False), src.buyers)


def promise_by_state(spark: SparkSession, data_dir: str, target: float = 95) -> DataFrame:
    """The shortest promise that ``target`` percent of each state's orders would have met."""
    return pm.promise_by_state(delivered_of(Sources.load(spark, data_dir)), target)


def late_order_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every late order, the phase that held it up, or a promise that was too short."""
    return ca.late_order_causes(phases_of(Sources.load(spark, data_dir), keep_seconds=True))


def late_review_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score points late orders lose, plainly and against comparable punctual orders."""
    return ca.late_review_effect(delivered_cat_of(Sources.load(spark, data_dir)))


def late_hotspots(spark: SparkSession, data_dir: str, min_orders: int = 50, z: float = 3) -> DataFrame:
    """Combinations of state, category, month and weekday where late orders pile up."""
    return ca.late_hotspots(delivered_cat_of(Sources.load(spark, data_dir)), min_orders, z)


def period_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery figures for every span of purchase months, from one stored summary per month."""
    src = Sources.load(spark, data_dir)
    summaries = sp.monthly_summaries(delivered_of(src, located=False), src.buyers)
    return sp.period_report(_store(spark, summaries, data_dir, "monthly_summaries"))


def fulfilment_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, orders waiting for approval, in the warehouse and in transit, and those overdue."""
    return pm.fulfilment_backlog(m.distinct_orders(Sources.load(spark, data_dir).shop_orders))


def late_review_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words used more often in reviews of late orders than of punctual ones."""
    src = Sources.load(spark, data_dir)
    counts = cm.comment_word_counts(src.shop_orders, src.order_reviews)
    return cm.late_review_words(_store(spark, counts, data_dir, "comment_words"))


def disputed_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered orders whose buyer wrote afterwards that nothing came."""
    src = Sources.load(spark, data_dir)
    return cm.disputed_deliveries(delivered_of(src), src.order_reviews)


def late_risk_scores(spark: SparkSession, data_dir: str, cutoff: str = "2018-06-01 00:00:00") -> DataFrame:
    """Each later order's estimated chance of arriving late, learned from deliveries before ``cutoff``.

    The fitted model is stored under ``models/late_risk`` in the job output folder.
    """
    src = Sources.load(spark, data_dir)
    orders = m.with_buyer_location(m.distinct_orders(src.shop_orders), src.buyers)
    features = _store(spark, risk.order_features(orders, src.order_lines, src.products), data_dir, "order_features")
    path = f"{output_root(spark, data_dir)}/models/late_risk"
    version = new_version(path)
    model = risk.fit_late_risk(features, cutoff, version)
    publish(spark, path, version)
    return risk.score_late_risk(model, features, cutoff)


# --- ingestion, marts and the dashboard report ----------------------------------------


def ingest_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write typed, deduplicated tables and quarantined raw rows; report the counts.

    The typed tables are written as ``<table>.parquet`` folders under
    ``ingest/typed``, so that folder is itself a data folder every job can
    read (see :func:`typed_dir`).
    """
    src = Sources.load(spark, data_dir)
    parts = []
    for name in RAW_SCHEMAS:
        raw = src.table(name)
        typed, bad = _ingest(spark, data_dir, name, ing.typed_table(name, raw), src.stored_table(name))
        parts.append(ing.ingest_summary(name, raw, typed, bad))
    return reduce(DataFrame.unionByName, parts)


def _ingest(
    spark: SparkSession, data_dir: str, name: str, typed: DataFrame, raw: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Write a typed table and the raw rows with invalid values; return both as stored."""
    typed_path = f"{typed_dir(spark, data_dir)}/{name}.parquet"
    bad_path = f"{output_root(spark, data_dir)}/ingest/quarantine/{name}"
    write_table(typed, typed_path)
    write_table(ing.quarantine_rows(name, raw), bad_path)
    return spark.read.parquet(typed_path), spark.read.parquet(bad_path)


def ingest_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``<table>.csv`` exports into the typed tables; report what each column holds.

    Afterwards every report but the map runs on :func:`typed_dir`; the map
    takes its outlines from a GeoJSON file.
    """
    parts = []
    for name, schema in RAW_SCHEMAS.items():
        if name == "state_shapes":
            continue
        text = ing.distinct_rows(read_csv_text(spark, f"{data_dir.rstrip('/')}/{name}.csv", schema))
        typed, _ = _ingest(spark, data_dir, name, ing.typed(name, bind_declared(text, name)), text)
        parts.append(ing.column_report(name, typed))
    return reduce(DataFrame.unionByName, parts)


def load_state_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the outlines of a GeoJSON file, or a folder of them, with their extents."""
    features = explode_features(read_geojson(spark, data_dir))
    return _store(spark, outline_extents(features), data_dir, "state_outlines")


def typed_dir(spark: SparkSession, data_dir: str) -> str:
    """The folder of typed tables written by :func:`ingest_sources` for ``data_dir``."""
    return f"{output_root(spark, data_dir)}/ingest/typed"


def _mart_dir(spark: SparkSession, data_dir: str) -> str:
    """Folder of the stored dashboard marts for one data folder."""
    return f"{output_root(spark, data_dir)}/marts"


def export_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four dashboard marts and return their row counts as read back."""
    return mt.export_marts(spark, Sources.load(spark, data_dir), _mart_dir(spark, data_dir))


def load_or_rebuild_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order-level category mart: stored if all marts exist, else rebuilt."""
    return mt.load_marts(spark, _mart_dir(spark, data_dir), Sources.load(spark, data_dir)).orders_cat


def slice_report(
    spark: SparkSession,
    data_dir: str,
    states=None,
    statuses=st.DELIVERY_STATUSES,
    min_orders: int = 50,
    top_n: int = 20,
) -> DataFrame:
    """Every dashboard section for one selection, as (section, key, metric, value).

    Reads the counts stored with the marts, or stores them first when there are no marts.
    """
    marts = mt.load_marts(spark, _mart_dir(spark, data_dir), Sources.load(spark, data_dir))
    orders, phases = marts.report_tables or (
        _store(spark, rp.order_counts(marts.orders_cat), data_dir, "report_orders"),
        _store(spark, rp.phase_sums(marts.phases), data_dir, "report_phases"),
    )
    return rp.slice_report(spark, orders, phases, states, statuses, min_orders, top_n)


def refresh_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every report in one batch run from shared stored base tables; return row counts."""
    return refresh.refresh_reports(spark, data_dir, out_dir)


# --- streaming ------------------------------------------------------------------------


# Version of each stream's stateful plan.  A checkpoint can only be resumed by
# the plan that wrote it, so a changed query gets a new folder instead of
# failing on incompatible state.
STREAM_VERSIONS = {"status_counts": 1, "state_scorecard": 1, "earliest_review": 1, "overdue_alerts": 2}


def _stream_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    """Folder holding one stream's checkpoint and results."""
    return f"{output_root(spark, data_dir)}/streams/{name}_v{STREAM_VERSIONS[name]}"


def _read_result(spark: SparkSession, path: str, empty_schema: str) -> DataFrame:
    """A stream's stored result, or an empty table before its first batch."""
    if table_complete(spark, path):
        return spark.read.parquet(path)
    return spark.createDataFrame([], empty_schema)


def streaming_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the status-count stream over the orders table until caught up."""
    root = _stream_dir(spark, data_dir, "status_counts")
    orders = sm.read_table_stream(spark, f"{data_dir}/shop_orders.parquet", "shop_orders")
    sm.status_counts_stream(orders, f"{root}/checkpoint", f"{root}/result").awaitTermination()
    return _read_result(spark, f"{root}/result", "order_status string, n_orders bigint")


def streaming_state_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the state-scorecard stream over the orders table until caught up.

    The earliest review per order and the buyers are written once as
    reference tables, so micro-batches join against stored tables instead of
    recomputing them.
    """
    src = Sources.load(spark, data_dir)
    root = _stream_dir(spark, data_dir, "state_scorecard")
    write_table(earliest_review(src.order_reviews).select("order_id", "review_score"), f"{root}/ref/first_reviews")
    write_table(m.distinct_buyers(src.buyers), f"{root}/ref/buyers")
    orders = sm.read_table_stream(spark, f"{data_dir}/shop_orders.parquet", "shop_orders")
    sm.state_scorecard_stream(
        orders,
        spark.read.parquet(f"{root}/ref/first_reviews"),
        spark.read.parquet(f"{root}/ref/buyers"),
        f"{root}/checkpoint",
        f"{root}/result",
    ).awaitTermination()
    return _read_result(
        spark, f"{root}/result",
        "customer_state string, total_orders bigint, late_orders bigint, avg_delay_days double, "
        "avg_review double, pct_late double",
    )


def streaming_earliest_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the earliest-review stream over the reviews table until caught up."""
    root = _stream_dir(spark, data_dir, "earliest_review")
    reviews = sm.read_table_stream(spark, f"{data_dir}/order_reviews.parquet", "order_reviews")
    sm.earliest_review_stream(reviews, f"{root}/checkpoint", f"{root}/changes").awaitTermination()
    if not path_exists(spark, f"{root}/changes"):
        return spark.createDataFrame(
            [], "order_id string, review_id string, review_score int, review_creation_date timestamp_ntz"
        )
    return current_earliest_reviews(spark, f"{root}/changes")


def overdue_alerts(spark: SparkSession, events_dir: str) -> DataFrame:
    """Read the order events that arrived since the last run; return every alert raised so far.

    ``events_dir`` holds Parquet files of order events (``streaming.alerts.EVENT_SCHEMA``).
    """
    root = _stream_dir(spark, events_dir, "overdue_alerts")
    events = spark.readStream.schema(EVENT_SCHEMA).parquet(events_dir)
    overdue_alerts_stream(events, f"{root}/checkpoint", f"{root}/alerts").awaitTermination()
    return read_alerts(spark, f"{root}/alerts")
