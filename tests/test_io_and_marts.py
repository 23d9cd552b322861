"""Readers, ingestion, dashboard marts and the slice report."""

from __future__ import annotations

import json
from pathlib import Path

import pyspark.sql.functions as F
import pytest

from dispatchlens.operators.filters import slice_orders
from dispatchlens.plans import categories as cat
from dispatchlens.plans import marts as mt
from dispatchlens.plans import master as m
from dispatchlens.plans import phases as ph
from dispatchlens.plans import reviews as rv
from dispatchlens.plans import states as st
from dispatchlens.plans.report import REPORT_COLUMNS, order_counts, phase_sums, slice_report
from dispatchlens.sources.geo import explode_features, read_geojson
from dispatchlens.sources.raw import Sources, read_csv_table
from dispatchlens.sources.schemas import ORDER_REVIEWS
from dispatchlens.sources.sinks import path_exists, published, table_complete, write_table
from tests.compare import assert_frames_match
from tests.conftest import table_dir


def test_csv_reader_binds_by_name_and_keeps_quoted_text(spark, tmp_path):
    # Made-up review rows: a byte-order mark, a quoted line break, a doubled
    # quote, reordered columns, an 'NA' token and a non-numeric score.
    path = tmp_path / "reviews.csv"
    text = (
        "﻿order_id,review_id,review_score,review_comment_message,review_creation_date\r\n"
        'o1,r1,5,"first line\r\nsecond ""quoted"" line",2018-01-01 00:00:00\r\n'
        "o2,r2,NA,plain,NA\r\n"
        "o3,r3,x,plain,2018-01-03 00:00:00\r\n"
    )
    path.write_bytes(text.encode("utf-8"))
    df = read_csv_table(spark, str(path), ORDER_REVIEWS, null_tokens=["NA"], line_sep="\r\n")
    rows = {r.order_id: r for r in df.collect()}
    assert df.columns == ORDER_REVIEWS.fieldNames()
    assert len(rows) == 3
    assert rows["o1"].review_comment_message == 'first line\r\nsecond "quoted" line'
    assert rows["o1"].review_score == 5 and rows["o1"].review_id == "r1"
    assert rows["o2"].review_score is None and rows["o2"].review_creation_date is None
    assert rows["o3"].review_score is None
    assert rows["o1"].review_answer_timestamp is None


def test_geojson_reader_and_feature_keys(spark, tmp_path):
    # Made-up outlines keyed by 'sigla', by 'uf' and by neither.
    collection = {
        "name": "outlines", "type": "FeatureCollection",
        "features": [
            {"type": "Feature", "id": "1", "properties": {"sigla": "SP"}, "geometry": "{\"type\": \"Point\"}"},
            {"type": "Feature", "id": "2", "properties": {"uf": "RJ"}, "geometry": "{}"},
            {"type": "Feature", "id": "3", "properties": {"name": "x"}, "geometry": "{}"},
        ],
    }
    path = tmp_path / "shapes.geojson"
    path.write_text(json.dumps(collection))
    feats = {r.feature_id: r.state_key for r in explode_features(read_geojson(spark, str(path))).collect()}
    assert feats == {"1": "SP", "2": "RJ", "3": ""}


def test_marts_round_trip_and_rebuild(spark, tmp_path):
    src = Sources(spark, table_dir("odd"))
    out = str(tmp_path / "marts")
    # Nothing stored yet: rebuilt lazily, and nothing is written.
    rebuilt = mt.load_marts(spark, out, src)
    assert rebuilt.rebuilt and published(spark, out) is None and not path_exists(spark, out)
    manifest = {r.mart_name: r.row_count for r in mt.export_marts(spark, src, out).collect()}
    assert set(manifest) == set(mt.MART_NAMES)
    stored = mt.load_marts(spark, out, src)
    assert not stored.rebuilt
    assert manifest["mart_orders_cat"] == stored.orders_cat.count() == manifest["mart_orders"]
    assert_frames_match(stored.orders_cat.toPandas(), rebuilt.orders_cat.toPandas())
    # A rerun replaces the marts instead of appending to them.
    again = {r.mart_name: r.row_count for r in mt.export_marts(spark, src, out).collect()}
    assert again == manifest


def test_slice_report_sections(spark):
    src = Sources(spark, table_dir("odd"))
    delivered = m.build_delivered(m.build_master(src.shop_orders, src.order_reviews, src.buyers))
    cat = m.build_delivered_cat(delivered, src.order_lines, src.products, src.category_names)
    phases = m.build_phases(delivered)
    report = slice_report(spark, order_counts(cat), phase_sums(phases), states=["SP", "RJ"], statuses=["On Time", "Super Late"], min_orders=10)
    assert tuple(report.columns) == REPORT_COLUMNS
    sections = {r.section for r in report.select("section").distinct().collect()}
    assert sections == {
        "kpis", "states", "review_by_status", "score_distribution", "delay_bins", "top_categories", "phases",
        "dominant_phase",
    }
    total = report.where("section = 'kpis' AND metric = 'total_orders'").first().value
    expected = cat.where(F.col("customer_state").isin("SP", "RJ") & F.col("delivery_status").isin("On Time", "Super Late")).count()
    assert total == expected
    states_seen = {r.key for r in report.where("section = 'states'").select("key").distinct().collect()}
    assert states_seen <= {"SP", "RJ"}
    empty = slice_report(spark, order_counts(cat), phase_sums(phases), states=[], statuses=None)
    assert empty.where("section = 'kpis' AND metric = 'total_orders'").first().value == 0.0


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_table_sizes_follow_the_promises(spark, tables):
    src = Sources(spark, table_dir(tables))
    master = m.build_master(src.shop_orders, src.order_reviews, src.buyers)
    assert master.count() == src.shop_orders.select("order_id").distinct().count()
    delivered = m.build_delivered(master)
    excluded = master.join(delivered.select("order_id"), "order_id", "left_anti")
    assert delivered.count() + excluded.count() == master.count()


def test_interrupted_mart_write_counts_as_missing(spark, tmp_path):
    src = Sources(spark, table_dir("sf0.001"))
    out = str(tmp_path / "marts")
    manifest = {r.mart_name: r.row_count for r in mt.export_marts(spark, src, out).collect()}
    assert not mt.load_marts(spark, out, src).rebuilt
    # Stand-in for a write stopped half way: a folder holding one data file and no commit marker.
    partial = tmp_path / "marts" / "mart_phases_partial"
    spark.range(1).write.parquet(str(partial))
    (partial / "_SUCCESS").unlink()
    assert not table_complete(spark, str(partial))
    Path(published(spark, out), "mart_phases", "_SUCCESS").unlink()
    assert mt.load_marts(spark, out, src).rebuilt
    again = {r.mart_name: r.row_count for r in mt.export_marts(spark, src, out).collect()}
    assert again == manifest
    assert not mt.load_marts(spark, out, src).rebuilt


def test_a_stop_between_two_marts_leaves_the_previous_set(spark, tmp_path, monkeypatch):
    src, out = Sources(spark, table_dir("sf0.001")), str(tmp_path / "marts")
    mt.export_marts(spark, src, out)
    before = published(spark, out)

    def stop_at_phases(df, path):
        if path.endswith("mart_phases"):
            raise KeyboardInterrupt
        write_table(df, path)

    monkeypatch.setattr(mt, "write_table", stop_at_phases)
    with pytest.raises(KeyboardInterrupt):
        mt.export_marts(spark, src, out)
    assert published(spark, out) == before and not mt.load_marts(spark, out, src).rebuilt


@pytest.mark.parametrize("states, statuses", [(None, None), (["SP", "MA"], ["Late", "Super Late"])])
def test_slice_report_agrees_with_the_single_reports(spark, states, statuses):
    src = Sources(spark, table_dir("odd"))
    delivered = m.delivered_cat_from_sources(
        src.shop_orders, src.order_reviews, src.buyers, src.order_lines, src.products, src.category_names
    )
    chosen = slice_orders(delivered, states, statuses)
    report = slice_report(spark, order_counts(delivered), phase_sums(m.build_phases(delivered)), states, statuses, min_orders=5, top_n=4)
    found = {(r.section, r.key, r.metric): r.value for r in report.collect()}

    def expect(section, key, df):
        rows = df.collect()
        assert len(rows) == len({k[1] for k in found if k[0] == section})
        for row in rows:
            for metric in {k[2] for k in found if k[0] == section}:
                value = found[section, key(row), metric]
                assert value == (None if row[metric] is None else pytest.approx(row[metric], rel=1e-9)), (section, row)

    expect("kpis", lambda r: "selection", st.delivery_kpis(chosen))
    expect("states", lambda r: r.customer_state, st.state_scorecard(chosen))
    expect("review_by_status", lambda r: r.delivery_status, rv.review_by_status(spark, chosen))
    expect("score_distribution", lambda r: f"{r.delivery_status}|{r.score_label}", rv.score_distribution(chosen))
    expect("delay_bins", lambda r: str(r.delay_bin), rv.review_trend(chosen, rv.THREE_DAY_BINS))
    expect("top_categories", lambda r: r.product_category_name_english, cat.top_categories(cat.category_scorecard(chosen), 4, 5))
    means = ph.phase_means(spark, m.build_phases(chosen, keep_seconds=True), 1)
    expect("phases", lambda r: f"{r.delivery_status}|{r.phase}", ph.phase_long(means))
