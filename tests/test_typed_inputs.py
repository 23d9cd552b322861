"""Jobs give the same answers on the raw exports and on the ingested typed tables."""

from __future__ import annotations

import pytest

from dispatchlens import jobs
from dispatchlens.sources.raw import read_raw_table
from tests.compare import assert_frames_match
from tests.conftest import table_dir

SAME_ON_BOTH = [
    jobs.build_delivered, jobs.state_scorecard, jobs.review_box_stats, jobs.category_scorecard,
    jobs.phase_means_by_state, jobs.seller_scorecard, jobs.null_profile, jobs.orphan_reviews,
    jobs.streaming_earliest_review,
]


@pytest.fixture(scope="module")
def typed(spark):
    raw = table_dir("odd")
    jobs.ingest_sources(spark, raw).collect()
    return raw, jobs.typed_dir(spark, raw)


def test_typed_tables_read_as_declared(spark, typed):
    _, folder = typed
    orders = read_raw_table(spark, folder, "shop_orders")
    assert dict(orders.dtypes)["order_purchase_timestamp"] == "timestamp_ntz"
    assert orders.count() == orders.select("order_id").distinct().count()


@pytest.mark.parametrize("job", SAME_ON_BOTH, ids=[j.__name__ for j in SAME_ON_BOTH])
def test_same_answer_on_typed_tables(spark, typed, job):
    raw, folder = typed
    assert_frames_match(job(spark, folder).toPandas(), job(spark, raw).toPandas())
