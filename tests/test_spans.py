"""Spans of months answered from stored summaries, against all orders of each span."""

from __future__ import annotations

import pytest

from dispatchlens import jobs
from dispatchlens.plans.master import DELIVERED_CTES
from tests.compare import duck
from tests.conftest import table_dir

EXACT_SQL = f"""WITH {DELIVERED_CTES},
bought AS (SELECT d.*, strftime(order_purchase_timestamp, '%Y-%m') AS month, p.customer_unique_id AS person
           FROM delivered d LEFT JOIN (SELECT DISTINCT customer_id, customer_unique_id FROM buyers) p USING (customer_id)
           WHERE order_purchase_timestamp IS NOT NULL),
months AS (SELECT DISTINCT month FROM bought)
SELECT a.month AS first_month, b.month AS last_month, count(*) AS total_orders,
       count(*) FILTER (delivery_status <> 'On Time') * 100.0 / count(*) AS pct_late, avg(review_score) AS avg_review,
       list(delivery_delay_days ORDER BY delivery_delay_days) FILTER (delivery_delay_days IS NOT NULL) AS delays,
       count(DISTINCT person) AS persons
FROM months a JOIN months b ON a.month <= b.month JOIN bought o ON o.month BETWEEN a.month AND b.month
GROUP BY ALL"""


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_spans_match_their_orders(spark, tables):
    found = {(r.first_month, r.last_month): r for r in jobs.period_report(spark, table_dir(tables)).collect()}
    expected = duck(table_dir(tables)).sql(EXACT_SQL).fetchall()
    assert len(found) == len(expected) > 100
    for first, last, orders, late, score, delays, persons in expected:
        r = found[first, last]
        assert r.total_orders == orders and r.pct_late == pytest.approx(late)
        assert r.avg_review == (None if score is None else pytest.approx(score))
        assert abs(r.n_buyers - persons) <= max(0.05 * persons, 2)
        if not delays:
            assert r.median_delay_days is None
            continue
        places = [k for k, d in enumerate(delays) if d == r.median_delay_days]
        assert min(abs(k - (len(delays) - 1) / 2) for k in places) <= 1 + 0.01 * len(delays)
