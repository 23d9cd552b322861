"""Phrases in reviews.  The comments are made up for the test."""

from __future__ import annotations

from dispatchlens.plans.comments import disputed_deliveries
from dispatchlens.sources.schemas import RAW_SCHEMAS

COMMENTS = {
    "NAO  Recebi!": ["não recebi"], "não\nrecebi": ["não recebi"], "não recebido": [], "não, recebi": [], "xnão recebi": [],
    "O produto (não chegou) e não recebi": ["não recebi", "não chegou"], "não recebi2": [], "NÃO FOI\r\nENTREGUE": ["não foi entregue"],
    "": [], None: [],
}


def test_phrases_are_found_as_whole_words(spark):
    rows = [("r%d" % k, "o", 1, None, text, None, "2018-02-01 00:00:00") for k, text in enumerate(COMMENTS)]
    rows += [("early", "o", 1, None, "não recebi", None, "2018-01-01 00:00:00"), ("split", "o", 1, "não", "recebi", None, "2018-02-01 00:00:00")]
    rows += [("title", "o", 1, "Não chegou", None, None, "2018-02-01 00:00:00")] * 2
    reviews = spark.createDataFrame(rows, RAW_SCHEMAS["order_reviews"])
    delivered = spark.sql("SELECT 'o' AS order_id, 'SP' AS customer_state, TIMESTAMP_NTZ '2018-01-15 00:00:00' AS order_delivered_customer_date")
    found = [(r.review_id, r.phrases_found) for r in disputed_deliveries(delivered, reviews).collect()]
    expected = [("r%d" % k, phrases) for k, phrases in enumerate(COMMENTS.values()) if phrases] + [("title", ["não chegou"])]
    assert sorted(found) == sorted(expected)
