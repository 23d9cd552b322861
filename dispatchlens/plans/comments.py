"""What buyers write about when an order comes late."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispatchlens.functions.delivery import is_late
from dispatchlens.functions.timestamps import parse_timestamp
from dispatchlens.operators.dedup import earliest_review
from dispatchlens.plans.master import DELIVERED_CTES, build_delivered, distinct_orders, sql_timestamp

# Letters and combining marks of any script.
WORD_PATTERN = r"[\p{L}\p{M}]+"


def comment_word_counts(shop_orders: DataFrame, order_reviews: DataFrame) -> DataFrame:
    """Late and punctual delivered orders whose first review's comment holds each word.

    The row of the empty word counts all orders with a worded comment, which
    gives the totals in the same pass.
    """
    comments = earliest_review(order_reviews, also=("review_comment_message",)).select(
        "order_id", "review_comment_message"
    )
    found = F.regexp_extract_all("review_comment_message", F.lit(WORD_PATTERN), F.lit(0))
    words = F.array_distinct(F.transform(found, F.lower))
    return (
        build_delivered(distinct_orders(shop_orders))
        .join(comments, "order_id")
        .select(is_late("delivery_status").alias("late"), words.alias("words"))
        .where(F.size("words") > 0)
        .select("late", F.explode(F.array_append("words", F.lit(""))).alias("word"))
        .groupBy("word")
        .agg(F.count_if("late").alias("late_orders"), F.count_if(~F.col("late")).alias("punctual_orders"))
    )


def late_review_words(counts: DataFrame) -> DataFrame:
    """Share of late and of punctual orders that use each word, and their ratio.

    ``counts`` is the stored result of :func:`comment_word_counts`: it is read
    twice, once for its single row of totals.
    """
    totals = counts.where("word = ''")
    all_late, all_punctual = (totals.select(c).scalar() for c in ("late_orders", "punctual_orders"))
    shares = counts.where("word <> ''").select(
        "word",
        "late_orders",
        "punctual_orders",
        (F.try_divide("late_orders", all_late) * 100).alias("pct_of_late"),
        (F.try_divide("punctual_orders", all_punctual) * 100).alias("pct_of_punctual"),
    )
    return shares.withColumn("lift", F.try_divide("pct_of_late", "pct_of_punctual"))


# What buyers write when a parcel that was recorded as delivered never came.
NOTHING_CAME = ("não recebi", "não chegou", "não foi entregue")


def _as_words(text: Column) -> Column:
    """Words and single other signs, each between spaces, compared without case and accents."""
    apart = F.regexp_replace(text, r"([^\p{L}\p{N}\p{M}\s])", " $1 ")
    return F.collate(F.concat(F.lit(" "), F.regexp_replace(apart, r"(?U)\s+", " "), F.lit(" ")), "UNICODE_CI_AI")


def disputed_deliveries(delivered: DataFrame, order_reviews: DataFrame, phrases: Sequence[str] = NOTHING_CAME) -> DataFrame:
    """Reviews written after a recorded delivery that say, in one of ``phrases``, that nothing came.

    All reviews of an order count, not only its first.  A phrase is found as
    whole words with only white space between them, in the title or in the
    message; ``phrases_found`` lists those found in the order given.
    """
    written = (
        order_reviews.dropDuplicates(["order_id", "review_id"])
        .withColumn("review_answer_timestamp", parse_timestamp("review_answer_timestamp"))
        .withColumns({c: _as_words(F.col(c)) for c in ("review_comment_title", "review_comment_message")})
    )
    held = [
        F.when(
            F.coalesce(F.contains("review_comment_title", _as_words(F.lit(p))), F.lit(False))
            | F.coalesce(F.contains("review_comment_message", _as_words(F.lit(p))), F.lit(False)),
            F.lit(p),
        )
        for p in phrases
    ]
    found = written.withColumn("phrases_found", F.array_compact(F.array(*held))).where(F.size("phrases_found") > 0)
    orders = delivered.select("order_id", "customer_state", "order_delivered_customer_date")
    return (
        found.select("order_id", "review_id", "review_answer_timestamp", "review_score", "phrases_found")
        .join(orders, "order_id")
        .where(F.col("review_answer_timestamp") >= F.col("order_delivered_customer_date"))
        .select(
            "order_id", "review_id", "customer_state", "order_delivered_customer_date", "review_answer_timestamp",
            "review_score", "phrases_found",
        )
    )


# --- Reference SQL (DuckDB) ------------------------------------------------------

LATE_REVIEW_WORDS_SQL = f"""WITH {DELIVERED_CTES},
ranked_comments AS (
  SELECT order_id, review_comment_message AS message,
         row_number() OVER (PARTITION BY order_id
                            ORDER BY {sql_timestamp('review_creation_date')} ASC NULLS LAST, review_id ASC) AS place
  FROM order_reviews),
worded AS (
  SELECT order_id, delivery_status <> 'On Time' AS late,
         list_distinct(list_transform(regexp_extract_all(message, '[\\p{{L}}\\p{{M}}]+'), lambda w: lower(w))) AS words
  FROM delivered JOIN ranked_comments USING (order_id) WHERE place = 1 AND message IS NOT NULL),
totals AS (
  SELECT count(*) FILTER (WHERE late) AS all_late, count(*) FILTER (WHERE NOT late) AS all_punctual
  FROM worded WHERE len(words) > 0),
per_word AS (
  SELECT word, count(*) FILTER (WHERE late) AS late_orders, count(*) FILTER (WHERE NOT late) AS punctual_orders
  FROM (SELECT late, unnest(words) AS word FROM worded) GROUP BY word),
shares AS (
  SELECT word, late_orders, punctual_orders, late_orders / nullif(all_late, 0) * 100 AS pct_of_late,
         punctual_orders / nullif(all_punctual, 0) * 100 AS pct_of_punctual
  FROM per_word, totals)
SELECT *, pct_of_late / nullif(pct_of_punctual, 0) AS lift FROM shares"""

_PLAIN = "strip_accents(lower(coalesce({}, '')))"
_HELD = " ".join(
    "CASE WHEN " + " OR ".join(
        f"regexp_matches({_PLAIN.format(c)}, '(^|[^\\p{{L}}\\p{{N}}])' || replace(strip_accents('{p}'), ' ', '\\s+') || '($|[^\\p{{L}}\\p{{N}}])')"
        for c in ("review_comment_title", "review_comment_message")
    ) + f" THEN '{p}' END," for p in NOTHING_CAME
).rstrip(",")
DISPUTED_DELIVERIES_SQL = f"""WITH {DELIVERED_CTES},
written AS (SELECT DISTINCT order_id, review_id, review_score, {sql_timestamp('review_answer_timestamp')} AS review_answer_timestamp,
                   list_filter([{_HELD}], lambda p: p IS NOT NULL) AS phrases_found FROM order_reviews)
SELECT order_id, review_id, customer_state, order_delivered_customer_date, review_answer_timestamp,
       CAST(w.review_score AS INTEGER) AS review_score, phrases_found
FROM written w JOIN delivered d USING (order_id)
WHERE len(phrases_found) > 0 AND review_answer_timestamp >= order_delivered_customer_date"""
