"""Data-quality and profiling reports over the raw tables and the master.

Each report is one pass (or a handful of independent passes) of aggregates,
anti joins and distincts; none brings rows to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dispatchlens.functions.timestamps import is_invalid_timestamp
from dispatchlens.functions.numeric import percentage
from dispatchlens.operators.joins import complete_statuses
from dispatchlens.plans.master import DELIVERED_CAT_CTES as _DELIVERED_CAT
from dispatchlens.plans.master import DELIVERED_CTES as _DELIVERED
from dispatchlens.plans.master import MASTER_COLUMNS as _MASTER_COLUMNS
from dispatchlens.plans.master import MASTER_CTES as _MASTER
from dispatchlens.plans.master import PHASES_CTES as _PHASES
from dispatchlens.functions.timestamps import elapsed_seconds
from dispatchlens.operators.filters import delivered_predicate
from dispatchlens.plans.master import PHASE_TIMESTAMPS, distinct_orders, sql_timestamp
from dispatchlens.sources.schemas import TIMESTAMP_COLUMNS


def one_row(parts: Sequence[DataFrame], order: Sequence[str]) -> DataFrame:
    """Combine one-row aggregates into one row with the columns ``order``.

    Each part is a one-row DataFrame of bigint-compatible columns.  Their
    columns are stacked as (name, value) rows and folded with conditional
    aggregates, which keeps the plan free of cross joins and evaluates each
    part once.
    """
    stacked = None
    for df in parts:
        pairs = ", ".join(f"'{c}', CAST(`{c}` AS BIGINT)" for c in df.columns)
        rows = df.select(F.expr(f"stack({len(df.columns)}, {pairs}) AS (name, value)"))
        stacked = rows if stacked is None else stacked.unionByName(rows)
    return stacked.agg(*[F.max(F.when(F.col("name") == n, F.col("value"))).alias(n) for n in order])


def table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows (repeats included) and top-level columns of every table."""
    out = None
    for name, df in tables.items():
        part = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            "row_count",
            F.lit(len(df.columns)).cast("int").alias("column_count"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def reviews_per_order(order_reviews: DataFrame) -> DataFrame:
    """Orders per number of distinct reviews (only orders that have reviews)."""
    per_order = (
        order_reviews.select("order_id", "review_id")
        .distinct()
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("n_reviews"))
    )
    return per_order.groupBy("n_reviews").agg(F.count(F.lit(1)).alias("n_orders")).orderBy("n_reviews")


def null_profile(master: DataFrame) -> DataFrame:
    """Missing and present counts for every column, in one scan."""
    cols = master.columns
    counts = master.agg(*[
        F.struct(
            F.count_if(F.col(c).isNull()).alias("missing_count"),
            F.count(F.col(c)).alias("present_count"),
        ).alias(f"c{i}")
        for i, c in enumerate(cols)
    ])
    pairs = ", ".join(f"'{c}', c{i}" for i, c in enumerate(cols))
    long = counts.select(F.expr(f"stack({len(cols)}, {pairs}) AS (column_name, m)"))
    return long.select("column_name", "m.missing_count", "m.present_count")


def distinct_counts(delivered_cat: DataFrame, products: DataFrame) -> DataFrame:
    """Exact distinct states, raw categories and cleaned labels.

    States and labels come from one pass over the delivered orders with
    their labels (same rows as the delivered orders); raw categories from the
    products.
    """
    located = delivered_cat.agg(
        F.count_distinct("customer_state").alias("n_states"),
        F.count_distinct("product_category_name_english").alias("n_labels"),
    )
    categories = products.agg(F.count_distinct("product_category_name").alias("n_categories"))
    return one_row([located, categories], ["n_states", "n_categories", "n_labels"])


def order_status_counts(shop_orders: DataFrame) -> DataFrame:
    """Distinct orders per non-null raw status."""
    return (
        distinct_orders(shop_orders)
        .where(F.col("order_status").isNotNull())
        .groupBy("order_status")
        .agg(F.count(F.lit(1)).alias("n_orders"))
    )


FUNNEL_STEPS = (
    "reviews_raw", "reviews_one_per_order", "orders", "delivered", "phases_complete", "phases_valid",
)


def cleaning_funnel(order_reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Row counts through the cleaning steps, from raw reviews to valid phase rows.

    ``orders`` holds one row per distinct order with its parsed timestamps.
    The four order-level counts are conditional counts of one pass over it,
    and the two review counts one pass over the reviews, so no step
    recomputes the pipeline of another.
    """
    delivered = delivered_predicate()
    complete = delivered
    for c in PHASE_TIMESTAMPS:
        complete = complete & F.col(c).isNotNull()
    valid = complete
    for start, end in zip(PHASE_TIMESTAMPS, PHASE_TIMESTAMPS[1:]):
        valid = valid & (elapsed_seconds(start, end) >= 0)
    order_counts = orders.agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(delivered).alias("delivered"),
        F.count_if(complete).alias("phases_complete"),
        F.count_if(valid).alias("phases_valid"),
    )
    review_counts = order_reviews.agg(
        F.count(F.lit(1)).alias("reviews_raw"),
        F.count_distinct("order_id").alias("reviews_one_per_order"),
    )

    def rows(df: DataFrame, steps: list[str]) -> DataFrame:
        pairs = ", ".join(f"'{s}', `{s}`" for s in steps)
        return df.select(F.expr(f"stack({len(steps)}, {pairs}) AS (step, row_count)"))

    both = rows(review_counts, list(FUNNEL_STEPS[:2])).unionByName(rows(order_counts, list(FUNNEL_STEPS[2:])))
    order = F.array_position(F.array(*[F.lit(s) for s in FUNNEL_STEPS]), F.col("step"))
    return both.orderBy(order).select("step", "row_count")


def distinct_states(delivered: DataFrame) -> DataFrame:
    """States a user can pick: distinct non-null states of delivered orders."""
    return delivered.where(F.col("customer_state").isNotNull()).select("customer_state").distinct()


def delivery_status_counts(spark: SparkSession, delivered: DataFrame) -> DataFrame:
    """Delivered orders per class (0 when none) and each class's share."""
    counts = delivered.groupBy("delivery_status").agg(F.count(F.lit(1)).alias("n"))
    full = complete_statuses(spark, counts).select(
        "delivery_status",
        "status_rank",
        F.coalesce("n", F.lit(0).cast("bigint")).alias("n_orders"),
    )
    # Three rows: the share's denominator is their sum, read through a window
    # over those three rows only.
    total = F.sum("n_orders").over(Window.partitionBy())
    return full.withColumn("pct_orders", percentage("n_orders", total)).orderBy("status_rank")


def duplicate_review_ids(order_reviews: DataFrame) -> DataFrame:
    """Review ids attached to two or more distinct orders."""
    return (
        order_reviews.select("review_id", "order_id")
        .distinct()
        .groupBy("review_id")
        .agg(F.count(F.lit(1)).alias("n_orders"))
        .where(F.col("n_orders") >= 2)
    )


def orphan_reviews(order_reviews: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Distinct reviews whose order is not in the orders table."""
    # Copies are collapsed (map-side) before the anti join shuffles the reviews.
    return (
        order_reviews.select("review_id", "order_id", "review_score")
        .dropDuplicates(["review_id", "order_id"])
        .join(shop_orders.select("order_id").distinct(), "order_id", "left_anti")
        .select("review_id", "order_id", "review_score")
    )


def orphan_order_lines(order_lines: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Distinct order lines whose order is not in the orders table.

    Lines are numbered from 1 within their order.  An order has one line 1, so
    its copies are collapsed by order_id alone and that shuffle also serves the
    join with the orders.  Only the other lines are shuffled once more.
    """
    lines = order_lines.select("order_id", "order_item_id", "product_id", "price")
    is_first = F.col("order_item_id").eqNullSafe(1)
    # Copies are collapsed (map-side) before any shuffle.
    first = lines.where(is_first).dropDuplicates(["order_id"]).withColumn("order_item_id", F.lit(1).cast("bigint"))
    others = lines.where(~is_first).dropDuplicates(["order_id", "order_item_id"]).repartition("order_id")
    # An anti join would be pushed into both parts of the union and read the orders twice.
    orders = shop_orders.select(F.col("order_id").alias("known_order")).distinct()
    return (
        first.unionByName(others)
        .join(orders, F.col("order_id") == F.col("known_order"), "left")
        .where(F.col("known_order").isNull())
        .drop("known_order")
    )


def orders_without_buyer(shop_orders: DataFrame, buyers: DataFrame) -> DataFrame:
    """Distinct orders whose customer_id has no buyer record."""
    return (
        distinct_orders(shop_orders)
        .select("order_id", "customer_id", "order_status")
        .join(buyers.select("customer_id").distinct(), "customer_id", "left_anti")
        .select("order_id", "customer_id", "order_status")
    )


def record_key(name: str) -> Column:
    """Key that identifies a record of a table in quarantine listings."""
    if name == "shop_orders":
        return F.col("order_id")
    if name == "order_reviews":
        return F.concat_ws("|", F.col("review_id"), F.col("order_id"))
    if name == "order_lines":
        return F.concat_ws("|", F.col("order_id"), F.col("order_item_id").cast("string"))
    raise ValueError(f"no record key for table {name!r}")


def invalid_timestamp_values(name: str, table: DataFrame) -> DataFrame:
    """(table_name, record_key, column_name, raw_value) for each invalid timestamp text."""
    cols = TIMESTAMP_COLUMNS[name]
    cells = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.when(is_invalid_timestamp(c), F.col(c).cast("string")).alias("raw_value"))
        for c in cols
    ])
    return (
        table.select(record_key(name).alias("record_key"), F.explode(cells).alias("cell"))
        .where(F.col("cell.raw_value").isNotNull())
        .select(
            F.lit(name).alias("table_name"),
            "record_key",
            F.col("cell.column_name").alias("column_name"),
            F.col("cell.raw_value").alias("raw_value"),
        )
    )


def invalid_timestamps(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every distinct invalid timestamp value of the given tables."""
    out = None
    for name, df in tables.items():
        part = invalid_timestamp_values(name, df)
        out = part if out is None else out.unionByName(part)
    return out.distinct()


def rows_with_invalid_timestamps(name: str, table: DataFrame) -> DataFrame:
    """The raw rows of a table holding at least one invalid timestamp."""
    bad = F.lit(False)
    for c in TIMESTAMP_COLUMNS[name]:
        bad = bad | is_invalid_timestamp(c)
    return table.where(bad)


def approx_distinct_buyers_by_state(buyers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct persons per state (HyperLogLog++, relative error ``rsd``)."""
    return (
        buyers.where(F.col("customer_state").isNotNull())
        .groupBy("customer_state")
        .agg(F.approx_count_distinct("customer_unique_id", rsd).cast("bigint").alias("n_buyers"))
    )




# --- Reference SQL (DuckDB) ------------------------------------------------------

TABLE_SHAPES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, "
    f"CAST((SELECT count(*) FROM (DESCRIBE {name})) AS INTEGER) AS column_count FROM {name}"
    for name in ("shop_orders", "order_reviews", "buyers", "order_lines", "products", "category_names", "state_shapes")
)

REVIEWS_PER_ORDER_SQL = """
SELECT n_reviews, count(*) AS n_orders
FROM (SELECT order_id, count(DISTINCT review_id) AS n_reviews FROM order_reviews GROUP BY order_id)
GROUP BY n_reviews"""

NULL_PROFILE_SQL = f"WITH {_MASTER} " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) - count({c}) AS missing_count, count({c}) AS present_count FROM master"
    for c in _MASTER_COLUMNS
)

DISTINCT_COUNTS_SQL = f"""WITH {_DELIVERED_CAT}
SELECT (SELECT count(DISTINCT customer_state) FROM delivered) AS n_states,
       (SELECT count(DISTINCT product_category_name) FROM products) AS n_categories,
       (SELECT count(DISTINCT product_category_name_english) FROM delivered_cat) AS n_labels"""

ORDER_STATUS_COUNTS_SQL = """
SELECT order_status, count(DISTINCT order_id) AS n_orders
FROM shop_orders WHERE order_status IS NOT NULL GROUP BY order_status"""

CLEANING_FUNNEL_SQL = f"""WITH {_PHASES}
SELECT 'reviews_raw' AS step, (SELECT count(*) FROM order_reviews) AS row_count
UNION ALL SELECT 'reviews_one_per_order', (SELECT count(DISTINCT order_id) FROM order_reviews)
UNION ALL SELECT 'orders', (SELECT count(*) FROM master)
UNION ALL SELECT 'delivered', (SELECT count(*) FROM delivered)
UNION ALL SELECT 'phases_complete', (SELECT count(*) FROM phase_secs)
UNION ALL SELECT 'phases_valid', (SELECT count(*) FROM phases)"""

DISTINCT_STATES_SQL = f"""WITH {_DELIVERED}
SELECT DISTINCT customer_state FROM delivered WHERE customer_state IS NOT NULL"""

DELIVERY_STATUS_COUNTS_SQL = f"""WITH {_DELIVERED}, c AS (
  SELECT st.delivery_status, st.status_rank, count(d.order_id) AS n_orders
  FROM (VALUES ('On Time', 1), ('Late', 2), ('Super Late', 3)) AS st(delivery_status, status_rank)
  LEFT JOIN delivered d ON d.delivery_status = st.delivery_status
  GROUP BY st.delivery_status, st.status_rank)
SELECT delivery_status, CAST(status_rank AS INTEGER) AS status_rank, n_orders,
       CASE WHEN (SELECT count(*) FROM delivered) = 0 THEN NULL
            ELSE CAST(n_orders AS DOUBLE) / (SELECT count(*) FROM delivered) * 100 END AS pct_orders
FROM c"""

DUPLICATE_REVIEW_IDS_SQL = """
SELECT review_id, count(DISTINCT order_id) AS n_orders
FROM order_reviews GROUP BY review_id HAVING count(DISTINCT order_id) >= 2"""

ORPHAN_REVIEWS_SQL = """
SELECT DISTINCT review_id, order_id, review_score FROM order_reviews
WHERE order_id NOT IN (SELECT order_id FROM shop_orders)"""

ORPHAN_ORDER_LINES_SQL = """
SELECT DISTINCT order_id, order_item_id, product_id, price FROM order_lines
WHERE order_id NOT IN (SELECT order_id FROM shop_orders)"""

ORDERS_WITHOUT_BUYER_SQL = """
SELECT DISTINCT order_id, customer_id, order_status FROM shop_orders
WHERE customer_id NOT IN (SELECT customer_id FROM buyers)"""


def _invalid_sql(table: str, key: str, cols: Sequence[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, {key} AS record_key, '{c}' AS column_name, {c} AS raw_value "
        f"FROM {table} WHERE {c} IS NOT NULL AND ({sql_timestamp(c)}) IS NULL"
        for c in cols
    )


INVALID_TIMESTAMPS_SQL = "SELECT DISTINCT * FROM (" + " UNION ALL ".join([
    _invalid_sql("shop_orders", "order_id", TIMESTAMP_COLUMNS["shop_orders"]),
    _invalid_sql("order_reviews", "review_id || '|' || order_id", TIMESTAMP_COLUMNS["order_reviews"]),
    _invalid_sql("order_lines", "order_id || '|' || CAST(order_item_id AS VARCHAR)", TIMESTAMP_COLUMNS["order_lines"]),
]) + ")"
