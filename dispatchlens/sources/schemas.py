"""Declared schemas of the seven raw tables, as they are delivered.

Timestamps arrive as text and are parsed later; every reader binds these
schemas by column name, so extra columns in a file are ignored and a missing
one reads as null.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()

SHOP_ORDERS = T.StructType([
    T.StructField("order_id", S),
    T.StructField("customer_id", S),
    T.StructField("order_status", S),
    T.StructField("order_purchase_timestamp", S),
    T.StructField("order_approved_at", S),
    T.StructField("order_delivered_carrier_date", S),
    T.StructField("order_delivered_customer_date", S),
    T.StructField("order_estimated_delivery_date", S),
])

ORDER_REVIEWS = T.StructType([
    T.StructField("review_id", S),
    T.StructField("order_id", S),
    T.StructField("review_score", T.IntegerType()),
    T.StructField("review_comment_title", S),
    T.StructField("review_comment_message", S),
    T.StructField("review_creation_date", S),
    T.StructField("review_answer_timestamp", S),
])

BUYERS = T.StructType([
    T.StructField("customer_id", S),
    T.StructField("customer_unique_id", S),
    T.StructField("customer_zip_code_prefix", S),
    T.StructField("customer_city", S),
    T.StructField("customer_state", S),
])

ORDER_LINES = T.StructType([
    T.StructField("order_id", S),
    T.StructField("order_item_id", T.LongType()),
    T.StructField("product_id", S),
    T.StructField("seller_id", S),
    T.StructField("shipping_limit_date", S),
    T.StructField("price", T.DoubleType()),
    T.StructField("freight_value", T.DoubleType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", S),
    T.StructField("product_category_name", S),
    T.StructField("product_weight_g", T.LongType()),
    T.StructField("product_length_cm", T.LongType()),
    T.StructField("product_height_cm", T.LongType()),
    T.StructField("product_width_cm", T.LongType()),
])

CATEGORY_NAMES = T.StructType([
    T.StructField("product_category_name", S),
    T.StructField("product_category_name_english", S),
])

FEATURE = T.StructType([
    T.StructField("type", S),
    T.StructField("id", S),
    T.StructField("properties", T.MapType(S, S)),
    T.StructField("geometry", S),
])

STATE_SHAPES = T.StructType([
    T.StructField("collection_name", S),
    T.StructField("type", S),
    T.StructField("features", T.ArrayType(FEATURE)),
])

RAW_SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": SHOP_ORDERS,
    "order_reviews": ORDER_REVIEWS,
    "buyers": BUYERS,
    "order_lines": ORDER_LINES,
    "products": PRODUCTS,
    "category_names": CATEGORY_NAMES,
    "state_shapes": STATE_SHAPES,
}


def timestamp_columns(schema: T.StructType) -> list[str]:
    """Text columns holding timestamps: names ending in _timestamp, _at or _date."""
    return [
        f.name
        for f in schema.fields
        if isinstance(f.dataType, T.StringType)
        and f.name.endswith(("_timestamp", "_at", "_date"))
    ]


TIMESTAMP_COLUMNS: dict[str, list[str]] = {
    name: timestamp_columns(schema) for name, schema in RAW_SCHEMAS.items()
}
