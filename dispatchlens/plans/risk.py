"""The risk, at purchase, that an order will arrive late.

A logistic regression over what is known when an order is placed: the length
of its promise, the buyer's state, and the freight, price, items and weight of
its lines.  It learns from orders bought and delivered before a cutoff and is
stored, so later orders can be scored without fitting it again.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispatchlens.functions.delivery import is_late, seconds_to_days
from dispatchlens.functions.timestamps import elapsed_seconds
from dispatchlens.operators.filters import delivered_predicate
from dispatchlens.plans.master import add_delay
from dispatchlens.session import shared_dir
from dispatchlens.sources.sinks import new_version

NUMERIC_FEATURES = ("no_promise", "promise", "promise_log", "no_lines", "items", "price_log", "freight_log", "weight_log")

# Stands for the state of buyers without one.
NO_STATE = "unknown"

# Keeps the weights of rare states near zero.
REGULARISATION = 0.001


def order_features(located_orders: DataFrame, order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per order, its purchase-time features, and ``is_late`` (null unless delivered).

    Only ``is_late`` and ``delivered_at`` depend on what happened after the
    purchase; they serve to pick and label the orders to learn from.  Repeated
    lines count once.
    """
    lines = order_lines.dropDuplicates(["order_id", "order_item_id"]).join(
        products.select("product_id", "product_weight_g"), "product_id", "left"
    )
    baskets = lines.groupBy("order_id").agg(
        F.count("*").alias("items"),
        F.sum("price").alias("price"),
        F.sum("freight_value").alias("freight"),
        F.sum("product_weight_g").alias("weight"),
    )
    promise = seconds_to_days(elapsed_seconds("order_purchase_timestamp", "order_estimated_delivery_date"))

    def log(c: str):
        return F.log1p(F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0)))

    return (
        add_delay(located_orders)
        .join(baskets, "order_id", "left")
        .withColumn("promise", F.coalesce(promise, F.lit(0.0)))
        .select(
            "order_id",
            "order_purchase_timestamp",
            F.col("order_delivered_customer_date").alias("delivered_at"),
            F.when(delivered_predicate(), is_late("delivery_status")).alias("is_late"),
            F.coalesce(F.nullif("customer_state", F.lit("")), F.lit(NO_STATE)).alias("customer_state"),
            F.col("order_estimated_delivery_date").isNull().cast("double").alias("no_promise"),
            "promise",
            log("promise").alias("promise_log"),
            F.col("items").isNull().cast("double").alias("no_lines"),
            F.coalesce("items", F.lit(0)).cast("double").alias("items"),
            *[log(c).alias(f"{c}_log") for c in ("price", "freight", "weight")],
        )
    )


def fit_late_risk(features: DataFrame, cutoff: str, path: str | None = None) -> PipelineModel:
    """Fit the model to the orders bought and delivered before ``cutoff`` and store it.

    One late and one punctual order without any features are added, so that
    there is a model however few orders there are to learn from.

    The model is written to ``path``, by default a new folder in the session's
    shared folder, and returned as read from there: a freshly fitted one keeps
    a training summary tied to the session, with which it cannot be sent to
    tasks once the session has observed a metric.
    """
    known = features.where(
        F.col("is_late").isNotNull()
        & (F.col("order_purchase_timestamp") < F.lit(cutoff).cast("timestamp_ntz"))
        & (F.col("delivered_at") < F.lit(cutoff).cast("timestamp_ntz"))
    ).select(F.col("is_late").cast("double").alias("label"), "customer_state", *NUMERIC_FEATURES)
    empty = features.sparkSession.range(2).select(
        F.col("id").cast("double").alias("label"), F.lit(NO_STATE).alias("customer_state"),
        *[F.lit(0.0).alias(c) for c in NUMERIC_FEATURES],
    )
    fitted = Pipeline(stages=[
        StringIndexer(inputCol="customer_state", outputCol="state_index", handleInvalid="keep"),
        OneHotEncoder(inputCol="state_index", outputCol="state", handleInvalid="keep"),
        VectorAssembler(inputCols=["state", *NUMERIC_FEATURES], outputCol="features"),
        LogisticRegression(regParam=REGULARISATION),
    ]).fit(known.unionByName(empty))
    path = path or new_version(f"{shared_dir(features.sparkSession)}/dispatchlens/models/late_risk")
    fitted.save(path)
    return PipelineModel.load(path)


def score_late_risk(model: PipelineModel, features: DataFrame, cutoff: str) -> DataFrame:
    """``late_probability`` of the orders bought at or after ``cutoff``, and whether they were late."""
    new = features.where(F.col("order_purchase_timestamp") >= F.lit(cutoff).cast("timestamp_ntz"))
    return model.transform(new).select(
        "order_id", vector_to_array("probability")[1].alias("late_probability"), "is_late"
    )
