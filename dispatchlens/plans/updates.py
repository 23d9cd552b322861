"""Keeping the stored order master up to date from exports of new and changed orders.

The master is stored by purchase month, and a published version lists the
folder that holds each month.  An update writes the months it touches anew and
takes the others over from the version before, so its cost follows the update
and not the age of the shop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from dispatchlens.operators.checks import RowCounts, check_one_row_per_key
from dispatchlens.plans.master import MASTER_COLUMNS, ORDER_TIMESTAMPS, build_master
from dispatchlens.sources.sinks import new_version, publish, published, write_table

MASTER_SCHEMA = ", ".join(
    f"{c} {'timestamp_ntz' if c in ORDER_TIMESTAMPS else 'int' if c == 'review_score' else 'string'}" for c in MASTER_COLUMNS
)


def purchase_month() -> Column:
    """The month that an order is stored under; 'none' without a purchase time."""
    return F.coalesce(F.date_format("order_purchase_timestamp", "yyyy-MM"), F.lit("none"))


def master_months(spark: SparkSession, path: str) -> dict[str, str]:
    """The folder of each purchase month of the master in force at ``path``."""
    version = published(spark, path)
    if version is None:
        raise ValueError(f"no order master is stored at {path}")
    return {r["month"]: r["folder"] for r in spark.read.parquet(f"{version}/months").collect()}


def _read(spark: SparkSession, folders: list[str], more: str = "") -> DataFrame:
    schema = MASTER_SCHEMA + more
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def stored_master(spark: SparkSession, path: str) -> DataFrame:
    """The order master in force at ``path``."""
    return _read(spark, list(master_months(spark, path).values()))


def _write_months(master: DataFrame, version: str) -> dict[str, str]:
    """Write rows under their months in files of even size; returns the folder of each month."""
    by_month = master.withColumn("month", purchase_month()).hint("rebalance", "month")
    by_month.write.partitionBy("month").parquet(f"{version}/master")
    written = master.sparkSession.read.schema("month string").parquet(f"{version}/master").distinct().collect()
    return {r["month"]: f"{version}/master/month={r['month']}" for r in written}


def _publish_months(spark: SparkSession, path: str, version: str, months: dict[str, str]) -> None:
    listed = spark.createDataFrame(sorted(months.items()), "month string, folder string")
    write_table(listed.coalesce(1), f"{version}/months")
    publish(spark, path, version)


def store_master(spark: SparkSession, path: str, orders: DataFrame, reviews: DataFrame, buyers: DataFrame) -> None:
    """Build the master of a complete export and publish it at ``path``."""
    version, rows = new_version(path), RowCounts()
    months = _write_months(rows.after(build_master(orders, reviews, buyers, counted=rows.before)), version)
    rows.check(lambda: check_one_row_per_key("order master", _read(spark, list(months.values())), orders, "order_id"))
    _publish_months(spark, path, version, months)


def refresh_master(
    spark: SparkSession, path: str, update: DataFrame, reviews: DataFrame, buyers: DataFrame
) -> DataFrame:
    """Replace known orders and add new ones in the master published at ``path``.

    ``update`` holds complete rows of the new and changed orders; other orders
    keep their stored row.  Returns the refreshed master with ``change``:
    'added', 'updated' or 'unchanged'.  Only purchase months with an order of
    the update are written.  The new master takes effect only after that and
    the check for one row per order, so a stop at any point leaves the old one.
    Applying an update twice gives the same master.
    """
    months, version = master_months(spark, path), new_version(path)
    write_table(build_master(update, reviews, buyers), f"{version}/update")
    fresh = spark.read.schema(MASTER_SCHEMA).parquet(f"{version}/update")
    known = stored_master(spark, path).join(fresh.select("order_id"), "order_id", "left_semi")
    touched = known.select(purchase_month().alias("month")).union(fresh.select(purchase_month())).distinct()
    touched = {r["month"] for r in touched.collect()}
    if not touched:
        return stored_master(spark, path).withColumn("change", F.lit("unchanged"))

    stored, counts = _read(spark, [months[k] for k in sorted(touched & months.keys())]), Observation()
    both = stored.withColumn("stored", F.lit(True)).alias("s").join(
        fresh.withColumn("fresh", F.lit(True)).alias("f"), "order_id", "full"
    ).observe(counts, F.count("stored").alias("stored"), F.count("fresh").alias("fresh"))
    change = F.when(F.col("fresh").isNull(), "unchanged").when(F.col("stored").isNull(), "added").otherwise("updated")
    newest = [F.when(F.col("fresh"), F.col(f"f.{c}")).otherwise(F.col(f"s.{c}")).alias(c) for c in MASTER_COLUMNS[1:]]
    written = _write_months(both.select("order_id", *newest, change.alias("change")), version)

    refreshed = _read(spark, list(written.values()), ", change string")
    # An order found twice would show in the counts; those of the files take no scan.
    if counts.get != {"stored": stored.count(), "fresh": fresh.count()}:
        check_one_row_per_key("refreshed order master", refreshed, refreshed, "order_id")
    others = {month: folder for month, folder in months.items() if month not in touched}
    _publish_months(spark, path, version, others | written)
    return refreshed.unionByName(_read(spark, list(others.values())).withColumn("change", F.lit("unchanged")))
