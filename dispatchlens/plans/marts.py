"""The dashboard marts: stored order, category, phase and state tables.

``export_marts`` writes the delivered orders once, reads them back and
derives the four marts from that stored copy, so the master joins run once
however many marts are written.  ``load_marts`` gives the dashboard its
inputs: the stored marts when all of them are complete, else the same
tables rebuilt lazily from the raw sources, without saving anything.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlens.functions.labels import PHASE_COLUMNS
from dispatchlens.plans import master as m
from dispatchlens.plans.master import DELIVERED_CAT_CTES as _DELIVERED_CAT_CTES
from dispatchlens.plans.master import DELIVERED_CTES as _DELIVERED_CTES
from dispatchlens.plans.master import PHASES_CTES as _PHASES_CTES
from dispatchlens.plans.report import order_counts, phase_sums
from dispatchlens.plans.states import _STATE_AGG as _STATE_TAIL
from dispatchlens.plans.states import state_scorecard
from dispatchlens.sources.raw import Sources
from dispatchlens.sources.sinks import new_version, publish, published, table_complete, write_table

MART_ORDER_COLUMNS = (
    "order_id",
    "order_purchase_timestamp",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
    "customer_state",
    "customer_city",
    "delivery_delay_days",
    "delivery_status",
    "review_score",
)
MART_CAT_COLUMNS = (*MART_ORDER_COLUMNS, "product_category_name_english")
MART_PHASE_COLUMNS = (*MART_ORDER_COLUMNS, *PHASE_COLUMNS)

MART_NAMES = ("mart_orders", "mart_orders_cat", "mart_phases", "mart_states")
REPORT_TABLES = ("report_orders", "report_phases")
# The marts the dashboard reads.
DASHBOARD_MARTS = ("mart_orders_cat", "mart_states", "mart_phases")


@dataclass(frozen=True)
class Marts:
    """The dashboard's three inputs."""

    orders_cat: DataFrame
    states: DataFrame
    phases: DataFrame
    rebuilt: bool
    #: Counts of the order mart and sums of the phase mart that the reports read, when they are stored.
    report_tables: tuple[DataFrame, DataFrame] | None = None


# Order-level marts are sorted by the dashboard's selection columns within
# each file, so Parquet row-group statistics let a selection of states and
# classes skip most of every file.  The sort is local to each task: no
# shuffle, and no task holds a whole (possibly huge) state.
SELECTION_ORDER = ("customer_state", "delivery_status")


def marts_from_delivered(delivered: DataFrame, src: Sources) -> dict[str, DataFrame]:
    """The four marts, derived from one delivered-orders table."""
    labelled = m.build_delivered_cat(delivered, src.order_lines, src.products, src.category_names)
    return {
        "mart_orders": delivered.select(*MART_ORDER_COLUMNS),
        "mart_orders_cat": labelled.select(*MART_CAT_COLUMNS),
        "mart_phases": m.build_phases(delivered).select(*MART_PHASE_COLUMNS),
        "mart_states": state_scorecard(delivered),
    }


def export_marts(spark: SparkSession, src: Sources, out_dir: str) -> DataFrame:
    """Write the four marts under ``out_dir`` and return their row counts.

    The marts are published together once all are written, so readers never
    get tables of two different exports, also not after a stop half way.
    Counts are taken from the tables as read back.
    """
    version = new_version(out_dir)
    base = f"{version}/delivered"
    write_table(m.build_delivered(m.build_master(src.shop_orders, src.order_reviews, src.buyers)), base)
    delivered = spark.read.parquet(base)
    manifest = None
    for name, df in marts_from_delivered(delivered, src).items():
        path = f"{version}/{name}"
        write_table(df if name == "mart_states" else df.sortWithinPartitions(*SELECTION_ORDER), path)
        part = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("mart_name"), "row_count"
        )
        manifest = part if manifest is None else manifest.unionByName(part)
    write_table(order_counts(spark.read.parquet(f"{version}/mart_orders_cat")), f"{version}/{REPORT_TABLES[0]}")
    write_table(phase_sums(spark.read.parquet(f"{version}/mart_phases")), f"{version}/{REPORT_TABLES[1]}")
    publish(spark, out_dir, version)
    return manifest


def load_marts(spark: SparkSession, mart_dir: str, src: Sources) -> Marts:
    """The marts last published when all three are complete, else a lazy rebuild."""
    version = published(spark, mart_dir)
    paths = {name: f"{version}/{name}" for name in DASHBOARD_MARTS}
    reports = [f"{version}/{name}" for name in REPORT_TABLES]
    if version and all(table_complete(spark, p) for p in paths.values()):
        return Marts(
            orders_cat=spark.read.parquet(paths["mart_orders_cat"]),
            states=spark.read.parquet(paths["mart_states"]),
            phases=spark.read.parquet(paths["mart_phases"]),
            rebuilt=False,
            report_tables=tuple(map(spark.read.parquet, reports)) if all(table_complete(spark, p) for p in reports) else None,
        )
    delivered = m.build_delivered(m.build_master(src.shop_orders, src.order_reviews, src.buyers))
    built = marts_from_delivered(delivered, src)
    return Marts(
        orders_cat=built["mart_orders_cat"],
        states=built["mart_states"],
        phases=built["mart_phases"],
        rebuilt=True,
    )


# --- Reference SQL (DuckDB) ------------------------------------------------------

# The category and state CTEs added on top of the delivered/phase CTEs.
_DELIVERED_CAT_TAIL = _DELIVERED_CAT_CTES[len(_DELIVERED_CTES):].strip().lstrip(",")

EXPORT_MARTS_SQL = f"""WITH {_PHASES_CTES.rstrip()}, {_DELIVERED_CAT_TAIL}, {_STATE_TAIL}
SELECT 'mart_orders' AS mart_name, (SELECT count(*) FROM delivered) AS row_count
UNION ALL SELECT 'mart_orders_cat', (SELECT count(*) FROM delivered_cat)
UNION ALL SELECT 'mart_phases', (SELECT count(*) FROM phases)
UNION ALL SELECT 'mart_states', (SELECT count(*) FROM state_card)"""

LOAD_OR_REBUILD_MARTS_SQL = f"""WITH {_DELIVERED_CAT_CTES}
SELECT {", ".join(MART_CAT_COLUMNS)} FROM delivered_cat"""
