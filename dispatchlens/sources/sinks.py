"""Writing derived tables.

Outputs are Parquet folders written with ``mode('overwrite')``: a rerun
replaces the previous output instead of appending to it.  Spark's commit
protocol writes the ``_SUCCESS`` marker only after every task has committed,
so a folder without it is an incomplete write and is treated as missing.

Tables that readers must never find half-replaced are published instead: a
new version is written beside the old one, checked, and takes effect with one
row appended to the list of versions.  A stop at any moment leaves the
previous version in force.  Earlier versions stay until the operator removes
them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, cols: Sequence[str] | None = None) -> None:
    """Overwrite ``path`` with ``df`` (or only its columns ``cols``) as Parquet."""
    (df.select(*cols) if cols else df).write.mode("overwrite").parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the cluster's file system.

    The text reader checks paths eagerly when the DataFrame is defined, so
    this works for any file system Spark can read, not only local disks.
    """
    try:
        spark.read.text(path)
        return True
    except AnalysisException:
        return False


def table_complete(spark: SparkSession, path: str) -> bool:
    """True when a table folder holds a committed write."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def new_version(path: str) -> str:
    """A fresh folder for the next version of what is published at ``path``."""
    return f"{path.rstrip('/')}/{uuid.uuid4().hex}"


def _versions(spark: SparkSession, path: str) -> DataFrame | None:
    listed = f"{path.rstrip('/')}/versions"
    return spark.read.schema("number long, folder string").parquet(listed) if path_exists(spark, listed) else None


def publish(spark: SparkSession, path: str, version: str) -> None:
    """Make a completely written ``version`` the one that readers of ``path`` get."""
    known = _versions(spark, path)
    number = (known.agg({"number": "max"}).first()[0] or 0) if known else 0
    row = spark.range(1).selectExpr(f"{number + 1}L AS number", f"'{version.rsplit('/', 1)[1]}' AS folder")
    row.coalesce(1).write.mode("append").parquet(f"{path.rstrip('/')}/versions")


def published(spark: SparkSession, path: str) -> str | None:
    """The folder of the version in force, or None when nothing was published."""
    known = _versions(spark, path)
    latest = known.orderBy("number", "folder", ascending=False).first() if known else None
    return f"{path.rstrip('/')}/{latest['folder']}" if latest else None
