"""Reading the raw tables.

The primary format is Parquet, one dataset per table under a data folder.
CSV exports are read with options that keep quoted line breaks and doubled
quotes intact and bound to the declared schema by column name.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dispatchlens.sources.csv_records import csv_records
from dispatchlens.sources.schemas import RAW_SCHEMAS, timestamp_columns


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def bind_declared(stored: DataFrame, name: str) -> DataFrame:
    """Bind a table as stored (batch or stream) to its declared schema by column name.

    Columns are selected by name, so column order and extra columns in the
    files do not matter and a missing column reads as null.  Timestamp
    columns may be stored as text (the raw exports) or as timestamps (the
    typed tables written by ingestion); stored timestamps stay timestamps, as
    wall-clock times without a zone, and the parsing functions take either.  Other columns stored with another type are cast,
    and values that do not convert become null.
    """
    stored_types = {f.name: f.dataType for f in stored.schema.fields}
    timestamps = set(timestamp_columns(RAW_SCHEMAS[name]))
    cols = []
    for field in RAW_SCHEMAS[name].fields:
        kind = stored_types.get(field.name)
        c = F.col(f"`{field.name}`")
        if kind is None:
            c = F.lit(None).cast(field.dataType)
        elif kind == field.dataType:
            pass
        elif field.name in timestamps and isinstance(kind, (T.TimestampNTZType, T.TimestampType)):
            c = c.cast("timestamp_ntz")
        else:
            c = c.try_cast(field.dataType)
        cols.append(c.alias(field.name))
    return stored.select(*cols)


def read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table, bound to its declared schema by column name.

    Only the columns a plan uses are scanned.  See :func:`bind_declared` for
    how stored types are reconciled with the declared ones.
    """
    return bind_declared(spark.read.parquet(table_path(data_dir, name)), name)


# Texts that stand for a missing value in the CSV exports; the empty text always does.
NULL_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>",
    "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


def record_separator(spark: SparkSession, path: str) -> str:
    """CR LF when the header line of a CSV export ends in it, else LF."""
    header = spark.read.option("lineSep", "\n").text(path).first()
    return "\r\n" if header and header[0].endswith("\r") else "\n"


def read_csv_text(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    null_tokens: Iterable[str] = NULL_TOKENS,
    line_sep: str | None = None,
) -> DataFrame:
    """The columns of ``schema`` from a headed CSV export, all as text.

    Columns are found by header name, so extra or reordered columns do not
    matter and one missing from the header reads as null.  Fields that are
    empty or equal to one of ``null_tokens`` are null, quoted or not; all
    other text is kept as it is, line breaks inside quotes included.  A
    byte-order mark before the header is dropped.  The record separator is
    taken from the header line unless ``line_sep`` names it.

    A large file is read by many tasks, also where quoted fields hold line
    breaks.  All files of a folder must have the same header; reading fails
    where a declared column stands elsewhere.
    """
    line_sep = line_sep or record_separator(spark, path)
    syntax = {"quote": '"', "escape": '"', "lineSep": "\n"}
    names = spark.read.csv(path, header=True, multiLine=True, **(syntax | {"lineSep": line_sep})).columns
    columns = ", ".join(f"`{name.replace('`', '``')}` string" for name in names)
    records = csv_records(spark, path)
    if line_sep == "\r\n":
        records = records.withColumn("record", F.regexp_replace("record", r"\r\z", ""))
    raw = records.filter("record != ''").select("header", F.from_csv("record", columns, syntax).alias("fields"))
    titles = [F.ltrim(F.col("fields")[f.name], F.lit("\ufeff")) == f.name for f in schema.fields if f.name in names]
    expected = reduce(Column.__and__, titles, F.lit(True))
    wrong = F.raise_error(F.lit(f"a file in {path} has another header than the first")).cast("boolean")
    raw = raw.filter(~F.col("header") | F.when(expected, False).otherwise(wrong)).select("fields.*")
    tokens = ["", *null_tokens]
    fields = [
        F.when(~F.col(f"`{f.name}`").isin(tokens), F.col(f"`{f.name}`")) if f.name in raw.columns else F.lit(None).cast("string")
        for f in schema.fields
    ]
    return raw.select(*[c.alias(f.name) for c, f in zip(fields, schema.fields)])


def read_csv_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    null_tokens: Iterable[str] = NULL_TOKENS,
    line_sep: str | None = None,
) -> DataFrame:
    """A headed CSV export with the types of ``schema``; text that does not convert becomes null.

    See :func:`read_csv_text` for how fields are read.
    """
    text = read_csv_text(spark, path, schema, null_tokens, line_sep)
    return text.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


class Sources:
    """Lazy handles on the seven raw tables of one data folder.

    A table is only resolved (its files listed) when a job first touches it,
    so a job that needs three tables never lists the other four.
    """

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self._spark = spark
        self._data_dir = data_dir
        self._tables: dict[str, DataFrame] = {}

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "Sources":
        return cls(spark, data_dir)

    def table(self, name: str) -> DataFrame:
        if name not in RAW_SCHEMAS:
            raise KeyError(name)
        if name not in self._tables:
            self._tables[name] = read_raw_table(self._spark, self._data_dir, name)
        return self._tables[name]

    def stored_table(self, name: str) -> DataFrame:
        """The table with the columns and types its files have."""
        return self._spark.read.parquet(table_path(self._data_dir, name))

    @property
    def shop_orders(self) -> DataFrame:
        return self.table("shop_orders")

    @property
    def order_reviews(self) -> DataFrame:
        return self.table("order_reviews")

    @property
    def buyers(self) -> DataFrame:
        return self.table("buyers")

    @property
    def order_lines(self) -> DataFrame:
        return self.table("order_lines")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def category_names(self) -> DataFrame:
        return self.table("category_names")

    @property
    def state_shapes(self) -> DataFrame:
        return self.table("state_shapes")
