"""Comparing a Spark result with a DuckDB result, ignoring row order."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

RAW_TABLES = (
    "shop_orders", "order_reviews", "buyers", "order_lines", "products", "category_names", "state_shapes",
)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every raw table registered as a view."""
    con = duckdb.connect()
    for t in RAW_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (list, np.ndarray)):
        return [_norm(x) for x in v]
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row: tuple):
    k = []
    for v in row:
        if v is None:
            k.append((0, ""))
        elif isinstance(v, float):
            k.append((1, f"{round(v, 6):+025.6f}"))
        else:
            k.append((2, str(v)))
    return k


def _same(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    return a == b


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, tol: float = 1e-9) -> None:
    """Same columns (in order) and the same multiset of rows."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a = sorted(_rows(actual), key=_key)
    e = sorted(_rows(expected), key=_key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for ra, re_ in zip(a, e):
        assert all(_same(x, y, tol) for x, y in zip(ra, re_)), f"{ra} != {re_}"


def assert_matches_sql(spark_df, data_dir: str, sql: str, tol: float = 1e-9) -> None:
    expected = duck(data_dir).sql(sql).df()
    assert_frames_match(spark_df.toPandas(), expected, tol)
