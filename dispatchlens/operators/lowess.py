"""Robust LOWESS trend line (Cleveland, JASA 1979) through binned points.

The trend is fitted through per-bin means, so its input is an aggregate
whose size is fixed by the bin parameters (a few dozen rows per group),
never by the data.  Each group is fitted in one pandas call through
``applyInPandas``; the numeric kernel is plain NumPy.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Python workers may not have this package on their path: ship this module's
# functions with the task instead of importing them by name.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _local_line(x: np.ndarray, y: np.ndarray, w: np.ndarray, at: float, fallback: float) -> float:
    sw = w.sum()
    if not sw > 0:
        return fallback
    mx = (w * x).sum() / sw
    my = (w * y).sum() / sw
    sxx = (w * (x - mx) ** 2).sum()
    if sxx > 0:
        slope = (w * (x - mx) * (y - my)).sum() / sxx
        return my + slope * (at - mx)
    return my


def lowess_values(x: np.ndarray, y: np.ndarray, frac: float = 2.0 / 3.0, iters: int = 3) -> np.ndarray:
    """LOWESS fit at every x.

    Span ``frac``: each fit uses the ``k = floor(frac * n)`` nearest points
    (itself included) with tricube weights inside radius ``h``, the distance
    to the k-th nearest.  ``iters`` bisquare robustness passes follow, each
    scaled by 6 times the median absolute residual; reweighting stops when
    that median is zero.  Where ``h`` is 0 or the weights sum to 0 the fit
    is the observed value.
    """
    x = np.asarray(x, dtype=float)
    y = np.asarray(y, dtype=float)
    n = len(x)
    k = int(math.floor(frac * n + 1e-10))
    robust = np.ones(n)
    fit = y.copy()
    for it in range(iters + 1):
        new = np.empty(n)
        for i in range(n):
            d = np.abs(x - x[i])
            if k < 1:
                new[i] = y[i]
                continue
            h = np.sort(d)[k - 1]
            if not h > 0:
                new[i] = y[i]
                continue
            u = d / h
            w = np.where(u < 1.0, (1.0 - u ** 3) ** 3, 0.0) * robust
            new[i] = _local_line(x, y, w, x[i], y[i])
        fit = new
        if it == iters:
            break
        resid = y - fit
        s = float(np.median(np.abs(resid)))
        if not s > 0:
            break
        r = resid / (6.0 * s)
        robust = np.where(np.abs(r) < 1.0, (1.0 - r ** 2) ** 2, 0.0)
    return fit


def lowess_trend(
    points: DataFrame,
    x: str,
    y: str,
    by: Sequence[str] = (),
    frac: float = 2.0 / 3.0,
    iters: int = 3,
    out: str = "trend",
) -> DataFrame:
    """Add a LOWESS ``out`` column fitted through (x, y) within each ``by`` group.

    ``points`` must already be aggregated (for example to delay bins): each
    group is fitted as one pandas frame.
    """
    key = "__group"
    df = points.withColumn(key, F.lit(0)) if not by else points
    keys = [key] if not by else list(by)
    schema = T.StructType(df.schema.fields + [T.StructField(out, T.DoubleType())])

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(x, kind="mergesort").reset_index(drop=True)
        pdf[out] = lowess_values(pdf[x].to_numpy(float), pdf[y].to_numpy(float), frac, iters)
        return pdf

    fitted = df.groupBy(*keys).applyInPandas(fit, schema)
    return fitted.drop(key) if not by else fitted
