"""Rounding, percentages and delay bins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dispatchlens.functions.timestamps import _col


def round_half_even(x: Column | str, digits: int) -> Column:
    """Round a double to ``digits`` decimals, ties to even, never -0.0.

    Scales by 10^digits, rounds to the nearest integer with ties to even
    (``rint``) and scales back, so the tie is decided on the scaled double:
    4.125 gives 4.12 and 0.545 gives 0.55 at two decimals (0.545 * 100 is
    54.50000000000001).  Spark's ``round``/``bround`` decide it on the exact
    decimal value instead and give different answers for such inputs.
    """
    scale = float(10 ** digits)
    r = F.rint(_col(x) * F.lit(scale)) / F.lit(scale)
    return F.when(r == 0, F.lit(0.0)).otherwise(r)


def percentage(part: Column | str, total: Column | str) -> Column:
    """``part / total * 100`` as a double; null when ``total`` is 0 or null."""
    return F.try_divide(_col(part).cast("double"), _col(total).cast("double")) * F.lit(100.0)


def delay_bin(days: Column | str, lo: int, hi: int, width: int) -> Column:
    """Zero-based bin of a delay in ``(lo, hi]``, bins closed on the right.

    ``ceil((d - lo) / width) - 1``: with lo=-30, width=2 the delays -29 and -28
    give 0, 0 gives 14 and 1 gives 15.  Delays outside the range give null, so
    they are dropped rather than clamped.
    """
    d = _col(days)
    inside = (d > F.lit(lo)) & (d <= F.lit(hi))
    return F.when(inside, (F.ceil((d - F.lit(lo)) / F.lit(width)) - 1).cast("int"))


def bin_midpoint(bin_index: Column | str, lo: int, width: int) -> Column:
    """Centre of a bin: ``bin * width + lo + width / 2``."""
    return _col(bin_index).cast("double") * F.lit(float(width)) + F.lit(lo + width / 2.0)
