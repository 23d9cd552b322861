"""Column functions against plain-Python statements of the same rules, on random inputs."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from dispatchlens.functions import category_label, delay_bin, parse_timestamp, round_half_even

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def python_label(name: str | None) -> str:
    """Underscores to spaces; a letter after a non-letter (or first) upper, other letters lower."""
    if name is None:
        return "Unknown"
    out, prev_letter = [], False
    for ch in name.replace("_", " "):
        if ch.isalpha():
            out.append(ch.lower() if prev_letter else ch.upper())
            prev_letter = True
        else:
            out.append(ch)
            prev_letter = False
    return "".join(out)


# Letters whose upper or lower case is a single, stable character, plus digits and separators.
LABEL_ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZáéíóúâêôãõçÁÉÍÓÚÇ0123456789_- '&/"


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(alphabet=LABEL_ALPHABET, max_size=30)), min_size=1, max_size=200))
def test_category_label_matches_rule(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "s string")
    got = [r.l for r in df.select(category_label("s").alias("l")).collect()]
    assert got == [python_label(n) for n in names]


@SETTINGS
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=200),
       st.integers(min_value=0, max_value=3))
def test_round_half_even_matches_numpy(spark, values, digits):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.r for r in df.select(round_half_even("x", digits).alias("r")).collect()]
    want = [float(np.round(v, digits)) + 0.0 for v in values]
    assert got == want
    assert all(math.copysign(1.0, g) > 0 for g in got if g == 0)


@SETTINGS
@given(st.lists(st.integers(min_value=-200, max_value=300), min_size=1, max_size=200),
       st.sampled_from([(-30, 78, 2), (-40, 98, 3), (0, 10, 1)]))
def test_delay_bin_matches_interval_definition(spark, days, bins):
    lo, hi, width = bins
    df = spark.createDataFrame([(d,) for d in days], "d long")
    got = [r.b for r in df.select(delay_bin("d", lo, hi, width).alias("b")).collect()]
    for d, b in zip(days, got):
        if lo < d <= hi:
            # bin b covers (lo + b*width, lo + (b+1)*width]
            assert lo + b * width < d <= lo + (b + 1) * width
        else:
            assert b is None


def python_parse(text: str | None):
    if text is None or len(text) != 19 or not text.isascii():
        return None
    try:
        value = dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return value if text[:4] != "0000" else None


timestamp_text = st.one_of(
    st.none(),
    st.builds(
        lambda y, mo, d, h, mi, s: f"{y:04d}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}",
        st.integers(0, 2100), st.integers(0, 13), st.integers(0, 32),
        st.integers(0, 24), st.integers(0, 60), st.integers(0, 60),
    ),
    st.text(alphabet="0123456789-: NA/", max_size=20),
)


@SETTINGS
@given(st.lists(timestamp_text, min_size=1, max_size=200))
def test_parse_timestamp_matches_strptime(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.t for r in df.select(parse_timestamp("s").alias("t")).collect()]
    assert got == [python_parse(t) for t in texts]
