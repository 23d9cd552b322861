"""Display labels: category names, score text, phases, map keys, actions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dispatchlens.functions.timestamps import _col

UNKNOWN_CATEGORY = "Unknown"

# Phase duration columns, in phase order, and their display names.
PHASE_COLUMNS = ("processing_days", "warehouse_days", "transit_days")
PHASE_LABELS = {
    "processing_days": "Payment Processing",
    "warehouse_days": "Warehouse → Carrier",
    "transit_days": "Carrier → Customer (Transit)",
}
# Recommended action per phase label.
PHASE_ACTIONS = {
    "Payment Processing": "check_payment_approval",
    "Warehouse → Carrier": "audit_fulfilment",
    "Carrier → Customer (Transit)": "review_carrier_terms",
}


def fill_category(name: Column | str) -> Column:
    """A missing category (no line, product, category or translation) is 'Unknown'."""
    return F.coalesce(_col(name), F.lit(UNKNOWN_CATEGORY))


def _title_case(text: Column) -> Column:
    # Split into alternating runs of letters and non-letters; a letter run
    # starts a word, so its first letter is upper case and the rest lower.
    runs = F.regexp_extract_all(text, F.lit(r"(\p{L}+|\P{L}+)"), 1)
    fixed = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))),
        ).otherwise(r),
    )
    return F.array_join(fixed, "")


def category_label(name: Column | str) -> Column:
    """Clean an English category name for display.

    Underscores become spaces, then every letter at the start or after a
    non-letter is upper-cased and every other letter lower-cased:
    'bed_bath_2' -> 'Bed Bath 2', 'a-b_3d' -> 'A-B 3D'.  ``initcap`` is not
    used because it only starts words after white space.  Null maps to
    'Unknown'.
    """
    n = _col(name)
    return F.when(n.isNull(), F.lit(UNKNOWN_CATEGORY)).otherwise(
        _title_case(F.translate(n, "_", " "))
    )


def score_label(score: Column | str) -> Column:
    """Review score as text without decimals ('1' to '5')."""
    return _col(score).cast("int").cast("string")


def phase_label(phase_column: Column | str) -> Column:
    """Display name of a phase duration column; null for anything else."""
    pairs = []
    for k, v in PHASE_LABELS.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), _col(phase_column))


def severity_band(pct_late: Column | str) -> Column:
    """'high' above 20 %, 'medium' above 10 %, otherwise 'low'."""
    p = _col(pct_late)
    return F.when(p > 20, F.lit("high")).when(p > 10, F.lit("medium")).otherwise(F.lit("low"))


def feature_key(properties: Column | str) -> Column:
    """State code of a map feature: property 'sigla', else 'uf', else ''.

    A present but null 'sigla' yields null; it does not fall through to 'uf'.
    """
    p = _col(properties)
    return (
        F.when(F.map_contains_key(p, "sigla"), p.getItem("sigla"))
        .when(F.map_contains_key(p, "uf"), p.getItem("uf"))
        .otherwise(F.lit(""))
    )


def recommended_action(phase: Column | str) -> Column:
    """Action code for the phase that adds the most time."""
    ph = _col(phase)
    expr = None
    for label, action in PHASE_ACTIONS.items():
        expr = (F.when if expr is None else expr.when)(ph == F.lit(label), F.lit(action))
    return expr
