"""Column expressions used by every analysis.

Each function takes and returns ``pyspark.sql.Column`` objects built only from
Spark's built-in functions, so Catalyst can fold, push down and compile them.
"""

from dispatchlens.functions.timestamps import (
    TIMESTAMP_PATTERN,
    elapsed_seconds,
    is_invalid_timestamp,
    parse_timestamp,
)
from dispatchlens.functions.delivery import (
    DELIVERY_STATUSES,
    LATE_STATUSES,
    classify_delay,
    delay_days,
    is_late,
    seconds_to_days,
)
from dispatchlens.functions.numeric import (
    bin_midpoint,
    delay_bin,
    percentage,
    round_half_even,
)
from dispatchlens.functions.labels import (
    PHASE_COLUMNS,
    PHASE_LABELS,
    category_label,
    feature_key,
    fill_category,
    phase_label,
    recommended_action,
    score_label,
    severity_band,
)

__all__ = [
    "TIMESTAMP_PATTERN",
    "elapsed_seconds",
    "is_invalid_timestamp",
    "parse_timestamp",
    "DELIVERY_STATUSES",
    "LATE_STATUSES",
    "classify_delay",
    "delay_days",
    "is_late",
    "seconds_to_days",
    "bin_midpoint",
    "delay_bin",
    "percentage",
    "round_half_even",
    "PHASE_COLUMNS",
    "PHASE_LABELS",
    "category_label",
    "feature_key",
    "fill_category",
    "phase_label",
    "recommended_action",
    "score_label",
    "severity_band",
]
