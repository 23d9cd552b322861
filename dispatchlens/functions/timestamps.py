"""Timestamp text parsing and exact elapsed time.

The raw exports carry timestamps as text ``yyyy-MM-dd HH:mm:ss`` in local
wall-clock time with no zone.  They are parsed to ``timestamp_ntz`` so that
nothing depends on the session time zone: a zone with daylight-saving gaps
would otherwise shift or reject some wall-clock times.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only accepted layout: four-digit year, two-digit month, day, hour,
# minute and second, separated by '-', ' ' and ':'.  '\z' is the very end of
# the text, where '$' would also match before a final line break.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(text: Column | str) -> Column:
    """Parse timestamp text to ``timestamp_ntz``; any other text becomes null.

    A value is accepted only when it has exactly the layout above, names a
    real calendar time (no month 13, no 30 February) and a year from 0001.
    ``try_cast`` to ``timestamp_ntz`` validates the calendar without any
    time-zone conversion; the pattern keeps it from accepting looser forms
    such as a bare date or a leading space.  A column that already holds
    ``timestamp_ntz`` values stays as it is, fractions of a second included.
    """
    t = _col(text)
    written = t.cast("string")
    well_formed = written.rlike(TIMESTAMP_PATTERN) & (F.substring(written, 1, 4) != F.lit("0000"))
    return F.when((F.typeof(t) == "timestamp_ntz") | well_formed, t.try_cast("timestamp_ntz"))


def is_invalid_timestamp(text: Column | str) -> Column:
    """True when the text is present but is not a valid timestamp."""
    t = _col(text)
    return t.isNotNull() & parse_timestamp(t).isNull()


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Seconds from ``start`` to ``end``, exact to the microsecond (negative when ``end`` is earlier).

    The difference of two ``timestamp_ntz`` values is a day-time interval,
    which casts exactly to its number of seconds whatever the session zone.
    """
    return (_col(end) - _col(start)).cast("decimal(18,6)")
