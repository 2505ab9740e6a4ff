"""Spreadsheet serial dates.

Creation dates are stored as text holding a spreadsheet serial day count
(days since 1899-12-30, possibly with a fraction for the time of day).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-text decimal number: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent. No spaces or other characters.
SERIAL_NUMBER_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Serial day of 1970-01-01, and seconds per day.
UNIX_EPOCH_SERIAL = 25569
SECONDS_PER_DAY = 86400

# Largest whole day count whose epoch seconds still fit in a signed 64-bit integer.
_MAX_DAYS = (2**63 - 1) // SECONDS_PER_DAY - UNIX_EPOCH_SERIAL


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_serial_number(text: str | Column) -> Column:
    """True when the whole text is a decimal number (null for null text)."""
    return _col(text).rlike(SERIAL_NUMBER_PATTERN)


def parse_serial(text: str | Column = "creation_date") -> Column:
    """The text as a double when the whole text is a decimal number, else 0.0."""
    t = _col(text)
    parsed = F.when(t.rlike(SERIAL_NUMBER_PATTERN), t.try_cast("double"))
    return F.coalesce(parsed, F.lit(0.0))


def serial_to_epoch(serial: str | Column = "serial") -> Column:
    """Seconds since 1970 of UTC midnight of the serial's day.

    The serial is truncated toward zero (the time of day is dropped). Infinite,
    NaN and out-of-range values count as serial 0.
    """
    s = _col(serial)
    days = F.when(
        ~F.isnan(s) & (F.abs(s) < F.lit(float(_MAX_DAYS))), s
    ).otherwise(F.lit(0.0))
    whole = F.when(days >= 0, F.floor(days)).otherwise(F.ceil(days))
    return (whole.cast("bigint") - F.lit(UNIX_EPOCH_SERIAL)) * F.lit(SECONDS_PER_DAY)
