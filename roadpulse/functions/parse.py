"""Strict parsers for the text fields of position messages.

Every parser returns null instead of failing, so a decoder can route the row
to quarantine with a reason rather than stop the job on one bad message.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# year-month-day hour:minute:second; 4-digit year, 1- or 2-digit other parts.
WALL_TIME_PATTERN = r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}\z"
# The same, optionally followed by '.' and 1 to 9 fraction digits.
WALL_TIME_FRACTION_PATTERN = r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}(?:\.\d{1,9})?\z"
# Decimal number: optional sign, digits with an optional point, optional exponent.
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
# Integer: optional sign and digits only.
INTEGER_PATTERN = r"^[+-]?\d+\z"
# Largest epoch milliseconds whose microseconds still fit in 64 bits.
MAX_EPOCH_MILLIS = 9_223_372_036_854_775


def parse_wall_time(text: Column) -> Column:
    """UTC timestamp of ``yyyy-M-d H:m:s`` text; null unless the whole field is a real date and time."""
    return F.when(text.rlike(WALL_TIME_PATTERN), text.try_cast("timestamp"))


def parse_wall_time_fraction(text: Column) -> Column:
    """As :func:`parse_wall_time`, also accepting 1-9 fraction digits, kept to the microsecond."""
    return F.when(text.rlike(WALL_TIME_FRACTION_PATTERN), text.try_cast("timestamp"))


def parse_coordinate(text: Column) -> Column:
    """Finite double from a decimal number padded with spaces; null for NaN, Infinity, overflow or junk."""
    trimmed = F.trim(text)
    value = trimmed.try_cast("double")
    return F.when(trimmed.rlike(DECIMAL_PATTERN) & (F.abs(value) < F.lit(float("inf"))), value)


def parse_epoch_millis(text: Column) -> Column:
    """UTC timestamp from integer epoch milliseconds; null for anything but a 64-bit integer."""
    millis = text.try_cast("long")
    return F.when(text.rlike(INTEGER_PATTERN) & millis.between(-MAX_EPOCH_MILLIS, MAX_EPOCH_MILLIS),
                  F.timestamp_millis(millis))


def parse_int32(text: Column) -> Column:
    """32-bit integer written with an optional sign and digits only, else null."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))
