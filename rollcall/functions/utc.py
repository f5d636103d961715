"""Date and time arithmetic in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Micro-batch interval of the streaming application.
SLOT_MS = 20 * SECOND_MS


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def period_index(timestamp: Column | str, period_ms: int) -> Column:
    """Return the index of the epoch-aligned period containing the timestamp."""
    return floor_div(F.unix_micros(timestamp), period_ms * 1_000)


def period_start(index: Column, period_ms: int) -> Column:
    """Return the start timestamp of the period with the given index."""
    return F.timestamp_millis(index.cast("long") * period_ms)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of the timestamp."""
    return F.date_from_unix_date(period_index(timestamp, DAY_MS).cast("int"))


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    return F.trunc(utc_date(timestamp), "week")


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return F.trunc(utc_date(timestamp), "month")


def clock_text(timestamp: Column) -> Column:
    """Format a timestamp in UTC with second precision, e.g. ``2024-01-31 23:59:59``."""
    timestamp_ntz = F.timestamp_add(
        "SECOND", F.unix_seconds(timestamp), F.lit("1970-01-01").cast("timestamp_ntz")
    )
    return timestamp_ntz.cast("string")
