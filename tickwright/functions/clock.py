"""Time arithmetic based on the UTC epoch, so results do not depend on the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
    when,
)

ZERO = timedelta(0)
MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Timestamps are 64-bit microsecond counts; leave headroom for streams to advance event time.
_MAX_EPOCH_MILLIS = (2**63 - 1) // 1000 - 2001 * 366 * DAY // MILLISECOND


def to_micros(span: timedelta) -> int:
    """Convert a duration to microseconds."""
    return span // MICROSECOND


def epoch_micros(timestamp: datetime) -> int:
    """Convert a timezone-aware ``timestamp`` to microseconds since the epoch."""
    return to_micros(timestamp - EPOCH)


def to_interval_string(span: timedelta) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{span // MILLISECOND} milliseconds"


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def period_index(timestamp: Column | str, width: timedelta) -> Column:
    """Return the number of whole periods between the epoch and ``timestamp``."""
    return floor_div(unix_micros(timestamp), to_micros(width))


def micros_into_period(timestamp: Column | str, width: timedelta) -> Column:
    """Return the offset of ``timestamp`` from the start of its period, in microseconds."""
    return pmod(unix_micros(timestamp), lit(to_micros(width)))


def period_start(timestamp: Column | str, width: timedelta) -> Column:
    """Truncate ``timestamp`` to the start of its epoch-aligned period."""
    return timestamp_micros(
        unix_micros(timestamp) - micros_into_period(timestamp, width)
    )


def shift_timestamp(timestamp: Column | str, span: timedelta) -> Column:
    """Shift ``timestamp`` by an exact duration, regardless of daylight saving time."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(span))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def utc_minute_of_day(timestamp: Column | str) -> Column:
    """Return the minute of the UTC day, from 0 to 1439."""
    return (micros_into_period(timestamp, DAY) / to_micros(MINUTE)).cast("int")


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp; out-of-range values yield null, not an error."""
    return when(
        millis.between(-_MAX_EPOCH_MILLIS, _MAX_EPOCH_MILLIS), timestamp_millis(millis)
    )
