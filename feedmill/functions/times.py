"""UTC time arithmetic on epoch microseconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    current_timestamp,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 3_600
DAY = 86_400


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def period_number(timestamp: Column | str, seconds: int) -> Column:
    """Return the number of whole periods of `seconds` between the epoch and `timestamp`."""
    return floor_div(unix_micros(timestamp), seconds * MICROS_PER_SECOND)


def period_start(timestamp: Column | str, seconds: int) -> Column:
    """Return the start of the epoch-aligned period of `seconds` containing `timestamp`."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(seconds * MICROS_PER_SECOND)))


def period_end(timestamp: Column | str, seconds: int) -> Column:
    """Return the exclusive end of the epoch-aligned period of `seconds` containing `timestamp`."""
    return add_seconds(period_start(timestamp, seconds), seconds)


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add a whole number of seconds to `timestamp`."""
    return timestamp_micros(unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of `timestamp`."""
    return date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return `end` minus `start` in milliseconds, rounded down."""
    return floor_div(unix_micros(end) - unix_micros(start), 1_000)


def processing_time() -> Column:
    """Return the current timestamp truncated to seconds."""
    return period_start(current_timestamp(), 1)
