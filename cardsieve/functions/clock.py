"""TIMESTAMP_NTZ arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, timestamp_micros, unix_micros

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def to_micros(timestamp: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to wall-clock microseconds since 1970-01-01 00:00:00."""
    return call_function("div", timestamp - expr(_EPOCH), expr(_MICROSECOND))


def from_micros(micros: Column) -> Column:
    return expr(_EPOCH) + expr(_MICROSECOND) * micros


def to_event_time(timestamp: Column) -> Column:
    """Interpret a wall-clock timestamp as UTC, because watermarks do not support TIMESTAMP_NTZ."""
    return timestamp_micros(to_micros(timestamp))


def from_event_time(event_time: Column) -> Column:
    return from_micros(unix_micros(event_time))
