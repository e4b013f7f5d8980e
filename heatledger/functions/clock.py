"""Arithmetic on timezone-naive timestamps.

``date_trunc``, ``date_format``, ``timestampdiff`` and ``unix_micros`` all convert a
``timestamp_ntz`` through the session time zone, which shifts readings that fall in
a daylight saving gap. These helpers use only dates and intervals.
Durations are integer microseconds.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def timestamp_ntz_literal(text: str) -> Column:
    """Create a ``timestamp_ntz`` literal from an ISO string such as ``2024-03-01`` or ``2024-03-01 06:00``."""
    return lit(text).cast("timestamp_ntz")


def truncate_to_hour(timestamp: str) -> Column:
    """Truncate a timestamp to the start of its hour."""
    return expr(f"{_midnight_sql(timestamp)} + hour({timestamp}) * INTERVAL '1' HOUR")


def time_of_day_angle(timestamp: str) -> Column:
    """Return the time of day as an angle from 0 to 2π."""
    return expr(f"{_micros_of_day_sql(timestamp)} * (2 * pi() / {DAY})")


def to_micros(timestamp: str) -> Column:
    """Convert a timestamp to wall-clock microseconds since 1970-01-01 00:00."""
    return expr(_epoch_micros_sql(timestamp))


def micros_between(start: str, end: str) -> Column:
    """Return the microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return expr(f"{_epoch_micros_sql(end)} - {_epoch_micros_sql(start)}")


def from_micros(micros: str) -> Column:
    """Convert epoch microseconds to ``timestamp_ntz``; the inverse of :func:`to_micros`."""
    return expr(f"TIMESTAMP_NTZ '1970-01-01' + ({micros}) * INTERVAL '0.000001' SECOND")


def floor_to_multiple(micros: str, step: int) -> Column:
    """Round ``micros`` down to a multiple of ``step``, including negative (pre-1970) values."""
    return expr(f"({micros}) - pmod({micros}, {step})")


def _midnight_sql(timestamp: str) -> str:
    return f"CAST(date({timestamp}) AS timestamp_ntz)"


def _micros_of_day_sql(timestamp: str) -> str:
    # Casting an interval truncates to whole seconds, so scale it by a million first.
    return f"bigint(({timestamp} - {_midnight_sql(timestamp)}) * {SECOND})"


def _epoch_micros_sql(timestamp: str) -> str:
    return f"(unix_date(date({timestamp})) * {DAY} + {_micros_of_day_sql(timestamp)})"
