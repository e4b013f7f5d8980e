"""Locale-independent formatting of dashboard values."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, format_number, format_string, lit


def format_count(count: str) -> Column:
    """Format a count with thousands separators, e.g. ``12,345``."""
    return format_number(count, 0)


def format_hour(hour: str) -> Column:
    """Format an hour with zero padding, e.g. ``07h``."""
    return format_string("%02dh", hour)


def format_temperature(temp: str) -> Column:
    """Format a temperature, e.g. ``24.2 °C``, rounding the double's binary value half to even."""
    return concat(format_number(temp, 1), lit(" °C"))
