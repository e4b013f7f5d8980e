"""Exact temperature sums, and means rounded to two decimal places.

Temperatures are stored as doubles but represent decimal values. Floating-point
sums depend on row order, which can change how a mean rounds at a tie, so values
are computed exactly before rounding. Rounded values are represented as integer
hundredths of a degree until they are reported.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import expr

EXACT_SUM = "decimal(34,18)"

_UNITS_PER_DEGREE = 10**16


def exact_sum(temp: str) -> Column:
    """Aggregate function: return the exact decimal sum, or 0 if there are no values.

    Nearly all values have at most two decimal places and are summed as
    integers. Only the rest need the slow cast to decimal.
    """
    return expr(_exact_sum_sql(temp))


def merge_exact_sums(partial_sum: str) -> Column:
    """Aggregate function: combine results of :func:`exact_sum` without losing precision."""
    return expr(f"CAST(sum({partial_sum}) AS {EXACT_SUM})")


def mean_hundredths(total: str, count: str) -> Column:
    """Return ``total / count`` in integer hundredths, rounding half away from zero; null if ``count`` is 0."""
    return expr(_mean_hundredths_sql(total, count))


def rounded_mean(temp: str) -> Column:
    """Aggregate function: return the exact mean in degrees, rounded to two decimal places."""
    return expr(_mean_hundredths_sql(_exact_sum_sql(temp), f"count({temp})") + " / 100")


def mean_of_rounded(degrees: str) -> Column:
    """Aggregate function: return the double nearest to the exact mean of values with two decimal places."""
    return expr(f"try_divide(sum({_hundredths_sql(degrees)}), count({degrees}) * 100)")


def to_exact_units(temp: str) -> Column:
    """Convert a temperature to a fixed-point integer, for comparison with thresholds from :func:`degrees_to_units`.

    Fixed-point differences are exact, whereas the doubles 20.1 and 15.1 differ by slightly more than 5.
    """
    integer_sql = f"{_hundredths_sql(temp)} * {_UNITS_PER_DEGREE // 100}"
    decimal_sql = f"bigint(CAST({temp} AS decimal(19,16)) * {_UNITS_PER_DEGREE})"
    return expr(f"if({_has_two_decimals_sql(temp)}, {integer_sql}, {decimal_sql})")


def degrees_to_units(degrees: float) -> int:
    """Convert degrees to the fixed-point scale of :func:`to_exact_units`."""
    return int(Decimal(str(degrees)) * _UNITS_PER_DEGREE)


def _hundredths_sql(degrees: str) -> str:
    return f"bigint(rint(({degrees}) * 100))"


def _has_two_decimals_sql(degrees: str) -> str:
    return f"rint(({degrees}) * 100) / 100 = ({degrees})"


def _exact_sum_sql(temp: str) -> str:
    hundredths_sum = f"coalesce(sum(if({_has_two_decimals_sql(temp)}, {_hundredths_sql(temp)}, NULL)), 0)"
    decimal_sum = f"coalesce(sum(if({_has_two_decimals_sql(temp)}, NULL, CAST({temp} AS decimal(24,18)))), 0)"
    return f"CAST(CAST({hundredths_sum} AS decimal(18,0)) / 100 + {decimal_sum} AS {EXACT_SUM})"


def _mean_hundredths_sql(total: str, count: str) -> str:
    # Integer division truncates towards zero; one extra digit is enough to round half away from zero.
    thousandths = f"({total}) div 0.001 div nullif({count}, 0)"
    return f"(round({thousandths}, -1) div 10)"
