"""Exact quantiles from value counts.

Spark's ``percentile`` keeps all distinct values of a group in one buffer. This
module instead ranks the value counts as a sliced series, so a quantile becomes
a plain aggregate that interpolates between the two values around its rank.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from heatledger.functions.columns import alias_expressions, with_columns
from heatledger.scale.scratch import materialize
from heatledger.scale.series import RunningAggregate, Series


def rank_values(
    df: DataFrame, key_cols: Sequence[str], value_col: str, **agg_exprs: str
) -> DataFrame:
    """Return one row per key and non-null ``value_col``, as input for :func:`quantile`.

    ``weight`` counts the rows with that value, ``rows_below`` the rows with a lower value
    and ``key_rows`` all rows for the key; ``highest_value`` is the key's maximum.
    ``agg_exprs`` defines additional aggregate columns per value.
    """
    value_counts_df = materialize(
        df.groupBy(*key_cols, value_col).agg(
            *alias_expressions(weight="count(*)", **agg_exprs)
        )
    )
    ranked_df = Series.of(value_counts_df, key_cols, value_col).with_running(
        at_most=RunningAggregate("sum", "weight"),
        at_least=RunningAggregate("sum", "weight", backwards=True),
        highest_value=RunningAggregate("max", value_col, backwards=True),
    )
    return with_columns(
        ranked_df, rows_below="at_most - weight", key_rows="at_most - weight + at_least"
    )


def quantile(value_col: str, probability: float) -> Column:
    """Aggregate :func:`rank_values` output to the linearly interpolated value at rank ``probability * (n - 1)``."""
    rank_expr = f"(key_rows - 1) * {probability}D"
    lower_value = f"max({value_col}) FILTER (WHERE rows_below <= floor({rank_expr}))"
    upper_value = f"max({value_col}) FILTER (WHERE rows_below <= ceil({rank_expr}))"
    return expr(
        f"{lower_value} + ({upper_value} - {lower_value}) * max({rank_expr} - floor({rank_expr}))"
    )


def sample_stddev(value_col: str) -> Column:
    """Aggregate :func:`rank_values` output to the sample standard deviation: null for one row, exactly 0 for constant values."""
    shifted_value = f"(highest_value - {value_col})"
    sum_squared_deviations = f"sum(weight * pow({shifted_value}, 2)) - pow(sum(weight * {shifted_value}), 2) / sum(weight)"
    return expr(
        f"sqrt(try_divide(greatest({sum_squared_deviations}, 0), sum(weight) - 1))"
    )
