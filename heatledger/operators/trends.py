"""Per-device temperature trends: anomalous days, level shifts and daily cycles.

Daily means are integer hundredths of a degree, so their sums and sums of squares are exact.
"""

from pyspark.sql import DataFrame

from heatledger.functions.clock import time_of_day_angle
from heatledger.functions.columns import (
    with_columns_no_inline,
    alias_expressions,
    with_columns,
)
from heatledger.operators.summaries import compute_daily_means, trailing_days_window_sql

# Splits within this tolerance of the minimum cost, in squared hundredths, are treated as ties.
_COST_TOLERANCE = 0.01


def detect_anomalous_days(
    readings: DataFrame,
    baseline_days: int = 14,
    min_days: int = 7,
    z_threshold: float = 3.0,
) -> DataFrame:
    """Return the days when a device's mean is more than ``z_threshold`` standard deviations from its trailing baseline."""
    baseline_sums = with_columns(
        compute_daily_means(readings),
        n=trailing_days_window_sql("count(*)", baseline_days),
        total=trailing_days_window_sql("sum(hundredths)", baseline_days),
        squares=trailing_days_window_sql("sum(hundredths * hundredths)", baseline_days),
    )
    stddev = "sqrt(try_divide(n * squares - total * total, n * (n - 1)))"
    scored_days = baseline_sums.filter(f"n >= {min_days}").select(
        "device_id",
        "day",
        *alias_expressions(
            day_mean="hundredths / 100",
            baseline_days="int(n)",
            baseline_mean="total / (n * 100)",
            baseline_stddev=f"{stddev} / 100",
            z_score=f"try_divide(hundredths * n - total, n * {stddev})",
        ),
    )
    return scored_days.filter(f"abs(round(z_score, 6)) > {z_threshold}")


def detect_level_shifts(readings: DataFrame, min_days: int = 7) -> DataFrame:
    """Find the change point that best splits each device's daily means into two constant levels.

    A split's squared error is the device's total sum of squares minus a gain derived
    from one running sum, so all splits are scored in a single pass.
    """
    device_window = "OVER (PARTITION BY device_id)"
    preceding_window = "OVER (PARTITION BY device_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    splits = compute_daily_means(readings).select(
        "device_id",
        *alias_expressions(
            shift_day="day",
            days_before=f"count(*) {preceding_window}",
            days_after=f"count(*) {device_window} - count(*) {preceding_window}",
            sum_before=f"sum(hundredths) {preceding_window}",
            sum_after=f"sum(hundredths) {device_window} - sum(hundredths) {preceding_window}",
        ),
    )
    gain = """pow(days_after * sum_before - days_before * sum_after, 2)
        / (days_before * days_after * (days_before + days_after))"""
    split_struct = """struct(
        shift_day, days_before, days_after,
        sum_before / (days_before * 100) AS mean_before, sum_after / (days_after * 100) AS mean_after)"""
    valid_splits = splits.filter(f"least(days_before, days_after) >= {min_days}")
    best_splits = with_columns(
        valid_splits, shortfall=f"max({gain}) {device_window} - {gain}"
    ).filter(f"shortfall <= {_COST_TOLERANCE}")
    return (
        best_splits.groupBy("device_id")
        .agg(*alias_expressions(earliest=f"min({split_struct})"))
        .select("device_id", "earliest.*")
    )


def fit_daily_cycles(readings: DataFrame, min_hours: int = 12) -> DataFrame:
    """Fit ``base + cos_weight cos(x) + sin_weight sin(x)`` to each device's daily cycle by least squares.

    The fit is solved from covariances, which Spark partially aggregates before the shuffle.
    Devices with readings in fewer than ``min_hours`` distinct hours of the day are excluded.
    """
    features = with_columns_no_inline(
        readings.withColumn("x", time_of_day_angle("noted_date")),
        cos="cos(x)",
        sin="sin(x)",
    )
    moments = features.groupBy("device_id").agg(
        *alias_expressions(
            readings="count(*)",
            hours="bit_count(bit_or(shiftleft(1, hour(noted_date))))",
            **{f"mean_{name}": f"avg({name})" for name in ("cos", "sin", "temp")},
            **{f"var_{name}": f"var_pop({name})" for name in ("cos", "sin", "temp")},
            cos_sin="covar_pop(cos, sin)",
            cos_temp="covar_pop(cos, temp)",
            sin_temp="covar_pop(sin, temp)",
        )
    )
    determinant = "(var_cos * var_sin - cos_sin * cos_sin)"
    coefficients = with_columns(
        moments.filter(f"hours >= {min_hours}"),
        cos_weight=f"(cos_temp * var_sin - sin_temp * cos_sin) / {determinant}",
        sin_weight=f"(sin_temp * var_cos - cos_temp * cos_sin) / {determinant}",
    )
    return coefficients.select(
        "device_id",
        "readings",
        *alias_expressions(
            base="mean_temp - cos_weight * mean_cos - sin_weight * mean_sin",
            cos_weight="cos_weight",
            sin_weight="sin_weight",
            amplitude="hypot(cos_weight, sin_weight)",
            rmse="sqrt(greatest(var_temp - cos_weight * cos_temp - sin_weight * sin_temp, 0))",
        ),
    )
