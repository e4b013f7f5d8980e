"""Forecast each device's daily mean one day ahead."""

from datetime import date

from pyspark.sql import DataFrame

from heatledger.functions.columns import alias_expressions, with_columns
from heatledger.models.linear import clamp, fit_ridge_regression
from heatledger.operators.cleaning import DEFAULT_RULES
from heatledger.operators.summaries import compute_daily_means, trailing_days_window_sql
from heatledger.scale.scratch import materialize

_FEATURES = (
    "week_mean - previous_mean",
    "month_mean - previous_mean",
    "(week_mean - previous_mean) * greatest(1 - previous_readings / usual_readings, 0)",
)


def forecast_next_day(readings: DataFrame, cutoff: date) -> DataFrame:
    """Train on the days before ``cutoff`` and forecast each remaining day that follows a day with readings.

    The forecast is the previous day's mean, shrunk towards the device's rolling means.
    Shrinkage is stronger if that day had fewer readings than usual, since a partial day
    is less representative. The coefficients are shared by all devices.
    """
    daily_means = with_columns(
        compute_daily_means(readings), actual_mean="hundredths / 100"
    )
    history = daily_means.select(
        "device_id",
        "day",
        "actual_mean",
        *alias_expressions(
            previous_mean=trailing_days_window_sql("avg(actual_mean)", 1),
            week_mean=trailing_days_window_sql("avg(actual_mean)", 7),
            month_mean=trailing_days_window_sql("avg(actual_mean)", 28),
            previous_readings=trailing_days_window_sql("avg(readings)", 1),
            usual_readings=trailing_days_window_sql("avg(readings)", 28),
        ),
    )
    history = materialize(history.filter("previous_mean IS NOT NULL"))

    predicted_change = fit_ridge_regression(
        history.filter(f"day < '{cutoff}'"),
        _FEATURES,
        "actual_mean - previous_mean",
        penalty=0.01,
    )
    forecast = clamp("previous_mean + change", DEFAULT_RULES.low, DEFAULT_RULES.high)
    return (
        history.filter(f"day >= '{cutoff}'")
        .withColumn("change", predicted_change)
        .select(
            "device_id",
            "day",
            "previous_mean",
            "actual_mean",
            *alias_expressions(forecast_mean=forecast),
        )
    )
