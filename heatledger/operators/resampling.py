"""Resampling and time-based statistics for irregularly sampled readings."""

from pyspark.sql import DataFrame

from heatledger.functions.clock import (
    DAY,
    HOUR,
    floor_to_multiple,
    from_micros,
    to_micros,
)
from heatledger.functions.columns import alias_expressions, with_columns
from heatledger.operators.device_series import (
    HOT_THRESHOLD,
    MAX_READING_GAP,
    build_device_series,
)
from heatledger.scale.series import RunningAggregate, Series


def resample(
    readings: DataFrame, step: int = HOUR, max_gap: int = MAX_READING_GAP
) -> DataFrame:
    """Resample each series to a common time grid, interpolating gaps of up to ``max_gap`` without extrapolating."""
    # Each reading generates the grid points from its own timestamp (inclusive) to the next reading (exclusive).
    intervals = with_columns(
        build_device_series(readings, "temp").with_neighbours("temp"),
        first=floor_to_multiple(f"at + {step} - 1", step),
        last=f"if(next.at - at <= {max_gap}, next.at - 1, at)",
    )
    grid_points = with_columns(
        intervals,
        point=f"explode(if(first <= last, sequence(first, last, {step}), NULL))",
    )
    return grid_points.select(
        "device_id",
        *alias_expressions(
            grid_time=from_micros("point"),
            temp="if(point > at, temp + (next.temp - temp) * ((point - at) / (next.at - at)), temp)",
            interpolated="point > at",
        ),
    )


def compute_time_weighted_daily_stats(
    readings: DataFrame,
    max_hold: int = MAX_READING_GAP,
    hot_threshold: float = HOT_THRESHOLD,
) -> DataFrame:
    """Compute the hours covered, time-weighted mean and hours at or above ``hot_threshold`` per device and day.

    Each temperature is forward-filled until the next reading, for at most ``max_hold``.
    """
    intervals = with_columns(
        build_device_series(readings, "temp")
        .with_neighbours()
        .filter("next IS NOT NULL"),
        first_midnight=floor_to_multiple("at", DAY),
        until=f"least(next.at, at + {max_hold})",
    )
    daily_segments = with_columns(
        intervals, midnight=f"explode(sequence(first_midnight, until - 1, {DAY}))"
    )
    durations = with_columns(
        daily_segments,
        micros=f"least(until, midnight + {DAY}) - greatest(at, midnight)",
    )
    return durations.groupBy(
        "device_id",
        *alias_expressions(day=f"date_from_unix_date(int(midnight div {DAY}))"),
    ).agg(
        *alias_expressions(
            covered_hours=f"sum(micros) / {HOUR}",
            weighted_mean="sum(micros * temp) / sum(micros)",
            hot_hours=f"sum(if(temp >= {hot_threshold}, micros, 0)) / {HOUR}",
        )
    )


def compute_rolling_24h_stats(readings: DataFrame) -> DataFrame:
    """Compute the device's trailing 24-hour count, mean and maximum at each reading.

    A sliding frame would rescan the window for each row, so the window is split at
    midnight instead. The current day uses a forward running aggregate. For the previous
    day, each reading is duplicated at the last instant it is still in the window, and
    a backward running aggregate covers the readings that have not yet expired.
    """
    events_expr = f"stack(2, at, true, at + {DAY - 1}, false) AS (position, arrives)"
    events = (
        readings.withColumn("at", to_micros("noted_date"))
        .selectExpr("id", "device_id", "temp", "at", events_expr)
        .withColumn("midnight", floor_to_multiple("position", DAY))
        .filter("arrives OR midnight > at")
        .drop("at")
    )
    running_stats = Series.of(
        events, ["device_id", "midnight"], "position"
    ).with_running(
        today_count=RunningAggregate("sum", "if(arrives, 1, 0)"),
        today_sum=RunningAggregate("sum", "if(arrives, temp, 0)"),
        today_max=RunningAggregate("max", "if(arrives, temp, NULL)"),
        yesterday_count=RunningAggregate("sum", "if(arrives, 0, 1)", backwards=True),
        yesterday_sum=RunningAggregate("sum", "if(arrives, 0, temp)", backwards=True),
        yesterday_max=RunningAggregate(
            "max", "if(arrives, NULL, temp)", backwards=True
        ),
    )
    return running_stats.filter("arrives").select(
        "id",
        "device_id",
        *alias_expressions(
            noted_date=from_micros("position"),
            readings_24h="today_count + yesterday_count",
            mean_24h="(today_sum + yesterday_sum) / (today_count + yesterday_count)",
            max_24h="greatest(today_max, yesterday_max)",
        ),
    )
