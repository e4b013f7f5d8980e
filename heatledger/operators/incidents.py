"""Detect overheating, stuck sensors and spikes in each device's time series."""

from pyspark.sql import DataFrame

from heatledger.functions.clock import HOUR, from_micros
from heatledger.functions.columns import alias_expressions, with_columns
from heatledger.functions.decimals import to_exact_units, degrees_to_units
from heatledger.operators.device_series import (
    HOT_THRESHOLD,
    MAX_READING_GAP,
    build_device_series,
)


def overheat_episodes(
    readings: DataFrame,
    threshold: float = HOT_THRESHOLD,
    max_step: int = MAX_READING_GAP,
) -> DataFrame:
    """Return runs of consecutive readings at or above ``threshold``, with each peak and when it was first reached."""
    series = build_device_series(readings, "temp")
    runs = series.runs(
        f"if(temp >= {threshold}, true, NULL)",
        max_step,
        peak="struct(temp, -at AS earliness)",
    )
    return runs.select(
        "device_id",
        *alias_expressions(
            started_at=from_micros("first"),
            ended_at=from_micros("last"),
            readings="size",
            peak_temp="peak.temp",
            peak_at=from_micros("-peak.earliness"),
        ),
    )


def detect_stuck_runs(
    readings: DataFrame,
    min_readings: int = 5,
    min_duration: int = 12 * HOUR,
    max_step: int = MAX_READING_GAP,
) -> DataFrame:
    """Return constant-temperature runs that meet both ``min_readings`` and ``min_duration``."""
    runs = build_device_series(readings, "temp").runs("temp", max_step)
    return runs.filter(
        f"size >= {min_readings} AND last - first >= {min_duration}"
    ).select(
        "device_id",
        *alias_expressions(
            started_at=from_micros("first"),
            ended_at=from_micros("last"),
            readings="size",
            temp="label",
        ),
    )


def detect_spikes(
    readings: DataFrame, threshold: float = 5.0, max_step: int = MAX_READING_GAP
) -> DataFrame:
    """Return readings more than ``threshold`` degrees above or below both adjacent readings from the same location."""
    series = build_device_series(
        with_columns(readings, indoor="location = 'In'"), "id", "temp", "indoor"
    )
    neighbours_df = with_columns(
        series.split_by("indoor").with_neighbours("temp"),
        before=to_exact_units("previous.temp"),
        level=to_exact_units("temp"),
        after=to_exact_units("next.temp"),
    )
    within_max_step = f"at - previous.at <= {max_step} AND next.at - at <= {max_step}"
    is_spike = f"greatest(level - greatest(before, after), least(before, after) - level) > {degrees_to_units(threshold)}"
    return (
        neighbours_df.filter(within_max_step)
        .filter(is_spike)
        .select(
            "id",
            "device_id",
            *alias_expressions(
                noted_date=from_micros("at"),
                temp="temp",
                previous_temp="previous.temp",
                next_temp="next.temp",
            ),
        )
    )
