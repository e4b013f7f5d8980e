"""Check whether sensors report on schedule and evaluate the impact of downsampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, struct

from heatledger.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    floor_to_multiple,
    from_micros,
    micros_between,
    timestamp_ntz_literal,
)
from heatledger.functions.columns import alias_expressions, with_columns
from heatledger.functions.decimals import exact_sum, mean_hundredths
from heatledger.operators.device_series import build_device_series
from heatledger.operators.summaries import summary_agg_exprs
from heatledger.scale.quantiles import quantile, rank_values


def device_status(
    readings: DataFrame, devices: DataFrame, as_of: str, silent_after_hours: float = 24
) -> DataFrame:
    """Classify each registered or reporting device as active, silent or never by its latest reading before ``as_of``."""
    prior_readings = readings.filter(col("noted_date") < timestamp_ntz_literal(as_of))
    latest_readings = prior_readings.groupBy("device_id").agg(
        *alias_expressions(latest="max(struct(noted_date, ~id, temp))")
    )
    all_devices = latest_readings.join(
        devices.selectExpr("device_id", "true AS listed"), "device_id", "full"
    )
    device_activity = all_devices.withColumn(
        "as_of", timestamp_ntz_literal(as_of)
    ).select(
        "device_id",
        *alias_expressions(
            registered="listed IS NOT NULL",
            last_seen="latest.noted_date",
            last_temp="latest.temp",
            silent_hours=micros_between("latest.noted_date", "as_of") / HOUR,
        ),
    )
    return with_columns(
        device_activity,
        status=f"""CASE
        WHEN last_seen IS NULL THEN 'never'
        WHEN silent_hours > {silent_after_hours} THEN 'silent'
        ELSE 'active' END""",
    )


def find_reporting_gaps(
    readings: DataFrame,
    devices: DataFrame,
    interval_multiplier: int = 3,
    default_minutes: int = 60,
) -> DataFrame:
    """Find gaps longer than ``interval_multiplier`` times a device's configured interval.

    Intervals are at least one minute, so gaps of up to ``interval_multiplier`` minutes
    are filtered out before the join.
    """
    gaps = (
        build_device_series(readings)
        .with_neighbours()
        .select(
            "device_id",
            *alias_expressions(
                gap_start=from_micros("previous.at"),
                gap_end=from_micros("at"),
                gap_minutes=f"(at - previous.at) / {MINUTE}",
            ),
        )
    )
    return (
        gaps.filter(f"gap_minutes > {interval_multiplier}")
        .join(_get_configured_intervals(devices), "device_id", "left")
        .selectExpr(
            *gaps.columns,
            f"coalesce(interval_minutes, {default_minutes}) AS expected_minutes",
        )
        .filter(f"gap_minutes > {interval_multiplier} * bigint(expected_minutes)")
    )


def compute_sampling_interval_stats(
    readings: DataFrame, devices: DataFrame, tolerance_pct: int = 10
) -> DataFrame:
    """Compute interval statistics per device, including the share within ``tolerance_pct`` of the configured interval.

    The device registry is joined to the distinct interval lengths. These sum to at most
    the device's time span, so even the highest-volume device has only a few million.
    """
    # Treat a device's only sample as a zero-length interval so the device stays in the output.
    intervals = (
        build_device_series(readings)
        .with_neighbours()
        .filter("previous IS NOT NULL OR next IS NULL")
    )
    ranked_intervals = rank_values(
        with_columns(intervals, micros="coalesce(at - previous.at, 0)"),
        ["device_id"],
        "micros",
    )
    intervals_with_config = with_columns(
        ranked_intervals.join(_get_configured_intervals(devices), "device_id", "left"),
        micros="nullif(micros, 0)",
        configured=f"bigint(interval_minutes) * {MINUTE}",
    )
    within_tolerance = (
        f"abs(micros - configured) <= configured div 100 * {tolerance_pct}"
    )
    return intervals_with_config.groupBy("device_id").agg(
        *alias_expressions(
            samples="sum(if(micros IS NULL, 0, weight)) + 1",
            shortest_seconds=f"min(micros) / {SECOND}",
            median_seconds=quantile("micros", 0.5) / SECOND,
            longest_seconds=f"max(micros) / {SECOND}",
            configured_seconds=f"max(configured) div {SECOND}",
            on_schedule=f"sum(int({within_tolerance}) * weight) / sum(weight)",
        )
    )


def evaluate_downsampling(
    readings: DataFrame, slot_hours: Sequence[int] = (1, 3, 6, 12)
) -> DataFrame:
    """Measure the row reduction and error from keeping only each slot's first reading, per device and slot length.

    ``mean_error`` is the mean absolute error of the daily mean and ``missed_peak`` is the
    largest underestimate of a daily maximum. Slots are aligned to midnight.
    """
    slot_structs = []
    for hours in slot_hours:
        sampled_temp = (
            f"if(previous.at >= at - pmod(pmod(at, {DAY}), {hours * HOUR}), NULL, temp)"
        )
        metrics = alias_expressions(
            slot_hours=str(hours),
            kept=f"count({sampled_temp})",
            kept_sum=exact_sum(sampled_temp),
            kept_max=f"max({sampled_temp})",
        )
        slot_structs.append(struct(*metrics))
    daily_stats = (
        build_device_series(readings, "temp")
        .with_neighbours()
        .groupBy("device_id", floor_to_multiple("at", DAY))
        .agg(*summary_agg_exprs(), *alias_expressions(plans=array(*slot_structs)))
        .selectExpr("device_id", "readings", "temp_sum", "temp_max", "inline(plans)")
        .withColumn(
            "shift",
            mean_hundredths("temp_sum", "readings")
            - mean_hundredths("kept_sum", "kept"),
        )
    )
    return daily_stats.groupBy("device_id", "slot_hours").agg(
        *alias_expressions(
            readings="sum(readings)",
            kept_readings="sum(kept)",
            mean_error="sum(abs(shift)) / (count(*) * 100)",
            missed_peak="max(temp_max - kept_max)",
        )
    )


def _get_configured_intervals(devices: DataFrame) -> DataFrame:
    """Return the devices with a valid ``interval_minutes``."""
    return devices.filter("interval_minutes >= 1").select(
        "device_id", "interval_minutes"
    )
