"""Per-sensor time series reports."""

from pyspark.sql import DataFrame, SparkSession

from heatledger.operators import (
    incidents,
    reporting_health,
    resampling,
    thinning,
    trends,
)
from heatledger.sources import tables


def device_status(
    spark: SparkSession, folder: str, as_of: str = "2024-03-01"
) -> DataFrame:
    """List every known sensor with its latest reading to find those that are inactive or have never reported."""
    return reporting_health.device_status(
        tables.readings(spark, folder), tables.devices(spark, folder), as_of
    )


def reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find outages in which a sensor missed several expected readings."""
    return reporting_health.find_reporting_gaps(
        tables.readings(spark, folder), tables.devices(spark, folder)
    )


def sampling_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each sensor's observed and configured sampling intervals."""
    return reporting_health.compute_sampling_interval_stats(
        tables.readings(spark, folder), tables.devices(spark, folder)
    )


def sampling_rate_tradeoff(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate how many rows downsampling would save and how much it would change the daily metrics."""
    return reporting_health.evaluate_downsampling(tables.readings(spark, folder))


def deadband_thinning(spark: SparkSession, folder: str) -> DataFrame:
    """Apply a deadband filter to each series, keeping significant changes and heartbeat readings."""
    return thinning.apply_deadband_filter(tables.readings(spark, folder))


def resample_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Resample all series to a common hourly grid, filling only short gaps."""
    return resampling.resample(tables.readings(spark, folder))


def time_weighted_daily_means(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily means and high-temperature hours, time-weighted to avoid bias from irregular sampling."""
    return resampling.compute_time_weighted_daily_stats(tables.readings(spark, folder))


def rolling_device_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Add the sensor's rolling 24-hour mean and maximum to each reading."""
    return resampling.compute_rolling_24h_stats(tables.readings(spark, folder))


def overheat_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect periods of sustained high temperature for each sensor."""
    return incidents.overheat_episodes(tables.readings(spark, folder))


def stuck_sensor_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Detect runs of at least 12 hours in which a sensor reported a constant value."""
    return incidents.detect_stuck_runs(tables.readings(spark, folder))


def temperature_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect single readings that pass range validation but deviate sharply from both neighbours."""
    return incidents.detect_spikes(tables.readings(spark, folder))


def anomalous_days(spark: SparkSession, folder: str) -> DataFrame:
    """Detect days on which a sensor's mean deviates from its trailing two-week baseline."""
    return trends.detect_anomalous_days(tables.readings(spark, folder))


def level_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Find the day of each sensor's largest level shift, which may indicate a relocation, fault or repair."""
    return trends.detect_level_shifts(tables.readings(spark, folder))


def fit_daily_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a daily temperature curve per sensor: baseline, amplitude and phase."""
    return trends.fit_daily_cycles(tables.readings(spark, folder))
