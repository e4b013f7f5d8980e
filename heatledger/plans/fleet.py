"""Reports on devices and sites."""

from pyspark.sql import DataFrame, SparkSession

from heatledger.jobs.rollups import store_device_sketches
from heatledger.jobs.store import Store
from heatledger.operators import (
    clipping,
    estimates,
    name_matching,
    peers,
    profiles,
    sites,
)
from heatledger.scale.scratch import create_scratch_folder
from heatledger.sources import tables


def device_daily_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each sensor's daily maximum, minimum, mean and range, with the times of the extremes."""
    return profiles.device_daily_extremes(tables.readings(spark, folder))


def device_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact percentiles and dispersion to describe each sensor's normal range."""
    return profiles.device_percentiles(tables.readings(spark, folder))


def sigma_clipped_means(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each sensor's mean and range after removing its outliers by sigma clipping."""
    return clipping.clipped_means(tables.readings(spark, folder))


def temperature_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Build a histogram of indoor, outdoor and unknown-location temperatures with one-degree bins."""
    return profiles.temperature_histogram(tables.readings(spark, folder))


def weekday_hour_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Break down the hourly view by day of the week to show when coverage is dense or sparse."""
    return profiles.hour_of_week_profile(tables.readings(spark, folder))


def hottest_devices_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five hottest sensors per day as candidates for inspection."""
    return profiles.daily_hottest_devices(tables.readings(spark, folder))


def weekly_device_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all sensors by weekly mean and report week-over-week rank changes."""
    return profiles.weekly_ranking(tables.readings(spark, folder))


def match_unregistered_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Fuzzy-match unregistered device IDs in the stored readings against the device registry."""
    return name_matching.match_unregistered(
        tables.readings(spark, folder), tables.devices(spark, folder)
    )


def site_insights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the dashboard's metrics and insights for each site."""
    return sites.compute_site_insights(
        tables.readings(spark, folder), tables.devices(spark, folder)
    )


def site_month_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up temperatures by site, month and location, with subtotals and a grand total."""
    return sites.compute_monthly_rollup(
        tables.readings(spark, folder), tables.devices(spark, folder)
    )


def indoor_outdoor_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Compare indoor and outdoor temperatures per site and day."""
    return sites.compute_indoor_outdoor_gap(
        tables.readings(spark, folder), tables.devices(spark, folder)
    )


def outdoor_reference_match(spark: SparkSession, folder: str) -> DataFrame:
    """As-of join indoor readings to their site's outdoor readings to separate weather effects from indoor overheating."""
    return sites.asof_join_outdoor(
        tables.readings(spark, folder), tables.devices(spark, folder)
    )


def device_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each sensor's drift rate relative to its site peers, which can indicate a need for calibration."""
    return peers.compute_device_drift(
        tables.readings(spark, folder), tables.devices(spark, folder)
    )


def device_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise correlations between sensors at the same site."""
    return peers.compute_device_correlations(
        tables.readings(spark, folder), tables.devices(spark, folder)
    )


def thermal_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Group each site's sensors into zones with correlated temperatures."""
    return peers.assign_thermal_zones(
        tables.readings(spark, folder), tables.devices(spark, folder)
    )


def approx_active_devices(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Estimate the number of active sensors per day, week and month from stored daily sketches."""
    store = Store(spark, target or create_scratch_folder(spark))
    return estimates.estimate_active_devices(
        store_device_sketches(tables.readings(spark, folder), store)
    )


def approx_daily_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily temperature quantiles, which are robust to a single faulty sensor."""
    return estimates.estimate_daily_quantiles(tables.readings(spark, folder))


def approx_hourly_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the hourly view from a 10% sample of the readings."""
    return estimates.estimate_hourly_profile(tables.readings(spark, folder))
