"""Reports that fit a model. ``cutoff`` is the exclusive end date of the training period."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from heatledger.models import anomalies, cycles, faults, forecast, locations, weather
from heatledger.sources import tables


def predict_inspection_faults(
    spark: SparkSession, folder: str, cutoff: str = "2024-02-10"
) -> DataFrame:
    """Predict the fault probability for each inspection with a model trained on earlier inspections."""
    return faults.predict_faults(
        tables.inspections(spark, folder), tables.readings(spark, folder), cutoff
    )


def forecast_daily_means(
    spark: SparkSession, folder: str, cutoff: str = "2024-02-15"
) -> DataFrame:
    """Return the day-ahead forecast of each sensor's daily mean alongside the actual value."""
    return forecast.forecast_next_day(
        tables.readings(spark, folder), date.fromisoformat(cutoff)
    )


def infer_missing_location(
    spark: SparkSession, folder: str, cutoff: str = "2024-02-15"
) -> DataFrame:
    """Classify recent readings and those with a missing location as indoor or outdoor."""
    return locations.infer_locations(tables.readings(spark, folder), cutoff)


def cluster_daily_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Group sensors into four clusters by daily temperature profile, so that each can get its own sampling plan."""
    return cycles.cluster_cycles(tables.readings(spark, folder))


def weather_adjusted_device_means(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weather-adjusted means so that sensors reporting on different days are comparable."""
    return weather.weather_adjusted_means(tables.readings(spark, folder))


def learned_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an anomaly score for each reading from its sensor's history, its site and the time of day."""
    return anomalies.score_readings(
        tables.readings(spark, folder), tables.devices(spark, folder)
    )
