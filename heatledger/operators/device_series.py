"""Per-device time series used by the sampling and incident reports."""

from pyspark.sql import DataFrame

from heatledger.functions.clock import HOUR, to_micros
from heatledger.scale.series import Series

# A gap between readings longer than this is treated as missing data.
MAX_READING_GAP = 6 * HOUR

# Readings at or above this temperature, in °C, count as hot.
HOT_THRESHOLD = 35.0


def build_device_series(readings: DataFrame, *columns: str) -> Series:
    """Build one series per ``device_id``, ordered by ``at``, the timestamp in microseconds.

    For duplicate timestamps, ``columns`` are taken from the row with the lowest id.
    """
    series = Series.of(
        readings.withColumn("at", to_micros("noted_date")), ["device_id"], "at"
    )
    return series.first_per_position("id", *columns)
