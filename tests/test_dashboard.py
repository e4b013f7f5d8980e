"""Test dashboard views, metrics, filters and labels against hand-computed results."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from heatledger.functions.labels import format_count, format_temperature, format_hour
from heatledger.operators import views
from heatledger.schemas import TEMPERATURE_READINGS
from tests.compare import collect_sorted_rows

SATURDAY = date(2018, 12, 8)
SUNDAY = date(2018, 12, 9)
READINGS = [
    (1, "A", datetime(2018, 12, 8, 9, 30), 29.0, "In"),
    (2, "A", datetime(2018, 12, 8, 14, 0), 80.0, None),
    (3, "B", datetime(2018, 12, 9, 14, 0), 0.0, "Out"),
]


@pytest.fixture
def example(frame):
    return views.build_views(frame(READINGS, TEMPERATURE_READINGS))


def test_means_use_decimal_half_up_rounding(frame):
    temps_by_device = {
        "tie": [1.0, 1.01],
        "fine": [1.005],
        "below": [1.004999999999999],
        "mixed": [2.67, 2.675, 2.68],
        "cold": [-1.0, -1.01],
    }
    rows = [
        (0, device_id, datetime(2024, 1, 1), temp, None)
        for device_id, temps in temps_by_device.items()
        for temp in temps
    ]
    means = views.device_averages(frame(rows, TEMPERATURE_READINGS)).select(
        "device_id", "avg_temp"
    )
    assert dict(collect_sorted_rows(means)) == {
        "tie": 1.01,
        "fine": 1.01,
        "below": 1.0,
        "mixed": 2.68,
        "cold": -1.01,
    }


def test_registered_views_are_sorted(spark, frame):
    views.register_views(frame(READINGS[::-1], TEMPERATURE_READINGS))
    keys = [[row[0] for row in view.collect()] for view in views.read_views(spark)]
    assert keys == [["A", "B"], [9, 14], [SATURDAY, SUNDAY]]


@pytest.mark.parametrize(
    "name",
    [None, "temperature_readings", "LEITURAS_POR_HORA", "leituras_por_hora; SELECT 1"],
)
def test_unknown_view_names_are_rejected_before_reading(name):
    with pytest.raises(ValueError, match="Unknown view"):
        views.read_view(None, name)


def test_labels_match_python_formatting_for_two_decimal_values(spark):
    df = spark.range(8001).select(
        (col("id") / 100).alias("temp"), (col("id") * 999).alias("count")
    )
    for temp, count, temp_label, count_label in df.select(
        "*", format_temperature("temp"), format_count("count")
    ).collect():
        assert (temp_label, count_label) == (f"{temp:.1f} °C", f"{count:,}")
    assert spark.range(7, 8).select(format_hour("id")).first()[0] == "07h"
