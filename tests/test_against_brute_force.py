"""Check operators that SQL cannot express against reference implementations in Python and NumPy."""

import math
import random
from datetime import datetime, timedelta

import numpy as np
import pytest

from heatledger.models.weather import weather_adjusted_means
from heatledger.operators import clipping, peers, thinning, trends
from heatledger.operators.name_matching import match_unregistered
from heatledger.plans import fleet, sql
from heatledger.schemas import TEMPERATURE_READINGS
from heatledger.session import settings
from heatledger.sources import tables
from tests import brute_force
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    collect_sorted_rows,
)

START = datetime(2024, 3, 1)
ONE_DAY = timedelta(days=1)


def make_series_rows(device_id, temps, step=timedelta(minutes=5), first_id=0):
    return [
        (first_id + i, device_id, START + i * step, temp, None)
        for i, temp in enumerate(temps)
    ]


@pytest.fixture(params=["odd", "sample"])
def folder(request, odd_folder, data_root):
    return odd_folder if request.param == "odd" else f"{data_root}/sf0.01"


def test_deadband_filter(spark, folder):
    readings = tables.readings(spark, folder)
    assert_same_rows(
        thinning.apply_deadband_filter(readings),
        brute_force.thinned(collect_sorted_rows(readings)),
    )


@pytest.mark.parametrize("max_openings", [2, 256])
def test_deadband_filter_across_time_slices(
    spark, frame, odd_rows, as_if_huge, max_openings
):
    rng = random.Random(3)
    low_variance_temps = [round(20 + 0.55 * rng.random(), 2) for _ in range(400)]
    rows = [
        *odd_rows["temperature_readings"],
        *make_series_rows("constant", [20.0] * 400, first_id=10**6),
        *make_series_rows("quiet", low_variance_temps, timedelta(minutes=7), 2 * 10**6),
        *make_series_rows(
            "creeping",
            [round(15.1 + i / 100, 2) for i in range(400)],
            first_id=3 * 10**6,
        ),
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}):
        filtered_df = thinning.apply_deadband_filter(
            frame(rows, TEMPERATURE_READINGS), max_openings=max_openings
        )
        assert_same_rows(filtered_df, brute_force.thinned(rows))


def test_deadband_filter_compares_decimal_values(frame):
    rows = make_series_rows("a", [15.9, 16.4, 16.899999999999995, 0.2, 0.7])
    assert [
        row[0]
        for row in collect_sorted_rows(
            thinning.apply_deadband_filter(frame(rows, TEMPERATURE_READINGS))
        )
    ] == [0, 1, 3, 4]


def test_sigma_clipping(spark, folder):
    readings = tables.readings(spark, folder)
    assert_same_rows(
        clipping.clipped_means(readings),
        brute_force.compute_sigma_clipped_stats(collect_sorted_rows(readings)),
    )


def test_sigma_clipping_handles_devices_too_large_for_one_task(frame, as_if_huge):
    rng = random.Random(4)
    rows = [
        *make_series_rows(
            "tailed", [rng.gauss(20, 0.1) for _ in range(300)] + [21.0, 25.0, 79.0]
        ),
        *make_series_rows("even", [20 + i / 1000 for i in range(100)]),
        *make_series_rows("constant", [0.1] * 100),
    ]
    assert_same_rows(
        clipping.clipped_means(frame(rows, TEMPERATURE_READINGS)),
        brute_force.compute_sigma_clipped_stats(rows),
    )


def test_name_matching(spark, folder):
    stored_ids = [row[1] for row in collect_sorted_rows(tables.readings(spark, folder))]
    registered_ids = [
        row[0] for row in collect_sorted_rows(tables.devices(spark, folder))
    ]
    assert_same_rows(
        fleet.match_unregistered_devices(spark, folder),
        brute_force.suggest_name_matches(stored_ids, registered_ids),
    )


def test_name_matching_with_many_similar_names(frame):
    rng = random.Random(5)
    alphabet = [
        "0",
        "0",
        "a",
        "A",
        "ａ",
        " ",
        "\xa0",
        "🌡",
        "İ",
        "ﬁ",
        "e\u0301",
        "\u00e9",
    ]
    names = ["".join(rng.choices(alphabet, k=rng.randrange(6))) for _ in range(700)]
    registered_ids = sorted(set(names[:120]) - {""})
    stored_ids = names[100:]
    actual = match_unregistered(
        frame(zip(stored_ids), "device_id string"),
        frame(zip(registered_ids), "device_id string"),
    )
    assert_same_rows(
        actual, brute_force.suggest_name_matches(stored_ids, registered_ids)
    )


def test_correlations_are_independent_of_block_size(spark, odd_folder):
    actual = peers.compute_device_correlations(
        tables.readings(spark, odd_folder),
        tables.devices(spark, odd_folder),
        block_devices=2,
    )
    assert_matches_sql(actual, sql.load_statements()["device_correlations"], odd_folder)


def test_daily_cycle_fit(spark, folder):
    readings = tables.readings(spark, folder)
    expected = []
    for device_id, rows in brute_force.group_rows(
        collect_sorted_rows(readings), lambda row: row[1]
    ).items():
        if len({row[2].hour for row in rows}) >= 12:
            angles = np.array(
                [2 * math.pi * ((row[2] - START) % ONE_DAY / ONE_DAY) for row in rows]
            )
            design_matrix = np.column_stack([angles**0, np.cos(angles), np.sin(angles)])
            temps = [row[3] for row in rows]
            coefficients = np.linalg.lstsq(design_matrix, temps)[0].tolist()
            rmse = math.sqrt(np.mean((design_matrix @ coefficients - temps) ** 2))
            expected.append(
                (
                    device_id,
                    len(rows),
                    *coefficients,
                    math.hypot(*coefficients[1:]),
                    rmse,
                )
            )
    assert_same_rows(trends.fit_daily_cycles(readings), expected, tolerance=1e-7)


def test_weather_adjustment_matches_least_squares_fit(spark, folder):
    daily_means = (
        connect_duckdb(folder)
        .sql(sql.with_shared_ctes("SELECT device_id, day, day_mean FROM day_means"))
        .df()
    )
    pivoted = daily_means.pivot(index="device_id", columns="day", values="day_mean")
    device_idx, day_idx = np.nonzero(pivoted.notna().to_numpy())
    # After subtracting the device means, the minimum-norm day effects average zero in each connected component.
    design_matrix = (
        np.eye(pivoted.shape[1])[day_idx]
        - pivoted.notna().div(pivoted.count(axis=1), axis=0).to_numpy()[device_idx]
    )
    day_effects = np.linalg.lstsq(
        design_matrix,
        pivoted.sub(pivoted.mean(axis=1), axis=0).to_numpy()[device_idx, day_idx],
    )[0]
    expected = zip(
        pivoted.index,
        pivoted.count(axis=1),
        pivoted.mean(axis=1),
        (pivoted - day_effects).mean(axis=1),
    )
    assert_same_rows(weather_adjusted_means(tables.readings(spark, folder)), expected)


@pytest.mark.parametrize("length, max_local_days", [(60, 1500), (4, 0)])
def test_weather_adjustment_with_devices_chained_by_overlapping_days(
    frame, length, max_local_days
):
    day_effects = [(day - length / 2) / 2 for day in range(length + 1)]
    rows = [(0, "alone", datetime(2000, 1, 1), 7.0, None)] + [
        (0, f"d{n}", START + day * ONE_DAY, 30.0 + n % 3 + day_effects[day], None)
        for n in range(length)
        for day in (n, n + 1)
    ]
    actual = weather_adjusted_means(frame(rows, TEMPERATURE_READINGS), max_local_days)
    expected = [("alone", 7.0), *[(f"d{n}", 30.0 + n % 3) for n in range(length)]]
    assert_same_rows(actual.select("device_id", "adjusted_mean"), expected)
