"""Test model accuracy on held-out data and check for data leakage."""

import math
import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit, when, xxhash64

from heatledger.models import anomalies, cycles, faults, forecast, locations
from heatledger.plans import predictions, sql
from heatledger.schemas import DEVICES, TEMPERATURE_READINGS
from heatledger.sources import tables
from tests.compare import assert_same_rows, connect_duckdb, collect_sorted_rows
from tests.odd_data import write_data_folder

CUTOFF = "2024-03-05"


@pytest.fixture
def large(data_root):
    return f"{data_root}/sf0.1"


def overwrite_from_date(df, timestamp_col, start_date, target_col, value):
    return df.withColumn(
        target_col,
        when(col(timestamp_col).cast("date") >= start_date, value).otherwise(
            col(target_col)
        ),
    )


def test_fault_prediction_meets_auc_threshold(spark, large):
    labels = (
        tables.inspections(spark, large)
        .select("inspection_id", "fault_found")
        .distinct()
        .dropna()
    )
    scored = (
        predictions.predict_inspection_faults(spark, large)
        .join(labels, "inspection_id")
        .toPandas()
    )
    faulty_scores, healthy_scores = (
        scored.fault_probability[scored.fault_found == label].to_numpy()
        for label in (True, False)
    )
    assert min(len(faulty_scores), len(healthy_scores)) >= 50
    assert (np.sign(faulty_scores[:, None] - healthy_scores).mean() + 1) / 2 >= 0.8


def test_fault_prediction_does_not_leak_future_labels_or_readings(spark, odd_folder):
    inspections = tables.inspections(spark, odd_folder)
    readings = tables.readings(spark, odd_folder)
    early_inspections = inspections.where(
        col("inspected_at").cast("date") <= "2024-03-08"
    )
    expected = collect_sorted_rows(
        faults.predict_faults(early_inspections, readings, CUTOFF)
    )
    assert (
        len(expected)
        == early_inspections.where(col("inspected_at").cast("date") >= CUTOFF)
        .distinct()
        .count()
    )
    assert all(0 < row[2] < 1 for row in expected)
    perturbed_inspections = overwrite_from_date(
        early_inspections, "inspected_at", CUTOFF, "fault_found", ~col("fault_found")
    )
    perturbed_readings = overwrite_from_date(
        readings, "noted_date", "2024-03-08", "temp", lit(70.0)
    )
    assert_same_rows(
        faults.predict_faults(perturbed_inspections, perturbed_readings, CUTOFF),
        expected,
        tolerance=1e-6,
    )


def test_forecast_outperforms_persistence_baseline(spark, large):
    forecasts = predictions.forecast_daily_means(spark, large).toPandas()
    assert len(forecasts) >= 2000 and forecasts.forecast_mean.between(0, 80).all()
    mse = (
        forecasts[["forecast_mean", "previous_mean"]].sub(forecasts.actual_mean, axis=0)
        ** 2
    ).mean()
    assert mse.forecast_mean < 0.95 * mse.previous_mean


def test_forecast_covers_consecutive_days_without_leakage(spark, odd_folder):
    readings = tables.readings(spark, odd_folder)
    cutoff = date.fromisoformat(CUTOFF)
    forecasts = forecast.forecast_next_day(readings, cutoff)
    assert_same_rows(
        forecasts.drop("forecast_mean"),
        connect_duckdb(odd_folder).sql(sql.with_shared_ctes(f"""
        SELECT d.device_id, d.day, p.day_mean, d.day_mean FROM day_means d
        JOIN day_means p ON p.device_id = d.device_id AND p.day = d.day - 1 WHERE d.day >= '{CUTOFF}'
    """)).fetchall(),
    )
    perturbed_forecasts = forecast.forecast_next_day(
        overwrite_from_date(readings, "noted_date", "2024-03-07", "temp", lit(70.0)),
        cutoff,
    )
    assert_same_rows(
        *[
            result.where("day <= '2024-03-07'").drop("actual_mean")
            for result in (perturbed_forecasts, forecasts)
        ]
    )


def test_forecast_falls_back_to_persistence_without_training_data(spark, odd_folder):
    forecasts = forecast.forecast_next_day(
        tables.readings(spark, odd_folder), date(1900, 1, 1)
    ).collect()
    assert forecasts and all(
        row.forecast_mean == row.previous_mean for row in forecasts
    )


def balanced_accuracy(predicted_df, labels_df):
    by_location = predicted_df.join(labels_df.dropna(), "id").groupBy("location")
    recall_df = by_location.agg(expr("avg(int(predicted_location = location))"))
    return sum(recall for _, recall in recall_df.collect()) / 2


def test_location_inference_meets_accuracy_threshold(spark, large):
    predicted_df = predictions.infer_missing_location(spark, large)
    assert balanced_accuracy(predicted_df, tables.readings(spark, large)) >= 0.95


def test_location_inference_generalises_to_unlabelled_devices(spark, large):
    readings = tables.readings(spark, large)
    is_held_out = xxhash64("device_id") > 0
    predicted_df = locations.infer_locations(
        readings.withColumn("location", when(~is_held_out, col("location"))), CUTOFF
    )
    assert balanced_accuracy(predicted_df, readings.where(is_held_out)) >= 0.85


def test_location_inference_ignores_labels_on_or_after_cutoff(spark, odd_folder):
    readings = tables.readings(spark, odd_folder)
    perturbed_readings = overwrite_from_date(
        readings, "noted_date", CUTOFF, "location", lit("Out")
    )
    actual = collect_sorted_rows(
        locations.infer_locations(perturbed_readings, CUTOFF).drop("known_location")
    )
    expected = locations.infer_locations(readings, CUTOFF).drop("known_location")
    assert (
        len(actual)
        == readings.where(f"location IS NULL OR date(noted_date) >= '{CUTOFF}'").count()
    )
    assert all(
        0 <= probability <= 1 and (probability >= 0.5) == (location == "Out")
        for _, probability, location in actual
    )
    assert_same_rows(actual, expected, tolerance=1e-6)


def test_location_probability_is_constant_with_single_class_labels(spark, odd_folder):
    indoor_readings = tables.readings(spark, odd_folder).withColumn(
        "location", lit("In")
    )
    assert (
        locations.infer_locations(indoor_readings, CUTOFF)
        .select("out_probability")
        .distinct()
        .count()
        == 1
    )


def compute_min_kmeans_cost(profiles, n_init=20):
    rng, costs = np.random.default_rng(1), []
    for _ in range(n_init):
        centroids = rng.choice(profiles, 4, replace=False)
        for _ in range(100):
            squared_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
            assignments = squared_distances.argmin(axis=1)
            centroids = np.array(
                [
                    profiles[assignments == cluster].mean(axis=0)
                    for cluster in np.unique(assignments)
                ]
            )
        costs.append(squared_distances.min(axis=1).sum())
    return min(costs)


@pytest.fixture
def many_shapes(tmp_path):
    """Write a dataset of 6,000 devices whose daily profiles form no distinct clusters."""
    temps = np.random.default_rng(0).normal(30, [1, 1, 2, 3, 2, 1], (6_000, 6)).tolist()
    rows = [
        (0, f"d{device}", datetime(2024, 1, 1, 4 * block), temp, None)
        for device, profile in enumerate(temps)
        for block, temp in enumerate(profile)
    ]
    return write_data_folder(tmp_path, temperature_readings=rows)


@pytest.mark.parametrize("data", ["odd_folder", "large", "many_shapes"])
def test_clustering_converges_with_low_kmeans_cost(request, spark, data):
    folder = request.getfixturevalue(data)
    block_means = connect_duckdb(folder).sql(
        "SELECT device_id, hour(noted_date) // 4 AS block, avg(temp) AS mean FROM temperature_readings GROUP BY ALL"
    )
    means = (
        block_means.df()
        .pivot(index="device_id", columns="block", values="mean")
        .dropna()
    )
    profiles = means.sub(means.mean(axis=1), axis=0)

    actual = (
        cycles.cluster_cycles(tables.readings(spark, folder))
        .toPandas()
        .set_index("device_id")
    )
    assert sorted(actual.index) == sorted(profiles.index) and set(actual.cluster) == {
        0,
        1,
        2,
        3,
    }
    actual = actual.loc[profiles.index]
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None]
        - profiles.groupby(actual.cluster).mean().to_numpy(),
        axis=2,
    )
    assert np.allclose(actual.swing, means.max(axis=1) - means.min(axis=1))
    assert np.allclose(
        actual.distance, distances[np.arange(len(actual)), actual.cluster]
    )
    assert (distances.argmin(axis=1) == actual.cluster).mean() >= 0.98
    assert (actual.distance**2).sum() <= 1.2 * compute_min_kmeans_cost(
        profiles.to_numpy()
    )


def test_cluster_count_is_limited_by_distinct_profiles(frame):
    rows = [
        (
            0,
            f"d{device}",
            datetime(2024, 1, 1, hour),
            20.0 + device + hour * (device % 2),
            None,
        )
        for device in range(6)
        for hour in range(24)
    ]
    actual = cycles.cluster_cycles(frame(rows, TEMPERATURE_READINGS)).collect()
    assert (
        len({row.cluster for row in actual}) == 2
        and max(row.distance for row in actual) < 1e-9
    )


def test_flags_single_device_anomalies_but_not_site_wide_heat_wave(frame):
    rng = random.Random(6)
    rows = []
    anomaly_ids = set()
    for device in range(5):
        for hour in range(24 * 40):
            day = hour // 24
            fault_offset = 6 * ((device, hour) == (0, 100) or (device, day) == (1, 30))
            temp = (
                20
                + device
                + 3 * math.sin(hour * math.pi / 12)
                + 8 * (day == 10)
                + fault_offset
                + rng.uniform(-0.3, 0.3)
            )
            if fault_offset:
                anomaly_ids.add(len(rows))
            rows.append(
                (
                    len(rows),
                    f"d{device}",
                    datetime(2024, 1, 1) + timedelta(hours=hour),
                    temp,
                    "In",
                )
            )
    devices = frame([(f"d{device}", 1) for device in range(5)], DEVICES)
    scored = anomalies.score_readings(frame(rows, TEMPERATURE_READINGS), devices)
    assert {row.id for row in scored.where("is_anomaly").collect()} == anomaly_ids


def test_detects_each_fault_type_with_low_false_positive_rate(frame):
    rng, rows, labels = random.Random(7), [], []
    weather_effects = [rng.gauss(0, 2) for _ in range(60)]
    for device in range(12):
        for hour in range(24 * 60):
            day = hour // 24
            temp = (
                20
                + device
                + weather_effects[day]
                + 2 * math.sin(hour * math.pi / 12)
                + rng.gauss(0, 0.4)
            )
            fault_cases = {
                "spike": (device == 0 and hour % 97 == 5, temp + rng.choice([-5, 5])),
                "stuck": (device == 1 and hour % 300 >= 286, rows and rows[-1][3]),
                "drift": (device == 2 and day >= 40, temp + (hour / 24 - 40) * 0.4),
                "jump": (device == 3 and day >= 45, temp - 2),
            }
            fault_type, temp = next(
                (
                    (fault_type, value)
                    for fault_type, (is_active, value) in fault_cases.items()
                    if is_active
                ),
                ("none", temp),
            )
            labels.append(fault_type)
            rows.append(
                (
                    len(rows),
                    f"d{device}",
                    datetime(2024, 1, 1) + timedelta(hours=hour),
                    round(temp, 1),
                    "In",
                )
            )
    devices = frame([(f"d{device}", 1) for device in range(12)], DEVICES)
    scored = (
        anomalies.score_readings(frame(rows, TEMPERATURE_READINGS), devices)
        .orderBy("id")
        .toPandas()
    )
    anomaly_rates = scored.is_anomaly.groupby(labels).mean()
    assert anomaly_rates["none"] < 0.005 and anomaly_rates["drift"] > 0.75
    assert (
        min(anomaly_rates["spike"], anomaly_rates["stuck"], anomaly_rates["jump"])
        > 0.95
    )


def test_every_edge_case_reading_gets_finite_anomaly_score(
    spark, odd_folder, odd_rows, as_if_huge
):
    scores = collect_sorted_rows(
        predictions.learned_anomaly_scores(spark, odd_folder).select(
            "id", "anomaly_score"
        )
    )
    assert sorted(row[0] for row in scores) == sorted(
        row[0] for row in odd_rows["temperature_readings"]
    )
    assert all(0 <= score < math.inf for _, score in scores)
