"""Tests for shuffle volume and rows per task. All readings are synthetic."""

from collections import Counter
from pathlib import Path
from unittest.mock import patch

import pytest

from heatledger.functions.clock import DAY
from heatledger.jobs import intake, merge, upkeep
from heatledger.models import anomalies
from heatledger.operators import feed_quality, incidents
from heatledger.scale.scratch import materialize
from heatledger.scale.tasks import aggregate_high_cardinality
from heatledger.session import settings
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.work import recorded_stages, peak_mean_rows_per_task

NUM_ROWS = 12_000

# Per-task row limit under the as_if_huge fixture, with headroom for a few summary rows.
ROWS_PER_TASK = 450

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def readings(spark):
    """Generate ten days of readings with ids in arrival order; one in fifty arrives five days late."""
    minute_expr = "id * 6 div 5 - if(id % 50 = 0, 5 * 1440, 0)"
    return spark.range(0, NUM_ROWS, 1, 4).selectExpr(
        "id + 1 AS id",
        "'room ' || id % 7 AS device_id",
        f"TIMESTAMP_NTZ '2024-03-06 00:00:00' + ({minute_expr}) * INTERVAL '1' MINUTE AS noted_date",
        "double(id % 60) AS temp",
        "'In' AS location",
    )


def readings_to_feed(readings):
    time_fields = "day(noted_date), hour(noted_date), minute(noted_date)"
    noted_date_expr = (
        f"format_string('%02d-03-2024 %02d:%02d', {time_fields}) AS noted_date"
    )
    return readings.selectExpr(
        "id AS seq_no", "device_id", noted_date_expr, "string(temp) AS temp", "location"
    )


def compute_shuffle_ratio(stages):
    return sum(stage.rows_sent for stage in stages) / NUM_ROWS


def test_unordered_rows_are_written_to_one_file_per_day(spark, readings, store):
    shuffled_df = materialize(readings).repartition(16, "id")
    store.commit(shuffled_df, along="id")
    assert_same_rows(store.read(), collect_sorted_rows(readings))
    assert set(
        Counter(file.split("/")[-2] for file in store.read().inputFiles()).values()
    ) == {1}


def test_limit_sensitivity_bounds_rows_per_task(spark, readings, as_if_huge):
    sensitivity_df = feed_quality.compute_limit_sensitivity(
        readings_to_feed(readings), [0], [29, 80]
    )
    with recorded_stages(spark) as stages:
        actual = collect_sorted_rows(sensitivity_df)
    assert_same_rows(
        actual,
        [(0, 29, NUM_ROWS // 2, 0, NUM_ROWS // 2, 14.5), (0, 80, 0, 0, NUM_ROWS, 29.5)],
    )
    assert peak_mean_rows_per_task(stages) <= ROWS_PER_TASK


def test_skewed_and_null_keys_are_pre_aggregated_before_shuffle(spark, as_if_huge):
    df = spark.range(0, NUM_ROWS, 1, 4).selectExpr(
        "CASE id % 3 WHEN 0 THEN id WHEN 1 THEN -1 END AS key"
    )
    with recorded_stages(spark) as stages:
        actual = dict(
            aggregate_high_cardinality(df, ["key"], {"copies": "count(*)"}).collect()
        )
    assert actual == {
        None: NUM_ROWS // 3,
        -1: NUM_ROWS // 3,
        **dict.fromkeys(range(0, NUM_ROWS, 3), 1),
    }
    assert max(stage.rows_sent for stage in stages) < NUM_ROWS / 2


def test_profiling_high_cardinality_column_bounds_rows_per_task(
    spark, readings, as_if_huge
):
    strings_df = readings.selectExpr("string(id) AS id", "location")
    profile_df = feed_quality.profile_columns(strings_df, strings_df.columns)
    with recorded_stages(spark) as stages:
        actual = collect_sorted_rows(profile_df)
    assert_same_rows(
        actual,
        [
            ("id", 0, 0, 0, NUM_ROWS, 5, "1", 1),
            ("location", 0, 0, 0, 1, 2, "In", NUM_ROWS),
        ],
    )
    assert peak_mean_rows_per_task(stages) <= ROWS_PER_TASK


def test_stuck_run_detection_bounds_rows_per_task(spark, readings, as_if_huge):
    constant_temp_df = readings.selectExpr(
        "id", "string(id % 400) AS device_id", "noted_date", "20D AS temp"
    )
    runs_df = incidents.detect_stuck_runs(constant_temp_df, max_step=6 * DAY)
    with recorded_stages(spark) as stages:
        assert [run.readings for run in runs_df.collect()] == [NUM_ROWS // 400] * 400
    assert peak_mean_rows_per_task(stages) <= ROWS_PER_TASK


def test_importing_dump_shuffles_only_late_readings(spark, readings, store):
    with recorded_stages(spark) as stages:
        store.adopt(readings)
    assert_same_rows(store.read(), collect_sorted_rows(readings))
    assert store.highest_id == NUM_ROWS and compute_shuffle_ratio(stages) < 0.3


def test_anomaly_scoring_shuffles_readings_once(spark, frame, readings):
    devices_df = frame([("room 1", "north")], "device_id string, site_id string")
    stuck_temp_expr = (
        "if(device_id = 'room 1' AND day(noted_date) = 8, 30, temp) AS temp"
    )
    with settings(spark, NO_BROADCAST_CONF):
        scored_df = anomalies.score_readings(
            readings.selectExpr("id", "device_id", "noted_date", stuck_temp_expr),
            devices_df,
        )
        with recorded_stages(spark) as stages:
            anomaly_kinds = scored_df.toArrow()["anomaly_kind"].to_pylist()
    assert len(anomaly_kinds) == NUM_ROWS and "stuck" in anomaly_kinds
    assert compute_shuffle_ratio(stages) < 1.1


def measure_merge_into_seeded_store(spark, readings, store, job):
    store.adopt(readings.filter("id = 1"))
    with settings(spark, NO_BROADCAST_CONF), recorded_stages(spark) as stages:
        job(readings_to_feed(readings), store)
    assert_same_rows(store.read(), collect_sorted_rows(readings))
    return stages


def test_append_skips_store_comparison_for_new_days(spark, readings, store):
    assert (
        compute_shuffle_ratio(
            measure_merge_into_seeded_store(spark, readings, store, merge.append_new)
        )
        < 3.3
    )


def test_upsert_does_not_reshuffle_new_rows_after_assigning_ids(spark, readings, store):
    assert (
        compute_shuffle_ratio(
            measure_merge_into_seeded_store(spark, readings, store, merge.upsert)
        )
        < 2.3
    )


def compute_size_ratio_to_plain_parquet(module, job, feed_df):
    """Return the size of the files ``job`` stages for merging, relative to the same rows in plain Parquet."""

    def get_input_bytes(df):
        return sum(
            Path(file.removeprefix("file:")).stat().st_size for file in df.inputFiles()
        )

    staged_sizes = []
    with patch.object(
        module,
        "merge_readings",
        lambda incoming_df, *_: staged_sizes.append(get_input_bytes(incoming_df)),
    ):
        job(feed_df)
    return staged_sizes[0] / get_input_bytes(
        materialize(intake.classify_and_deduplicate(feed_df))
    )


def test_compaction_deduplication_bounds_rows_per_task(
    spark, readings, store, as_if_huge
):
    store.adopt(readings)
    with recorded_stages(spark) as stages:
        upkeep.compact(store)
    assert_same_rows(store.read(), collect_sorted_rows(readings))
    assert (
        peak_mean_rows_per_task(
            [stage for stage in stages if stage.rows_sent == NUM_ROWS]
        )
        <= ROWS_PER_TASK
    )


def test_append_staging_files_are_smaller_than_plain_parquet(readings, store):
    assert (
        compute_size_ratio_to_plain_parquet(
            merge,
            lambda feed_df: merge.append_new(feed_df, store),
            readings_to_feed(readings),
        )
        < 0.7
    )
