"""Physical plan regression tests that catch extra scans and shuffles."""

import re

import pytest
from heatledger.plans.catalog import REPORTS
from heatledger.sources import tables


@pytest.fixture
def plan_of(spark, odd_folder, capsys):
    def explain_report(name):
        REPORTS[name](spark, odd_folder).explain()
        return capsys.readouterr().out

    return explain_report


@pytest.mark.parametrize(
    "name, shuffles_by_key",
    [
        ("parse_raw_readings", 0),
        ("approx_cleaning_report", 0),
        ("clean_readings", 1),
        ("cleaning_report", 1),
        ("range_limit_sensitivity", 1),
        ("device_averages", 1),
        ("overheat_episodes", 1),
        ("temperature_spikes", 1),
        ("time_weighted_daily_means", 1),
        ("sampling_rate_tradeoff", 1),
        ("rolling_device_stats", 1),
    ],
)
def test_plan_has_one_scan_expected_shuffles_and_no_python_udfs(
    plan_of, name, shuffles_by_key
):
    plan = plan_of(name)
    assert (plan.count("FileScan"), plan.count("Exchange hashpartitioning")) == (
        1,
        shuffles_by_key,
    )
    assert not re.search("Python|Pandas|Arrow", plan)


@pytest.mark.parametrize(
    "name, scans",
    [
        ("dashboard_page", 1),
        ("overheat_episodes", 2),
        # When each view is used once, a column-pruned scan per view benchmarked faster than one shared wide scan.
        ("dashboard_snapshot", 3),
        ("filtered_kpis", 2),
    ],
)
def test_readings_scan_count_across_all_jobs(
    spark, odd_folder, odd_rows, as_if_huge, monkeypatch, name, scans
):
    readings_df = tables.readings(spark, odd_folder)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    monkeypatch.setattr(
        tables,
        "readings",
        lambda *_: readings_df.mapInArrow(count_rows, readings_df.schema),
    )
    REPORTS[name](spark, odd_folder).collect()
    assert rows_read.value == scans * len(odd_rows["temperature_readings"])


def test_each_field_is_parsed_once(plan_of):
    assert plan_of("clean_readings").count("RLIKE") == 2


def test_scans_prune_unused_columns(plan_of):
    assert "ReadSchema: struct<device_id:string,temp:double>" in plan_of(
        "device_averages"
    )


def test_filters_are_pushed_down_to_scan(plan_of):
    assert "LessThan(noted_date" in plan_of("device_status")


def test_daily_top_n_applies_partial_limit_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of("hottest_devices_per_day"))


@pytest.mark.parametrize(
    "name",
    [
        "dashboard_snapshot",
        "filtered_device_chart",
        "filtered_daily_chart",
        "filtered_kpis",
        "weekday_hour_profile",
        "outdoor_reference_match",
        "match_unregistered_devices",
        "device_correlations",
    ],
)
def test_plan_has_no_cartesian_or_nested_loop_joins(plan_of, name):
    assert not re.search("Cartesian|NestedLoop", plan_of(name))
