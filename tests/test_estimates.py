"""Check that approximate aggregates stay within their error bounds of the exact results."""

import math
import statistics

import pytest

from heatledger.operators import estimates
from heatledger.plans import feed, fleet, sql
from heatledger.sources import tables
from tests.brute_force import group_rows
from tests.compare import assert_same_rows, connect_duckdb, collect_sorted_rows


@pytest.fixture(params=["odd", "sample"])
def folder(request, odd_folder, data_root):
    return odd_folder if request.param == "odd" else f"{data_root}/sf0.1"


def run_exact_query(folder, query):
    return connect_duckdb(folder).sql(sql.with_shared_ctes(query)).fetchall()


def test_active_devices(spark, folder):
    query = "SELECT date_trunc('{}', day)::DATE, count(*), count(DISTINCT device_id) FROM stored GROUP BY 1"
    expected = {
        (grain, start): counts
        for grain in ("day", "week", "month")
        for start, *counts in run_exact_query(folder, query.format(grain))
    }
    actual = {
        (grain, start): counts
        for grain, start, *counts in collect_sorted_rows(
            fleet.approx_active_devices(spark, folder)
        )
    }
    assert actual == {
        period: [row_count, pytest.approx(device_count, rel=0.02)]
        for period, (row_count, device_count) in expected.items()
    }


def test_daily_quantiles(spark, folder):
    temps_by_group = {
        row[:2]: row[2]
        for row in run_exact_query(
            folder, "SELECT day, location, list(temp) FROM stored GROUP BY ALL"
        )
    }
    actual = collect_sorted_rows(fleet.approx_daily_quantiles(spark, folder))
    assert len(actual) == len(temps_by_group)
    for day, location, count, *quantiles in actual:
        temps = temps_by_group[day, location]
        assert (
            count == len(temps)
            and quantiles == sorted(quantiles)
            and set(quantiles) <= set(temps)
        )
        for probability, quantile in zip((0.05, 0.5, 0.95, 0.99), quantiles):
            assert (
                sum(temp < quantile for temp in temps)
                <= (probability + 0.005) * count + 1
            )
            assert (
                sum(temp <= quantile for temp in temps)
                >= (probability - 0.005) * count - 1
            )


def test_busiest_devices(spark, folder):
    expected = run_exact_query(
        folder,
        """
        SELECT device_id, count(*) AS sent, sum(count(*)) OVER () AS total FROM typed WHERE device_id IS NOT NULL
        GROUP BY 1 QUALIFY sent * 500 >= total
    """,
    )
    assert_same_rows(feed.approx_busiest_devices(spark, folder), expected)


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    device_id_expr = "CASE WHEN id % 500 = 0 THEN 'spread' WHEN id < 150 THEN 'burst' ELSE CAST(id AS string) END AS device_id"
    actual = estimates.find_heavy_hitters(
        spark.range(0, 50_000, 1, 7).selectExpr(device_id_expr)
    )
    assert collect_sorted_rows(actual) == [
        ("burst", 149, 50_000),
        ("spread", 100, 50_000),
    ]


def test_sampled_hourly_profile(spark, folder):
    rows_by_hour = group_rows(
        run_exact_query(folder, "SELECT hour(noted_date), temp FROM stored"),
        lambda row: row[0],
    )
    actual = collect_sorted_rows(fleet.approx_hourly_profile(spark, folder))
    assert {hour for hour, rows in rows_by_hour.items() if len(rows) >= 200} <= {
        row[0] for row in actual
    }
    for hour, sample_size, estimated_count, mean in actual:
        temps = [temp for _, temp in rows_by_hour[hour]]
        assert (
            estimated_count == 10 * sample_size
            and abs(estimated_count - len(temps)) <= 15 * math.sqrt(len(temps)) + 30
        )
        assert min(temps) <= mean <= max(temps)
        assert sample_size < 100 or abs(
            mean - statistics.fmean(temps)
        ) <= 6 * statistics.pstdev(temps) / math.sqrt(sample_size)
    assert (
        collect_sorted_rows(
            estimates.estimate_hourly_profile(
                tables.readings(spark, folder).repartition(5)
            )
        )
        == actual
    )
