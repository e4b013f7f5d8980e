"""Descriptive statistics for stored readings, by device and calendar period."""

from pyspark.sql import DataFrame

from heatledger.functions.columns import alias_expressions, with_columns
from heatledger.functions.decimals import mean_hundredths
from heatledger.operators.summaries import (
    compute_daily_means,
    rounded_metric_columns,
    summarise,
    summary_agg_exprs,
)
from heatledger.scale.quantiles import quantile, rank_values, sample_stddev
from heatledger.scale.scratch import materialize
from heatledger.scale.skew import join_lookup


def device_daily_extremes(readings: DataFrame) -> DataFrame:
    """Compute the max, min, mean and amplitude per device and day, with the first timestamp of each extreme."""
    extreme_time_exprs = alias_expressions(
        max_at="min(struct(-temp, noted_date)).noted_date",
        min_at="min(struct(temp, noted_date)).noted_date",
    )
    daily_stats = readings.groupBy(
        "device_id", *alias_expressions(day="date(noted_date)")
    ).agg(*summary_agg_exprs(), *extreme_time_exprs)
    amplitude = alias_expressions(
        amplitude="round(round(temp_max, 2) - round(temp_min, 2), 2)"
    )
    return daily_stats.select(
        "device_id",
        "day",
        "readings",
        *rounded_metric_columns(),
        *amplitude,
        "max_at",
        "min_at",
    )


def device_percentiles(readings: DataFrame) -> DataFrame:
    """Compute the exact 5th, 50th and 95th percentiles and the sample standard deviation per device."""
    return (
        rank_values(readings, ["device_id"], "temp")
        .groupBy("device_id")
        .agg(
            *alias_expressions(
                readings="sum(weight)",
                p05=quantile("temp", 0.05),
                p50=quantile("temp", 0.5),
                p95=quantile("temp", 0.95),
                temp_stddev=sample_stddev("temp"),
            )
        )
    )


def temperature_histogram(readings: DataFrame) -> DataFrame:
    """Compute the reading count, share and cumulative share per location and one-degree bin."""
    bin_counts = readings.groupBy(
        "location", *alias_expressions(band="int(floor(temp))")
    ).agg(*alias_expressions(readings="count(*)"))
    total = "sum(readings) OVER (PARTITION BY location)"
    running_total = "sum(readings) OVER (PARTITION BY location ORDER BY band)"
    return with_columns(
        bin_counts,
        share=f"readings / {total}",
        cumulative_share=f"{running_total} / {total}",
    )


def hour_of_week_profile(readings: DataFrame) -> DataFrame:
    """Compute the reading count, device count, mean and share of the weekday's readings per hour of the week.

    All 168 hours are returned, including empty ones. Monday is weekday 1.
    """
    hour_keys = alias_expressions(
        weekday="weekday(date(noted_date)) + 1", hour_of_day="hour(noted_date)"
    )
    per_device = readings.groupBy(*hour_keys, "device_id").agg(
        *alias_expressions(readings="count(*)", temp_sum="sum(temp)")
    )
    hour_spine = readings.sparkSession.range(0, 7 * 24, 1, 1).select(
        *alias_expressions(
            weekday="int(id div 24) + 1", hour_of_day="int(id % 24)", readings="0"
        )
    )
    hourly_stats = (
        per_device.unionByName(hour_spine, allowMissingColumns=True)
        .groupBy("weekday", "hour_of_day")
        .agg(
            *alias_expressions(
                readings="sum(readings)",
                devices="count(device_id)",
                temp_mean="try_divide(sum(temp_sum), sum(readings))",
            )
        )
    )
    return with_columns(
        hourly_stats,
        share="try_divide(readings, sum(readings) OVER (PARTITION BY weekday))",
    )


def daily_hottest_devices(readings: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each day's ``top_n`` devices by daily mean, with their difference from the fleet mean.

    Spark applies the per-day limit within each partition before shuffling for the ranking.
    """
    means = compute_daily_means(readings)
    fleet_means = means.groupBy("day").agg(
        *alias_expressions(fleet_hundredths="sum(hundredths) / count(*)")
    )
    ranked = with_columns(
        means,
        position="row_number() OVER (PARTITION BY day ORDER BY hundredths DESC, device_id)",
    )
    return (
        ranked.filter(f"position <= {top_n}")
        .join(fleet_means, "day")
        .select(
            "day",
            "position",
            "device_id",
            *alias_expressions(
                avg_temp="hundredths / 100",
                readings="readings",
                above_fleet="(hundredths - fleet_hundredths) / 100",
            ),
        )
    )


def weekly_ranking(readings: DataFrame) -> DataFrame:
    """Rank devices by weekly mean and compute the week-over-week change in mean and rank.

    A week has only a few thousand distinct means at two decimal places, so the distinct
    values are ranked and then joined back to the devices.
    """
    rank_keys = ["week_start", "hundredths"]
    weekly_means = materialize(
        summarise(
            readings, "device_id", week_start="trunc(date(noted_date), 'week')"
        ).select(
            "device_id",
            "week_start",
            *alias_expressions(hundredths=mean_hundredths("temp_sum", "readings")),
        )
    )
    ranks = (
        weekly_means.groupBy(*rank_keys)
        .agg(*alias_expressions(tied="count(*)"))
        .selectExpr(
            *rank_keys,
            "sum(tied) OVER (PARTITION BY week_start ORDER BY hundredths DESC) - tied + 1 AS heat_rank",
        )
    )
    ranked = with_columns(
        join_lookup(weekly_means, ranks, rank_keys),
        before="lag(struct(week_start, hundredths, heat_rank)) OVER (PARTITION BY device_id ORDER BY week_start)",
    )
    return ranked.select(
        "device_id",
        "week_start",
        *alias_expressions(
            avg_temp="hundredths / 100",
            heat_rank="heat_rank",
            temp_change="if(before.week_start = week_start - 7, (hundredths - before.hundredths) / 100, NULL)",
            places_gained="if(before.week_start = week_start - 7, before.heat_rank - heat_rank, NULL)",
        ),
    )
