"""Site-level reports.

The device registry grows with the fleet, so it is not assumed to be small. Readings
are pre-aggregated per device before joining to it, which also reduces skew from
high-volume devices.
"""

from pyspark.sql import DataFrame

from heatledger.functions.clock import HOUR, SECOND, to_micros
from heatledger.functions.columns import alias_expressions, with_columns
from heatledger.functions.decimals import mean_hundredths, merge_exact_sums
from heatledger.operators.dashboard import figures
from heatledger.operators.summaries import (
    merge_summaries,
    rounded_metric_columns,
    summarise,
    summary_agg_exprs,
)
from heatledger.operators.views import Views
from heatledger.scale.scratch import materialize
from heatledger.scale.series import RunningAggregate, Series
from heatledger.scale.skew import join_lookup


def get_device_site_mapping(devices: DataFrame) -> DataFrame:
    """Return ``device_id`` and ``site_id`` for registered devices that have a site."""
    return devices.filter("site_id IS NOT NULL").select("device_id", "site_id")


def compute_site_insights(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Compute the dashboard metrics per site. Devices without a site are grouped under a null ``site_id``."""
    with_time_keys = with_columns(
        readings, hora="hour(noted_date)", data="date(noted_date)"
    )
    grouped = with_time_keys.groupingSets(
        [["device_id", "hora"], ["device_id", "data"]], "device_id", "hora", "data"
    )
    summaries = materialize(
        grouped.agg(*summary_agg_exprs()).join(
            get_device_site_mapping(devices), "device_id", "left"
        )
    )
    by_hour = summaries.filter("hora IS NOT NULL")
    by_day = summaries.filter("data IS NOT NULL")

    def build_view(partial_summaries: DataFrame, key: str) -> DataFrame:
        return merge_summaries(partial_summaries, "site_id", key).select(
            "site_id", key, "readings", *rounded_metric_columns()
        )

    views = Views(
        devices=build_view(by_hour, "device_id").withColumnRenamed(
            "temp_media", "avg_temp"
        ),
        hours=build_view(by_hour, "hora").withColumnRenamed("readings", "contagem"),
        days=build_view(by_day, "data"),
    )
    return figures(views, by=["site_id"])


def compute_monthly_rollup(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Roll up metrics by site, month and location (``level`` 3), with subtotals and a grand total (``level`` 0)."""
    rollup_keys = ["site_id", "month_start", "location"]
    per_device = summarise(
        readings,
        "device_id",
        "location",
        month_start="trunc(date(noted_date), 'month')",
    )
    rolled_up = (
        per_device.join(get_device_site_mapping(devices), "device_id", "left")
        .rollup(*rollup_keys)
        .agg(
            *alias_expressions(
                level=f"{len(rollup_keys)} - bit_count(grouping_id())",
                readings="sum(readings)",
                devices="count(DISTINCT device_id)",
                temp_mean="sum(double(temp_sum)) / sum(readings)",
                temp_max="max(temp_max)",
                temp_min="min(temp_min)",
            )
        )
    )
    return rolled_up.select(
        "level",
        *rollup_keys,
        "readings",
        "devices",
        "temp_mean",
        "temp_max",
        "temp_min",
    )


def compute_indoor_outdoor_gap(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Compute the indoor and outdoor means and their difference (indoor minus outdoor) per site and day."""
    with_location = readings.filter("location IS NOT NULL")
    per_device = summarise(
        with_location, "device_id", day="date(noted_date)", indoor="location = 'In'"
    )
    site_day_totals = (
        per_device.join(get_device_site_mapping(devices), "device_id")
        .groupBy("site_id", "day")
        .agg(
            *alias_expressions(
                in_readings="sum(if(indoor, readings, 0))",
                out_readings="sum(if(indoor, 0, readings))",
                in_sum=merge_exact_sums("if(indoor, temp_sum, NULL)"),
                out_sum=merge_exact_sums("if(indoor, NULL, temp_sum)"),
            )
        )
    )
    indoor_mean = mean_hundredths("in_sum", "in_readings")
    outdoor_mean = mean_hundredths("out_sum", "out_readings")
    metrics = alias_expressions(
        in_mean=indoor_mean / 100,
        out_mean=outdoor_mean / 100,
        gap=(indoor_mean - outdoor_mean) / 100,
    )
    return site_day_totals.select(
        "site_id", "day", "in_readings", "out_readings", *metrics
    )


def asof_join_outdoor(
    readings: DataFrame, devices: DataFrame, max_age: int = 6 * HOUR
) -> DataFrame:
    """Match each indoor reading to its site's latest outdoor reading, if at most ``max_age`` old.

    This as-of join avoids generating row pairs: each site's readings form one series, and
    a running maximum tracks the latest outdoor reading, breaking ties by lowest id.
    """
    with_site = join_lookup(
        readings.filter("location IS NOT NULL"),
        get_device_site_mapping(devices),
        ["device_id"],
    )
    # Indoor readings without a site never match; partition them by device to avoid null-key skew.
    rows = with_site.filter("location = 'In' OR site_id IS NOT NULL").select(
        "id",
        "temp",
        *alias_expressions(
            indoor="location = 'In'",
            has_site="site_id IS NOT NULL",
            series="coalesce(site_id, xxhash64(device_id))",
            at=to_micros("noted_date"),
        ),
    )
    latest_outdoor = RunningAggregate(
        "max", "if(indoor, NULL, struct(at, ~id AS inverted_id, temp))"
    )
    matched = (
        Series.of(rows, ["series", "has_site"], "at")
        .with_running(latest=latest_outdoor)
        .filter("indoor")
    )
    return with_columns(
        matched, latest=f"if(at - latest.at <= {max_age}, latest, NULL)"
    ).select(
        "id",
        *alias_expressions(
            site_id="if(has_site, series, NULL)",
            temp="temp",
            outdoor_id="~latest.inverted_id",
            outdoor_temp="latest.temp",
            age_seconds=f"(at - latest.at) / {SECOND}",
        ),
    )
