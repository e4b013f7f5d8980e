"""Evaluate all saved dashboard filters in one batch.

A filter has a ``filter_id``, a ``view_name``, ``device_ids`` and
``period_dates``. The views are computed once and matched to filters with
equi-joins, which scales to large numbers of both filters and devices.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from heatledger.functions.columns import alias_expressions, with_columns
from heatledger.functions.decimals import mean_of_rounded
from heatledger.operators.views import (
    VIEW_BUILDERS,
    Views,
    device_view_sort_order,
    read_view,
)
from heatledger.scale.numbering import number_rows
from heatledger.scale.scratch import materialize

_SHOWS_ALL_DEVICES = "device_ids IS NULL OR size(device_ids) = 0"
_HAS_PERIOD = "size(period_dates) = 2 AND size(array_compact(period_dates)) = 2"
_DEVICES_PER_PAGE = 256


def build_device_charts(device_view: DataFrame, filters: DataFrame) -> DataFrame:
    """Return the devices matching each filter, with ``position`` ranking them from hottest to coolest.

    All devices are ranked once. Filters that select all devices join to that ranking
    by page; other filters re-rank only their selected devices.
    """
    ranked, device_count, _ = number_rows(
        device_view, device_view_sort_order(), "position"
    )
    pages = filters.filter(_SHOWS_ALL_DEVICES).selectExpr(
        "filter_id",
        f"explode(sequence(0, {device_count // _DEVICES_PER_PAGE})) AS page",
    )
    all_devices = pages.join(
        with_columns(ranked, page=f"position div {_DEVICES_PER_PAGE}"), "page"
    )
    selected_devices = with_columns(
        _explode_selected_devices(filters).join(ranked, "device_id"),
        position="bigint(row_number() OVER (PARTITION BY filter_id ORDER BY position))",
    )
    columns = ["filter_id", *device_view.columns, "position"]
    return all_devices.select(*columns).unionByName(selected_devices.select(*columns))


def build_daily_charts(daily_view: DataFrame, filters: DataFrame) -> DataFrame:
    """Return the days matching each filter. Periods are clamped to the data's date range and joined on month."""
    days = materialize(daily_view)
    bounds = days.selectExpr("struct(min(data) AS first, max(data) AS last)").scalar()
    periods = filters.withColumn("bounds", bounds).select(
        "filter_id",
        *alias_expressions(
            first=f"greatest(bounds.first, if({_HAS_PERIOD}, get(period_dates, 0), NULL))",
            last=f"least(bounds.last, if({_HAS_PERIOD}, get(period_dates, 1), NULL))",
        ),
    )
    months = "sequence(year(first) * 12 + month(first), year(last) * 12 + month(last))"
    return (
        with_columns(periods, month=f"explode(if(first <= last, {months}, NULL))")
        .join(with_columns(days, month="year(data) * 12 + month(data)"), "month")
        .filter("data BETWEEN first AND last")
        .select("filter_id", *days.columns)
    )


def compute_headline_metrics(views: Views, filters: DataFrame) -> DataFrame:
    """Compute the four headline metrics and the number of matching devices and days for each filter."""
    devices = materialize(views.devices)
    device_stats_expr = struct(
        *alias_expressions(
            size="count(*)",
            readings="sum(total_leituras)",
            mean=mean_of_rounded("avg_temp"),
        )
    )
    selected_device_stats = (
        _explode_selected_devices(filters)
        .join(devices, "device_id")
        .groupBy("filter_id")
        .agg(*alias_expressions(chosen=device_stats_expr))
    )
    period_stats = (
        build_daily_charts(views.days, filters)
        .groupBy("filter_id")
        .agg(
            *alias_expressions(
                days="count(*)", max_temp="max(temp_max)", min_temp="min(temp_min)"
            )
        )
    )
    filter_stats = filters.join(selected_device_stats, "filter_id", "left").join(
        period_stats, "filter_id", "left"
    )
    return filter_stats.withColumn(
        "fleet", devices.agg(device_stats_expr).scalar()
    ).select(
        "filter_id",
        *alias_expressions(
            total_readings="coalesce(fleet.readings, 0)",
            devices_shown=f"if({_SHOWS_ALL_DEVICES}, fleet.size, coalesce(chosen.size, 0))",
            days_shown="coalesce(days, 0)",
            overall_mean=f"if({_SHOWS_ALL_DEVICES}, fleet.mean, chosen.mean)",
            max_temp="max_temp",
            min_temp="min_temp",
        ),
    )


def check_view_access(spark: SparkSession, filters: DataFrame) -> DataFrame:
    """Check each filter's view name against the allowlist and, if ``allowed``, return the registered view's row count."""
    requested_view = col("view_name")
    row_count_exprs = [
        when(
            requested_view == name,
            read_view(spark, name).selectExpr("count(*)").scalar(),
        )
        for name in VIEW_BUILDERS
    ]
    is_allowed = coalesce(requested_view.isin(list(VIEW_BUILDERS)), lit(False))
    return filters.select(
        "filter_id",
        "view_name",
        *alias_expressions(allowed=is_allowed, view_rows=coalesce(*row_count_exprs)),
    )


def _explode_selected_devices(filters: DataFrame) -> DataFrame:
    return filters.selectExpr(
        "filter_id", "explode(array_distinct(device_ids)) AS device_id"
    )
