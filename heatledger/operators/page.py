"""Build the full dashboard page as a DataFrame with one row per element.

Each row has a ``section`` and an ``item``. The ``headline`` and ``insight`` sections have a formatted
``label``, while ``warning`` has only its item. Each of the five chart series is named after the view
column that supplies its ``value``, and its points are ordered by ``position``.
"""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, inline, lit
from pyspark.sql.types import StructType

from heatledger.functions.columns import alias_expressions, with_columns
from heatledger.functions.labels import format_count, format_temperature, format_hour
from heatledger.operators import dashboard, saved_filters
from heatledger.operators.views import Views
from heatledger.scale.scratch import materialize

_ELEMENT_SCHEMA = "filter_id bigint, section string, item string, position bigint, value double, label string"
_INSIGHTS = [
    "peak_hour",
    "peak_hour_readings",
    "mean_amplitude",
    "hottest_device",
    "hottest_mean",
]


def build_page(
    views: Views,
    device_ids: Sequence[str] | None = None,
    period: Sequence[date] | None = None,
) -> DataFrame:
    """Build a single page filtered by devices and date range."""
    filter_df = views.devices.sparkSession.range(1).select(
        *alias_expressions(
            filter_id="id",
            device_ids=lit(list(device_ids or [])).cast("array<string>"),
            period_dates=lit([day and day.isoformat() for day in period or []]).cast(
                "array<date>"
            ),
        )
    )
    return build_pages(views, filter_df).drop("filter_id")


def build_pages(views: Views, filters: DataFrame) -> DataFrame:
    """Build a page for each saved filter. The views are read several times, so they should be materialized.

    If there are no readings, a page contains only the ``no_data`` warning.
    """
    metrics = materialize(saved_filters.compute_headline_metrics(views, filters))
    sections = [
        _build_headline(metrics),
        _build_warnings(metrics),
        _build_unfiltered_sections(views, filters),
        _build_device_chart(views.devices, filters),
        _build_daily_chart(views.days, filters),
    ]
    elements = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), sections
    )
    return elements.to(StructType.fromDDL(_ELEMENT_SCHEMA))


def _build_headline(metrics: DataFrame) -> DataFrame:
    def format_temperature_metric(name: str) -> Column:
        return coalesce(format_temperature(name), lit("nan °C")).alias(name)

    labels = metrics.filter("total_readings > 0").select(
        "filter_id",
        format_count("total_readings").alias("total_readings"),
        *map(format_temperature_metric, ("overall_mean", "max_temp", "min_temp")),
    )
    return with_columns(
        labels.unpivot("filter_id", None, "item", "label"), section="'headline'"
    )


def _build_warnings(metrics: DataFrame) -> DataFrame:
    empty_chart_warnings = "array(if(devices_shown = 0, 'no_devices', NULL), if(days_shown = 0, 'no_days', NULL))"
    items = f"explode(if(total_readings = 0, array('no_data'), array_compact({empty_chart_warnings}))) AS item"
    return metrics.selectExpr("filter_id", "'warning' AS section", items)


def _build_unfiltered_sections(views: Views, filters: DataFrame) -> DataFrame:
    """Build the five insights and the hourly chart (at most 24 points), which are the same on every page."""
    insights = dashboard.labels(dashboard.snapshot(views)).filter(
        col("figure").isin(_INSIGHTS)
    )
    insights = insights.selectExpr(
        "collect_list(struct('insight' AS section, figure AS item, label))"
    )
    points = "sort_array(collect_list(struct(item, double(contagem) AS value)))"
    hourly_chart = views.hours.withColumn("item", format_hour("hora")).selectExpr(
        f"transform({points}, (hour, place) -> struct('contagem' AS section, hour.item AS item, "
        "place + 1L AS position, hour.value AS value))"
    )
    insights, hourly_chart = [
        filters.withColumn("elements", section.scalar()).select(
            "filter_id", inline("elements")
        )
        for section in (insights, hourly_chart)
    ]
    return insights.unionByName(hourly_chart, allowMissingColumns=True)


def _build_device_chart(device_view: DataFrame, filters: DataFrame) -> DataFrame:
    chart_df = saved_filters.build_device_charts(device_view, filters)
    return chart_df.selectExpr(
        "filter_id",
        "'avg_temp' AS section",
        "device_id AS item",
        "position",
        "avg_temp AS value",
    )


def _build_daily_chart(daily_view: DataFrame, filters: DataFrame) -> DataFrame:
    chart_df = with_columns(
        saved_filters.build_daily_charts(daily_view, filters),
        item="string(data)",
        position="row_number() OVER (PARTITION BY filter_id ORDER BY data)",
    )
    return chart_df.unpivot(
        ["filter_id", "item", "position"],
        ["temp_max", "temp_min", "temp_media"],
        "section",
        "value",
    )
