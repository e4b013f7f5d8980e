"""The three dashboard views. Existing dashboards depend on their names and columns."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc, desc

from heatledger.functions.columns import alias_expressions
from heatledger.functions.decimals import rounded_mean
from heatledger.schemas import DAILY_VIEW, DEVICE_VIEW, HOURLY_VIEW, validate_view_name


class Views(NamedTuple):
    """The device, hourly and daily views built from the same readings."""

    devices: DataFrame
    hours: DataFrame
    days: DataFrame


def device_averages(readings_df: DataFrame) -> DataFrame:
    """Compute the mean temperature and reading count per device."""
    return readings_df.groupBy("device_id").agg(
        *alias_expressions(avg_temp=rounded_mean("temp"), total_leituras="count(*)")
    )


def device_view_sort_order() -> list[Column]:
    """Return the device view's sort order: mean temperature descending, with ties broken by device ID."""
    return [desc("avg_temp"), asc("device_id")]


def compute_hourly_profile(readings_df: DataFrame) -> DataFrame:
    """Compute the reading count and mean temperature per hour of the day."""
    grouped_by_hour = readings_df.groupBy(*alias_expressions(hora="hour(noted_date)"))
    return grouped_by_hour.agg(
        *alias_expressions(contagem="count(*)", temp_media=rounded_mean("temp"))
    )


def compute_daily_extremes(readings_df: DataFrame) -> DataFrame:
    """Compute the maximum, minimum and mean temperature per day.

    Groups by the ``date`` partition column when present, so that date filters benefit from partition pruning.
    """
    date_expr = "date" if "date" in readings_df.columns else "date(noted_date)"
    agg_exprs = alias_expressions(
        temp_max="round(max(temp), 2)",
        temp_min="round(min(temp), 2)",
        temp_media=rounded_mean("temp"),
    )
    return readings_df.groupBy(*alias_expressions(data=date_expr)).agg(*agg_exprs)


# Only the views listed here may be read.
VIEW_BUILDERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    DEVICE_VIEW: lambda readings_df: device_averages(readings_df).orderBy(
        *device_view_sort_order()
    ),
    HOURLY_VIEW: lambda readings_df: compute_hourly_profile(readings_df).orderBy(
        "hora"
    ),
    DAILY_VIEW: lambda readings_df: compute_daily_extremes(readings_df).orderBy("data"),
}


def build_views(readings_df: DataFrame) -> Views:
    """Build all three views without sorting or registering them."""
    return Views(
        device_averages(readings_df),
        compute_hourly_profile(readings_df),
        compute_daily_extremes(readings_df),
    )


def register_view(readings_df: DataFrame, view_name: str) -> DataFrame:
    """Create or replace a temporary view, sorted in chart order, and return it."""
    validate_view_name(view_name)
    view_df = VIEW_BUILDERS[view_name](readings_df)
    view_df.createOrReplaceTempView(view_name)
    return view_df


def register_views(readings_df: DataFrame) -> None:
    """Create or replace all three temporary views."""
    for view_name in VIEW_BUILDERS:
        register_view(readings_df, view_name)


def read_view(spark: SparkSession, view_name: str) -> DataFrame:
    """Read a registered dashboard view. Any other name raises ValueError before a query is run."""
    validate_view_name(view_name)
    return spark.table(view_name)


def read_views(spark: SparkSession) -> Views:
    """Read all three registered views."""
    return Views(*[read_view(spark, view_name) for view_name in VIEW_BUILDERS])
