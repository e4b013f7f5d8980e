"""Reports for the dashboard's views, KPIs and saved filters."""

from pyspark.sql import DataFrame, SparkSession

from heatledger.operators import dashboard, page, saved_filters, views
from heatledger.operators.summaries import materialize_views
from heatledger.schemas import DAILY_VIEW, DEVICE_VIEW, HOURLY_VIEW
from heatledger.sources import tables


def device_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the device view: mean temperature and reading count per sensor, hottest first."""
    return views.register_view(tables.readings(spark, folder), DEVICE_VIEW)


def hourly_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hourly view: reading count and mean temperature per hour of the day."""
    return views.register_view(tables.readings(spark, folder), HOURLY_VIEW)


def daily_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily view: maximum, minimum and mean temperature per day."""
    return views.register_view(tables.readings(spark, folder), DAILY_VIEW)


def device_list(spark: SparkSession, folder: str) -> DataFrame:
    """List the devices available in the dashboard's device filter, hottest first."""
    return dashboard.device_list(views.device_averages(tables.readings(spark, folder)))


def dashboard_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Return the unfiltered KPIs and insights as a single row."""
    return dashboard.snapshot(views.build_views(tables.readings(spark, folder)))


def dashboard_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Format the dashboard metrics as display labels."""
    return dashboard.labels(dashboard_snapshot(spark, folder))


def filtered_device_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Build the ranked device chart for each saved filter."""
    device_view_df = views.device_averages(tables.readings(spark, folder))
    return saved_filters.build_device_charts(
        device_view_df, tables.dashboard_filters(spark, folder)
    )


def filtered_daily_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Build the daily time series for each saved filter."""
    daily_view_df = views.compute_daily_extremes(tables.readings(spark, folder))
    return saved_filters.build_daily_charts(
        daily_view_df, tables.dashboard_filters(spark, folder)
    )


def filtered_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the four KPIs for each saved filter."""
    all_views = views.build_views(tables.readings(spark, folder))
    return saved_filters.compute_headline_metrics(
        all_views, tables.dashboard_filters(spark, folder)
    )


def dashboard_page(spark: SparkSession, folder: str) -> DataFrame:
    """Build the full page for each saved filter: KPIs, charts, insights and warnings."""
    return page.build_pages(
        materialize_views(tables.readings(spark, folder)),
        tables.dashboard_filters(spark, folder),
    )


def read_allowed_views(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each saved filter references an allowed view, along with that view's row count."""
    views.register_views(tables.readings(spark, folder))
    return saved_filters.check_view_access(
        spark, tables.dashboard_filters(spark, folder)
    )
