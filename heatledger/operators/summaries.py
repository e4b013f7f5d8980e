"""Summaries of readings that can be merged without losing precision.

A summary has ``readings``, the exact ``temp_sum``, ``temp_min`` and ``temp_max``.
Values are only rounded for reporting, so summaries can be stored, rolled up
and incrementally updated any number of times.
"""

from pyspark.sql import Column, DataFrame

from heatledger.functions.columns import Expression, alias_expressions, with_columns
from heatledger.functions.decimals import (
    EXACT_SUM,
    exact_sum,
    mean_hundredths,
    merge_exact_sums,
)
from heatledger.operators.views import Views
from heatledger.scale.scratch import materialize
from heatledger.schemas import DAILY_VIEW, DEVICE_VIEW, HOURLY_VIEW

SUMMARY_SCHEMA = (
    f"readings bigint, temp_sum {EXACT_SUM}, temp_min double, temp_max double"
)


def summary_agg_exprs() -> list[Column]:
    """Return the aggregate expressions that summarise readings."""
    return alias_expressions(
        readings="count(*)",
        temp_sum=exact_sum("temp"),
        temp_min="min(temp)",
        temp_max="max(temp)",
    )


def summary_merge_exprs() -> list[Column]:
    """Return the aggregate expressions that merge summaries."""
    return alias_expressions(
        readings="sum(readings)",
        temp_sum=merge_exact_sums("temp_sum"),
        temp_min="min(temp_min)",
        temp_max="max(temp_max)",
    )


def summarise(
    readings: DataFrame, *keys: str, **computed_keys: Expression
) -> DataFrame:
    """Aggregate readings into one summary per grouping key."""
    return readings.groupBy(*keys, *alias_expressions(**computed_keys)).agg(
        *summary_agg_exprs()
    )


def merge_summaries(
    summaries: DataFrame, *keys: str, **computed_keys: Expression
) -> DataFrame:
    """Merge partial or finer-grained summaries into one summary per grouping key."""
    return summaries.groupBy(*keys, *alias_expressions(**computed_keys)).agg(
        *summary_merge_exprs()
    )


def rounded_metric_columns() -> list[Column]:
    """Return a summary's ``temp_max``, ``temp_min`` and ``temp_media`` (mean) columns, rounded to two decimals."""
    mean = mean_hundredths("temp_sum", "readings") / 100
    return alias_expressions(
        temp_max="round(temp_max, 2)", temp_min="round(temp_min, 2)", temp_media=mean
    )


def summarise_device_days(readings: DataFrame) -> DataFrame:
    """Aggregate readings into one summary per ``device_id`` and ``day``."""
    return summarise(readings, "device_id", day="date(noted_date)")


def compute_daily_means(readings: DataFrame) -> DataFrame:
    """Compute the reading count and the mean in integer ``hundredths`` per ``device_id`` and ``day``.

    Each device has at most one row per calendar day regardless of its volume, so
    downstream windows and joins by device are safe from skew.
    """
    mean = mean_hundredths("temp_sum", "readings").alias("hundredths")
    return summarise_device_days(readings).select("device_id", "day", "readings", mean)


def trailing_days_window_sql(
    aggregate: str, max_days_back: int, min_days_back: int = 1
) -> str:
    """Build SQL for ``aggregate`` over a device's trailing calendar days, given one row per device and day."""
    frame = f"RANGE BETWEEN {max_days_back} PRECEDING AND {min_days_back} PRECEDING"
    return f"{aggregate} OVER (PARTITION BY device_id ORDER BY unix_date(day) {frame})"


def view_summaries(readings: DataFrame) -> DataFrame:
    """Compute the summaries for all three views in one scan, keyed by ``view_name`` and ``item``.

    Each reading is aggregated twice, by device and by calendar hour. The hour-of-day and
    daily summaries are rolled up from the calendar hours.
    """
    # Grouping sets would be equivalent but produce null keys, which Spark's fast hash map does not support.
    grouped = summarise(
        with_columns(readings, by_device="explode(array(true, false))"),
        "by_device",
        name="if(by_device, device_id, '')",
        day="if(by_device, DATE '1970-01-01', date(noted_date))",
        hour="if(by_device, 0, hour(noted_date))",
    )
    view_keys_expr = f"""stack(3,
        by_device, '{DEVICE_VIEW}', name,
        NOT by_device, '{HOURLY_VIEW}', lpad(string(hour), 2, '0'),
        NOT by_device, '{DAILY_VIEW}', string(day)
    ) AS (applies, view_name, item)"""
    return merge_view_summaries(
        grouped.selectExpr("*", view_keys_expr).filter("applies")
    )


def merge_view_summaries(summaries: DataFrame) -> DataFrame:
    """Merge several results of :func:`view_summaries` into one."""
    return merge_summaries(summaries, "view_name", "item")


def compute_view_metrics(summaries: DataFrame) -> DataFrame:
    """Compute rounded metrics from the output of :func:`view_summaries`."""
    metrics = summaries.select(
        "view_name", "item", "readings", *rounded_metric_columns()
    )
    return metrics.select(
        "view_name", "item", "readings", "temp_media", "temp_max", "temp_min"
    )


def build_views_from_metrics(metrics: DataFrame) -> Views:
    """Build the three views from :func:`compute_view_metrics` output, so dashboards avoid scanning the readings."""

    def select_view(name: str, *columns: str) -> DataFrame:
        return metrics.filter(f"view_name = '{name}'").selectExpr(*columns)

    return Views(
        devices=select_view(
            DEVICE_VIEW,
            "item AS device_id",
            "temp_media AS avg_temp",
            "readings AS total_leituras",
        ),
        hours=select_view(
            HOURLY_VIEW,
            "try_cast(item AS int) AS hora",
            "readings AS contagem",
            "temp_media",
        ),
        days=select_view(
            DAILY_VIEW,
            "try_cast(item AS date) AS data",
            "temp_max",
            "temp_min",
            "temp_media",
        ),
    )


def materialize_views(readings: DataFrame) -> Views:
    """Compute and materialize the three views together so they can be reused without recomputation."""
    return build_views_from_metrics(
        materialize(compute_view_metrics(view_summaries(readings)))
    )
