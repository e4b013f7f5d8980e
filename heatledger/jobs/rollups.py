"""Materialized summaries that let dashboards avoid a full scan of the readings."""

from pyspark.sql import DataFrame

from heatledger.jobs.store import Store
from heatledger.operators.estimates import build_daily_device_sketches
from heatledger.operators.summaries import (
    SUMMARY_SCHEMA,
    merge_view_summaries,
    compute_view_metrics,
    view_summaries,
    build_views_from_metrics,
)
from heatledger.operators.views import Views
from heatledger.sources.snapshots import Layout, Table

VIEW_SUMMARIES_LAYOUT = Layout(
    f"view_name string, item string, {SUMMARY_SCHEMA}", sorted_by=("view_name", "item")
)
_DEVICE_SKETCHES_LAYOUT = Layout("day date, readings bigint, devices binary")


def get_summaries_table(store: Store) -> Table:
    """Return the summary table for the three views; its ``readings_version`` metadata records the source version."""
    return store.table("view_summaries", VIEW_SUMMARIES_LAYOUT)


def refresh_views(store: Store) -> DataFrame:
    """Refresh the materialized summaries of the three views and return their metrics.

    The summaries track the readings version they were built from. Append-only changes
    are processed incrementally, reading each new row exactly once. A maximum cannot
    be retracted, so any update or delete triggers a full rebuild.
    """
    summaries = get_summaries_table(store)
    readings = store.readings
    processed_folders = set(
        readings.snapshot(summaries.note("readings_version", 0)).folders
    )
    current_folders = set(readings.current.folders)
    version = readings.current.version
    if not processed_folders <= current_folders:
        summaries.overwrite(view_summaries(readings.read()), readings_version=version)
    elif processed_folders != current_folders:
        new_summaries_df = view_summaries(
            readings.read_folders(current_folders - processed_folders)
        )
        summaries.accumulate(
            new_summaries_df, merge_view_summaries, readings_version=version
        )
    return compute_view_metrics(merge_view_summaries(summaries.read()))


def read_materialized_views(store: Store) -> Views:
    """Read the three views as of the last refresh, without modifying the store."""
    summaries = get_summaries_table(store)
    if not summaries.exists:
        raise FileNotFoundError(
            f"The store at {store.path} has no summaries; refresh them first"
        )
    return build_views_from_metrics(
        compute_view_metrics(merge_view_summaries(summaries.read()))
    )


def store_device_sketches(readings: DataFrame, store: Store) -> DataFrame:
    """Overwrite the store's daily distinct-device sketches with those built from ``readings``, and return them."""
    sketches = store.table("device_sketches", _DEVICE_SKETCHES_LAYOUT)
    sketches.overwrite(build_daily_device_sketches(readings))
    return sketches.read()
