"""Store maintenance jobs: compaction and archiving."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from heatledger.functions.columns import alias_expressions, with_columns
from heatledger.jobs.rollups import get_summaries_table
from heatledger.jobs.store import Store
from heatledger.operators.cleaning import deduplicate_readings
from heatledger.operators.summaries import (
    SUMMARY_SCHEMA,
    summarise_device_days,
    merge_summaries,
    summary_merge_exprs,
)
from heatledger.sources.files import Folder
from heatledger.sources.snapshots import Layout, Table

_ARCHIVE_LAYOUT = Layout(
    f"device_id string, day date, {SUMMARY_SCHEMA}",
    "month",
    "trunc(day, 'month')",
    ("day", "device_id"),
)

# Listing a table's files does not depend on its schema.
_PLACEHOLDER_LAYOUT = Layout("id bigint")


def compact(
    store: Store, start_date: date = date.min, end_date: date = date.max
) -> DataFrame:
    """Rewrite a date range into one folder per day, deduplicating on device and time and keeping the lowest id.

    Returns the compacted rows with their original row counts in ``copies``. The new
    version is published only if those counts add up to the row count before compaction.
    """
    table = store.readings
    table_with_copies = table.widened("copies bigint")
    days = store.days_between(start_date, end_date)
    original_df = table.read(days)
    staged_folders = table_with_copies.stage(
        deduplicate_readings(original_df, "id", stored=True)
    )
    compacted_df = table_with_copies.read_folders(staged_folders)
    expected_count = original_df.count()
    actual_count = compacted_df.selectExpr("coalesce(sum(copies), 0)").first()[0]
    if actual_count != expected_count:
        raise RuntimeError(
            f"The compacted files account for {actual_count} of {expected_count} rows"
        )
    store.publish(staged_folders, replacing=days)
    return compacted_df.drop("source_no")


def archive_before(store: Store, cutoff: date) -> None:
    """Replace the readings before ``cutoff`` with one archived summary per device and day.

    The archive is written first, but only takes effect with the commit that drops the
    readings and records the archive version, so an interrupted run neither loses nor
    duplicates data. Late-arriving readings for an archived day are merged into its summary.
    They can no longer be distinguished from resent ones, so only archive days that are complete.
    """
    days = store.days_between(date.min, cutoff - timedelta(days=1))
    if not days:
        return
    archive, committed_folders = _get_committed_archive(store)
    if archive.current.folders != committed_folders:
        archive.publish(committed_folders)
    archive.merge(
        summarise_device_days(store.read(days)),
        lambda df: merge_summaries(df, "device_id", "day"),
    )
    store.commit(replacing=days, archive_version=archive.current.version)


def read_daily_history(store: Store) -> DataFrame:
    """Return one summary per device and day across archived and live readings.

    ``tier`` is ``live`` if any of the summarised readings has not been archived yet.
    """
    archive, committed_folders = _get_committed_archive(store)
    summaries_df = with_columns(
        archive.read_folders(committed_folders), live="false"
    ).unionByName(with_columns(summarise_device_days(store.read()), live="true"))
    history_df = summaries_df.groupBy("device_id", "day").agg(
        *alias_expressions(tier="if(any(live), 'live', 'archive')"),
        *summary_merge_exprs(),
    )
    return with_columns(history_df, temp_sum="double(temp_sum)")


def find_unused_paths(store: Store) -> list[str]:
    """Return the data folders and version files that no table in the store references any more.

    They are safe to delete once no job or reader is running. Versions pinned by another table's metadata are retained.
    """
    archive_version = store.readings.note("archive_version", 0)
    summarised_version = get_summaries_table(store).note("readings_version", 0)
    paths = []
    for name in Folder(store.spark, store.path).names():
        table = store.table(name, _PLACEHOLDER_LAYOUT)
        pinned_version = archive_version if name == "archive" else 0
        paths += table.unused_folders(pinned_version) + table.unused_versions(
            summarised_version if name == "readings" else pinned_version
        )
    return paths


def _get_committed_archive(store: Store) -> tuple[Table, list[str]]:
    """Return the archive table and the folders of the version recorded in the readings table's metadata."""
    archive = store.table("archive", _ARCHIVE_LAYOUT)
    return archive, archive.snapshot(store.readings.note("archive_version", 0)).folders
