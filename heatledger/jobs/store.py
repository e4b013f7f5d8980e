"""Storage for the readings table and its auxiliary tables under one root folder."""

from collections.abc import Iterable
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from heatledger.functions.columns import with_columns
from heatledger.operators.views import register_views
from heatledger.scale.scratch import COMPACT_PARQUET_OPTIONS, materialize, scratch_scope
from heatledger.schemas import MAX_NAME_LENGTH, READING_KEY, TEMPERATURE_READINGS
from heatledger.sources.snapshots import Layout, Table

# For numbered sources, ``source_no`` identifies the export file or feed message that a row came from.
READINGS_LAYOUT = Layout.daily(
    f"{TEMPERATURE_READINGS}, source_no bigint", "noted_date", sorted_by=READING_KEY
)

_ACTION_SCHEMA = "action string"


class Store:
    """The target of every load. Readings are partitioned by day and modified only through atomic commits."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, str(path)
        self.readings = self.table("readings", READINGS_LAYOUT)
        self._serves_views = False

    def table(
        self, name: str, layout: Layout, keep_versions: int | None = None
    ) -> Table:
        """Open one of the store's tables."""
        return Table(self.spark, f"{self.path}/{name}", layout, keep_versions)

    @property
    def highest_id(self) -> int:
        """The id high-water mark, after which new ids are assigned. Read from metadata, so it needs no scan."""
        return self.readings.note("highest_id", 0)

    def days_between(self, start_date: date, end_date: date) -> list[str]:
        """Return the existing daily partitions in an inclusive date range."""
        return sorted(
            day
            for day in self.readings.partitions
            if start_date.isoformat() <= day <= end_date.isoformat()
        )

    def read(self, days: Iterable[str] | None = None) -> DataFrame:
        """Read the stored readings, optionally limited to ``days`` given as ``yyyy-MM-dd``."""
        return self.readings.read(days).drop("source_no")

    def read_with_date(self) -> DataFrame:
        """Read the stored readings with a ``date`` column that supports partition pruning."""
        return self.readings.read_partitioned("date").drop("source_no")

    def serve_views(self) -> None:
        """Create or replace the three views in the session, and refresh them after each commit by this instance."""
        self._serves_views = True
        register_views(self.read_with_date())

    def commit(
        self,
        rows: DataFrame | None = None,
        replacing: Iterable[str] = (),
        along: str | None = None,
        **metadata: Any,
    ) -> None:
        """Drop the daily partitions in ``replacing`` and add ``rows``. Any constraint violation fails the whole commit.

        ``along`` is passed to :meth:`Table.stage`.
        """
        staged_folders = (
            []
            if rows is None
            else self.readings.stage(_enforce_constraints(rows), along)
        )
        self.publish(staged_folders, replacing, **metadata)

    def commit_labelled(
        self,
        inserted_df: DataFrame,
        rewritten_df: DataFrame | None,
        replacing: Iterable[str],
        **metadata: Any,
    ) -> None:
        """Like :meth:`commit`, but also persist each row's ``action`` for :meth:`changes_since`.

        ``inserted_df`` must be materialized in id order, and ``rewritten_df`` must have an ``action`` column.
        """
        table = self.readings.widened(_ACTION_SCHEMA)
        staged_folders = table.stage(
            _enforce_constraints(with_columns(inserted_df, action="'inserted'")),
            along="id",
        )
        if rewritten_df is not None:
            staged_folders += table.stage(_enforce_constraints(rewritten_df))
        self.publish(
            staged_folders,
            replacing,
            labelled_since=self.readings.current.version,
            **metadata,
        )

    def publish(
        self, staged_folders: list[str], replacing: Iterable[str], **metadata: Any
    ) -> None:
        """Run the publish phase of :meth:`commit`, for jobs that stage and validate their own folders."""
        self.readings.publish(
            self.readings.folders_outside(replacing) + staged_folders, **metadata
        )
        if self._serves_views:
            self.serve_views()

    @scratch_scope()
    def adopt(self, readings: DataFrame, materialized: bool = False) -> None:
        """Initialize an empty store from readings that already have unique ids, such as a database dump.

        The input is copied first, unless it is already ``materialized`` in files that return the same rows on every read.
        """
        if not self.readings.is_empty:
            raise ValueError(f"The store at {self.path} already has readings")
        rows = (
            readings
            if materialized
            else materialize(readings, **COMPACT_PARQUET_OPTIONS)
        )
        self.commit(
            rows, along="id", highest_id=rows.selectExpr("max(id)").first()[0] or 0
        )

    def truncate(self) -> None:
        """Truncate the readings table so that it can be reloaded, and reset the id sequence."""
        self.commit(replacing=self.readings.partitions, highest_id=0)

    def changes_since(self, version: int) -> DataFrame:
        """Return all readings with their ``action`` since ``version``: inserted, updated or unchanged.

        After a single merge this is a plain scan, because the merge persisted the action of each row it wrote.
        Otherwise the folders added since that version are diffed against those that were removed.
        """
        table = self.readings
        previous_folders = set(table.snapshot(version).folders)
        current_folders = set(table.current.folders)
        if table.note("labelled_since") == version == table.current.version - 1:
            written_df = table.widened(_ACTION_SCHEMA).read_folders(
                current_folders - previous_folders
            )
        else:
            written_df = _classify_changes(
                table.read_folders(current_folders - previous_folders),
                table.read_folders(previous_folders - current_folders),
            )
        unchanged_df = with_columns(
            table.read_folders(current_folders & previous_folders), action="'unchanged'"
        )
        return unchanged_df.unionByName(written_df).drop("source_no")


def _classify_changes(written_df: DataFrame, removed_df: DataFrame) -> DataFrame:
    """Derive each written row's ``action`` by comparing it with the removed row that has the same id."""
    joined_df = written_df.join(
        removed_df.selectExpr("id", "struct(temp, location) AS was"), "id", "left"
    )
    return with_columns(
        joined_df,
        action="""CASE
        WHEN was IS NULL THEN 'inserted'
        WHEN was != struct(temp, location) THEN 'updated'
        ELSE 'unchanged' END""",
    ).drop("was")


def _enforce_constraints(rows: DataFrame) -> DataFrame:
    """Add a check that fails the write on a missing required value, an over-long device name or an invalid location."""
    is_valid = f"""id IS NOT NULL AND noted_date IS NOT NULL AND temp IS NOT NULL
        AND length(device_id) <= {MAX_NAME_LENGTH} AND (location IS NULL OR location IN ('In', 'Out'))"""
    raise_error_sql = (
        "raise_error('Reading breaks the constraints: ' || to_json(struct(*)))"
    )
    return with_columns(rows, device_id=f"if({is_valid}, device_id, {raise_error_sql})")
