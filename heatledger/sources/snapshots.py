"""Versioned Parquet tables with atomic commits.

Spark's append and overwrite modes move files one by one, so an interrupted job
leaves a partial write. Here each write is staged in a new folder and then
committed by a small manifest file that lists the folders of the new version::

    <table>/data/<write id>/date=2024-03-01/part-...parquet
    <table>/versions/0000000007.json

Files are immutable, and a table handle deletes only files it wrote. Concurrent writers are not supported.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from copy import copy
from dataclasses import dataclass, field
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit
from pyspark.sql.types import StructType

from heatledger.scale.placement import repartition_for_write
from heatledger.scale.scratch import COMPACT_PARQUET_OPTIONS, materialize, scratch_scope
from heatledger.scale.skew import memory_size_sql, prefilter_by_keys
from heatledger.scale.tasks import use_small_splits
from heatledger.sources.files import Folder, OwnedPath

# Compaction threshold: this many folders of one generation are compacted into one of the next.
FOLD_AT = 8


@dataclass(frozen=True)
class Layout:
    """A table's schema, SQL partition expression and sort order within files."""

    schema: str
    partition_name: str = "part"
    partition_sql: str | None = None
    sorted_by: tuple[str, ...] = ()

    @classmethod
    def daily(
        cls, schema: str, time_col: str, sorted_by: tuple[str, ...] = ()
    ) -> "Layout":
        """Create a layout partitioned by the date of ``time_col``, with values like ``2024-03-01``."""
        return cls(schema, "date", f"CAST({time_col} AS date)", sorted_by)


@dataclass(frozen=True)
class Snapshot:
    """A table version: its partition folders under ``data`` and its commit metadata (``notes``)."""

    version: int = 0
    folders: list[str] = field(default_factory=list)
    notes: dict[str, Any] = field(default_factory=dict)


class AffectedPartitions(NamedTuple):
    """The existing table partitions affected by a batch, and the batch's in-memory size in bytes."""

    partitions: set[str]
    size: int


class Table:
    """A table handle that sees the snapshot that was current when it was opened, plus its own commits.

    With ``keep_versions``, it expires its own older versions on commit and deletes its own folders that only
    they referenced. Pre-existing files are never deleted; :meth:`unused_folders` lists the unreferenced data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: Layout,
        keep_versions: int | None = None,
    ):
        self.spark = spark
        self.path = str(path)
        self.layout = layout
        self._keep_versions = keep_versions
        self._schema = StructType.fromDDL(layout.schema)
        self._versions = Folder(spark, f"{path}/versions")
        published_versions = [
            int(name.removesuffix(".json"))
            for name in self._versions.names()
            if name.endswith(".json")
        ]
        self.current = self.snapshot(max(published_versions, default=0))
        self._own_writes: dict[str, OwnedPath] = {}
        self._own_versions: list[tuple[OwnedPath, set[str]]] = []

    @property
    def exists(self) -> bool:
        """Whether any version has been published."""
        return self.current.version > 0

    @property
    def is_empty(self) -> bool:
        """Whether the table has no rows, based on metadata only."""
        return not self.current.folders

    @property
    def partitions(self) -> set[str]:
        """The values of all non-empty partitions."""
        return {_parse_partition_value(folder) for folder in self.current.folders}

    def note(self, name: str, default: Any = None) -> Any:
        """Return the most recently committed value of the metadata key ``name``."""
        return self.current.notes.get(name, default)

    def snapshot(self, version: int) -> Snapshot:
        """Load a published snapshot. Version 0 is the empty state before the table was created."""
        return (
            Snapshot(
                **json.loads(
                    self._versions.read_text(_format_version_filename(version))
                )
            )
            if version
            else Snapshot()
        )

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing files in the others."""
        selected_partitions = self.partitions if partitions is None else set(partitions)
        return self.read_folders(
            folder
            for folder in self.current.folders
            if _parse_partition_value(folder) in selected_partitions
        )

    def read_folders(self, folders: Iterable[str]) -> DataFrame:
        """Read the given data folders, as listed in a snapshot."""
        return self._scan(folders, self._schema)

    def read_partitioned(self, partition_type: str) -> DataFrame:
        """Read the table including its partition column, so that filters on it prune partitions."""
        schema = StructType.fromDDL(
            f"{self.layout.schema}, {self.layout.partition_name} {partition_type}"
        )
        # Partition discovery must allow for the write ID folder between the base path and the partition folders.
        options = {
            "basePath": f"{self.path}/data",
            "ignoreInvalidPartitionPaths": "true",
        }
        return self._scan(self.current.folders, schema, **options)

    def read_matching(self, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Read a superset of the rows whose key appears in ``keys_df``. The keys must determine the partition."""
        if self.is_empty:
            return self.read()
        partitions, key_bytes = self.reach_of(keys_df.select(*keys))
        return prefilter_by_keys(self.read(partitions), keys_df, keys, key_bytes)

    def widened(self, column_ddl: str) -> "Table":
        """Return a handle that stages and reads files with an extra column, which other handles ignore."""
        extended_table = copy(self)
        extended_table._schema = StructType.fromDDL(
            f"{self.layout.schema}, {column_ddl}"
        )
        return extended_table

    def folders_outside(self, partitions: Iterable[str]) -> list[str]:
        """Return the current snapshot's folders, excluding those in ``partitions``."""
        partitions = set(partitions)
        return [
            folder
            for folder in self.current.folders
            if _parse_partition_value(folder) not in partitions
        ]

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the existing partitions that ``rows`` belong to."""
        if self.is_empty or not self.layout.partition_sql:
            return self.partitions
        partitions_df = (
            rows.select(self._partition()).distinct().selectExpr("string(`partition`)")
        )
        return self.partitions & {row[0] for row in partitions_df.collect()}

    def covers(self, rows: DataFrame) -> Column:
        """Return a non-null predicate that is true for ``rows`` belonging to an existing partition."""
        ((_, dtype),) = rows.select(self._partition()).dtypes
        partition_values = [
            lit(partition).try_cast(dtype) for partition in sorted(self.partitions)
        ]
        return coalesce(self._partition().isin(partition_values), lit(False))

    def reach_of(self, rows: DataFrame) -> AffectedPartitions:
        """Like :meth:`partitions_of`, but also estimate the in-memory size of ``rows`` in the same pass."""
        sizes_df = rows.groupBy(self._partition()).agg(
            expr(f"{memory_size_sql(rows)} AS size")
        )
        sizes = dict(sizes_df.selectExpr("string(`partition`)", "size").collect())
        return AffectedPartitions(
            self.partitions.intersection(sizes), sum(sizes.values())
        )

    def create_if_absent(self) -> None:
        """Publish an empty first version if the table does not exist."""
        if not self.exists:
            self.commit()

    def commit(
        self,
        rows: DataFrame | None = None,
        replacing: Iterable[str] = (),
        **metadata: Any,
    ) -> None:
        """Atomically drop the partitions in ``replacing``, append ``rows`` and record ``metadata``."""
        staged_folders = [] if rows is None else self.stage(rows)
        self.publish(self.folders_outside(replacing) + staged_folders, **metadata)

    def overwrite(self, rows: DataFrame | None, **metadata: Any) -> None:
        """Atomically replace all rows."""
        self.commit(rows, self.partitions, **metadata)

    @scratch_scope()
    def merge(
        self,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        **metadata: Any,
    ) -> None:
        """Rewrite the partitions affected by ``rows``, applying ``merge_fn`` to the union of existing and new rows."""
        if self.layout.partition_sql and not self.is_empty:
            rows = materialize(rows)
        affected_partitions = self.partitions_of(rows)
        self.commit(
            merge_fn(self.read(affected_partitions).unionByName(rows.to(self._schema))),
            affected_partitions,
            **metadata,
        )

    def accumulate(
        self,
        rows: DataFrame,
        compact_fn: Callable[[DataFrame], DataFrame] | None = None,
        **metadata: Any,
    ) -> None:
        """Append a small batch to an unpartitioned table with tiered compaction; readers must also apply ``compact_fn``.

        Whenever a generation reaches ``FOLD_AT`` folders, they are compacted into one folder of the next
        generation. Both the folder count and write amplification therefore grow only logarithmically.
        """
        folders = self.current.folders + self.stage(rows)
        generations = (self.note("generations", []) + [0] * len(folders))[
            : len(folders)
        ]
        while generations[-FOLD_AT:] == generations[-1:] * FOLD_AT != []:
            generation_df = self.read_folders(folders[-FOLD_AT:])
            folders[-FOLD_AT:] = compacted_folders = self.stage(
                compact_fn(generation_df) if compact_fn else generation_df
            )
            generations[-FOLD_AT:] = [generations[-1] + 1] * len(compacted_folders)
        self.publish(folders, generations=generations, **metadata)

    def stage(self, rows: DataFrame, along: str | None = None) -> list[str]:
        """Write rows without committing them, and return the staged folders.

        The rebalance hint lets Spark split a large partition across tasks and coalesce
        a small one into a single file. For materialized input, ``along`` can name the column that its
        files are ordered by; then only rows not co-located with the rest of their partition are shuffled.
        """
        partition_col = self.layout.partition_name
        write_id = uuid.uuid4().hex
        path = f"{self.path}/data/{write_id}"
        with use_small_splits(rows.sparkSession):
            sorted_df = self._balanced(
                rows.to(self._schema), along
            ).sortWithinPartitions(partition_col, *self.layout.sorted_by)
            sorted_df.write.options(**COMPACT_PARQUET_OPTIONS).partitionBy(
                partition_col
            ).parquet(path)
        target = OwnedPath(self.spark, path)
        if self._keep_versions:
            self._own_writes[write_id] = target
        return [
            f"{write_id}/{entry}"
            for entry in target.names()
            if entry.startswith(f"{partition_col}=")
        ]

    def publish(self, folders: list[str], **metadata: Any) -> None:
        """Publish ``folders`` as the next version. Raises FileExistsError if another writer already published that version."""
        snapshot = Snapshot(
            self.current.version + 1, folders, {**self.current.notes, **metadata}
        )
        self._versions.publish_text(
            _format_version_filename(snapshot.version), json.dumps(vars(snapshot))
        )
        self.current = snapshot
        if self._keep_versions:
            self._expire_own_history()

    def unused_versions(self, pinned_version: int = 0) -> list[str]:
        """Return the manifest paths of all versions except the current one and ``pinned_version``."""
        retained_files = {
            _format_version_filename(self.current.version),
            _format_version_filename(pinned_version),
        }
        return [
            f"{self._versions.path}/{name}"
            for name in self._versions.names()
            if name not in retained_files
        ]

    def unused_folders(self, pinned_version: int = 0) -> list[str]:
        """Return the data folders not referenced by the current version or ``pinned_version``."""
        data_path = f"{self.path}/data"
        all_folders = [
            f"{write_id}/{entry}"
            for write_id in Folder(self.spark, data_path).names()
            for entry in Folder(self.spark, f"{data_path}/{write_id}").names()
            if entry != "_SUCCESS"
        ]
        unused = set(all_folders).difference(
            self.current.folders, self.snapshot(pinned_version).folders
        )
        return [f"{data_path}/{folder}" for folder in sorted(unused)]

    def _balanced(self, rows: DataFrame, along: str | None) -> DataFrame:
        partition_col = self.layout.partition_name
        partition_sql = self.layout.partition_sql
        if along:
            return (
                repartition_for_write(rows, partition_sql, along)
                if partition_sql
                else rows
            ).withColumn(partition_col, self._partition())
        with_partition_df = rows.withColumn(partition_col, self._partition())
        return (
            with_partition_df.hint("rebalance", partition_col)
            if partition_sql
            else with_partition_df.hint("rebalance")
        )

    def _expire_own_history(self) -> None:
        manifest = OwnedPath(
            self.spark,
            f"{self._versions.path}/{_format_version_filename(self.current.version)}",
        )
        self._own_versions.append(
            (manifest, {folder.partition("/")[0] for folder in self.current.folders})
        )
        if len(self._own_versions) > self._keep_versions:
            oldest_manifest, _ = self._own_versions.pop(0)
            oldest_manifest.remove()
        for write_id in set(self._own_writes).difference(
            *(write_ids for _, write_ids in self._own_versions)
        ):
            self._own_writes.pop(write_id).remove()

    def _scan(
        self, folders: Iterable[str], schema: StructType, **options: str
    ) -> DataFrame:
        paths = [f"{self.path}/data/{folder}" for folder in sorted(folders)]
        if not paths:
            return self.spark.range(0).select().to(schema).limit(0)
        return self.spark.read.schema(schema).options(**options).parquet(*paths)

    def _partition(self) -> Column:
        """Return the partition expression in its native type; casting a date to a string for every row is too expensive."""
        return expr(self.layout.partition_sql or "'all'").alias("partition")


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


def _format_version_filename(version: int) -> str:
    return f"{version:010d}.json"
