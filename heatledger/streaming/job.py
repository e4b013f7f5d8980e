"""Base class for streaming jobs, with checkpointing in the store and idempotent micro-batch writes."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from heatledger.jobs.store import Store
from heatledger.scale.scratch import scratch_scope
from heatledger.session import settings
from heatledger.sources.snapshots import Layout, Table

KEEP_VERSIONS_SETTING = "spark.heatledger.streamVersionsKept"
DEFAULT_KEEP_VERSIONS = 60


class StreamJob(ABC):
    """A streaming query that writes to a store.

    On restart, Spark replays the unfinished micro-batch. Each table records the batch ID
    with its commit, so the job writes only to tables that have not committed that batch.
    """

    name: ClassVar[str]

    def __init__(self, store: Store):
        self.store = store
        self.checkpoint = f"{store.path}/checkpoints/{self.name}"

    def table(self, layout: Layout, suffix: str | None = None) -> Table:
        """Open the job's main table or an auxiliary one. Only recent versions are retained while the job runs."""
        keep_versions = int(
            self.store.spark.conf.get(KEEP_VERSIONS_SETTING, str(DEFAULT_KEEP_VERSIONS))
        )
        return self.store.table(
            f"{self.name}_{suffix}" if suffix else self.name, layout, keep_versions
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply row-level transformations to the stream before ``foreachBatch``."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the prepared stream. Must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's result for all data processed so far."""

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. Without a ``trigger_interval`` (e.g. ``1 minute``), it stops once caught up."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.prepare(stream)
            .writeStream.foreachBatch(self._apply_adaptively)
            .trigger(**trigger)
        )
        return writer.start(checkpointLocation=self.checkpoint)

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream).awaitTermination()

    @scratch_scope()
    def _apply_adaptively(self, batch: DataFrame, batch_id: int) -> None:
        """Apply a batch with the store's AQE setting. Spark disables AQE for streaming, but the writes are batch jobs."""
        aqe_key = "spark.sql.adaptive.enabled"
        with settings(
            batch.sparkSession, {aqe_key: self.store.spark.conf.get(aqe_key)}
        ):
            self.apply(batch, batch_id)


def is_batch_uncommitted(table: Table, batch_id: int) -> bool:
    """Return whether the table has yet to commit this batch, based on ``batch`` in its commit metadata."""
    last_batch_id = table.note("batch", -1)
    if last_batch_id > batch_id:
        raise RuntimeError(
            f"{table.path} is ahead of the stream, whose checkpoint must have been lost or replaced"
        )
    return last_batch_id < batch_id
