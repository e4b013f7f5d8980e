"""Materialize intermediate results in shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from heatledger.sources.files import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Parquet options for full feeds and tables. The v2 writer uses delta encoding, which suits increasing integers,
# and small row groups keep even highly compressed files splittable across tasks.
COMPACT_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.block.size": str(8 * 2**20),
}

_scoped_temp_folders: ContextVar[list[TemporaryFolder]] = ContextVar("made_in_scope")


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder under the checkpoint directory. It is removed when its scope exits or, if unscoped, when Spark does."""
    folder = TemporaryFolder(spark, _get_checkpoint_root(spark))
    _scoped_temp_folders.get([]).append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove scratch folders created in this context on exit. Use for jobs or batches that write their results to tables."""
    folders: list[TemporaryFolder] = []
    token = _scoped_temp_folders.set(folders)
    try:
        yield
    finally:
        _scoped_temp_folders.reset(token)
        for folder in folders:
            folder.remove()


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Compute ``rows`` once, write them to scratch storage with Parquet ``options`` and read them back.

    Unlike caching, this survives executor loss, and downstream steps get
    column pruning, filter pushdown and an accurate size estimate from Parquet.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="heatledger-"))
    return sc.getCheckpointDir()
