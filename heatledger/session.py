"""SparkSession setup for the CLI and tests.

The library itself accepts any session: no result depends on the session's time
zone, locale or ANSI mode.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Capturing the Python call site of every column operation slows down query planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# In local mode, fixed overhead that is negligible on a cluster dominates the runtime of small jobs.
LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.buffer.pageSize": "4m",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "2000",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, use the one set by spark-submit."""
    conf = dict(SETTINGS)
    if master:
        conf |= {
            "spark.master": master,
            **(LOCAL_SETTINGS if master.startswith("local") else {}),
        }
    return (
        SparkSession.builder.appName("heatledger")
        .config(map={**conf, **(overrides or {})})
        .getOrCreate()
    )


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in changes}
    try:
        for key, value in changes.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
