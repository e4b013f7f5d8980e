"""Helpers for collecting stage metrics from Spark's status store."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class StageMetrics(NamedTuple):
    """A stage's task count, shuffle read and write records, shuffle write bytes and output bytes."""

    tasks: int
    rows_received: int
    rows_sent: int
    bytes_sent: int
    bytes_written: int


@contextmanager
def recorded_stages(spark: SparkSession) -> Iterator[list[StageMetrics]]:
    """Yield a list that is populated on exit with metrics for the stages run inside the ``with`` block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    for stage_id in {
        sid
        for job_id in tracker.getJobIdsForGroup(job_group)
        for sid in tracker.getJobInfo(job_id).stageIds
    }:
        if tracker.getStageInfo(stage_id):
            attempt = status_store.lastStageAttempt(stage_id)
            shuffle_metrics = (
                attempt.shuffleReadRecords(),
                attempt.shuffleWriteRecords(),
                attempt.shuffleWriteBytes(),
            )
            stages.append(
                StageMetrics(
                    attempt.numTasks(), *shuffle_metrics, attempt.outputBytes()
                )
            )


def peak_mean_rows_per_task(stages: list[StageMetrics]) -> float:
    """Return the highest per-stage mean of shuffle records read per task."""
    return max(stage.rows_received / stage.tasks for stage in stages if stage.tasks)
