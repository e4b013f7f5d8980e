"""Size partitions so that the row count per task stays bounded as the input grows."""

import math
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from heatledger.functions.columns import alias_expressions
from heatledger.scale.skew import (
    get_conf_bytes,
    find_skewed_keys_in_sample,
    get_max_group_rows,
    estimate_row_count,
    sample_for_sizing,
)
from heatledger.session import settings

SPLIT_BYTES_SETTING = "spark.heatledger.maxSplitBytes"
DEFAULT_SPLIT_BYTES = "16m"

# Target task size, as a multiple of the maximum unsplit group size.
_GROUPS_PER_TASK = 10


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows for a sort or aggregation task."""
    return _GROUPS_PER_TASK * get_max_group_rows(spark)


def compute_num_tasks(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks needed for ``row_count`` rows, with at least one per core."""
    return max(
        math.ceil(row_count / get_rows_per_task(spark)),
        spark.sparkContext.defaultParallelism,
    )


def repartition_by_key(df: DataFrame, keys: Sequence[str], row_count: int) -> DataFrame:
    """Repartition by key into enough partitions for the estimated ``row_count``, unless it fits in one task."""
    spark = df.sparkSession
    return (
        df.repartition(compute_num_tasks(spark, row_count), *keys)
        if row_count > get_rows_per_task(spark)
        else df
    )


def aggregate_high_cardinality(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, str],
    sample: DataFrame | None = None,
) -> DataFrame:
    """Group and aggregate by keys that are nearly unique.

    Map-side aggregation on such keys saves nothing and buffers a task's entire input, so rows are repartitioned first.
    Only the few skewed keys are aggregated map-side. The input is scanned up to three times;
    pass ``sample`` if there is a cheaper way to get the equivalent of :func:`sample_for_sizing`.
    """
    sample = (
        (sample_for_sizing(df) if sample is None else sample).select(*keys).persist()
    )
    try:
        row_count = estimate_row_count(sample)
        skewed_keys = find_skewed_keys_in_sample(sample, keys)
    finally:
        sample.unpersist()

    def aggregate(subset_df: DataFrame) -> DataFrame:
        return subset_df.groupBy(*keys).agg(*alias_expressions(**aggregates))

    if skewed_keys is None:
        return aggregate(repartition_by_key(df, keys, row_count))
    skewed_keys_df = skewed_keys.groups.select(
        *alias_expressions(**{f"crowd_{key}": key for key in keys})
    )
    join_condition = expr(" AND ".join(f"{key} <=> crowd_{key}" for key in keys))
    skewed_df, non_skewed_df = (
        df.join(skewed_keys_df, join_condition, how)
        for how in ("left_semi", "left_anti")
    )
    return aggregate(repartition_by_key(non_skewed_df, keys, row_count)).union(
        aggregate(skewed_df)
    )


def use_small_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap the input split size, for jobs that sort or aggregate map-side.

    Readings are about twenty times larger in memory than in a compressed file.
    """
    conf_key = "spark.sql.files.maxPartitionBytes"
    split_bytes = min(
        get_conf_bytes(spark, conf_key),
        get_conf_bytes(spark, SPLIT_BYTES_SETTING, DEFAULT_SPLIT_BYTES),
    )
    return settings(spark, {conf_key: str(split_bytes)})
