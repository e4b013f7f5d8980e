"""DataFrame utilities shared by the corpus operators."""

import uuid

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, expr, struct

from heatledger.scale.scratch import materialize
from heatledger.session import settings

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def digest(value: str) -> str:
    """Return SQL for a 128-bit hash of a string, wide enough to make collisions negligible in any corpus."""
    return f"unhex(left(sha2({value}, 256), 32))"


TEXT_KEY = digest("coalesce(text, '')")


def sql_let(name: str, value: str, body: str) -> str:
    """Return SQL that evaluates ``value`` once and binds it to ``name`` within ``body``.

    A projected column is not enough: Catalyst may inline it into a lambda and re-evaluate it per element.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def checkpoint_and_cleanup(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared checkpoint directory and clean up the upstream shuffle files."""
    with settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(rows)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def collect_at_most(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame to the driver. Raises ValueError instead of truncating if it exceeds ``limit`` rows."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"More than {limit} {description}")
    return collected


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` as a column, replacing columns of the same name."""
    temp_col = _temp_column_name()
    struct_df = rows.withColumn(temp_col, struct_col)
    return struct_df.withColumns(
        {
            field: col(temp_col)[field]
            for field in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def join_on_text_key(docs: DataFrame, results_df: DataFrame) -> tuple[DataFrame, str]:
    """Left join ``results_df`` on ``text_key`` as a struct column; return the joined DataFrame and that column's name.

    The results are checkpointed first so that both sides of the join are plain shuffles. Adaptive query execution
    can then split partitions skewed by duplicate texts, and broadcasts a side only if its measured size is small.
    """
    key_col = _temp_column_name()
    result_col = _temp_column_name()
    results_df = checkpoint_and_cleanup(results_df).select(
        col("text_key").alias(key_col), struct("*").alias(result_col)
    )
    return (
        docs.withColumn(key_col, expr(TEXT_KEY))
        .join(results_df, key_col, "left")
        .drop(key_col),
        result_col,
    )


def pack_columns(docs: DataFrame, *working_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with ``working_cols``."""
    return docs.select(struct("*").alias("row"), *working_cols)


def unpack_columns(rows: DataFrame, *result_cols: str) -> DataFrame:
    """Undo :func:`pack_columns`, keeping ``result_cols`` alongside the original columns."""
    original_cols = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return rows.select(
        *[col("row")[name].alias(name) for name in original_cols], *result_cols
    )


def _temp_column_name() -> str:
    return f"_{uuid.uuid4().hex}"
