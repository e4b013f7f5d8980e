"""Detect skewed keys and mitigate data skew in joins."""

import math
import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from heatledger.functions.columns import alias_expressions
from heatledger.scale.scratch import materialize

GROUP_ROWS_SETTING = "spark.heatledger.maxGroupRows"
DEFAULT_GROUP_ROWS = 100_000

# Skewed groups are split into buckets this many times smaller than the row limit,
# so that an uneven split rarely leaves an oversized bucket.
HEADROOM = 4

# Expected number of sampled rows for a group at the limit, which gives about 5% estimation error.
_SAMPLE_ROWS_AT_LIMIT = 400

_MAX_BROADCAST_SKEWED_KEYS = 20_000


class SkewedKeys(NamedTuple):
    """Keys with more than ``limit`` rows, with their row counts (``crowd_rows``) and any extra aggregates."""

    groups: DataFrame
    limit: int


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the row count up to which a group is never split across tasks."""
    return max(
        int(spark.conf.get(GROUP_ROWS_SETTING, str(DEFAULT_GROUP_ROWS))), HEADROOM
    )


def find_skewed_keys(df: DataFrame, keys: Sequence[str]) -> SkewedKeys | None:
    """Return the skewed keys in ``df``, or None if there are none."""
    return find_skewed_keys_in_sample(sample_for_sizing(df), keys)


def sample_for_sizing(df: DataFrame) -> DataFrame:
    """Return a random sample just large enough to detect skewed keys.

    Exact counts per key would cost as much as the shuffle they are meant to balance, so sizes are estimated,
    as in Spark's range partitioning. The estimates only affect partitioning, never results.
    """
    return df.sample(_get_sample_fraction(df.sparkSession), seed=0)


def estimate_row_count(sample: DataFrame) -> int:
    """Estimate the source row count from the output of :func:`sample_for_sizing`."""
    return round(sample.count() / _get_sample_fraction(sample.sparkSession))


def find_skewed_keys_in_sample(
    sample: DataFrame, keys: Sequence[str], limit: int | None = None, **aggregates: str
) -> SkewedKeys | None:
    """Find skewed keys in the output of :func:`sample_for_sizing` and compute extra ``aggregates`` for each."""
    spark = sample.sparkSession
    key_counts_df = sample.groupBy(*keys).agg(
        *alias_expressions(
            crowd_rows=f"ceil(count(*) / {_get_sample_fraction(spark)}D)", **aggregates
        )
    )
    return _select_skewed_keys(key_counts_df, limit or get_max_group_rows(spark))


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    row_counts: str | None = None,
    table_bytes: int | None = None,
) -> DataFrame:
    """Join a large ``df`` to a ``lookup_df`` with few rows per key; ``how`` must be left or inner.

    The lookup table is broadcast if its measured size is within the session's broadcast
    threshold. Otherwise both sides are shuffled: rows with skewed keys are salted with
    a row hash, and the matching lookup rows are replicated for each salt value.
    Both inputs are scanned twice, so materialize expensive ones first. To scan ``df`` only once,
    set ``row_counts`` to a lookup column that holds its row count per key. To scan
    ``lookup_df`` only once, pass its size (see :func:`memory_size_sql`) as ``table_bytes``.
    """
    keys = list(keys)
    if _fits_broadcast(lookup_df, table_bytes):
        return df.join(broadcast(lookup_df), keys, how)
    if row_counts:
        skewed_keys = _select_skewed_keys(
            lookup_df.select(*keys, *alias_expressions(crowd_rows=row_counts)),
            get_max_group_rows(df.sparkSession),
        )
    else:
        skewed_keys = find_skewed_keys(df, keys)
    if skewed_keys is None:
        return df.join(lookup_df, keys, how)

    num_salts = f"coalesce(ceil(crowd_rows * {HEADROOM} / {skewed_keys.limit}), 1)"
    row_hash = f"xxhash64({', '.join(df.columns)})"
    has_null_key = " OR ".join(f"{key} IS NULL" for key in keys)
    salted_df = df.join(skewed_keys.groups, keys, "left").selectExpr(
        *df.columns,
        f"if({has_null_key}, {row_hash}, pmod({row_hash}, {num_salts})) AS salt",
    )
    replicated_df = lookup_df.join(skewed_keys.groups, keys, "left").selectExpr(
        *lookup_df.columns, f"explode(sequence(0, {num_salts} - 1)) AS salt"
    )
    return salted_df.join(replicated_df, [*keys, "salt"], how).drop("salt")


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], key_bytes: int | None = None
) -> DataFrame:
    """Semi-join ``df`` to ``keys_df`` if the keys can be broadcast; otherwise return ``df`` unfiltered.

    This avoids shuffling a large table when joining it to a small batch.
    The size of the keys is computed with :func:`memory_size_sql` unless ``key_bytes`` is given.
    """
    keys_df = keys_df.select(*keys)
    return (
        df.join(broadcast(keys_df), list(keys), "left_semi")
        if _fits_broadcast(keys_df, key_bytes)
        else df
    )


def memory_size_sql(df: DataFrame) -> str:
    """Return a SQL aggregate estimating in-memory size in bytes. Variable-width columns are measured as strings."""
    variable_width_cols = [
        name
        for name, dtype in df.dtypes
        if dtype.startswith(("string", "binary", "struct", "array", "map"))
    ]
    lengths = [
        f"coalesce(octet_length(string({name})), 0)" for name in variable_width_cols
    ]
    row_size = " + ".join([str(16 * len(df.columns)), *lengths])
    return f"coalesce(sum({row_size}), 0)"


def _get_sample_fraction(spark: SparkSession) -> float:
    return min(_SAMPLE_ROWS_AT_LIMIT / get_max_group_rows(spark), 1.0)


def _select_skewed_keys(key_counts_df: DataFrame, limit: int) -> SkewedKeys | None:
    """Materialize the keys whose ``crowd_rows`` exceeds the limit, with a broadcast hint if there are few.

    The limit scales with the square root of the total skewed row count. This keeps both
    rows per bucket and buckets per group around a few million for ten trillion rows.
    """
    spark = key_counts_df.sparkSession
    skewed_df = key_counts_df.filter(f"crowd_rows > {limit}")
    collected_keys = skewed_df.limit(_MAX_BROADCAST_SKEWED_KEYS + 1).toArrow()
    if len(collected_keys) == 0:
        return None
    if len(collected_keys) <= _MAX_BROADCAST_SKEWED_KEYS:
        groups_df = broadcast(spark.createDataFrame(collected_keys, skewed_df.schema))
        total_rows = sum(collected_keys["crowd_rows"].to_pylist())
    else:
        groups_df = materialize(skewed_df)
        total_rows = groups_df.agg(F.sum("crowd_rows")).first()[0]
    scaled_limit = HEADROOM * math.isqrt(total_rows)
    if scaled_limit > max(limit, DEFAULT_GROUP_ROWS):
        return SkewedKeys(
            groups_df.filter(f"crowd_rows > {scaled_limit}"), scaled_limit
        )
    return SkewedKeys(groups_df, limit)


def _fits_broadcast(df: DataFrame, size_bytes: int | None) -> bool:
    if size_bytes is None:
        size_bytes = df.selectExpr(memory_size_sql(df)).first()[0]
    return size_bytes <= get_conf_bytes(
        df.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )


def get_conf_bytes(spark: SparkSession, key: str, default: str | None = None) -> int:
    """Return a size-valued Spark config, such as ``10m``, in bytes."""
    value = (
        (spark.conf.get(key, default) if default else spark.conf.get(key))
        .strip()
        .lower()
    )
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", value).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)
