"""Assign globally ordered row numbers without a single-partition sort."""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, monotonically_increasing_id

from heatledger.functions.columns import alias_expressions, with_columns
from heatledger.scale.scratch import COMPACT_PARQUET_OPTIONS, materialize
from heatledger.scale.tasks import use_small_splits

# monotonically_increasing_id stores the row index in the lower 33 bits and the partition ID in the upper bits.
_ROW_BITS = 33


class NumberedRows(NamedTuple):
    """Materialized rows with a row number column, the count of numbered rows, and the requested sums."""

    rows: DataFrame
    count: int
    sums: dict[str, int]


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    after: int = 0,
    only: str = "true",
    **sum_exprs: str,
) -> NumberedRows:
    """Add ``output_col`` with ``after + 1, after + 2, ...``, ordered by ``order_by``, which must have no ties.

    Rows are range-partitioned, indexed within each partition and materialized to
    keep the indexes stable. Partition offsets are then derived from per-partition counts.
    Rows that fail the ``only`` predicate are kept with a null row number.
    ``sum_exprs`` are additional SQL counts or sums over all rows, computed in the same pass as the partition counts.
    """
    flagged_df = with_columns(df, counted=f"coalesce({only}, false)")
    sorted_df = flagged_df.repartitionByRange(*order_by).sortWithinPartitions(
        desc("counted"), *order_by
    )
    with use_small_splits(df.sparkSession):
        indexed_df = materialize(
            sorted_df.withColumn("place", monotonically_increasing_id()),
            **COMPACT_PARQUET_OPTIONS,
        )
    partition_id_expr = f"int(shiftright(place, {_ROW_BITS}))"

    partition_stats = (
        indexed_df.groupBy(*alias_expressions(part=partition_id_expr))
        .agg(*alias_expressions(size="count_if(counted)", **sum_exprs))
        .collect()
    )
    totals = {
        name: sum(row[name] or 0 for row in partition_stats) for name in sum_exprs
    }
    partition_counts = {row.part: row.size for row in partition_stats}
    offsets = accumulate(
        (
            partition_counts.get(partition_id, 0)
            for partition_id in range(max(partition_counts, default=0))
        ),
        initial=after,
    )
    offset_expr = f"CAST(split('{','.join(map(str, offsets))}', ',') AS array<bigint>)[{partition_id_expr}]"
    row_number_expr = f"if(counted, {offset_expr} + place % {1 << _ROW_BITS} + 1, NULL) AS {output_col}"
    return NumberedRows(
        indexed_df.selectExpr(row_number_expr, *df.columns),
        sum(partition_counts.values()),
        totals,
    )
