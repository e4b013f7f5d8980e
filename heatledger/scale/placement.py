"""Co-locate rows by table partition, shuffling only those that are not already clustered."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from heatledger.functions.columns import alias_expressions, with_columns
from heatledger.scale.skew import get_max_group_rows

# This fraction of a table partition's rows justifies a separate file, however small the partition is.
_FILE_SHARE = 0.25


def repartition_for_write(
    df: DataFrame, partition_expr: str, order_col: str
) -> DataFrame:
    """Repartition ``df`` so that each table partition spans few tasks. It is scanned three times, so materialize it first.

    If input files ordered by ``order_col`` already hold much of a partition contiguously,
    as a feed does for each day, that range is not shuffled. All other rows are rebalanced.
    Routing depends only on a row's own values, so each row takes exactly one branch regardless of file splits.
    """
    tagged_df = with_columns(df, destination=partition_expr)
    ranges_df = _compute_destination_ranges(tagged_df, order_col)
    ranges_arrow = ranges_df.toArrow()
    if len(ranges_arrow) == 0:
        return tagged_df.hint("rebalance", "destination").drop("destination")
    collected_ranges_df = df.sparkSession.createDataFrame(
        ranges_arrow, ranges_df.schema
    )
    joined_df = tagged_df.join(broadcast(collected_ranges_df), "destination", "left")
    is_clustered = (
        f"coalesce({order_col} >= stretch_start AND {order_col} <= stretch_end, false)"
    )
    rebalanced_df = (
        joined_df.filter(f"NOT {is_clustered}")
        .select(*tagged_df.columns)
        .hint("rebalance", "destination")
    )
    return (
        joined_df.filter(is_clustered)
        .select(*df.columns)
        .union(rebalanced_df.select(*df.columns))
    )


def _compute_destination_ranges(tagged_df: DataFrame, order_col: str) -> DataFrame:
    """Return at most one row per destination: the range of its large per-task chunks, unless small chunks outnumber them within it."""
    chunks_df = (
        tagged_df.selectExpr("destination", order_col, "spark_partition_id() AS task")
        .groupBy("destination", "task")
        .agg(
            *alias_expressions(
                size="count(*)", lowest=f"min({order_col})", highest=f"max({order_col})"
            )
        )
    )
    destination_window = "OVER (PARTITION BY destination)"
    size_threshold = f"least({get_max_group_rows(tagged_df.sparkSession)}, sum(size) {destination_window} * {_FILE_SHARE})"
    with_bounds_df = with_columns(
        with_columns(chunks_df, large=f"size >= {size_threshold}"),
        stretch_start=f"min(if(large, lowest, NULL)) {destination_window}",
        stretch_end=f"max(if(large, highest, NULL)) {destination_window}",
    )
    overlapping_df = with_bounds_df.filter(
        "highest >= stretch_start AND lowest <= stretch_end"
    )
    candidate_ranges_df = overlapping_df.groupBy(
        "destination", "stretch_start", "stretch_end"
    ).agg(*alias_expressions(worthwhile="count_if(large) >= count_if(NOT large)"))
    return candidate_ranges_df.filter("worthwhile").drop("worthwhile")
