"""Skew-tolerant window computations over ordered series of any length.

A window partitioned by device sends a high-volume device's entire history to one
task. :meth:`Series.of` therefore estimates series sizes first. Normal series stay
intact; oversized ones are recursively split into contiguous slices until each fits
in a task. Computations run per slice and then correct the slice boundaries using
one or two rows per slice, so results never depend on the split points.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import DataFrame

from heatledger.functions.columns import alias_expressions, with_columns
from heatledger.scale.scratch import materialize
from heatledger.scale.skew import (
    HEADROOM,
    find_skewed_keys_in_sample,
    join_lookup,
    estimate_row_count,
    sample_for_sizing,
)
from heatledger.scale.tasks import repartition_by_key


@dataclass(frozen=True)
class RunningAggregate:
    """A running sum or maximum of ``value`` over the rows at or before a position.

    With ``backwards`` it runs over the rows at or after the position instead.
    """

    function: Literal["sum", "max"]
    value: str
    backwards: bool = False

    def total(self) -> str:
        """Return the SQL expression that aggregates an entire group."""
        return f"{self.function}({self.value})"

    def over(
        self, partition_by: Sequence[str], order_by: Sequence[str], frame: str = ""
    ) -> str:
        """Return the aggregate as a SQL window expression, in descending order if ``backwards`` is set."""
        direction = "DESC" if self.backwards else "ASC"
        return f"{self.total()} {_over_clause(partition_by, [f'{column} {direction}' for column in order_by], frame)}"

    def combine(self, left: str, right: str) -> str:
        """Return SQL that merges two partial aggregates, either of which may be null."""
        if self.function == "max":
            return f"greatest({left}, {right})"
        return f"coalesce({left} + {right}, {left}, {right})"


@dataclass(frozen=True)
class Series:
    """Rows that form one series per ``keys``, ordered by the numeric column ``position``.

    ``cuts`` names the added bucket columns that identify a slice; they sort in
    position order and are 0 where no split was made. ``flooded`` indicates that a
    slice is oversized only because of duplicate positions, so rows must be aggregated
    before the shuffle. ``unplaced`` is the estimated row count used to size the
    repartition, and is reset to 0 once the rows have been repartitioned.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    position: str
    cuts: tuple[str, ...] = ()
    flooded: bool = False
    unplaced: int = 0

    @classmethod
    def of(cls, df: DataFrame, key_cols: Sequence[str], position_col: str) -> "Series":
        """Estimate series sizes from a sample and slice the oversized ones. Keys and position must not be null."""
        sample_df = sample_for_sizing(df.select(*key_cols, position_col)).persist()
        try:
            return cls(
                df,
                tuple(key_cols),
                position_col,
                unplaced=estimate_row_count(sample_df),
            )._sliced_like(sample_df)
        finally:
            sample_df.unpersist()

    @property
    def slice_keys(self) -> list[str]:
        """The columns that identify a slice."""
        return [*self.keys, *self.cuts]

    @property
    def is_cut(self) -> str:
        """A SQL predicate matching rows whose series was split into multiple slices."""
        return f"{self.cuts[0]} > 0" if self.cuts else "false"

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Series":
        """Apply ``func`` to filter rows or add columns, preserving the slices."""
        return replace(self, rows=func(self.rows))

    def split_by(self, column: str) -> "Series":
        """Add ``column`` to the keys so that each of its values, including null, forms a separate series."""
        return replace(self, keys=(*self.keys, column))

    def first_per_position(self, order_col: str, *columns: str) -> "Series":
        """Deduplicate each series by position, keeping ``columns`` from the row with the lowest ``order_col``.

        Unless ``flooded`` is set, this uses a window whose shuffle and sort are reused by subsequent windows.
        """
        dedup_keys = [*self.slice_keys, self.position]
        if self.flooded:
            min_by_exprs = {name: f"min_by({name}, {order_col})" for name in columns}
            deduplicated = self._folded(copies="count(*)", **min_by_exprs)._spread()
        else:
            previous_position = f"lag({self.position}) {_over_clause(self.slice_keys, [self.position, order_col])}"
            is_first = f"{self.position} IS DISTINCT FROM {previous_position}"
            deduplicated = self._spread().transform(
                lambda df: with_columns(df, is_first=is_first).filter("is_first")
            )
        return deduplicated.transform(lambda df: df.select(*dedup_keys, *columns))

    def with_neighbours(self, *columns: str) -> DataFrame:
        """Add ``previous`` and ``next`` structs holding the adjacent rows' position and ``columns``.

        Positions must be unique within a series.
        """
        row_struct = f"struct({', '.join([self.position, *columns])})"
        slice_window = _over_clause(self.slice_keys, [self.position])
        series_window = _over_clause(self.keys, [self.position])
        neighbours_df = with_columns(
            self.rows,
            previous=f"lag({row_struct}) {slice_window}",
            next=f"lead({row_struct}) {slice_window}",
        )
        if not self.cuts:
            return neighbours_df
        is_boundary = f"{self.is_cut} AND (previous IS NULL OR next IS NULL)"
        boundary_df = with_columns(
            neighbours_df.filter(is_boundary),
            previous=f"coalesce(previous, lag({row_struct}) {series_window})",
            next=f"coalesce(next, lead({row_struct}) {series_window})",
        )
        return (
            neighbours_df.filter(f"NOT ({is_boundary})")
            .unionByName(boundary_df)
            .drop(*self.cuts)
        )

    def with_running(self, **aggregates: RunningAggregate) -> DataFrame:
        """Add one column per running aggregate. Rows tied on position share the same window frame."""
        if self.flooded:
            preaggregated = self._folded(
                **{name: agg.total() for name, agg in aggregates.items()}
            )
            join_keys = [*self.keys, self.position]
            running_df = preaggregated.with_running(
                **_rebind_to_subtotals(aggregates)
            ).select(*join_keys, *aggregates)
            return join_lookup(
                self.rows.drop(*self.cuts), materialize(running_df), join_keys
            )

        slice_exprs = {
            name: agg.over(self.slice_keys, [self.position])
            for name, agg in aggregates.items()
        }
        partial_df = with_columns(self.rows, **slice_exprs)
        if not self.cuts:
            return partial_df
        combined_exprs = {
            name: agg.combine(name, f"carried_{name}")
            for name, agg in aggregates.items()
        }
        joined_df = partial_df.join(
            self._carried_into_slices(aggregates), self.slice_keys, "left"
        )
        return (
            with_columns(joined_df, **combined_exprs)
            .select(*partial_df.columns)
            .drop(*self.cuts)
        )

    def runs(self, label_expr: str, max_step: int, **max_exprs: str) -> DataFrame:
        """Return one row per maximal run of equal ``label_expr`` whose adjacent rows are at most ``max_step`` apart.

        The output has the keys, ``label``, the ``first`` and ``last`` position, the ``size``
        in rows, and the maximum of each expression in ``max_exprs``. A row with a null
        label ends the current run and belongs to no run. Positions must be unique.
        """
        single_row_runs_df = self.rows.select(
            *self.slice_keys,
            *alias_expressions(
                label=label_expr,
                first=self.position,
                last=self.position,
                size="1",
                **max_exprs,
            ),
        )
        runs_df = _merge_adjacent_runs(
            single_row_runs_df,
            self.slice_keys,
            max_step,
            list(max_exprs),
            may_continue="true",
        )
        if self.cuts:
            runs_df = materialize(runs_df)
            is_boundary = f"{self.is_cut} AND (opens OR closes)"
            merged_df = _merge_adjacent_runs(
                runs_df.filter(is_boundary),
                self.keys,
                max_step,
                list(max_exprs),
                may_continue="opens",
            )
            runs_df = (
                runs_df.filter(f"NOT ({is_boundary})")
                .drop(*self.cuts)
                .unionByName(merged_df)
            )
        return runs_df.filter("label IS NOT NULL").select(
            *self.keys, "label", "first", "last", "size", *max_exprs
        )

    def _sliced_like(self, sample_df: DataFrame) -> "Series":
        """Split the sample until its slices fit and apply the same splits to the full data, so sizing scans it only once."""
        position_expr = f"double({self.position})"
        stats_exprs = {
            "distinct_share": f"approx_count_distinct({position_expr}, 0.1) / count(*)",
            "lowest": f"min({position_expr})",
            "highest": f"max({position_expr})",
        }
        series = self
        sample_series = replace(self, rows=sample_df)
        row_limit = None
        while skewed_keys := find_skewed_keys_in_sample(
            sample_series.rows, series.slice_keys, row_limit, **stats_exprs
        ):
            row_limit = skewed_keys.limit
            num_buckets = (
                f"ceil(crowd_rows * distinct_share * {HEADROOM} / {row_limit})"
            )
            is_splittable = f"{num_buckets} > 2 AND lowest < highest"
            num_to_split, num_to_aggregate = skewed_keys.groups.selectExpr(
                f"count_if({is_splittable})", f"count_if(NOT ({is_splittable}))"
            ).first()
            series = replace(series, flooded=series.flooded or num_to_aggregate > 0)
            if not num_to_split:
                break
            split_args = (
                skewed_keys.groups.filter(is_splittable),
                f"width_bucket({position_expr}, lowest, highest, {num_buckets}) + 1",
            )
            series = series._cut(*split_args)
            sample_series = sample_series._cut(*split_args)
            sample_series = replace(
                sample_series,
                rows=sample_series.rows.filter(f"{sample_series.cuts[-1]} > 0"),
            )
        return series

    def _cut(self, skewed_keys_df: DataFrame, bucket_expr: str) -> "Series":
        bucket_col = f"cut_{len(self.cuts)}"
        joined_df = self.rows.join(skewed_keys_df, self.slice_keys, "left")
        bucketed_df = joined_df.selectExpr(
            *self.rows.columns, f"coalesce({bucket_expr}, 0) AS {bucket_col}"
        )
        return replace(self, rows=bucketed_df, cuts=(*self.cuts, bucket_col))

    def _spread(self) -> "Series":
        """Repartition by slice to bound task size. Spark's own sizing allows for one sort, not a chain of windows."""
        return replace(
            self,
            rows=repartition_by_key(self.rows, self.slice_keys, self.unplaced),
            unplaced=0,
        )

    def _folded(self, **agg_exprs: str) -> "Series":
        """Aggregate to one row per position, using partial aggregation before the shuffle."""
        aggregated_df = self.rows.groupBy(*self.slice_keys, self.position).agg(
            *alias_expressions(**agg_exprs)
        )
        return replace(self, rows=aggregated_df, flooded=False)

    def _carried_into_slices(
        self, aggregates: Mapping[str, RunningAggregate]
    ) -> DataFrame:
        """Compute ``carried_<name>`` per slice: each aggregate over all preceding slices in its window order."""
        subtotal_exprs = alias_expressions(
            **{name: agg.total() for name, agg in aggregates.items()}
        )
        preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        carryover_exprs = {
            f"carried_{name}": agg.over(self.keys, self.cuts, preceding_frame)
            for name, agg in _rebind_to_subtotals(aggregates).items()
        }
        subtotals_df = (
            self.rows.filter(self.is_cut).groupBy(*self.slice_keys).agg(*subtotal_exprs)
        )
        return subtotals_df.select(
            *self.slice_keys, *alias_expressions(**carryover_exprs)
        )


def _over_clause(
    partition_by: Sequence[str], order_by: Sequence[str], frame: str = ""
) -> str:
    return f"OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {', '.join(order_by)} {frame})"


def _rebind_to_subtotals(
    aggregates: Mapping[str, RunningAggregate],
) -> dict[str, RunningAggregate]:
    """Return a copy of each aggregate that reads from the subtotal column of the same name."""
    return {name: replace(agg, value=name) for name, agg in aggregates.items()}


def _merge_adjacent_runs(
    runs_df: DataFrame,
    partition_by: Sequence[str],
    max_step: int,
    max_cols: Sequence[str],
    may_continue: str,
) -> DataFrame:
    """Merge adjacent runs with the same label; ``opens`` and ``closes`` flag each partition's first and last run.

    Rows with a null label are dropped, except at partition boundaries, where they prevent merging across partitions.
    """
    window = _over_clause(partition_by, ["first"])
    continues_run = f"{may_continue} AND label = lag(label) {window} AND first - lag(last) {window} <= {max_step}"
    flagged_df = with_columns(
        runs_df,
        starts_run=f"if({continues_run}, 0, 1)",
        is_first=f"lag(last) {window} IS NULL",
        is_last=f"lead(first) {window} IS NULL",
    )
    numbered_df = with_columns(
        flagged_df.filter("label IS NOT NULL OR is_first OR is_last"),
        run=f"sum(starts_run) {window}",
    )
    return numbered_df.groupBy(*partition_by, "run").agg(
        *alias_expressions(
            label="max(label)",
            first="min(first)",
            last="max(last)",
            size="sum(size)",
            opens="any(is_first)",
            closes="any(is_last)",
            **{name: f"max({name})" for name in max_cols},
        )
    )
