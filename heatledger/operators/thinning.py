"""Deadband filtering: retain readings that show a significant change, plus a periodic heartbeat.

Each reading is compared with the last *retained* one, which window functions cannot
express, so tasks scan their series sequentially. A long series can still be filtered
in parallel, because earlier data only determines which row a slice retains first:

1. Each slice lists its candidate start rows (``openings``), each paired with the
   row that would then be retained last. Nearly all candidates lead to the same
   last row, so a few are enough to describe the slice.
2. A sequential scan of the candidates alone resolves each slice's actual start row.
3. All slices are filtered in parallel from their start rows.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from heatledger.functions.clock import HOUR, from_micros
from heatledger.functions.columns import with_columns
from heatledger.functions.decimals import to_exact_units, degrees_to_units
from heatledger.operators.device_series import build_device_series
from heatledger.scale.scratch import materialize
from heatledger.scale.series import Series


def apply_deadband_filter(
    readings: DataFrame,
    band: float = 0.5,
    heartbeat: int = 6 * HOUR,
    max_openings: int = 256,
) -> DataFrame:
    """Retain readings at least ``band`` degrees from, or ``heartbeat`` after, the last retained reading.

    Each output row includes the ``reason`` it was retained. ``max_openings`` only affects
    performance, trading the size of each candidate scan against the number of iterations.
    """
    rule = _Rule(degrees_to_units(band), heartbeat, max_openings)
    series = build_device_series(readings, "id", "temp").transform(
        lambda rows: rows.withColumn("level", to_exact_units("temp"))
    )

    rows, first_reason = series.rows, "'first'"
    if series.cuts:
        rows = rows.join(
            _find_first_retained_rows(series, rule), series.slice_keys, "left"
        )
        rows = rows.where(f"NOT {series.is_cut} OR at >= first_at")
        first_reason = f"""CASE
            WHEN level_before IS NULL THEN 'first'
            WHEN abs(level - level_before) >= {rule.band} THEN 'change'
            ELSE 'heartbeat' END"""
    is_slice_start = f"row_number() OVER (PARTITION BY {', '.join(series.slice_keys)} ORDER BY at) = 1"
    sorted_rows = (
        with_columns(rows, reason=f"if({is_slice_start}, {first_reason}, NULL)")
        .sortWithinPartitions(*series.slice_keys, "at")
        .select("id", "device_id", "at", "temp", "level", "reason")
    )
    retained_rows = sorted_rows.mapInArrow(
        rule.keep, "id bigint, device_id string, at bigint, temp double, reason string"
    )
    return retained_rows.select(
        "id", "device_id", from_micros("at").alias("noted_date"), "temp", "reason"
    )


def _find_first_retained_rows(series: Series, rule: "_Rule") -> DataFrame:
    """Find each slice's start time (``first_at``) and the previously retained level (``level_before``).

    Slices that retain no rows are omitted. In a slice with near-constant temperature, every
    row is a distinct heartbeat candidate. These candidates are pruned from the scan until
    a heartbeat falls within their slice; the scan is then rerun with them included.
    """
    keys = series.slice_keys
    key_schema = ", ".join(
        ["device_id string", *[f"{cut} bigint" for cut in series.cuts]]
    )
    candidates = materialize(
        series.rows.where(series.is_cut)
        .select(*keys, "at", "level")
        .groupBy(*keys)
        .applyInPandas(
            lambda rows: rule.openings(rows),
            f"{key_schema}, at bigint, level bigint, opens boolean, last_at bigint, last_level bigint, "
            "optional boolean, abridged boolean",
        )
    )
    expanded_slices = candidates.selectExpr(*keys, "true AS in_full").where("false")
    while True:
        slice_starts = materialize(
            with_columns(
                candidates.join(expanded_slices, keys, "left"),
                abridged="abridged AND in_full IS NULL",
            )
            .where("NOT (abridged AND optional)")
            .repartition("device_id")
            .sortWithinPartitions("device_id", "at")
            .mapInPandas(
                lambda batches: rule.walk(batches, keys),
                f"{key_schema}, first_at bigint, level_before bigint, unsure boolean",
            )
        )
        unresolved_slices = slice_starts.where("unsure").selectExpr(
            *keys, "true AS in_full"
        )
        if unresolved_slices.isEmpty():
            return slice_starts.drop("unsure")
        expanded_slices = materialize(expanded_slices.unionByName(unresolved_slices))


@dataclass(frozen=True)
class _Rule:
    """Executor-side deadband logic, operating on integer timestamps and temperature levels."""

    band: int
    heartbeat: int
    max_openings: int

    def keep(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Apply the deadband filter to sorted slices. Each slice's first row must already have a ``reason``."""
        band, heartbeat = self.band, self.heartbeat
        low = high = deadline = 0
        for batch in batches:
            reasons = batch["reason"].to_numpy(zero_copy_only=False).tolist()
            rows = zip(
                batch["at"].to_numpy().tolist(), batch["level"].to_numpy().tolist()
            )
            for index, (timestamp, level) in enumerate(rows):
                if reasons[index] is None:
                    if low < level < high and timestamp < deadline:
                        continue
                    reasons[index] = "heartbeat" if low < level < high else "change"
                low = level - band
                high = level + band
                deadline = timestamp + heartbeat
            reason_array = pa.array(reasons, pa.string())
            yield batch.drop_columns(["level", "reason"]).append_column(
                "reason", reason_array
            ).filter(reason_array.is_valid())

    def openings(self, rows: pd.DataFrame) -> pd.DataFrame:
        """Return a slice's candidate start rows, each with the last retained row it leads to."""
        rows = rows.sort_values("at", ignore_index=True)
        timestamps = rows["at"].to_numpy()
        levels = rows["level"].to_numpy()
        # Once the slice spans two bands or one heartbeat, a row must have been retained regardless of prior state.
        running_range = np.maximum.accumulate(levels) - np.minimum.accumulate(levels)
        within_limits = (running_range < 2 * self.band) & (
            timestamps < timestamps[0] + self.heartbeat
        )
        candidate_count = min(within_limits.sum() + 1, len(rows))
        last_indices = self._last_kept(timestamps, levels)[:candidate_count]
        # Only a new minimum or maximum can be the first change. A heartbeat can fall on any row, but
        # consecutive candidates that lead to the same last row can be represented by the final one.
        is_required = np.diff(running_range[:candidate_count], prepend=-1) > 0
        is_required[-1] = True
        is_included = is_required | (np.diff(last_indices, append=-1) != 0)
        return rows.iloc[:candidate_count].assign(
            opens=np.arange(candidate_count) == 0,
            last_at=timestamps[last_indices],
            last_level=levels[last_indices],
            optional=~is_required,
            abridged=is_included.sum() > self.max_openings,
        )[is_included]

    def walk(
        self, batches: Iterator[pd.DataFrame], keys: list[str]
    ) -> Iterator[pd.DataFrame]:
        """Scan sorted candidates to find the time at or after which each slice retains its first row."""
        device_id = None
        level = 0
        deadline = 0
        start_found = False
        for batch in batches:
            slice_starts = []
            for row in batch.itertuples():
                start_found = start_found and not row.opens
                is_first = row.device_id != device_id
                heartbeat_due = row.at >= deadline
                if start_found or not (
                    is_first or heartbeat_due or abs(row.level - level) >= self.band
                ):
                    continue
                first_at = row.at if is_first else min(row.at, deadline)
                is_unresolved = row.abridged and heartbeat_due and not row.opens
                slice_starts.append(
                    (
                        *[getattr(row, key) for key in keys],
                        first_at,
                        None if is_first else level,
                        is_unresolved,
                    )
                )
                # After an unresolved heartbeat, continue from an estimate to detect later ones in the same scan.
                last_at = (
                    first_at if is_unresolved and row.last_at == row.at else row.last_at
                )
                device_id = row.device_id
                level = row.last_level
                deadline = last_at + self.heartbeat
                start_found = True
            yield pd.DataFrame(
                slice_starts,
                columns=[*keys, "first_at", "level_before", "unsure"],
                dtype=object,
            )

    def _last_kept(self, timestamps: np.ndarray, levels: np.ndarray) -> np.ndarray:
        """For each row, return the index of the slice's last retained row if filtering starts at that row."""
        next_indices = np.searchsorted(timestamps, timestamps + self.heartbeat).tolist()
        for signed_levels in (levels, -levels):
            pending_heap = []
            for index, value in enumerate(signed_levels.tolist()):
                while pending_heap and value - pending_heap[0][0] >= self.band:
                    earlier_index = heapq.heappop(pending_heap)[1]
                    next_indices[earlier_index] = min(
                        next_indices[earlier_index], index
                    )
                heapq.heappush(pending_heap, (value, index))
        last_indices = np.where(
            np.array(next_indices) < len(timestamps),
            next_indices,
            np.arange(len(timestamps)),
        )
        while not np.array_equal(last_indices[last_indices], last_indices):
            last_indices = last_indices[last_indices]
        return last_indices
