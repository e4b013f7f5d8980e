"""Separate each device's baseline temperature from daily weather effects.

The model is ``daily mean = device baseline + day effect``, fitted by least squares.
Given the day effects, each baseline is a simple average, so the baselines can be
eliminated. This leaves one equation per calendar day, regardless of the device count.
Spark aggregates the equations in one pass and the conjugate gradient method solves
them. Starting from zero yields the minimum-norm solution, in which the effects
average zero within each connected component of days.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from heatledger.functions.columns import alias_expressions
from heatledger.operators.summaries import compute_daily_means
from heatledger.scale.scratch import materialize

# The fit has converged when no day's mean residual exceeds this many degrees.
_TOLERANCE = 1e-12
_DEVICES_PER_PRODUCT = 2_000


def weather_adjusted_means(
    readings: DataFrame, max_local_days: int = 1_500
) -> DataFrame:
    """Return each device's number of ``days``, unadjusted ``plain_mean`` and fitted baseline ``adjusted_mean``.

    The day-by-day matrix is collected to the driver for up to ``max_local_days`` days; otherwise it stays distributed.
    """
    daily_means = materialize(
        compute_daily_means(readings).select(
            "device_id",
            *alias_expressions(
                day="unix_date(day)",
                mean="hundredths / 100",
                departure="(hundredths - avg(hundredths) OVER (PARTITION BY device_id)) / 100",
            ),
        )
    )
    daily_totals = daily_means.groupBy("day").agg(
        *alias_expressions(devices="count(*)", departure="sum(departure)")
    )
    days, device_counts, deviations = (
        column.to_numpy() for column in daily_totals.toArrow().sort_by("day").columns
    )
    overlap_matvec = _make_matvec(
        _compute_overlap_matrix(daily_means), days, local=len(days) <= max_local_days
    )
    day_effects = _solve_conjugate_gradient(
        lambda x: device_counts * x - overlap_matvec(x),
        deviations,
        _TOLERANCE * device_counts,
    )

    return (
        daily_means.join(_build_day_lookup(daily_means, days, day_effects), "day")
        .groupBy("device_id")
        .agg(
            *alias_expressions(
                days="count(*)",
                plain_mean="avg(mean)",
                adjusted_mean="avg(mean - value)",
            )
        )
    )


def _compute_overlap_matrix(daily_means: DataFrame) -> DataFrame:
    """Count the devices reporting on both ``day`` and ``other_day``, weighting each by the inverse of its day count."""
    device_days = (
        daily_means.groupBy("device_id")
        .agg(*alias_expressions(days="collect_list(day)"))
        .select("days")
    )
    partial_overlaps = device_days.mapInArrow(
        _compute_batch_overlaps, "day int, other_day int, weight double"
    )
    return partial_overlaps.groupBy("day", "other_day").agg(
        *alias_expressions(weight="sum(weight)")
    )


def _compute_batch_overlaps(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _DEVICES_PER_PRODUCT):
            device_days = batch["days"].slice(start, _DEVICES_PER_PRODUCT)
            day_counts = device_days.value_lengths().to_numpy()
            days, day_indices = np.unique(
                device_days.flatten().to_numpy(), return_inverse=True
            )
            incidence = np.zeros((len(device_days), len(days)))
            incidence[
                np.repeat(np.arange(len(device_days)), day_counts), day_indices
            ] = 1
            weights = (incidence.T / day_counts) @ incidence
            rows, columns = np.nonzero(weights)
            yield pa.record_batch(
                {
                    "day": days[rows],
                    "other_day": days[columns],
                    "weight": weights[rows, columns],
                }
            )


def _make_matvec(
    overlaps: DataFrame, days: np.ndarray, local: bool
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that multiplies the overlap matrix by a vector with one value per day."""
    if local:
        day, other_day, weight = (
            column.to_numpy() for column in overlaps.toArrow().columns
        )
        matrix = np.zeros((len(days), len(days)))
        matrix[np.searchsorted(days, day), np.searchsorted(days, other_day)] = weight
        return matrix.dot

    matrix_df = materialize(overlaps)

    def matvec(vector: np.ndarray) -> np.ndarray:
        terms = matrix_df.join(_build_day_lookup(matrix_df, days, vector), "day")
        sums = terms.groupBy("other_day").agg(
            *alias_expressions(sum="sum(weight * value)")
        )
        return sums.toArrow().sort_by("other_day")["sum"].to_numpy()

    return matvec


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, tolerance: np.ndarray
) -> np.ndarray:
    """Solve a symmetric positive semi-definite system with the conjugate gradient method."""
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs
    for _ in range(100 * (len(rhs) + 1)):
        if np.all(np.abs(residual) <= tolerance):
            return solution
        product = matvec(direction)
        step = (residual @ residual) / (direction @ product)
        solution = solution + step * direction
        next_residual = residual - step * product
        direction = (
            next_residual
            + (next_residual @ next_residual) / (residual @ residual) * direction
        )
        residual = next_residual
    raise ArithmeticError("The day effects did not converge")


def _build_day_lookup(df: DataFrame, days: np.ndarray, values: np.ndarray) -> DataFrame:
    """Build a lookup table with one ``value`` per calendar ``day``, small enough to broadcast."""
    return broadcast(
        df.sparkSession.createDataFrame(pa.table({"day": days, "value": values}))
    )
