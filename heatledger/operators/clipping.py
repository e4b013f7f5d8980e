"""Sigma clipping: compute each device's mean and range after removing its outliers.

Clipping operates on value counts. A sensor with two decimal places has at most
8,001 distinct values regardless of volume, so all its iterations run in one task.
Devices with too many distinct values for one task need one Spark job per iteration.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf

from heatledger.functions.columns import alias_expressions
from heatledger.scale.scratch import materialize
from heatledger.scale.skew import find_skewed_keys, join_lookup

# Added to the clipping threshold so that rounding error does not drop readings from a constant sensor.
_TOLERANCE = 1e-6

_RESULT_TYPES = {
    "readings": "bigint",
    "kept_readings": "bigint",
    "rounds": "int",
    "clipped_mean": "double",
    "kept_min": "double",
    "kept_max": "double",
}


def clipped_means(readings: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Return per-device statistics after clipping values beyond ``sigmas`` standard deviations until convergence."""
    if sigmas < 1:
        raise ValueError(
            "Clipping at less than one standard deviation can remove every reading"
        )
    value_counts = materialize(
        readings.groupBy("device_id", "temp").agg(*alias_expressions(weight="count(*)"))
    )
    skewed_keys = find_skewed_keys(value_counts, ["device_id"])
    if skewed_keys is None:
        return _clip_with_udf(value_counts, sigmas)
    non_skewed_df, skewed_df = (
        value_counts.join(skewed_keys.groups, "device_id", how)
        for how in ("left_anti", "left_semi")
    )
    return _clip_with_udf(non_skewed_df, sigmas).unionByName(
        _clip_distributed(skewed_df, sigmas)
    )


def _clip_with_udf(value_counts: DataFrame, sigmas: float) -> DataFrame:
    @pandas_udf(
        ", ".join(f"{name} {data_type}" for name, data_type in _RESULT_TYPES.items())
    )
    def clip(temps: pd.Series, weights: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [_sigma_clip(*histogram, sigmas) for histogram in zip(temps, weights)],
            columns=list(_RESULT_TYPES),
        )

    histograms = value_counts.groupBy("device_id").agg(
        *alias_expressions(counts="sort_array(collect_list(struct(temp, weight)))")
    )
    return histograms.withColumn(
        "figures", clip("counts.temp", "counts.weight")
    ).select("device_id", "figures.*")


def _sigma_clip(temps: np.ndarray, weights: np.ndarray, sigmas: float) -> tuple:
    total_count, iterations = weights.sum(), 0
    while True:
        retained_count = weights.sum()
        mean = (temps * weights).sum() / retained_count
        deviation = np.abs(temps - mean)
        is_inlier = (
            deviation
            <= sigmas
            * np.sqrt((deviation * deviation * weights).sum() / retained_count)
            + _TOLERANCE
        )
        if is_inlier.all():
            return (
                total_count,
                retained_count,
                iterations,
                mean,
                temps.min(),
                temps.max(),
            )
        temps = temps[is_inlier]
        weights = weights[is_inlier]
        iterations = iterations + 1


def _clip_distributed(value_counts: DataFrame, sigmas: float) -> DataFrame:
    """Clip by narrowing each device's bounds on every iteration; converged devices are unaffected."""
    mean_offset = "sum(weight * (temp - low)) / sum(weight)"
    variance = f"greatest(sum(weight * pow(temp - low, 2)) / sum(weight) - pow({mean_offset}, 2), 0)"
    has_outliers = "kept_min < clipped_mean - reach OR kept_max > clipped_mean + reach"

    initial_aggregates = alias_expressions(
        readings="sum(weight)", rounds="0", low="min(temp)", high="max(temp)"
    )
    bounds = materialize(value_counts.groupBy("device_id").agg(*initial_aggregates))
    while True:
        inliers = join_lookup(value_counts, bounds, ["device_id"]).where(
            "temp BETWEEN low AND high"
        )
        stats = materialize(
            inliers.groupBy(*bounds.columns).agg(
                *alias_expressions(
                    kept_readings="sum(weight)",
                    clipped_mean=f"low + {mean_offset}",
                    reach=f"{sigmas} * sqrt({variance}) + {_TOLERANCE}",
                    kept_min="min(temp)",
                    kept_max="max(temp)",
                )
            )
        )
        if stats.where(has_outliers).isEmpty():
            return stats.select("device_id", *_RESULT_TYPES)
        bounds = stats.select(
            "device_id",
            "readings",
            *alias_expressions(
                rounds=f"rounds + int({has_outliers})",
                low="greatest(kept_min, clipped_mean - reach)",
                high="least(kept_max, clipped_mean + reach)",
            ),
        )
