"""Predictive maintenance: predict which inspections will find a fault.

Faulty sensors show three symptoms: upward temperature drift, recurring daily
spikes, or a constant value for days. Healthy sensors occasionally show these too,
so each feature is clamped between a minimum threshold and a saturation point.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from heatledger.functions.clock import timestamp_ntz_literal
from heatledger.functions.columns import alias_expressions, with_columns
from heatledger.functions.decimals import mean_hundredths
from heatledger.models.linear import clamp, fit_logistic_regression
from heatledger.operators.summaries import (
    summarise_device_days,
    trailing_days_window_sql,
)
from heatledger.scale.scratch import materialize
from heatledger.scale.skew import join_lookup

# A day is flagged as spiky if its range exceeds the device's median range by this many degrees.
_SPIKE_DEGREES = 3

# Feature name -> (aggregate expression, lookback in days, clamp bounds).
_FEATURES = {
    "rise_yesterday": ("avg(own_rise)", 1, (1, 5)),
    "rise_in_a_week": ("avg(own_rise)", 7, (1, 5)),
    "spiky_days_in_a_week": ("count_if(spiky)", 7, (1, 4)),
    "spiky_days_in_two_weeks": ("count_if(spiky)", 14, (2, 6)),
    "flat_days_in_a_week": ("count_if(flat)", 7, (1, 3)),
    "flat_days_in_two_weeks": ("count_if(flat)", 14, (1, 3)),
    "exposure_to_weather": ("avg(usual_range)", 7, (0, 15)),
}


def predict_faults(
    inspections: DataFrame, readings: DataFrame, cutoff: str
) -> DataFrame:
    """Train on labelled inspections before ``cutoff`` and predict ``fault_probability`` for those at or after it.

    An inspection's features use its device's readings up to the preceding midnight.
    """
    dated_inspections = with_columns(inspections.distinct(), day="date(inspected_at)")
    inspection_days = (
        inspections.selectExpr(
            "device_id", "date(inspected_at) AS day", "true AS visited"
        )
        .dropna()
        .distinct()
    )
    timeline = _compute_daily_fault_features(readings).unionByName(
        inspection_days, allowMissingColumns=True
    )
    window_exprs = {
        name: trailing_days_window_sql(aggregate, days)
        for name, (aggregate, days, _) in _FEATURES.items()
    }
    rolling_features = materialize(
        timeline.select(
            "device_id", "day", "visited", *alias_expressions(**window_exprs)
        ).filter("visited")
    )
    inspection_features = materialize(
        join_lookup(dated_inspections, rolling_features, ["device_id", "day"])
    )

    is_before_cutoff = col("inspected_at") < timestamp_ntz_literal(cutoff)
    examples = inspection_features.filter(is_before_cutoff).filter(
        "fault_found IS NOT NULL"
    )
    features = [clamp(name, *bounds) for name, (_, _, bounds) in _FEATURES.items()]
    probability = fit_logistic_regression(
        examples, features, label="fault_found", weight="1", penalty=0.005
    )
    return inspection_features.filter(~is_before_cutoff).select(
        "inspection_id", "device_id", *alias_expressions(fault_probability=probability)
    )


def _compute_daily_fault_features(readings: DataFrame) -> DataFrame:
    """Compute the temperature rise in degrees relative to the fleet, and the ``spiky`` and ``flat`` flags, per device and day."""
    daily_stats = summarise_device_days(readings).select(
        "device_id",
        "day",
        *alias_expressions(
            hundredths=mean_hundredths("temp_sum", "readings"),
            day_range="temp_max - temp_min",
            flat="temp_max = temp_min AND readings > 1",
        ),
    )
    # A fault can last for weeks, so exclude the last two weeks from the baseline when there is enough history.
    baselines = [
        trailing_days_window_sql("avg(hundredths)", 56, 15),
        trailing_days_window_sql("avg(hundredths)", 14, 8),
    ]
    deviations = with_columns(
        daily_stats,
        rise=f"rint(hundredths - coalesce({', '.join(baselines)}))",
        ranges=f"sort_array({trailing_days_window_sql('collect_list(day_range)', 28, 0)})",
    )
    deviations = materialize(
        with_columns(deviations, usual_range="ranges[int(size(ranges) / 2)]").drop(
            "ranges"
        )
    )
    # One row per calendar day, so small enough to broadcast; rounding to hundredths keeps the median buffer small.
    fleet_rise = deviations.groupBy("day").agg(
        *alias_expressions(fleet_rise="median(rise)")
    )
    return with_columns(
        deviations.join(broadcast(fleet_rise), "day"),
        own_rise="(rise - fleet_rise) / 100",
        spiky=f"day_range > usual_range + {_SPIKE_DEGREES}",
    )
