"""Classify readings as indoor or outdoor.

Three signals are combined. A logistic regression across all devices gives a prior
from each device's temperature profile, since outdoor sensors fluctuate more. The
device's own location labels quickly outweigh that prior. If a device has both
labels, as rooms with two probes do, the reading's temperature distinguishes them.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from heatledger.functions.clock import time_of_day_angle, timestamp_ntz_literal
from heatledger.functions.columns import alias_expressions, with_columns
from heatledger.models.linear import clamp, fit_logistic_regression
from heatledger.scale.scratch import materialize
from heatledger.scale.skew import join_lookup

# Minimum number of labelled readings per probe before the temperature likelihood is used.
_MIN_PROBE_READINGS = 10


def infer_locations(readings: DataFrame, cutoff: str) -> DataFrame:
    """Train on the labelled readings before ``cutoff`` and predict the location of all other readings."""
    labelled_df = readings.withColumn(
        "taught",
        when(col("noted_date") < timestamp_ntz_literal(cutoff), col("location")),
    )
    profiles = materialize(_build_device_profiles(labelled_df))

    # Each device has the same total training weight, split proportionally between its location labels.
    training_df = profiles.selectExpr(
        "*", "stack(2, true, out_readings, false, in_readings) AS (outdoor, given)"
    )
    sample_weight = "given / (in_readings + out_readings)"
    model_probability = fit_logistic_regression(
        training_df.filter("given > 0"),
        ["swing", "spread", "level"],
        "outdoor",
        sample_weight,
        0.001,
    )

    prior = clamp("by_behaviour", 0.001, 0.999)
    has_both_probes = f"least(in_readings, out_readings) >= {_MIN_PROBE_READINGS}"
    likelihood_ratio = f"if({has_both_probes}, {_student_t_density_sql('in')} / {_student_t_density_sql('out')}, 1)"
    probability = f"1 / (1 + (in_readings + 1 - {prior}) / (out_readings + {prior}) * {likelihood_ratio})"
    if not all(profiles.selectExpr("sum(in_readings)", "sum(out_readings)").first()):
        probability = "by_behaviour"

    features_df = join_lookup(
        labelled_df.filter("taught IS NULL"),
        profiles.withColumn("by_behaviour", model_probability),
        ["device_id"],
    )
    scored_df = features_df.select(
        "id", *alias_expressions(known_location="location", out_probability=probability)
    )
    return with_columns(
        scored_df, predicted_location="if(out_probability >= 0.5, 'Out', 'In')"
    )


def _build_device_profiles(df: DataFrame) -> DataFrame:
    probe_aggregates = {
        f"{location.lower()}_{metric}": f"{aggregate}(if(taught = '{location}', temp, NULL))"
        for location in ("In", "Out")
        for metric, aggregate in (
            ("readings", "count"),
            ("mean", "avg"),
            ("stddev", "stddev_pop"),
        )
    }
    return (
        df.withColumn("x", time_of_day_angle("noted_date"))
        .groupBy("device_id")
        .agg(
            *alias_expressions(
                level="avg(temp)",
                spread="stddev_pop(temp)",
                swing="2 * hypot(covar_pop(temp, cos(x)), covar_pop(temp, sin(x)))",
                **probe_aggregates,
            )
        )
    )


def _student_t_density_sql(probe: str) -> str:
    """Return SQL for a probe's likelihood of ``temp``, using Student's t (4 degrees of freedom) for robustness to spikes."""
    scale = f"greatest({probe}_stddev, 0.5)"
    return f"(pow(1 + pow((temp - {probe}_mean) / {scale}, 2) / 4, -2.5) / {scale})"
