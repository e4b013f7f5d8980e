"""Score each reading by its deviation from the expected temperature for its device and timestamp.

The expected value is ``level + sensitivity * weather + daily cycle``. The weather term
is estimated daily from the devices at the same site, falling back to the whole fleet,
so a heat wave is normal whereas a single room heating up is anomalous.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from heatledger.functions.clock import time_of_day_angle, truncate_to_hour
from heatledger.functions.columns import alias_expressions, with_columns
from heatledger.operators.sites import get_device_site_mapping
from heatledger.operators.summaries import compute_daily_means
from heatledger.operators.trends import fit_daily_cycles
from heatledger.scale.scratch import materialize
from heatledger.scale.skew import join_lookup

# With fewer devices than this, the site median is not robust to one faulty device.
_MIN_SITE_DEVICES = 3

# Lower bounds, in degrees, on the standard deviation of a reading and of a daily mean.
_MIN_SPREAD, _MIN_DAY_SPREAD = 0.1, 0.25

# Cap on the probability of repeating the previous hour's value; without it, a permanently stuck sensor would look normal.
_MAX_REPEAT_PROBABILITY = 0.9

_DEVICE_WINDOW = "OVER (PARTITION BY device_id)"


def score_readings(
    readings: DataFrame, devices: DataFrame, threshold: float = 4.0
) -> DataFrame:
    """Return each reading's ``expected_temp`` and its ``anomaly_score`` in per-device standard deviations.

    Above ``threshold``, ``anomaly_kind`` names the highest of three scores: ``deviation`` for the reading's residual,
    ``offset`` for the day's mean residual, which reveals drift and level shifts hidden by the noise in individual
    readings, and ``stuck`` for how unlikely the device is to report a constant value for that long.
    """
    cycles = fit_daily_cycles(readings).select("device_id", "cos_weight", "sin_weight")
    baselines = materialize(
        _estimate_daily_means(readings, devices).join(cycles, "device_id", "left")
    )

    dated_readings = with_columns(readings, day="date(noted_date)")
    angle = time_of_day_angle("noted_date")
    expected_temp = (
        "expected_mean + coalesce(cos_weight * cos(x) + sin_weight * sin(x), 0)"
    )
    daily_stats = (
        join_lookup(dated_readings, baselines, ["device_id", "day"])
        .withColumn("x", angle)
        .groupBy(*baselines.columns)
        .agg(
            *alias_expressions(
                readings="count(*)",
                error=f"avg(abs(temp - ({expected_temp})))",
                bias=f"abs(avg(temp - ({expected_temp})))",
            )
        )
    )
    # Estimate standard deviations from medians across days, assuming normality, so that faulty days do not inflate them.
    daily_stats = with_columns(
        daily_stats,
        spread=f"greatest(median(error) {_DEVICE_WINDOW} * sqrt(pi() / 2), {_MIN_SPREAD})",
        day_spread=f"greatest(median(bias) {_DEVICE_WINDOW} * 1.4826, {_MIN_DAY_SPREAD})",
    )
    # Collect each day's stuck hours (at most 24) into a map, so that a single join supplies all scoring inputs.
    stuck_hours = _score_stuck_hours(readings).filter(
        f"stuck > {threshold / 2} AND hour IS NOT NULL"
    )
    stuck_by_day = stuck_hours.groupBy(
        "device_id", *alias_expressions(day="date(hour)")
    ).agg(
        *alias_expressions(
            stuck="map_from_entries(collect_list(struct(hour(hour), stuck)))"
        )
    )
    daily_stats = materialize(
        daily_stats.join(stuck_by_day, ["device_id", "day"], "left")
    )

    scored = with_columns(
        join_lookup(
            dated_readings, daily_stats, ["device_id", "day"], row_counts="readings"
        ).withColumn("x", angle),
        expected_temp=expected_temp,
        worst=f"""greatest(
            struct(abs(temp - ({expected_temp})) / spread AS score, 'deviation' AS kind),
            struct(bias / sqrt(day_spread * day_spread + spread * spread / readings) AS score, 'offset' AS kind),
            struct(coalesce(try_element_at(stuck, hour(noted_date)), 0) AS score, 'stuck' AS kind))""",
    )
    return scored.select(
        "id",
        "device_id",
        "noted_date",
        "temp",
        "expected_temp",
        *alias_expressions(
            anomaly_score="worst.score",
            is_anomaly=f"worst.score > {threshold}",
            anomaly_kind=f"if(worst.score > {threshold}, worst.kind, NULL)",
        ),
    )


def _score_stuck_hours(readings: DataFrame) -> DataFrame:
    """Compute ``stuck`` per device and hour: the z-score equivalent of the probability of its run of unchanged hours.

    Readings are pre-aggregated, so the window functions process one row per hour regardless of a device's volume.
    """
    ordered_window = "OVER (PARTITION BY device_id ORDER BY hour)"
    hourly_temps = readings.groupBy(
        "device_id", *alias_expressions(hour=truncate_to_hour("noted_date"))
    ).agg(*alias_expressions(only_temp="if(min(temp) = max(temp), min(temp), NULL)"))
    flagged_hours = with_columns(
        hourly_temps,
        repeats=f"coalesce(only_temp = lag(only_temp) {ordered_window}, false)",
    )
    runs = with_columns(
        flagged_hours,
        run=f"count_if(NOT repeats) {ordered_window}",
        chance=f"least((count_if(repeats) {_DEVICE_WINDOW} + 1) / (count(*) {_DEVICE_WINDOW} + 2), {_MAX_REPEAT_PROBABILITY})",
    )
    repeat_count = "count_if(repeats) OVER (PARTITION BY device_id, run)"
    return runs.select(
        "device_id",
        "hour",
        *alias_expressions(
            stuck=f"sqrt(-2 * ln(chance) * greatest({repeat_count} - 1, 0))"
        ),
    )


def _estimate_daily_means(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Estimate ``expected_mean`` for each device and day with readings."""
    daily_means = with_columns(
        compute_daily_means(readings),
        departure=f"hundredths - median(hundredths) {_DEVICE_WINDOW}",
    )
    daily_means = materialize(
        daily_means.join(get_device_site_mapping(devices), "device_id", "left")
    )

    # One row per calendar day, so small enough to broadcast; means rounded to two decimals keep the median buffers small.
    fleet_weather = daily_means.groupBy("day").agg(
        *alias_expressions(fleet_weather="median(departure)")
    )
    site_weather = (
        daily_means.filter("site_id IS NOT NULL")
        .groupBy("site_id", "day")
        .agg(
            *alias_expressions(
                site_weather=f"if(count(*) >= {_MIN_SITE_DEVICES}, median(departure), NULL)"
            )
        )
    )
    with_weather = with_columns(
        join_lookup(daily_means, site_weather, ["site_id", "day"]).join(
            broadcast(fleet_weather), "day"
        ),
        weather="coalesce(site_weather, fleet_weather)",
    )
    # Estimate weather sensitivity from first differences, which are robust to drift and level shifts.
    ordered_window = "OVER (PARTITION BY device_id ORDER BY day)"
    daily_deltas = with_columns(
        with_weather,
        rise=f"departure - lag(departure) {ordered_window}",
        push=f"weather - lag(weather) {ordered_window}",
    )
    # One pseudo-observation (device and weather both rise by a degree) shrinks the sensitivity towards 1 for short histories.
    sum_xy, sum_xx = (
        f"(coalesce(sum({name} * push) {_DEVICE_WINDOW}, 0) + 100 * 100)"
        for name in ("rise", "push")
    )
    with_effect = with_columns(daily_deltas, effect=f"{sum_xy} / {sum_xx} * weather")
    expected_mean = f"(median(hundredths - effect) {_DEVICE_WINDOW} + effect) / 100"
    return with_effect.select(
        "device_id", "day", *alias_expressions(expected_mean=expected_mean)
    )
