"""Bounded-memory approximations of metrics that would need a full shuffle to compute exactly."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from heatledger.functions.columns import alias_expressions, with_columns
from heatledger.functions.parsing import parse_name
from heatledger.operators.cleaning import DEFAULT_RULES, CleaningRules, classify_records
from heatledger.operators.summaries import summarise

# A HyperLogLog sketch of 2^16 registers takes 64 KB and has a standard error of 0.4%.
_SKETCH_BITS = 16

# Cap the number of frequent-item summaries, since they are all merged in a single task.
_MAX_ITEM_SUMMARIES = 10_000


def estimate_cleaning_counts(
    records: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row with exact missing and outlier counts, and approximate duplicate and valid counts."""
    key_sketch = f"hll_sketch_agg(if(defect IS NULL, xxhash64(device_id, noted_date), NULL), {_SKETCH_BITS})"
    valid_estimate = (
        f"least(hll_sketch_estimate({key_sketch}), count_if(defect IS NULL))"
    )
    return classify_records(records, rules).agg(
        *alias_expressions(
            raw_rows="count(*)",
            missing_rows="count_if(defect = 'missing')",
            outlier_rows="count_if(defect = 'outlier')",
            duplicate_estimate=f"count_if(defect IS NULL) - {valid_estimate}",
            valid_estimate=valid_estimate,
        )
    )


def build_daily_device_sketches(readings: DataFrame) -> DataFrame:
    """Return the number of ``readings`` and a mergeable sketch of the reporting ``devices`` for each ``day``."""
    return readings.groupBy(*alias_expressions(day="date(noted_date)")).agg(
        *alias_expressions(
            readings="count(*)",
            devices=f"hll_sketch_agg(xxhash64(device_id), {_SKETCH_BITS})",
        )
    )


def estimate_active_devices(sketches: DataFrame) -> DataFrame:
    """Roll up the daily sketches into reading counts and approximate distinct device counts per day, week and month."""
    periods = "stack(3, 'day', day, 'week', trunc(day, 'week'), 'month', trunc(day, 'month')) AS (grain, period_start)"
    return (
        sketches.selectExpr("readings", "devices", periods)
        .groupBy("grain", "period_start")
        .agg(
            *alias_expressions(
                readings="sum(readings)",
                active_devices="hll_sketch_estimate(hll_union_agg(devices))",
            )
        )
    )


def estimate_daily_quantiles(
    readings: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the 5th, 50th, 95th and 99th percentiles per day and location, each within ``rank_error`` of its rank."""
    percentiles = f"percentile_approx(temp, array(0.05, 0.5, 0.95, 0.99), {round(1 / rank_error)})"
    daily_stats = readings.groupBy(
        *alias_expressions(day="date(noted_date)"), "location"
    ).agg(*alias_expressions(readings="count(*)", bands=percentiles))
    return with_columns(
        daily_stats, p05="bands[0]", p50="bands[1]", p95="bands[2]", p99="bands[3]"
    ).drop("bands")


def find_heavy_hitters(records: DataFrame, one_in_n: int = 500) -> DataFrame:
    """Return the devices that account for at least ``1 / one_in_n`` of the records with a device name.

    The first pass builds a frequent-items summary of ``2 * one_in_n`` names, which has no
    false negatives. The second pass counts each candidate and groups all other names together.
    """
    names = records.select(parse_name("device_id").alias("device_id")).dropna()
    summary = names.coalesce(_MAX_ITEM_SUMMARIES).freqItems(
        ["device_id"], 0.5 / one_in_n
    )
    # Safe to broadcast: the summary holds at most 2 * one_in_n names.
    candidates = broadcast(
        summary.selectExpr("explode(device_id_freqItems) AS candidate")
    )
    counts = (
        names.join(candidates, expr("device_id = candidate"), "left")
        .groupBy("candidate")
        .count()
    )
    device_counts = (
        "collect_list(struct(candidate AS device_id, count AS estimated_rows))"
    )
    return (
        counts.agg(*alias_expressions(senders=device_counts, total_rows="sum(count)"))
        .selectExpr("inline(senders)", "total_rows")
        .filter(f"device_id IS NOT NULL AND estimated_rows * {one_in_n} >= total_rows")
    )


def estimate_hourly_profile(
    readings: DataFrame, one_in_n: int = 10, seed: int = 0
) -> DataFrame:
    """Estimate the hourly view from a sample. Sampling by a hash of the id is deterministic across retries."""
    sample_df = readings.filter(
        f"xxhash64(id, {seed}) < {-(2**63) + 2**64 // one_in_n}"
    )
    return summarise(sample_df, hora="hour(noted_date)").select(
        "hora",
        *alias_expressions(
            sample_rows="readings",
            contagem=f"readings * {one_in_n}",
            temp_media="least(greatest(double(temp_sum) / readings, temp_min), temp_max)",
        ),
    )
