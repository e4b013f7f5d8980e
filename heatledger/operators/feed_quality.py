"""Pre-load data quality checks on a feed's contents, rejected records and arrival patterns."""

from collections.abc import Sequence
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct

from heatledger.functions import parsing
from heatledger.functions.clock import DAY, HOUR, SECOND, micros_between
from heatledger.functions.columns import with_columns_no_inline, alias_expressions
from heatledger.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    filter_valid_records,
    classify_records,
)
from heatledger.scale.quantiles import quantile, rank_values
from heatledger.scale.scratch import materialize
from heatledger.scale.series import Series
from heatledger.scale.skew import join_lookup, sample_for_sizing
from heatledger.scale.tasks import aggregate_high_cardinality, get_rows_per_task
from heatledger.schemas import MAX_NAME_LENGTH, READING_COLUMNS, READING_KEY
from heatledger.sources.exports import explode_exports


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile each string column: nulls, empty strings, null markers, distinct count, maximum length and mode."""
    profiles = []
    for column in columns:
        column_filter = f"FILTER (WHERE column_name = {column!r})"
        profiles.append(f"""struct(
            {column!r} AS column_name,
            coalesce(sum(if(value IS NULL, n, 0)) {column_filter}, 0) AS nulls,
            coalesce(sum(if(value = '', n, 0)) {column_filter}, 0) AS empties,
            coalesce(sum(if(is_mark, n, 0)) {column_filter}, 0) AS marks,
            count(value) {column_filter} AS distinct_values,
            max(length(value)) {column_filter} AS max_length,
            (min(if(value IS NULL, NULL, struct(-n, value))) {column_filter}).value AS top_value,
            max(if(value IS NULL, NULL, n)) {column_filter} AS top_count)""")
    value_counts = _value_counts(df, columns).withColumn(
        "is_mark", parsing.is_null_marker("value")
    )
    # Finding the top string per group would make Spark sort all values by column name. A global aggregate avoids the sort.
    return value_counts.selectExpr(
        f"array({', '.join(profiles)}) AS profiles"
    ).selectExpr("inline(profiles)")


def _value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact count ``n`` per ``column_name`` and ``value``; estimates only select the aggregation strategy."""
    keys = ["column_name", "value"]
    aggregates = {"n": "count(*)"}
    cardinalities = df.select(
        *[approx_count_distinct(column, 0.1) for column in columns]
    ).first()
    high_cardinality_columns = [
        column
        for column, cardinality in zip(columns, cardinalities)
        if cardinality > get_rows_per_task(df.sparkSession)
    ]
    counts = (
        [
            aggregate_high_cardinality(
                df.unpivot([], high_cardinality_columns, *keys), keys, aggregates
            )
        ]
        if high_cardinality_columns
        else []
    )
    if low_cardinality_columns := [
        column for column in columns if column not in high_cardinality_columns
    ]:
        counts.append(
            df.unpivot([], low_cardinality_columns, *keys)
            .groupBy(*keys)
            .agg(*alias_expressions(**aggregates))
        )
    return reduce(lambda left, right: left.union(right), counts)


def find_duplicate_conflicts(
    records: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the (device, timestamp) keys whose valid records have conflicting temperatures or locations."""
    temp_counts = (
        filter_valid_records(records, rules)
        .groupBy(*READING_KEY, "temp")
        .agg(
            *alias_expressions(
                copies="count(*)",
                seq_no="min(seq_no)",
                indoor="any(location = 'In')",
                outdoor="any(location = 'Out')",
            )
        )
    )
    key_stats = temp_counts.groupBy(*READING_KEY).agg(
        *alias_expressions(
            copies="sum(copies)",
            distinct_temps="count(*)",
            temp_min="min(temp)",
            temp_max="max(temp)",
            kept_temp="min_by(temp, seq_no)",
            in_and_out="coalesce(any(indoor) AND any(outdoor), false)",
        )
    )
    return key_stats.filter("distinct_temps > 1 OR in_and_out")


def compute_limit_sensitivity(
    records: DataFrame,
    lows: Sequence[int],
    highs: Sequence[int],
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the cleaning outcome for each pair of temperature limits with a single shuffle of the feed."""
    aggregates, outcomes = {"copies": "count(*)"}, []
    for index, (low, high) in enumerate(product(lows, highs)):
        in_range = f"temp >= {low} AND temp <= {high}"
        count_column = f"passing_{index}"
        temp_column = f"kept_{index}"
        aggregates |= {
            count_column: f"count_if({in_range})",
            temp_column: f"min_by(temp, if({in_range}, seq_no, NULL))",
        }
        outcomes.append(f"""struct(
            {low} AS low_limit,
            {high} AS high_limit,
            coalesce(sum(copies - {count_column}), 0) AS outlier_rows,
            coalesce(sum({count_column}), 0) - count({temp_column}) AS duplicate_rows,
            count({temp_column}) AS valid_rows,
            avg({temp_column}) AS temp_mean)""")
    complete_df, sample_df = (
        classify_records(df, rules).filter("defect IS DISTINCT FROM 'missing'")
        for df in (records, sample_for_sizing(records))
    )
    key_stats = aggregate_high_cardinality(
        complete_df, READING_KEY, aggregates, sample_df
    )
    return key_stats.selectExpr(f"array({', '.join(outcomes)}) AS outcomes").selectExpr(
        "inline(outcomes)"
    )


def compute_arrival_delays(
    records: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return delay statistics and out-of-order counts for valid records, grouped by arrival day."""
    named_records = records.filter(parsing.parse_name("device_id").isNotNull())
    arrival_series = Series.of(named_records, ["device_id"], "seq_no").transform(
        lambda df: filter_valid_records(df, rules)
    )
    delays = arrival_series.with_neighbours("noted_date").select(
        *alias_expressions(
            received_day="date(received_at)",
            delay=micros_between("noted_date", "received_at"),
            overtaken="noted_date < previous.noted_date",
        )
    )
    ranked_df = rank_values(
        delays, ["received_day"], "delay", out_of_order="count_if(overtaken)"
    )
    return ranked_df.groupBy("received_day").agg(
        *alias_expressions(
            readings="sum(weight)",
            early="sum(if(delay < 0, weight, 0))",
            within_hour=f"sum(if(delay >= 0 AND delay <= {HOUR}, weight, 0))",
            within_day=f"sum(if(delay > {HOUR} AND delay <= {DAY}, weight, 0))",
            later=f"sum(if(delay > {DAY}, weight, 0))",
            median_delay=quantile("delay", 0.5) / SECOND,
            out_of_order="sum(out_of_order)",
        )
    )


def reconcile(
    records: DataFrame, readings: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return daily counts of feed-only, table-only, mismatched and identical readings.

    A single aggregation deduplicates both sides and matches them by key.
    """
    loadable_df = filter_valid_records(records, rules).filter(
        f"length(device_id) <= {MAX_NAME_LENGTH}"
    )
    combined_df = loadable_df.select("seq_no", *READING_COLUMNS).unionByName(
        readings.select("id", *READING_COLUMNS), allowMissingColumns=True
    )
    comparison_df = combined_df.groupBy(*READING_KEY).agg(
        *alias_expressions(
            feed_temp="min_by(temp, seq_no)",
            stored_temp="min_by(temp, id)",
            same_location="min_by(location = 'In', seq_no) <=> min_by(location = 'In', id)",
        )
    )
    return comparison_df.groupBy(*alias_expressions(day="date(noted_date)")).agg(
        *alias_expressions(
            only_feed="count_if(stored_temp IS NULL)",
            only_stored="count_if(feed_temp IS NULL)",
            temp_differs="count_if(feed_temp != stored_temp)",
            location_differs="count_if(feed_temp = stored_temp AND NOT same_location)",
            identical="count_if(feed_temp = stored_temp AND same_location)",
        )
    )


def audit_exports(files: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Report each export file's missing columns, record counts and any earlier file it duplicates (``copy_of``).

    Files are compared by their SHA-256 digest.
    """
    hashed_files = with_columns_no_inline(
        files.select("file_id", "content"),
        digest="unhex(sha2(nullif(content, ''), 256))",
    )
    records = classify_records(explode_exports(hashed_files), rules)
    file_stats = materialize(
        records.groupBy("file_id", "digest", "absent_columns").agg(
            *alias_expressions(
                records="count_if(record_no > 0)",
                malformed_records="count_if(malformed)",
                acceptable_records="count_if(record_no > 0 AND defect IS NULL)",
            )
        )
    )
    duplicate_digests = (
        file_stats.groupBy("digest")
        .agg(*alias_expressions(original="min(file_id)", copies="count(*)"))
        .filter("copies > 1")
    )
    copy_of = "if(original < file_id, original, NULL) AS copy_of"
    return join_lookup(
        file_stats, duplicate_digests, ["digest"], row_counts="copies"
    ).selectExpr(
        "file_id",
        "absent_columns",
        "records",
        "malformed_records",
        "acceptable_records",
        copy_of,
    )
