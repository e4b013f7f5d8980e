"""Cleaning rules that parse, validate and deduplicate raw records into readings.

A *record* has the string columns ``device_id``, ``noted_date``, ``temp`` and
``location``, and a unique ``seq_no`` of any sortable type that gives the input
order. The first rule that a record fails determines its outcome:

1. *missing*: it has no device name, no valid timestamp or no numeric temperature;
2. *outlier*: its temperature is outside the valid range;
3. *duplicate*: an earlier *valid* record, one that passes the first two
   rules, has the same device and timestamp.

All other records are *clean*. Deduplication runs last so that an invalid record never
displaces a valid one. An invalid location is set to null without rejecting the record.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from heatledger.functions import parsing
from heatledger.functions.columns import (
    with_columns_no_inline,
    alias_expressions,
    with_columns,
)
from heatledger.scale.scratch import materialize
from heatledger.scale.skew import join_lookup
from heatledger.scale.tasks import aggregate_high_cardinality
from heatledger.schemas import READING_COLUMNS, READING_KEY

# These aggregates expect one row per key and ``defect``, with the record count in ``copies``.
OUTCOME_COUNTS = {
    "raw_rows": "coalesce(sum(copies), 0)",
    "missing_rows": "coalesce(sum(copies) FILTER (WHERE defect = 'missing'), 0)",
    "outlier_rows": "coalesce(sum(copies) FILTER (WHERE defect = 'outlier'), 0)",
    "duplicate_rows": "coalesce(sum(copies - 1) FILTER (WHERE defect IS NULL), 0)",
    "valid_rows": "count_if(defect IS NULL)",
}


@dataclass(frozen=True)
class CleaningRules:
    """The inclusive range of valid temperatures in °C, and the accepted date formats."""

    low: float = 0.0
    high: float = 80.0
    date_formats: tuple[str, ...] = (parsing.FEED_DATE_FORMAT,)


DEFAULT_RULES = CleaningRules()


def classify_records(
    records: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Parse the four fields and add ``defect``: missing, outlier, or null for a valid record."""
    parsed_df = with_columns_no_inline(
        records,
        device_id=parsing.parse_name("device_id"),
        noted_date=parsing.parse_time("noted_date", rules.date_formats),
        temp=parsing.parse_number("temp"),
    )
    defect = f"""CASE
        WHEN device_id IS NULL OR noted_date IS NULL OR temp IS NULL THEN 'missing'
        WHEN temp < double('{rules.low}') OR temp > double('{rules.high}') THEN 'outlier' END"""
    return with_columns(
        parsed_df, location=parsing.parse_location("location"), defect=defect
    )


def filter_valid_records(
    records: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the parsed records that pass the missing-value and outlier checks, including duplicates."""
    return classify_records(records, rules).filter("defect IS NULL").drop("defect")


def deduplicate_readings(
    df: DataFrame,
    order_by: str = "seq_no",
    keys: Sequence[str] = READING_KEY,
    stored: bool = False,
) -> DataFrame:
    """Return the parsed reading with the lowest ``order_by`` value per key, and the number of ``copies``.

    Uses an aggregate rather than a window, so partial aggregation reduces a heavily
    duplicated message to one row per task before the shuffle. Set ``stored`` if the
    input is cheap to rescan; it is then measured to choose the number of tasks.
    """
    value_columns = [
        order_by,
        *[name for name in df.columns if name not in (*keys, order_by)],
    ]
    if isinstance(df.schema[order_by].dataType, NumericType):
        # Fixed-width aggregation buffers let Spark use hash aggregation instead of sort aggregation.
        first_exprs = {
            name: f"min_by({name}, {order_by})" for name in value_columns
        } | {order_by: f"min({order_by})"}
        first_exprs["location"] = (
            f"decode(min_by(location = 'In', {order_by}), true, 'In', false, 'Out')"
        )
    else:
        first_exprs = {
            name: f"min(struct({', '.join(value_columns)})).{name}"
            for name in value_columns
        }
    aggregates = {
        "copies": "count(*)",
        **{name: first_exprs[name] for name in value_columns},
    }
    deduplicated_df = (
        aggregate_high_cardinality(df, keys, aggregates)
        if stored
        else df.groupBy(*keys).agg(*alias_expressions(**aggregates))
    )
    return deduplicated_df.select(*df.columns, "copies")


def clean(records: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Return the valid, deduplicated readings with their ``seq_no``."""
    return deduplicate_readings(
        filter_valid_records(records, rules).select("seq_no", *READING_COLUMNS)
    ).drop("copies")


def nullify_invalid_keys(classified_df: DataFrame) -> DataFrame:
    """Set the key of invalid rows to null, so that grouping by key and defect yields one group per defect type."""
    return with_columns(
        classified_df,
        **{key: f"if(defect IS NULL, {key}, NULL)" for key in READING_KEY},
    )


def with_yield_percentage(counts: DataFrame) -> DataFrame:
    """Add ``yield_pct``, the percentage of records retained, to a row of ``OUTCOME_COUNTS``."""
    percentage = "try_divide(CAST(valid_rows AS decimal(16,0)) * 100, CAST(raw_rows AS decimal(16,0)))"
    return with_columns(counts, yield_pct=f"double(bround({percentage}, 1))")


def summarise_cleaning(
    records: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row with the record count per outcome and the percentage retained (null for empty input)."""
    key_counts = (
        nullify_invalid_keys(classify_records(records, rules))
        .groupBy("defect", *READING_KEY)
        .agg(*alias_expressions(copies="count(*)"))
    )
    return with_yield_percentage(key_counts.agg(*alias_expressions(**OUTCOME_COUNTS)))


def summarise_cleaning_by_device(
    records: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the cleaning report per device; records without a name are grouped under a null ``device_id``."""
    key_counts = (
        classify_records(records, rules)
        .groupBy("defect", *READING_KEY)
        .agg(
            *alias_expressions(
                copies="count(*)", unlocated="min_by(location IS NULL, seq_no)"
            )
        )
    )
    aggregates = alias_expressions(
        **OUTCOME_COUNTS, unlocated_rows="count_if(defect IS NULL AND unlocated)"
    )
    return with_columns(
        key_counts.groupBy("device_id").agg(*aggregates),
        yield_pct="valid_rows * 100 / raw_rows",
    )


def get_rejected_records(
    records: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return every record that cleaning rejects, with its raw values.

    ``reason`` is its outcome and ``bad_field`` is the feed's column name for the first
    invalid field. For a duplicate, ``kept_seq_no`` identifies the record that was retained.
    """
    raw_struct = (
        "struct(device_id AS room_id, noted_date, temp, location AS out_in) AS received"
    )
    classified_df = classify_records(
        records.selectExpr("seq_no", *READING_COLUMNS, raw_struct), rules
    )
    key_counts = (
        nullify_invalid_keys(classified_df)
        .groupBy(*READING_KEY)
        .agg(*alias_expressions(kept_seq_no="min(seq_no)", copies="count(*)"))
    )
    duplicate_keys = materialize(key_counts.filter("copies > 1"))
    bad_field = """CASE
        WHEN device_id IS NULL THEN 'room_id'
        WHEN noted_date IS NULL THEN 'noted_date'
        WHEN defect IS NOT NULL THEN 'temp' END AS bad_field"""
    labelled_df = nullify_invalid_keys(
        classified_df.selectExpr(
            "seq_no", "received", "defect", *READING_KEY, bad_field
        )
    )
    return (
        join_lookup(labelled_df, duplicate_keys, READING_KEY, row_counts="copies")
        .filter("defect IS NOT NULL OR seq_no != kept_seq_no")
        .selectExpr(
            "seq_no",
            "received.*",
            "coalesce(defect, 'duplicate') AS reason",
            "bad_field",
            "kept_seq_no",
        )
    )


def parse_leniently(
    records: DataFrame, formats: Sequence[str] = parsing.KNOWN_DATE_FORMATS
) -> DataFrame:
    """Parse all records without dropping any; ``format_no`` is the 1-based index of the first match in ``formats``."""
    parse_attempts = {
        f"time_{index}": parsing.parse_time("noted_date", [date_format])
        for index, date_format in enumerate(formats)
    }
    when_clauses = " ".join(
        f"WHEN {column} IS NOT NULL THEN {format_no}"
        for format_no, column in enumerate(parse_attempts, 1)
    )
    return with_columns_no_inline(records, **parse_attempts).select(
        "seq_no",
        *alias_expressions(
            device_id=parsing.parse_name("device_id"),
            noted_date=f"coalesce({', '.join(parse_attempts)})",
            format_no=f"CASE {when_clauses} END",
            temp=parsing.parse_number("temp"),
            location=parsing.parse_location("location"),
        ),
    )
