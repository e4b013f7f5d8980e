"""Shared ingestion step: split incoming records into valid and quarantined rows, and compute load metrics."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from heatledger.functions.columns import alias_expressions, with_columns
from heatledger.jobs.store import Store
from heatledger.operators.cleaning import (
    DEFAULT_RULES,
    OUTCOME_COUNTS,
    CleaningRules,
    classify_records,
    nullify_invalid_keys,
    deduplicate_readings,
    with_yield_percentage,
)
from heatledger.scale.numbering import number_rows
from heatledger.scale.scratch import COMPACT_PARQUET_OPTIONS, materialize
from heatledger.scale.tasks import use_small_splits
from heatledger.schemas import MAX_NAME_LENGTH, READING_COLUMNS, TEMPERATURE_READINGS
from heatledger.sources.snapshots import Layout, Table

# Filter on the output of classify_and_deduplicate: valid rows whose device name is within the length limit.
STORABLE_CONDITION = f"defect IS NULL AND length(device_id) <= {MAX_NAME_LENGTH}"
_QUARANTINE_CONDITION = (
    f"malformed_text IS NOT NULL OR length(device_id) > {MAX_NAME_LENGTH}"
)

# Aggregates over the output of classify_and_deduplicate. Malformed records count as a separate outcome.
LOAD_METRICS = {
    **OUTCOME_COUNTS,
    "malformed_rows": "count_if(defect = 'malformed')",
    "unfit_rows": f"count_if({_QUARANTINE_CONDITION})",
}

_QUARANTINE_LAYOUT = Layout(
    "reason string, position string, copies bigint, device_id string, noted_date timestamp_ntz, temp double, "
    "location string, malformed_text string"
)
_REPORT_LAYOUT = Layout(
    "raw_rows bigint, missing_rows bigint, outlier_rows bigint, duplicate_rows bigint, valid_rows bigint, "
    "yield_pct double, malformed_rows bigint"
)
_LEDGER_LAYOUT = Layout(
    f"record_no bigint, outcome string, {TEMPERATURE_READINGS}",
    sorted_by=("record_no",),
)
_OPTIONAL_COLUMNS = {"source_no": "bigint", "malformed_text": "string"}


def get_quarantine_table(store: Store, name: str = "set_aside") -> Table:
    """Return the quarantine table, which holds malformed records and valid rows whose device name is too long."""
    return store.table(name, _QUARANTINE_LAYOUT)


def get_report_table(store: Store) -> Table:
    """Return the cleaning report table for the store's initial load."""
    return store.table("cleaning_report", _REPORT_LAYOUT)


def get_ledger_table(store: Store) -> Table:
    """Return the audit table of per-record outcomes, populated only if the initial load enabled the ledger."""
    return store.table("ledger", _LEDGER_LAYOUT)


def classify_and_deduplicate(
    records: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Classify and deduplicate records in one scan and one shuffle, preserving record counts.

    Each output row is the first record of a group, with its ``defect`` and the group
    size in ``copies``. There is one group per valid reading key, one per malformed
    record, one for all records with missing values, and one for all outliers.
    """
    classified_df = with_columns(
        _parse_and_classify(records, rules),
        malformed_at="if(malformed_text IS NULL, NULL, string(seq_no))",
    )
    return deduplicate_readings(
        classified_df,
        keys=("noted_date", "device_id", "defect", "malformed_text", "malformed_at"),
    )


def materialize_deduplicated(
    records: DataFrame, rules: CleaningRules = DEFAULT_RULES, condition: str = "true"
) -> DataFrame:
    """Materialize the rows of :func:`classify_and_deduplicate` that match ``condition``."""
    with use_small_splits(records.sparkSession):
        return materialize(
            classify_and_deduplicate(records, rules).filter(condition),
            **COMPACT_PARQUET_OPTIONS,
        )


def select_quarantine_rows(deduped_df: DataFrame) -> DataFrame:
    """Select the rows to quarantine from the output of :func:`classify_and_deduplicate`."""
    return with_columns(
        deduped_df.filter(_QUARANTINE_CONDITION),
        reason="if(malformed_text IS NULL, 'long name', 'malformed')",
        position=(
            "string(origin)" if "origin" in deduped_df.columns else "string(seq_no)"
        ),
    )


def build_cleaning_report(spark: SparkSession, metrics: Mapping[str, int]) -> DataFrame:
    """Build the single-row cleaning report from the computed ``LOAD_METRICS``."""
    return with_yield_percentage(
        spark.sql("SELECT 1").select(
            *alias_expressions(**{name: f"{count}L" for name, count in metrics.items()})
        )
    )


def build_ledger(
    records: DataFrame, deduped_df: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Build the audit ledger: each record's number, ``outcome`` and stored row, if any.

    ``deduped_df`` is the output of :func:`classify_and_deduplicate` for ``records``, with ids assigned.
    """
    stored_exprs = {
        name: f"if({STORABLE_CONDITION}, {name}, NULL)"
        for name in ("id", *READING_COLUMNS)
    }
    valid_df = deduped_df.filter("defect IS NULL").select(
        "seq_no",
        *alias_expressions(
            outcome=f"if({STORABLE_CONDITION}, 'stored', 'long_name')", **stored_exprs
        ),
    )
    rejected_df = (
        _parse_and_classify(records, rules)
        .join(valid_df.select("seq_no"), "seq_no", "left_anti")
        .select("seq_no", *alias_expressions(outcome="coalesce(defect, 'duplicate')"))
    )
    return number_rows(
        valid_df.unionByName(rejected_df, allowMissingColumns=True),
        ["seq_no"],
        "record_no",
    ).rows.drop("seq_no")


def _parse_and_classify(records: DataFrame, rules: CleaningRules) -> DataFrame:
    missing_cols = {
        name: f"CAST(NULL AS {data_type})"
        for name, data_type in _OPTIONAL_COLUMNS.items()
        if name not in records.columns
    }
    # Only quarantined rows need to keep their source position.
    origin_exprs = (
        {"origin": f"if({_QUARANTINE_CONDITION}, origin, NULL)"}
        if "origin" in records.columns
        else {}
    )
    aligned_df = with_columns(records, **missing_cols).select(
        "seq_no", *READING_COLUMNS, *_OPTIONAL_COLUMNS, *origin_exprs
    )
    classified_df = with_columns(
        classify_records(aligned_df, rules),
        defect="if(malformed_text IS NULL, defect, 'malformed')",
        **origin_exprs,
    )
    return nullify_invalid_keys(classified_df)
