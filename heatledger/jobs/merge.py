"""Merge an incremental feed into an existing store.

Each job reads only the daily partitions that the feed touches, rewrites only those
with changed rows, and ends in a single commit. All jobs are idempotent.
"""

from datetime import date
from enum import Enum
from typing import NamedTuple

from pyspark.sql import DataFrame

from heatledger.functions.columns import alias_expressions
from heatledger.jobs import intake
from heatledger.jobs.store import Store
from heatledger.operators.cleaning import DEFAULT_RULES, CleaningRules
from heatledger.scale.numbering import number_rows
from heatledger.scale.scratch import scratch_scope
from heatledger.scale.skew import join_lookup
from heatledger.schemas import READING_KEY
from heatledger.session import settings

_VALUE_STRUCT = "struct(temp, location, source_no)"

# Sorting by device name dominates the join's cost. Let AQE use a shuffled hash join when every partition is small.
_SHUFFLED_HASH_JOIN_CONF = {
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"
}


class UpdatePolicy(Enum):
    """Condition under which an incoming row replaces a ``stored`` row with the same device and timestamp."""

    NEVER = "false"
    IF_DIFFERENT = (
        "{stored}.temp != temp OR {stored}.location IS DISTINCT FROM location"
    )
    IF_SENT_EARLIER = "source_no < {stored}.source_no"


class MergeResult(NamedTuple):
    """The number of inserted rows and the daily partitions rewritten to apply updates."""

    rows_added: int
    days_rewritten: set[str]


@scratch_scope()
def append_new(
    records: DataFrame, store: Store, rules: CleaningRules = DEFAULT_RULES
) -> MergeResult:
    """Append valid readings whose key (device and timestamp) is not already in the store."""
    return merge_readings(
        _validate_and_quarantine(records, store, rules), store, UpdatePolicy.NEVER
    )


@scratch_scope()
def upsert(
    records: DataFrame, store: Store, rules: CleaningRules = DEFAULT_RULES
) -> MergeResult:
    """Insert new readings and update the temperature and location of every stored row with a matching key."""
    return merge_readings(
        _validate_and_quarantine(records, store, rules),
        store,
        UpdatePolicy.IF_DIFFERENT,
    )


@scratch_scope()
def reload_period(
    records: DataFrame,
    store: Store,
    first: date,
    last: date,
    rules: CleaningRules = DEFAULT_RULES,
) -> None:
    """Overwrite the partitions from ``first`` to ``last``, inclusive, with the feed's readings for those dates."""
    period_df = _validate_and_quarantine(
        records, store, rules, only=f"date(noted_date) BETWEEN '{first}' AND '{last}'"
    )
    numbered_df, row_count, _ = number_rows(
        period_df, ["seq_no"], "id", after=store.highest_id
    )
    store.commit(
        numbered_df,
        replacing=store.days_between(first, last),
        highest_id=store.highest_id + row_count,
    )


def merge_readings(
    incoming_df: DataFrame, store: Store, update_policy: UpdatePolicy
) -> MergeResult:
    """Merge materialized, storable rows from :func:`intake.classify_and_deduplicate`, assigning new ids in ``seq_no`` order."""
    table = store.readings
    # Rows whose partition does not exist yet are always inserts, so they skip the join.
    partition_exists = table.covers(incoming_df)
    candidates_df = incoming_df.filter(partition_exists)
    new_partitions_df = incoming_df.filter(~partition_exists)
    existing_df = table.read_matching(candidates_df, READING_KEY)
    # Stored keys may have duplicates. The min and max values per key are enough to detect whether any needs an update.
    key_stats_df = existing_df.groupBy(*READING_KEY).agg(
        *alias_expressions(
            held="count(*)",
            lowest=f"min({_VALUE_STRUCT})",
            highest=f"max({_VALUE_STRUCT})",
        )
    )
    update_condition = " OR ".join(
        update_policy.value.format(stored=bound_col)
        for bound_col in ("lowest", "highest")
    )
    pending_changes_df = (
        candidates_df.join(key_stats_df, list(READING_KEY), "left")
        .unionByName(new_partitions_df, allowMissingColumns=True)
        .filter(f"held IS NULL OR {update_condition}")
        .selectExpr(
            "seq_no", *READING_KEY, f"{_VALUE_STRUCT} AS new", "held IS NULL AS is_new"
        )
    )
    with settings(incoming_df.sparkSession, _SHUFFLED_HASH_JOIN_CONF):
        changes_df, insert_count, metrics = number_rows(
            pending_changes_df,
            ["seq_no"],
            "id",
            after=store.highest_id,
            only="is_new",
            corrections="count_if(NOT is_new)",
        )
    inserted_df = changes_df.filter("is_new").select("id", *READING_KEY, "new.*")
    rewritten_df = None

    updates_df = changes_df.filter("NOT is_new").select(*READING_KEY, "new")
    affected_days, affected_bytes = (
        table.reach_of(updates_df) if metrics["corrections"] else (set(), 0)
    )
    if affected_days:
        joined_df = join_lookup(
            table.read(affected_days),
            updates_df,
            READING_KEY,
            table_bytes=affected_bytes,
        )
        is_changed = f"new IS NOT NULL AND ({UpdatePolicy.IF_DIFFERENT.value.format(stored='new')})"
        merged_cols = alias_expressions(
            new=f"coalesce(new, {_VALUE_STRUCT})",
            action=f"if({is_changed}, 'updated', 'unchanged')",
        )
        rewritten_df = joined_df.select("id", *READING_KEY, *merged_cols).select(
            "id", *READING_KEY, "new.*", "action"
        )
    store.commit_labelled(
        inserted_df,
        rewritten_df,
        affected_days,
        highest_id=store.highest_id + insert_count,
    )
    return MergeResult(insert_count, affected_days)


def _validate_and_quarantine(
    records: DataFrame, store: Store, rules: CleaningRules, only: str = "true"
) -> DataFrame:
    """Return storable rows matching the predicate ``only``; quarantine malformed records and rows with over-long names."""
    deduped_df = intake.materialize_deduplicated(
        records, rules, f"malformed_text IS NOT NULL OR {only}"
    )
    intake.get_quarantine_table(store).merge(
        intake.select_quarantine_rows(deduped_df), lambda df: df.distinct()
    )
    return deduped_df.filter(intake.STORABLE_CONDITION)
