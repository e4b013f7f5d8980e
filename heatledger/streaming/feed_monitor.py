"""Feed monitoring: hourly data quality counts and device sessionization."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatledger.functions.clock import (
    HOUR,
    floor_to_multiple,
    truncate_to_hour,
    micros_between,
    to_micros,
)
from heatledger.functions.columns import alias_expressions, with_columns
from heatledger.functions.parsing import parse_name
from heatledger.jobs.store import Store
from heatledger.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    classify_records,
    nullify_invalid_keys,
)
from heatledger.scale.scratch import materialize
from heatledger.schemas import READING_KEY
from heatledger.sources.snapshots import Layout
from heatledger.streaming.job import StreamJob, is_batch_uncommitted

_COUNT_COLUMNS = ("raw_rows", "missing_rows", "outlier_rows", "valid_rows")
_HOURLY_COUNTS_LAYOUT = Layout(
    ", ".join(
        ["hour_start timestamp_ntz", *[f"{name} bigint" for name in _COUNT_COLUMNS]]
    )
)
_DEDUP_CANDIDATES_LAYOUT = Layout.daily(
    "device_id string, noted_date timestamp_ntz, seq_no bigint, hour_start timestamp_ntz",
    "noted_date",
    READING_KEY,
)
_SESSIONS_LAYOUT = Layout(
    "device_id string, first_received timestamp_ntz, last_received timestamp_ntz, messages bigint"
)


class HourlyCleaningReport(StreamJob):
    """Publishes a cleaning report per arrival hour. Accepts feed records in any order.

    Deduplication spans the whole stream. Each batch's first record per device and event time
    is stored as a candidate in ``claims``, partitioned by day. The lowest ``seq_no`` counts as the valid
    row; if a lower one arrives later, the count moves from the old candidate's hour to the new one's.
    """

    name = "hourly_report"

    def __init__(self, store: Store, rules: CleaningRules = DEFAULT_RULES):
        super().__init__(store)
        self.rules = rules
        self.counts = self.table(_HOURLY_COUNTS_LAYOUT)
        self.claims = self.table(_DEDUP_CANDIDATES_LAYOUT, "claims")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        typed = nullify_invalid_keys(classify_records(batch, self.rules)).withColumn(
            "hour_start", truncate_to_hour("received_at")
        )
        per_hour = typed.groupBy(*READING_KEY, "defect", "hour_start")
        key_counts = materialize(
            per_hour.agg(*alias_expressions(seq_no="min(seq_no)", copies="count(*)"))
        )
        candidates = key_counts.filter("defect IS NULL").select(
            *READING_KEY, "seq_no", "hour_start"
        )
        # Commit the counts first: their deltas are computed against the candidates stored before this batch.
        if is_batch_uncommitted(self.counts, batch_id):
            arrival_counts = key_counts.select(
                "hour_start",
                *alias_expressions(
                    raw_rows="copies",
                    missing_rows="if(defect = 'missing', copies, 0)",
                    outlier_rows="if(defect = 'outlier', copies, 0)",
                ),
            )
            deltas = arrival_counts.unionByName(
                self._moves_of_valid_rows(candidates), allowMissingColumns=True
            )
            self.counts.merge(deltas, _sum_per_hour, batch=batch_id)
        if is_batch_uncommitted(self.claims, batch_id):
            self.claims.commit(candidates, batch=batch_id)

    def read(self) -> DataFrame:
        """Return record counts by cleaning outcome for each arrival hour."""
        duplicates_expr = (
            "raw_rows - missing_rows - outlier_rows - valid_rows AS duplicate_rows"
        )
        return self.counts.read().selectExpr(
            "hour_start",
            "raw_rows",
            "missing_rows",
            "outlier_rows",
            duplicates_expr,
            "valid_rows",
        )

    def _moves_of_valid_rows(self, candidates: DataFrame) -> DataFrame:
        existing = self.claims.read_matching(candidates, READING_KEY).withColumnRenamed(
            "seq_no", "held_seq_no"
        )
        compared = (
            candidates.unionByName(existing, allowMissingColumns=True)
            .groupBy(*READING_KEY)
            .agg(
                *alias_expressions(
                    won="coalesce(min(seq_no) < min(held_seq_no), min(held_seq_no) IS NULL)",
                    new_hour="min_by(hour_start, seq_no)",
                    old_hour="min_by(hour_start, held_seq_no)",
                )
            )
        )
        deltas_expr = "stack(2, new_hour, 1, old_hour, -1) AS (hour_start, valid_rows)"
        return compared.filter("won").selectExpr(deltas_expr).dropna()


class DeviceSessions(StreamJob):
    """Sessionizes each device's messages by arrival time. Accepts feed records in any order.

    Inactivity longer than ``gap`` ends a session. Each batch stores its own partial sessions, and those within
    ``gap`` of each other are merged, so a late message can extend or bridge neighbouring sessions.
    """

    name = "device_sessions"

    def __init__(self, store: Store, gap: int = 6 * HOUR):
        super().__init__(store)
        self.gap = gap
        self.pieces = self.table(_SESSIONS_LAYOUT)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            *alias_expressions(device_id=parse_name("device_id")), "received_at"
        ).dropna()

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if not is_batch_uncommitted(self.pieces, batch_id):
            return
        # A gap-sized bucket cannot span two sessions, so pre-aggregate by bucket to reduce skew before the shuffle.
        buckets = batch.withColumn("at", to_micros("received_at")).groupBy(
            "device_id", floor_to_multiple("at", self.gap)
        )
        agg_exprs = alias_expressions(
            first_received="min(received_at)",
            last_received="max(received_at)",
            messages="count(*)",
        )
        self.pieces.accumulate(
            self._merged(buckets.agg(*agg_exprs)), self._merged, batch=batch_id
        )

    def read(self) -> DataFrame:
        """Return all sessions, including open ones."""
        return self._merged(self.pieces.read())

    def read_closed(self) -> DataFrame:
        """Return the closed sessions, which only an out-of-order message could still extend."""
        max_received_at = (
            self.pieces.read().agg(F.max(to_micros("last_received"))).scalar()
        )
        return self.read().filter(
            to_micros("last_received") + self.gap < max_received_at
        )

    def _merged(self, partial_sessions: DataFrame) -> DataFrame:
        window_spec = "PARTITION BY device_id ORDER BY first_received"
        preceding_rows = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        with_previous_end = with_columns(
            partial_sessions,
            reached=f"max(last_received) OVER ({window_spec} {preceding_rows})",
        )
        with_boundaries = with_previous_end.withColumn(
            "resumes", micros_between("reached", "first_received") > self.gap
        )
        with_session_ids = with_columns(
            with_boundaries, session=f"count_if(resumes) OVER ({window_spec})"
        )
        return (
            with_session_ids.groupBy("device_id", "session")
            .agg(
                *alias_expressions(
                    first_received="min(first_received)",
                    last_received="max(last_received)",
                    messages="sum(messages)",
                )
            )
            .drop("session")
        )


def _sum_per_hour(counts: DataFrame) -> DataFrame:
    return counts.groupBy("hour_start").agg(
        *alias_expressions(
            **{name: f"coalesce(sum({name}), 0)" for name in _COUNT_COLUMNS}
        )
    )
