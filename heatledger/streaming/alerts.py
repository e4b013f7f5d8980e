"""Streaming overheat alerts with hysteresis to prevent flapping around the threshold."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from heatledger.functions.clock import HOUR, MINUTE, micros_between, to_micros
from heatledger.functions.columns import alias_expressions, with_columns
from heatledger.jobs.store import Store
from heatledger.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    filter_valid_records,
)
from heatledger.operators.device_series import HOT_THRESHOLD
from heatledger.scale.scratch import materialize
from heatledger.schemas import READING_KEY
from heatledger.sources.snapshots import Layout
from heatledger.streaming.job import StreamJob, is_batch_uncommitted

_READING_SCHEMA = (
    "device_id string, noted_date timestamp_ntz, seq_no bigint, temp double"
)
_EVENTS_LAYOUT = Layout(
    "device_id string, noted_date timestamp_ntz, event string, temp double"
)
_LATE_RECORDS_LAYOUT = Layout(
    f"{_READING_SCHEMA}, location string, received_at timestamp_ntz"
)
_MIN_TIME_SENTINEL = -(2**62)


class OverheatAlerts(StreamJob):
    """Raises an alert at ``raise_at`` degrees and clears it at ``clear_at``. Expects feed records in arrival order.

    Only records that arrive within ``max_delay`` of their event time are processed. They are deduplicated
    and buffered until the watermark passes them; arrival times may be out of order by up to
    ``disorder``. A record behind the watermark could contradict alerts that were already emitted,
    so it is written to the ``late`` table instead.
    """

    name = "overheat_alerts"

    def __init__(
        self,
        store: Store,
        raise_at: float = HOT_THRESHOLD,
        clear_at: float = 32.0,
        max_delay: int = HOUR,
        disorder: int = 10 * MINUTE,
        rules: CleaningRules = DEFAULT_RULES,
    ):
        super().__init__(store)
        self.raise_at = raise_at
        self.clear_at = clear_at
        self.rules = rules
        self.max_delay = max_delay
        self.disorder = disorder
        self.events = self.table(_EVENTS_LAYOUT)
        self.late = self.table(_LATE_RECORDS_LAYOUT, "late")
        # Holds the buffered readings, plus the finalized reading that raised each open alert.
        self._state = self.table(Layout(_READING_SCHEMA), "open")

    def prepare(self, stream: DataFrame) -> DataFrame:
        is_on_time = (
            F.abs(micros_between("noted_date", "received_at")) <= self.max_delay
        )
        return filter_valid_records(stream, self.rules).filter(is_on_time)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # Commit the state last so that a replayed batch starts from the same state as the first attempt.
        if not is_batch_uncommitted(self._state, batch_id):
            return
        records = materialize(batch)
        is_late = to_micros("noted_date") < self._final_before
        max_received_at, late_count = records.agg(
            F.max(to_micros("received_at")), count_if(is_late)
        ).first()
        if max_received_at is None:
            return
        watermark = max(
            self._final_before, max_received_at - self.max_delay - self.disorder
        )
        is_final = to_micros("noted_date") < watermark

        state = self._state.read()
        readings = state.unionByName(
            records.filter(~is_late).select(*state.columns)
        ).groupBy(*READING_KEY)
        readings = materialize(
            readings.agg(
                *alias_expressions(seq_no="min(seq_no)", temp="min_by(temp, seq_no)")
            )
        )
        transitions = materialize(self._changes_of_state(readings.filter(is_final)))
        if late_count and is_batch_uncommitted(self.late, batch_id):
            self.late.accumulate(records.filter(is_late), batch=batch_id)
        if is_batch_uncommitted(self.events, batch_id):
            self.events.accumulate(transitions.filter(~is_late), batch=batch_id)
        next_state = _get_open_alerts(transitions).unionByName(
            readings.filter(~is_final)
        )
        self._state.overwrite(next_state, batch=batch_id, final_before=watermark)

    def read(self) -> DataFrame:
        """Return the committed events, plus those the buffered readings would emit if no more data arrived."""
        is_final = to_micros("noted_date") < self._final_before
        pending_events = (
            self._changes_of_state(self._state.read()).filter(~is_final).drop("seq_no")
        )
        return self.events.read().filter(is_final).unionByName(pending_events)

    @property
    def _final_before(self) -> int:
        return self._state.note("final_before", _MIN_TIME_SENTINEL)

    def _changes_of_state(self, readings: DataFrame) -> DataFrame:
        """Map readings that reach either threshold to an alert state and return only the state transitions.

        The window has at most one row per minute, regardless of how often a device sends.
        """
        state_expr = f"if(temp >= {self.raise_at}, 'raised', if(temp <= {self.clear_at}, 'cleared', NULL))"
        with_previous_state = with_columns(
            with_columns(readings, event=state_expr).filter("event IS NOT NULL"),
            before="lag(event, 1, 'cleared') OVER (PARTITION BY device_id ORDER BY noted_date)",
        )
        return with_previous_state.filter("event != before").drop("before")


def _get_open_alerts(events: DataFrame) -> DataFrame:
    latest = events.groupBy("device_id").agg(
        *alias_expressions(latest="max(struct(noted_date, seq_no, temp, event))")
    )
    return (
        latest.select("device_id", "latest.*").filter("event = 'raised'").drop("event")
    )
