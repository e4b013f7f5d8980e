"""Publish each day's figures once, after a time of grace for late readings."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from heatledger.functions.clock import HOUR, micros_between
from heatledger.functions.columns import alias_expressions, with_columns
from heatledger.jobs.store import Store
from heatledger.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    classify_records,
    deduplicate_readings,
)
from heatledger.operators.summaries import rounded_metric_columns, summarise
from heatledger.scale.scratch import materialize
from heatledger.sources.snapshots import Layout
from heatledger.streaming.job import StreamJob, is_batch_uncommitted

_READING_SCHEMA = (
    "seq_no bigint, device_id string, noted_date timestamp_ntz, temp double"
)
_OPEN_DAYS_LAYOUT = Layout.daily(_READING_SCHEMA, "noted_date")
_OUT_OF_WINDOW_LAYOUT = Layout(
    f"{_READING_SCHEMA}, location string, received_at timestamp_ntz, timing string"
)
_CLOSED_DAYS_LAYOUT = Layout(
    "day date, readings bigint, temp_max double, temp_min double, temp_media double"
)


class DailyClose(StreamJob):
    """Closes each day ``grace_days`` after its end, from a stream of feed records in order of arrival.

    Time advances with ``received_at`` alone, so a sensor's wrong clock closes nothing.
    Records that miss their day's close are *late*, and those that arrive more than
    ``max_lead`` before their own time are *early*. Both go to a side table, where a
    watermark would have dropped them unseen.
    """

    name = "daily_close"

    def __init__(
        self,
        store: Store,
        grace_days: int = 1,
        max_lead: int = HOUR,
        rules: CleaningRules = DEFAULT_RULES,
    ):
        super().__init__(store)
        self.grace_days = grace_days
        self.max_lead = max_lead
        self.rules = rules
        self.closed_days = self.table(_CLOSED_DAYS_LAYOUT)
        self.open_days = self.table(_OPEN_DAYS_LAYOUT, "open")
        self.untimely = self.table(_OUT_OF_WINDOW_LAYOUT, "untimely")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # The open days and their notes are the job's state. They are committed last,
        # so that a repeated batch starts from the same state as the first attempt.
        if not is_batch_uncommitted(self.open_days, batch_id):
            return
        closed_before = self.open_days.note("open_from", date.min.isoformat())
        rows = materialize(self._timed(batch, closed_before))
        today = rows.selectExpr("date(max(received_at))").first()[0]
        if today is None:
            return
        open_from = max(
            closed_before, (today - timedelta(days=self.grace_days)).isoformat()
        )
        closing = [day for day in self.open_days.partitions if day < open_from]
        timely = rows.filter("timing = 'timely'")
        stays_open = f"date(noted_date) >= '{open_from}'"

        if is_batch_uncommitted(self.untimely, batch_id):
            self.untimely.accumulate(rows.filter("timing != 'timely'"), batch=batch_id)
        if (
            is_batch_uncommitted(self.closed_days, batch_id)
            and open_from > closed_before
        ):
            held = self.open_days.read(closing)
            complete = held.unionByName(
                timely.filter(f"NOT {stays_open}").select(*held.columns)
            )
            self.closed_days.accumulate(
                _compute_daily_metrics(complete), batch=batch_id
            )
        self.open_days.commit(
            timely.filter(stays_open), closing, batch=batch_id, open_from=open_from
        )

    def read(self) -> DataFrame:
        """Per day, closed or still open: its figures, and how many records were late or early for it."""
        figures = self.closed_days.read().unionByName(
            _compute_daily_metrics(self.open_days.read())
        )
        missed = (
            self.untimely.read()
            .groupBy(*alias_expressions(day="date(noted_date)"))
            .agg(
                *alias_expressions(
                    late_rows="count_if(timing = 'late')",
                    early_rows="count_if(timing = 'early')",
                )
            )
        )
        return figures.join(missed, "day", "full").fillna(
            0, ["readings", "late_rows", "early_rows"]
        )

    def _timed(self, batch: DataFrame, closed_before: str) -> DataFrame:
        """The typed records with their ``timing``, which is null unless they are acceptable."""
        typed = classify_records(batch, self.rules).withColumn(
            "lead", micros_between("received_at", "noted_date")
        )
        return with_columns(
            typed,
            timing=f"""CASE
            WHEN defect IS NOT NULL THEN NULL
            WHEN date(noted_date) < greatest(date(received_at) - {self.grace_days}, DATE '{closed_before}') THEN 'late'
            WHEN lead > {self.max_lead} THEN 'early'
            ELSE 'timely' END""",
        )


def _compute_daily_metrics(timely: DataFrame) -> DataFrame:
    return summarise(deduplicate_readings(timely), day="date(noted_date)").select(
        "day", "readings", *rounded_metric_columns()
    )
