"""Streaming tests on handcrafted micro-batches. Each batch runs in a new job that resumes from persisted state."""

import os
from datetime import date, datetime, timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest

from heatledger.jobs.store import Store
from heatledger.jobs.upkeep import find_unused_paths
from heatledger.operators.summaries import compute_view_metrics, view_summaries
from heatledger.schemas import DEVICES, RAW_READINGS, TEMPERATURE_READINGS
from heatledger.session import settings
from heatledger.sources import snapshots, tables
from heatledger.streaming.alerts import OverheatAlerts
from heatledger.streaming.daily_close import DailyClose
from heatledger.streaming.feed_monitor import DeviceSessions, HourlyCleaningReport
from heatledger.streaming.job import KEEP_VERSIONS_SETTING
from heatledger.streaming.live_views import (
    DashboardViews,
    LatestReadings,
    SiteSlidingMeans,
)
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.odd_data import to_arrow_table
from tests.stops import stopped_before_publishing


def at(hours):
    """Return the time ``hours`` after midnight on 2024-03-10, when DST starts in the session time zone."""
    return datetime(2024, 3, 10) + timedelta(hours=hours)


def make_message(seq_no, device_id, noted_hours, temp, received_hours, location="In"):
    return (
        seq_no,
        None,
        device_id,
        f"{at(noted_hours):%d-%m-%Y %H:%M}",
        str(temp),
        location,
        at(received_hours),
    )


class Inbox:
    """Test harness that feeds batches of rows to one type of streaming job through a file source."""

    def __init__(
        self, spark, folder, new_job, schema=RAW_READINGS, watch=tables.watch_feed
    ):
        self.spark = spark
        self.folder = folder
        self.new_job = new_job
        self.schema = schema
        self.watch = watch
        self.path = folder / "inbox"
        self.path.mkdir()

    def job(self):
        return self.new_job(Store(self.spark, self.folder / "store"))

    def run(self, stop_at=None):
        """Process all pending input. If ``stop_at`` is set, first simulate a crash before that table is published."""
        if stop_at:
            with stopped_before_publishing(stop_at):
                self.run()
        self.job().catch_up(self.watch(self.spark, str(self.path)))
        return self.job()

    def deliver(self, *rows, stop_at=None):
        pq.write_table(
            to_arrow_table(rows, self.schema),
            self.path / f"{len(list(self.path.iterdir()))}.parquet",
        )
        return self.run(stop_at)


def test_hourly_report_reassigns_valid_row_to_lowest_seq_no(spark, tmp_path):
    inbox = Inbox(spark, tmp_path, HourlyCleaningReport)
    job = inbox.deliver(
        make_message(5, "A", 0, 20, 2.5),
        make_message(6, "A", 0, 99, 2.5),
        make_message(7, "B", 0, 20, 2.9),
    )
    assert collect_sorted_rows(job.read()) == [(at(2), 3, 0, 1, 0, 2)]
    job = inbox.deliver(
        make_message(1, "A", 0, 20, 90),
        make_message(2, "A", 0, 20, 91),
        make_message(8, "B", 0, 20, 90),
        make_message(9, "NA", 0, 20, 2),
        stop_at="hourly_report_claims",
    )
    assert_same_rows(
        job.read(),
        [(at(2), 4, 1, 1, 1, 1), (at(90), 2, 0, 0, 1, 1), (at(91), 1, 0, 0, 1, 0)],
    )


@pytest.mark.parametrize("stop_at", ["daily_close", "daily_close_open"])
def test_closed_day_is_immutable(spark, tmp_path, stop_at):
    inbox = Inbox(spark, tmp_path, DailyClose)
    job = inbox.deliver(
        make_message(5, "A", 2.5, 20, 1.5),
        make_message(6, "A", 240, 70, 2),
        make_message(7, "A", 3, 21.01, 47.9),
    )
    assert job.closed_days.read().isEmpty()
    job = inbox.deliver(
        make_message(4, "A", 2.5, 22, 47.95),
        make_message(8, "A", 4, 50, 48),
        make_message(9, "A", 48, 30, 48),
        stop_at=stop_at,
    )
    closed_day = (date(2024, 3, 10), 2, 22.0, 21.01, 21.51)
    assert collect_sorted_rows(job.closed_days.read()) == [closed_day]
    job = inbox.deliver(make_message(10, "A", 5, 60, 5))
    assert_same_rows(
        job.read(),
        [
            (*closed_day, 2, 0),
            (date(2024, 3, 12), 1, 30.0, 30.0, 30.0, 0, 0),
            (date(2024, 3, 20), 0, None, None, None, 0, 1),
        ],
    )


def test_alerts_follow_event_time_order_and_are_written_exactly_once(spark, tmp_path):
    inbox = Inbox(spark, tmp_path, OverheatAlerts)
    job = inbox.deliver(
        make_message(1, "A", 0, 35, 0),
        make_message(2, "A", 1, 32.1, 1),
        make_message(9, "A", 7, 40, 6),
    )
    assert collect_sorted_rows(job.events.read()) == [("A", at(0), "raised", 35.0)]
    job = inbox.deliver(
        make_message(4, "A", 5, 32, 6),
        make_message(5, "A", 4, 0, 6),
        make_message(6, "A", 7, 36, 8),
        make_message(7, "A", 20, 10, 20),
        stop_at="overheat_alerts_open",
    )
    events = [
        ("A", at(0), "raised", 35.0),
        ("A", at(5), "cleared", 32.0),
        ("A", at(7), "raised", 36.0),
    ]
    assert_same_rows(job.events.read(), events)
    assert_same_rows(job.read(), [*events, ("A", at(20), "cleared", 10.0)])


def test_sessions_span_gap_of_exactly_six_hours_across_restart(spark, tmp_path):
    inbox = Inbox(spark, tmp_path, DeviceSessions)
    assert inbox.run().read().isEmpty()
    inbox.deliver(
        make_message(1, "A", 0, "bad", 2.5),
        make_message(2, "B", 0, 1, 8.5),
        make_message(3, "null", 0, 1, 8.5),
    )
    job = inbox.deliver(
        make_message(4, "A", 0, 1, 8.5),
        make_message(5, "A", 0, 1, 8.5),
        make_message(6, "B", 0, 1, 14.501),
        make_message(7, "B", 0, 1, 20),
        stop_at="device_sessions",
    )
    closed_sessions = [("A", at(2.5), at(8.5), 3), ("B", at(8.5), at(8.5), 1)]
    assert_same_rows(job.read_closed(), closed_sessions)
    assert_same_rows(job.read(), [*closed_sessions, ("B", at(14.501), at(20), 2)])


def in_december_1969(day):
    hours = (datetime(1969, 12, day, 12) - at(0)) / timedelta(hours=1)
    return make_message(day, "A", hours, 40 if day % 2 else 20, hours)


@pytest.mark.parametrize("new_job", [DeviceSessions, OverheatAlerts])
def test_pre_epoch_timestamps_are_processed(spark, tmp_path, new_job):
    inbox = Inbox(spark, tmp_path, new_job)
    inbox.deliver(*map(in_december_1969, range(1, 5)))
    assert inbox.deliver(*map(in_december_1969, range(5, 10))).read().count() == 9


def test_late_message_merges_adjacent_sessions(spark, tmp_path):
    inbox = Inbox(spark, tmp_path, DeviceSessions)
    inbox.deliver(
        make_message(1, "A", 0, 1, 0),
        make_message(2, "A", 0, 1, 10),
        make_message(3, "A", 0, 1, 20),
    )
    job = inbox.deliver(make_message(4, "A", 0, 1, 5), stop_at="device_sessions")
    assert_same_rows(job.read(), [("A", at(0), at(10), 3), ("A", at(20), at(20), 1)])


def test_alerts_route_too_late_reading_to_late_table(spark, tmp_path):
    inbox = Inbox(spark, tmp_path, OverheatAlerts)
    inbox.deliver(make_message(1, "A", 0, 40, 0), make_message(2, "A", 20, 40, 20))
    job = inbox.deliver(
        make_message(3, "A", 5, 20, 5),
        make_message(4, "A", 30, 20, 30),
        stop_at="overheat_alerts_open",
    )
    assert collect_sorted_rows(job.late.read()) == [("A", at(5), 3, 20.0, "In", at(5))]
    assert_same_rows(
        job.read(), [("A", at(0), "raised", 40.0), ("A", at(30), "cleared", 20.0)]
    )


def test_latest_reading_ignores_late_and_future_dated_rows(spark, tmp_path):
    inbox = Inbox(spark, tmp_path, LatestReadings)
    inbox.deliver(
        make_message(5, "A", 2.5, 20, 1.5),
        make_message(6, "B", 9, 21, 9),
        make_message(7, "C", 9, 21, 7.9),
    )
    job = inbox.deliver(
        make_message(4, "A", 2.5, 22, 3, "in"),
        make_message(8, "B", 8, 23, 10),
        make_message(9, "B", 9000, 24, 10),
        stop_at="latest_readings",
    )
    assert collect_sorted_rows(job.read()) == [
        ("A", 4, at(2.5), 22.0, None),
        ("B", 6, at(9), 21.0, "In"),
    ]


def test_live_views_match_batch_views(spark, tmp_path, odd_rows, odd_folder):
    inbox = Inbox(
        spark, tmp_path, DashboardViews, TEMPERATURE_READINGS, tables.watch_readings
    )
    rows = odd_rows["temperature_readings"]
    inbox.deliver(*rows[::2])
    job = inbox.deliver(*rows[1::2], stop_at="live_views")
    assert_same_rows(
        job.read(),
        compute_view_metrics(view_summaries(tables.readings(spark, odd_folder))),
    )


def test_batch_replay_is_idempotent(frame, store):
    batch_df = frame([(1, "A", at(0), 20.0, None)], TEMPERATURE_READINGS)
    job = DashboardViews(store)
    for batch_id in (0, 0, 1):
        job.apply(batch_df, batch_id)
    assert {row.readings for row in job.read().collect()} == {2}


def test_state_stays_bounded_over_many_batches(
    spark, frame, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(snapshots, "FOLD_AT", 3)
    rows = [(i, f"device {i % 7}", at(i), 20.0 + i, None) for i in range(26)]
    DashboardViews(store).apply(frame(rows[:1], TEMPERATURE_READINGS), 0)
    previous_run_paths = list((tmp_path / "store" / "live_views").glob("*/[!.]*"))
    with settings(spark, {KEEP_VERSIONS_SETTING: "2"}):
        job = DashboardViews(store)
    for batch_id, row in enumerate(rows[1:], 1):
        job.apply(frame([row], TEMPERATURE_READINGS), batch_id)
        assert len(list((tmp_path / "store" / "live_views").glob("*/[!.]*"))) <= 11

    assert job.summaries.read_folders(job.summaries.current.folders[-1:]).count() == 3
    assert_same_rows(
        DashboardViews(store).read(),
        compute_view_metrics(view_summaries(frame(rows, TEMPERATURE_READINGS))),
    )
    unused_paths = find_unused_paths(store)
    assert all(
        path.exists() and any(str(path) in unused_path for unused_path in unused_paths)
        for path in previous_run_paths
    )


def test_lost_checkpoint_raises_instead_of_skipping_rows(frame, store):
    batch_df = frame([(1, "A", at(0), 20.0, None)], TEMPERATURE_READINGS)
    job = DashboardViews(store)
    job.apply(batch_df, 5)
    with pytest.raises(RuntimeError, match="checkpoint"):
        job.apply(batch_df, 0)


def test_sliding_means_count_late_rows_in_three_windows(spark, frame, tmp_path):
    new_job = partial(SiteSlidingMeans, devices=frame([("A", 1), ("B", None)], DEVICES))
    inbox = Inbox(spark, tmp_path, new_job, TEMPERATURE_READINGS, tables.watch_readings)
    inbox.deliver(
        (1, "A", at(2), 20.0, None),
        (2, "A", at(500), 5.0, None),
        (3, "B", at(2), 70.0, None),
    )
    job = inbox.deliver(
        (4, "A", at(1.999), 30.0, None),
        (5, "unknown", at(2), 70.0, None),
        stop_at="site_windows",
    )
    assert_same_rows(
        job.read(),
        [
            (1, at(-4), 1, 30.0, 30.0),
            (1, at(-2), 2, 25.0, 30.0),
            (1, at(0), 2, 25.0, 30.0),
            (1, at(2), 1, 20.0, 20.0),
            *[(1, at(start), 1, 5.0, 5.0) for start in (496, 498, 500)],
        ],
    )
