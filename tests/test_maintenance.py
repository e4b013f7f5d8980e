"""Test store maintenance: merges, reloads, compaction, archiving and view refreshes."""

from datetime import date, datetime
from unittest.mock import patch

import pytest

from heatledger.jobs import intake, merge, rollups, upkeep
from heatledger.jobs.store import Store
from heatledger.operators.summaries import compute_view_metrics, view_summaries
from heatledger.schemas import TEMPERATURE_READINGS
from heatledger.sources.snapshots import Table
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.stops import stopped_before_publishing

RECORDS_SCHEMA = (
    "seq_no bigint, device_id string, noted_date string, temp string, location string"
)


def noon(day):
    return datetime(2024, 3, day, 12)


STORED_ROWS = [
    (7, "A", noon(1), 20.0, "In"),
    (3, "A", noon(1), 21.0, "In"),
    (5, "A", noon(2), 22.0, None),
    (9, "B", noon(2).replace(microsecond=1), 23.005, "Out"),
    (4, "B", noon(3), 24.0, "Out"),
]
FEED_RECORDS = [
    (60, "A", "04-03-2024 12:00", "30", "In"),
    (50, "B", "02-03-2024 12:00", "31", "In"),
    (40, "A", "01-03-2024 12:00", "20", "In"),
    (41, "A", "01-03-2024 12:00", "55", "In"),
    (30, "A", "02-03-2024 12:00", "22", "?"),
    (20, "x" * 51, "02-03-2024 12:00", "22", "In"),
    (10, "B", "03-03-2024 12:00", "24", None),
]
NEW_ROWS = [(10, "B", noon(2), 31.0, "In"), (11, "A", noon(4), 30.0, "In")]


@pytest.fixture
def filled(frame, store):
    store.adopt(frame(STORED_ROWS, TEMPERATURE_READINGS))
    return store


@pytest.fixture
def feed(frame):
    return frame(FEED_RECORDS, RECORDS_SCHEMA)


def reopen_store(store):
    return Store(store.spark, store.path)


def test_append_is_atomic_and_idempotent(filled, feed):
    with stopped_before_publishing("readings"):
        merge.append_new(feed, filled)
    assert_same_rows(reopen_store(filled).read(), STORED_ROWS)
    assert merge.append_new(feed, reopen_store(filled)) == (2, set())
    assert merge.append_new(feed, reopen_store(filled)) == (0, set())
    assert_same_rows(reopen_store(filled).read(), STORED_ROWS + NEW_ROWS)
    assert [
        row.device_id for row in intake.get_quarantine_table(filled).read().collect()
    ] == ["x" * 51]


def test_append_to_new_store_assigns_ids_from_one(store, feed):
    merge.append_new(feed, store)
    assert collect_sorted_rows(store.read().select("id", "temp")) == [
        (1, 24.0),
        (2, 22.0),
        (3, 20.0),
        (4, 31.0),
        (5, 30.0),
    ]


def test_upsert_updates_all_duplicates_and_rewrites_only_affected_partitions(
    filled, feed
):
    version = filled.readings.current.version
    assert merge.upsert(feed, filled) == (2, {"2024-03-01", "2024-03-03"})
    assert_same_rows(
        filled.changes_since(version),
        [
            (*STORED_ROWS[0], "unchanged"),
            (3, "A", noon(1), 20.0, "In", "updated"),
            (*STORED_ROWS[2], "unchanged"),
            (*STORED_ROWS[3], "unchanged"),
            (4, "B", noon(3), 24.0, None, "updated"),
            *[(*row, "inserted") for row in NEW_ROWS],
        ],
    )
    assert merge.upsert(feed, filled) == (0, set())


def test_changes_recorded_by_merge_avoid_shuffle_and_match_snapshot_diff(
    filled, feed, capsys
):
    version = filled.readings.current.version
    merge.upsert(feed, filled)
    recorded_changes = reopen_store(filled).changes_since(version)
    recorded_changes.explain()
    assert "Exchange" not in capsys.readouterr().out
    filled.commit()
    snapshot_diff = filled.changes_since(version)
    snapshot_diff.explain()
    assert "Join" in capsys.readouterr().out
    assert_same_rows(recorded_changes, collect_sorted_rows(snapshot_diff))


def test_upsert_updates_many_duplicates_without_broadcasting(
    store, frame, feed, as_if_huge
):
    store.adopt(
        frame(
            [(i, "A", noon(1), i / 10, None) for i in range(300)], TEMPERATURE_READINGS
        )
    )
    assert merge.upsert(feed, store) == (4, {"2024-03-01"})
    assert_same_rows(
        store.read(["2024-03-01"]), [(i, "A", noon(1), 20.0, "In") for i in range(300)]
    )


def test_reload_clears_partitions_missing_from_feed(filled, frame):
    for _ in range(2):
        merge.reload_period(
            frame(FEED_RECORDS[:-1], RECORDS_SCHEMA),
            filled,
            date(2024, 3, 2),
            date(2024, 3, 3),
        )
        rows = collect_sorted_rows(filled.read())
        assert_same_rows(
            [row[1:] for row in rows],
            [row[1:] for row in [*STORED_ROWS[:3], NEW_ROWS[0]]],
        )
        assert len({row[0] for row in rows}) == len(rows)


def test_compaction_keeps_the_lowest_id(filled):
    assert_same_rows(
        upkeep.compact(filled),
        [(*STORED_ROWS[1], 2), *[(*row, 1) for row in STORED_ROWS[2:]]],
    )
    assert_same_rows(reopen_store(filled).read(), STORED_ROWS[1:])
    assert {row.copies for row in upkeep.compact(filled).collect()} == {1}


def test_compaction_skips_partitions_outside_date_range(filled):
    assert upkeep.compact(filled, date(2024, 3, 2), date(2024, 3, 2)).count() == 2
    assert_same_rows(reopen_store(filled).read(), STORED_ROWS)


def test_compaction_keeps_previous_version_on_row_loss(filled):
    original_stage = Table.stage
    with patch.object(
        Table, "stage", lambda table, rows: original_stage(table, rows)[1:]
    ), pytest.raises(RuntimeError):
        upkeep.compact(filled)
    assert_same_rows(reopen_store(filled).read(), STORED_ROWS)


def test_archiving_recovers_from_interruption_and_handles_late_readings(filled, frame):
    cutoff = date(2024, 3, 3)
    with stopped_before_publishing("readings"):
        upkeep.archive_before(filled, cutoff)
    assert sum(
        row.readings
        for row in upkeep.read_daily_history(reopen_store(filled)).collect()
    ) == len(STORED_ROWS)

    store = reopen_store(filled)
    upkeep.archive_before(store, cutoff)
    store.commit(
        frame([(12, "A", datetime(2024, 3, 1, 13), 10.0, None)], TEMPERATURE_READINGS)
    )
    for _ in range(2):
        upkeep.archive_before(store, cutoff)
    assert collect_sorted_rows(store.read()) == STORED_ROWS[-1:]
    assert_same_rows(
        upkeep.read_daily_history(store),
        [
            ("A", date(2024, 3, 1), "archive", 3, 51.0, 10.0, 21.0),
            ("A", date(2024, 3, 2), "archive", 1, 22.0, 22.0, 22.0),
            ("B", date(2024, 3, 2), "archive", 1, 23.005, 23.005, 23.005),
            ("B", date(2024, 3, 3), "live", 1, 24.0, 24.0, 24.0),
        ],
    )


def test_unused_paths_exclude_versions_referenced_by_commit_metadata(filled, feed):
    upkeep.archive_before(filled, date(2024, 3, 2))
    rollups.refresh_views(filled)
    merge.append_new(feed, filled)
    with stopped_before_publishing("readings"):
        upkeep.archive_before(filled, date(2024, 3, 3))
    unused_paths = [
        path.removeprefix(f"{filled.path}/")
        for path in upkeep.find_unused_paths(reopen_store(filled))
    ]
    assert [(path.split("/")[0], path.split("/")[-1]) for path in unused_paths] == [
        ("readings", "date=2024-03-01"),
        ("readings", "0000000001.json"),
    ]


def test_incremental_refresh_matches_full_recompute_and_reads_only_new_rows(
    filled, feed
):
    def assert_refresh_matches_recompute():
        assert_same_rows(
            rollups.refresh_views(filled),
            compute_view_metrics(view_summaries(filled.read())),
        )

    assert_refresh_matches_recompute()
    merge.append_new(feed, filled)
    with stopped_before_publishing("view_summaries"):
        rollups.refresh_views(filled)
    with patch.object(rollups, "view_summaries", wraps=view_summaries) as summaries_spy:
        assert_refresh_matches_recompute()
        assert_refresh_matches_recompute()
    assert [call.args[0].count() for call in summaries_spy.call_args_list] == [
        len(NEW_ROWS)
    ]
    merge.upsert(feed, filled)
    assert_refresh_matches_recompute()
