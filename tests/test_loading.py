"""Test the initial load into a store or database. All files and their invalid records are synthetic."""

import logging
import uuid
from datetime import datetime

import pytest

from heatledger.jobs import merge
from heatledger.jobs.store import Store
from heatledger.operators.views import read_view
from heatledger.plans import sql
from heatledger.schemas import TEMPERATURE_READINGS
from tests.compare import collect_sorted_rows

LONG_NAME = "x" * 51
FEED_CSV = f"""id,room_id/id,noted_date,temp,out/in
9,B,09-12-2018 14:00,0,Out
8,A,08-12-2018 14:00,81,In
7,{LONG_NAME},08-12-2018 14:00,20,In
6,A,08-12-2018 14:00,80,in
5,A,08-12-2018 09:30,29,In
4,A,08-12-2018 09:30,31,Out
3,NA,08-12-2018 09:30,31,Out
2,C,08-12-2018 09:30,21,5,In
"""
STORED_ROWS = [
    (1, "B", datetime(2018, 12, 9, 14, 0), 0.0, "Out"),
    (2, "A", datetime(2018, 12, 8, 14, 0), 80.0, None),
    (3, "A", datetime(2018, 12, 8, 9, 30), 29.0, "In"),
]
NUMBERED_READINGS_SQL = sql.with_shared_ctes(
    "SELECT row_number() OVER (ORDER BY seq_no) AS id, device_id, noted_date, temp, location FROM storable"
)


@pytest.fixture
def source(tmp_path):
    path = tmp_path / "feed.csv"
    path.write_text(FEED_CSV)
    return str(path)


@pytest.mark.parametrize(
    "bad", [(4, LONG_NAME, datetime(2020, 1, 1), 1.0, None), (4, "A", None, 1.0, None)]
)
def test_constraint_violation_aborts_entire_commit(frame, store, bad):
    with pytest.raises(Exception, match="constraints"):
        store.commit(frame([*STORED_ROWS, bad], TEMPERATURE_READINGS))
    assert Store(store.spark, store.path).readings.is_empty


def test_readers_keep_snapshot_and_stale_writer_is_rejected(spark, frame, store):
    store.adopt(frame(STORED_ROWS, TEMPERATURE_READINGS))
    stale_store = Store(spark, store.path)
    store.truncate()
    assert collect_sorted_rows(stale_store.read()) == STORED_ROWS
    assert len(store.readings.unused_folders()) == 2
    with pytest.raises(FileExistsError):
        stale_store.truncate()
