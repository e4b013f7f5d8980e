"""Fault injection that simulates a process crash during a job."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest

from heatledger.sources.snapshots import Table


@contextmanager
def stopped_before_publishing(table_name: str):
    """Inject a failure between writing and publishing a change to ``table_name``, and assert that the block raises it."""
    original_publish = Table.publish

    def publish_or_fail(table, folders, **metadata):
        if table.path.endswith(f"/{table_name}") and folders != table.current.folders:
            raise RuntimeError("stopped for the test")
        original_publish(table, folders, **metadata)

    with patch.object(Table, "publish", publish_or_fail), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield
