"""Live metrics that include every row, no matter how late it arrives.

Without a watermark, a streaming aggregation would hold all history in executor
state. These jobs store mergeable partial aggregates per batch instead, which need no
in-memory state, cost in proportion to the batch size, and can be read while the stream runs.
"""

from pyspark.sql import DataFrame

from heatledger.functions.clock import HOUR, micros_between
from heatledger.functions.columns import alias_expressions
from heatledger.jobs.rollups import VIEW_SUMMARIES_LAYOUT
from heatledger.jobs.store import Store
from heatledger.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    filter_valid_records,
)
from heatledger.operators.sites import get_device_site_mapping
from heatledger.operators.summaries import (
    SUMMARY_SCHEMA,
    merge_summaries,
    merge_view_summaries,
    summarise,
    compute_view_metrics,
    view_summaries,
)
from heatledger.sources.snapshots import Layout
from heatledger.streaming.job import StreamJob, is_batch_uncommitted

_SITE_WINDOWS_LAYOUT = Layout.daily(
    f"site_id bigint, window_start timestamp_ntz, {SUMMARY_SCHEMA}", "window_start"
)
_LATEST_READINGS_LAYOUT = Layout(
    "device_id string, seq_no bigint, noted_date timestamp_ntz, temp double, location string",
    sorted_by=("device_id",),
)


class DashboardViews(StreamJob):
    """Incrementally updates the three dashboard views from a stream of stored readings."""

    name = "live_views"

    def __init__(self, store: Store):
        super().__init__(store)
        self.summaries = self.table(VIEW_SUMMARIES_LAYOUT)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if is_batch_uncommitted(self.summaries, batch_id):
            self.summaries.accumulate(
                view_summaries(batch), merge_view_summaries, batch=batch_id
            )

    def read(self) -> DataFrame:
        """Return one row of metrics per ``view_name`` and ``item``."""
        return compute_view_metrics(merge_view_summaries(self.summaries.read()))


class SiteSlidingMeans(StreamJob):
    """Aggregates a stream of stored readings over sliding windows for each site."""

    name = "site_windows"

    def __init__(
        self, store: Store, devices: DataFrame, hours: int = 6, slide_hours: int = 2
    ):
        if hours % slide_hours:
            raise ValueError("A window must last a whole number of steps")
        super().__init__(store)
        self.devices = devices
        self.length = f"{hours} hours"
        self.step = f"{slide_hours} hours"
        self.windows = self.table(_SITE_WINDOWS_LAYOUT)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if not is_batch_uncommitted(self.windows, batch_id):
            return
        # Pre-aggregate by device and slide interval before joining and expanding into overlapping windows.
        step_summaries = summarise(
            batch, "device_id", step=f"window(noted_date, '{self.step}').start"
        )
        window_start = f"window(step, '{self.length}', '{self.step}').start"
        windows = merge_summaries(
            step_summaries.join(get_device_site_mapping(self.devices), "device_id"),
            "site_id",
            window_start=window_start,
        )
        self.windows.merge(
            windows,
            lambda rows: merge_summaries(rows, "site_id", "window_start"),
            batch=batch_id,
        )

    def read(self) -> DataFrame:
        """Return the reading count and the mean and maximum temperature per site and window."""
        mean_expr = "double(temp_sum) / readings AS temp_mean"
        return self.windows.read().selectExpr(
            "site_id", "window_start", "readings", mean_expr, "temp_max"
        )


class LatestReadings(StreamJob):
    """Maintains the latest reading for each device. Accepts feed records in any order.

    A record timestamped more than ``max_lead`` after its arrival indicates clock skew
    and is dropped; it could otherwise remain the latest reading for years.
    """

    name = "latest_readings"

    def __init__(
        self, store: Store, rules: CleaningRules = DEFAULT_RULES, max_lead: int = HOUR
    ):
        super().__init__(store)
        self.rules, self.max_lead = rules, max_lead
        self.latest = self.table(_LATEST_READINGS_LAYOUT)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_valid_records(stream, self.rules).filter(
            micros_between("received_at", "noted_date") <= self.max_lead
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # No batch ID check is needed because max is idempotent and order-independent.
        self.latest.accumulate(_get_latest_per_device(batch), _get_latest_per_device)

    def read(self) -> DataFrame:
        """Return the latest reading for each device, breaking ties by lowest ``seq_no``."""
        return _get_latest_per_device(self.latest.read())


def _get_latest_per_device(rows: DataFrame) -> DataFrame:
    agg_exprs = alias_expressions(
        latest="max(struct(noted_date, ~seq_no, seq_no, temp, location))"
    )
    fields = [f"latest.{name}" for name in ("seq_no", "noted_date", "temp", "location")]
    return rows.groupBy("device_id").agg(*agg_exprs).select("device_id", *fields)
