"""Alert detection on a stream of closed bars."""

import logging
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, timestamp_micros, when, window
from pyspark.sql.streaming import StreamingQuery

from tickwright.functions.clock import MINUTE, to_interval_string
from tickwright.operators.alerts import (
    DEFAULT_RULES,
    AlertRules,
    detect_batch_alerts,
    apply_alert_rules,
)
from tickwright.operators.bars import bar_aggregates, flatten_window
from tickwright.sources.console import preview
from tickwright.sources.scratch import cached
from tickwright.sources.tables import TimeRange, Table, get_daily_ranges
from tickwright.streaming.bars import WATERMARK_DELAY, aggregate_shifted_bars
from tickwright.streaming.control import StreamSettings
from tickwright.streaming.sinks import start_foreach_batch_sink
from tickwright.streaming.watermarks import unshift_time

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BarAlertWriter:
    """Writes batches of closed bars to the summary table and their alerts to the alert table.

    The two tables do not share a transaction, so each write inserts only missing rows. This makes
    a batch safe to retry after a failure at any point. Without an alert table, only bars are
    written. If the alert table has a ``batch_anchor`` column, it is set to the batch's latest
    ``window_start``. With ``show``, a preview of each batch's bars and alerts is printed.
    """

    summary: Table
    alerts: Table | None = None
    rules: AlertRules = DEFAULT_RULES
    show: bool = False

    def follow(
        self, closed_bars: DataFrame, settings: StreamSettings
    ) -> StreamingQuery:
        """Start a streaming query that calls :meth:`record` on each batch of closed bars."""
        return start_foreach_batch_sink(
            flatten_window(closed_bars), self.record, settings
        )

    def record(self, bars: DataFrame, batch_id: int) -> None:
        """Write a batch of flattened, distinct bars and their alerts; skip empty batches."""
        with cached(bars):
            time_ranges = get_daily_ranges(bars, lookback=self.rules.baseline_span)
            if not time_ranges:
                return
            self._store(bars, self.summary, time_ranges, f"Batch {batch_id}, bars")
            if self.alerts is not None:
                history = self.summary.read_slices(bars.sparkSession, time_ranges)
                batch_anchor = timestamp_micros(
                    lit(max(time_range.last for time_range in time_ranges))
                )
                alerts = detect_batch_alerts(bars, history, self.rules).withColumn(
                    "batch_anchor", batch_anchor
                )
                alerts = alerts.select(*self.alerts.layout.schema.names)
                self._store(
                    alerts, self.alerts, time_ranges, f"Batch {batch_id}, alerts"
                )
        log.info("recorded batch %d", batch_id)

    def _store(
        self, df: DataFrame, table: Table, time_ranges: list[TimeRange], title: str
    ) -> None:
        with cached(df) if self.show and not df.is_cached else nullcontext():
            if self.show and (row_count := df.count()):
                preview(f"{title}: {row_count}", df)
            table.insert_missing(df, time_ranges)


def alerts_from_state(
    ticks: DataFrame,
    rules: AlertRules = DEFAULT_RULES,
    width: timedelta = MINUTE,
    lateness: timedelta = WATERMARK_DELAY,
) -> DataFrame:
    """Return a stream of both alert types, keeping the trailing baseline in streaming state.

    A second, sliding window covers each bar and its preceding baseline period. It closes with that
    bar, so alerts arrive no later than with :class:`BarAlertWriter` and require no table lookup.
    """
    lookback_window = window(
        "bar_window",
        to_interval_string(rules.baseline_span + width),
        to_interval_string(width),
    )
    is_current_bar = col("bar_window.end") == col("reach.end")
    is_baseline_bar = ~is_current_bar & col("symbol").isNotNull()
    bar_columns = {
        "window_start": unshift_time("bar_window.start", width),
        **{name: col(name) for name in ("total_volume", "high_price", "low_price")},
    }
    bars = (
        aggregate_shifted_bars(ticks, width, width, lateness, bar_aggregates())
        .withColumn("reach", lookback_window)
        .groupBy("reach", "symbol")
        .agg(
            *(
                F.max(when(is_current_bar, column)).alias(name)
                for name, column in bar_columns.items()
            ),
            avg(when(is_baseline_bar, col("total_volume"))).alias("baseline_volume"),
        )
    )
    return apply_alert_rules(bars, rules)
