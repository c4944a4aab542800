"""Recovery drills that stop, fail and restart streaming jobs without losing or duplicating rows."""

import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickwright.operators.alerts import counts_by_type
from tickwright.operators.bars import BAR_KEY, distinct_bars, flatten_window
from tickwright.operators.joins import null_safe_join
from tickwright.operators.tick_audits import summarize_archive
from tickwright.operators.ticks import decode_messages
from tickwright.plans.workspace import create_work_table
from tickwright.sources.dataset import read_table
from tickwright.sources.tables import ALERTS, ParquetTable, TimeRange
from tickwright.streaming.alerting import BarAlertWriter
from tickwright.streaming.archives import (
    archive_bars,
    archive_ticks,
    read_bar_archive,
    read_tick_archive,
)
from tickwright.streaming.bars import closed_bars
from tickwright.streaming.control import await_termination
from tickwright.streaming.replay import Replay

log = logging.getLogger(__name__)

# Default start, stop and failure times for the drills.
FIRST_START = datetime(2025, 7, 18, 2, 7, tzinfo=UTC)
LUNCH_STOP = datetime(2025, 7, 18, 5, 0, tzinfo=UTC)
EVENING_STOP = datetime(2025, 7, 18, 9, 0, tzinfo=UTC)
FAILING_BATCH_START = datetime(2025, 6, 20, 2, 5, tzinfo=UTC)


def scheduled_restart_bars(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    stops: Sequence[datetime] = (LUNCH_STOP, EVENING_STOP),
) -> DataFrame:
    """Archive bars across restarts, preserving open window state and dropping late ticks."""
    replay = Replay(spark, data_dir, "tick_messages", work_dir)
    archive_path = replay.path("bar_archive")
    for messages in replay.runs("received_at", stops):
        await_termination(
            archive_bars(
                closed_bars(decode_messages(messages)), archive_path, replay.settings
            )
        )
    return flatten_window(read_bar_archive(spark, archive_path)).drop("archive_date")


def raw_archive_resume(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    first_start: datetime = FIRST_START,
    stops: Sequence[datetime] = (LUNCH_STOP,),
) -> DataFrame:
    """Archive messages from ``first_start`` on, across restarts, and count them by day and symbol.

    Every restart requests the latest offsets, as a scheduled start would. The checkpoint takes
    precedence, so messages that arrived during downtime are also archived.
    """
    replay = Replay(spark, data_dir, "tick_messages", work_dir)
    archive_path = replay.path("tick_archive")
    for run_index, topic in enumerate(replay.topics(stops)):
        start = "latest" if run_index else first_start
        ticks = decode_messages(topic.stream(spark, replay.settings.checkpoint, start))
        await_termination(
            archive_ticks(
                ticks, archive_path, replay.settings, processed_at="received_at"
            )
        )
    return summarize_archive(read_tick_archive(spark, archive_path), "archive_date")


def alert_batch_retry(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    failing_from: datetime = FAILING_BATCH_START,
) -> DataFrame:
    """Write archived bars in two batches, retrying the second after its alert write fails.

    Returns each stored bar with its stored alert counts. Rerunning with the same ``work_dir``
    is idempotent: both completed batches are replayed and neither table changes.
    """
    summary = create_work_table(spark, work_dir, "stock_summary")
    alerts = create_work_table(spark, work_dir, "stock_alerts")
    bars = distinct_bars(flatten_window(read_table(spark, data_dir, "bar_archive")))
    first_batch = bars.filter(col("window_start") < failing_from)
    second_batch = bars.filter(col("window_start") >= failing_from)

    writer = BarAlertWriter(summary, alerts)
    writer.record(first_batch, 0)
    try:
        BarAlertWriter(summary, _UnreachableTable(alerts.folder.path, ALERTS)).record(
            second_batch, 1
        )
    except _SimulatedOutageError:
        log.info("batch 1 failed after storing its bars; handing it over again")
        writer.record(second_batch, 1)

    alert_counts = alerts.read(spark).groupBy(*BAR_KEY).agg(*counts_by_type())
    stored_bars = summary.read(spark).select("window_start", "symbol", "total_volume")
    return null_safe_join(stored_bars, alert_counts, BAR_KEY, "left").fillna(
        0, ["price_alerts", "volume_alerts"]
    )


class _SimulatedOutageError(ConnectionError):
    """Failure injected by a recovery drill."""


class _UnreachableTable(ParquetTable):
    """Table stub that simulates an outage by failing on insert."""

    def insert_missing(
        self, rows: DataFrame, time_ranges: Sequence[TimeRange] | None = None
    ) -> None:
        raise _SimulatedOutageError(f"{self.folder.path} is unreachable")
