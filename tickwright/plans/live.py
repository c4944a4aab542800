"""Plans that run the market monitor and its components on a recording of the tick topic."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros

from tickwright import schemas
from tickwright.functions.clock import EPOCH, MICROSECOND, SECOND
from tickwright.functions.trading_hours import VIETNAM_CALENDAR
from tickwright.operators.alerts import AlertRules
from tickwright.operators.bars import flatten_window
from tickwright.operators.ticks import decode_messages, encode_ticks
from tickwright.plans.workspace import (
    create_work_table,
    resolve_work_path,
    create_working_copy,
)
from tickwright.sources.dataset import read_table
from tickwright.sources.tables import ANCHORED_ALERTS, ParquetTable, Table
from tickwright.sources.topics import ParquetTopic, Topic
from tickwright.streaming.alerting import BarAlertWriter, alerts_from_state
from tickwright.streaming.archives import (
    archive_bars,
    archive_ticks,
    read_bar_archive,
    read_tick_archive,
)
from tickwright.streaming.bars import closed_bars
from tickwright.streaming.control import await_termination
from tickwright.streaming.monitor import Monitor
from tickwright.streaming.replay import Replay

# Default cutoff times for splitting the recording into batches.
DELIVERY_STOPS = tuple(
    datetime(2025, 7, 18, hour, minute, tzinfo=UTC)
    for hour, minute in [(2, 9), (2, 10), (9, 0)]
)

_MONITOR_TABLES = ("stock_summary", "stock_alerts")


def stream_raw_archive(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream all decoded messages into an archive partitioned by ingestion date."""
    replay = Replay(spark, data_dir, "tick_messages", work_dir)
    archive_path = replay.path("tick_archive")
    ticks = decode_messages(replay.whole())
    await_termination(
        archive_ticks(ticks, archive_path, replay.settings, processed_at="received_at")
    )
    return read_tick_archive(spark, archive_path)


def stream_bar_archive(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream ticks into one-minute bars and archive each as it closes, excluding open bars."""
    replay = Replay(spark, data_dir, "tick_messages", work_dir)
    archive_path = replay.path("bar_archive")
    bars = closed_bars(decode_messages(replay.whole()))
    await_termination(archive_bars(bars, archive_path, replay.settings))
    return flatten_window(read_bar_archive(spark, archive_path)).drop("archive_date")


def stream_summary_table(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream closed bars into a copy of the summary table, skipping existing bars."""
    replay = Replay(spark, data_dir, "tick_messages", work_dir)
    summary = create_working_copy(spark, data_dir, replay.work_dir, "stock_summary")
    bars = closed_bars(decode_messages(replay.whole()))
    await_termination(BarAlertWriter(summary).follow(bars, replay.settings))
    return summary.read(spark)


def stream_alert_table(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream closed bars into a copy of the summary table and store the resulting alerts."""
    replay = Replay(spark, data_dir, "tick_messages", work_dir)
    summary = create_working_copy(spark, data_dir, replay.work_dir, "stock_summary")
    alerts = create_work_table(spark, replay.work_dir, "stock_alerts")
    bars = closed_bars(decode_messages(replay.whole()))
    await_termination(BarAlertWriter(summary, alerts).follow(bars, replay.settings))
    return alerts.read(spark)


def stream_alert_feed(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Emit price and volume alerts from ticks using streaming state instead of a summary table."""
    replay = Replay(spark, data_dir, "tick_messages", work_dir)
    return replay.appended([alerts_from_state(decode_messages(replay.whole()))])


def market_monitor_app(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the full monitor with four empty sinks and return each sink's row counts per symbol."""
    replay = Replay(spark, data_dir, "tick_messages", work_dir)
    summary, alerts = (
        create_work_table(spark, replay.work_dir, name) for name in _MONITOR_TABLES
    )
    monitor = _build_monitor(replay, summary, alerts)
    monitor.run(spark)
    return monitor.sink_counts(spark)


def anchored_monitor_run(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    stops: Sequence[datetime] = DELIVERY_STOPS,
    summary: Table | None = None,
    alerts: Table | None = None,
) -> DataFrame:
    """Run three independent streams batch by batch, with one volume baseline per batch.

    The recording is split at the timestamps in ``stops``, and every batch is printed.
    Returns the alert table. ``summary`` and ``alerts`` default to tables in new directories.
    """
    replay = Replay(spark, data_dir, "tick_messages", work_dir)
    summary = summary or create_work_table(spark, replay.work_dir, "stock_summary")
    alerts = alerts or ParquetTable(replay.path("stock_alerts"), ANCHORED_ALERTS)
    overrides = {
        "chained": False,
        "rules": AlertRules(baseline="anchored"),
        "show_batches": True,
    }
    for topic in replay.topics(stops):
        replace(_build_monitor(replay, summary, alerts), topic=topic, **overrides).run(
            spark
        )
    return alerts.read(spark)


def live_session_run(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    trigger: timedelta = SECOND / 2,
) -> DataFrame:
    """Simulate a live run without a message broker or database, and return the final alert table.

    The monitor uses copies of the summary and alert tables. It starts from the latest offsets as
    of the recording's first market open and restarts for each subsequent trading day. The default
    ``trigger`` interval is short to avoid waiting a full minute. For production runs, use
    :meth:`Monitor.run_session`.
    """
    replay = Replay(spark, data_dir, "tick_messages", work_dir)
    tables = [
        create_working_copy(spark, data_dir, replay.work_dir, name)
        for name in _MONITOR_TABLES
    ]
    first_open, *later_opens = _get_daily_open_times(
        read_table(spark, data_dir, "tick_messages")
    ) or [EPOCH]
    settings = replace(replay.settings, trigger=trigger)
    monitor = replace(
        _build_monitor(replay, *tables), settings=settings, start_from=first_open
    )
    for topic in replay.topics(later_opens):
        with replace(monitor, topic=topic).start(spark) as streams:
            streams.catch_up()
    return monitor.alerts.read(spark)


def publish_ticks(
    spark: SparkSession, data_dir: str, topic: Topic | None = None
) -> DataFrame:
    """Publish feed ticks as JSON keyed by symbol and return the topic's decoded messages."""
    topic = topic or ParquetTopic(resolve_work_path(spark, None, "topic"))
    topic.publish(encode_ticks(read_table(spark, data_dir, "feed_ticks")))
    return decode_messages(topic.read(spark), schemas.QUOTE_PAYLOAD).select(
        col("msg_key").cast("string"),
        col("msg_value").cast("string"),
        *schemas.FEED_TICK.names
    )


def _build_monitor(replay: Replay, summary: Table, alerts: Table) -> Monitor:
    return Monitor(
        topic=ParquetTopic(replay.recording),
        tick_archive=replay.path("tick_archive"),
        bar_archive=replay.path("bar_archive"),
        summary=summary,
        alerts=alerts,
        settings=replay.settings,
        start_from="earliest",
        chained=True,
        show_batches=False,
    )


def _get_daily_open_times(messages: DataFrame) -> list[datetime]:
    """Return the sorted open times of each trading day's first session with messages."""
    first_open_micros = unix_micros(
        F.min(VIETNAM_CALENDAR.session_span("received_at")["opens"])
    )
    by_day = messages.filter(VIETNAM_CALENDAR.is_open("received_at")).groupBy(
        VIETNAM_CALENDAR.trade_date("received_at")
    )
    return sorted(
        EPOCH + micros * MICROSECOND
        for _, micros in by_day.agg(first_open_micros).collect()
    )
