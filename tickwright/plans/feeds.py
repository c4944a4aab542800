"""Additional streaming queries for traders and operators, run on recorded ticks and alerts."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tickwright import schemas
from tickwright.operators.ticks import decode_messages, with_event_time
from tickwright.plans.recovery import LUNCH_STOP
from tickwright.streaming.bars import LiveBarTable, aggregate_sliding_bars
from tickwright.streaming.control import await_termination
from tickwright.streaming.notifications import jumps_after_surges, notifications
from tickwright.streaming.quotes import LatestPriceTable, distinct_ticks
from tickwright.streaming.replay import Replay
from tickwright.streaming.silences import TickGapTable

# Default time at which the notification stream is stopped and restarted.
MID_SESSION_STOP = datetime(2025, 5, 27, 2, 5, tzinfo=UTC)


def stream_dedupe_ticks(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    stops: Sequence[datetime] = (LUNCH_STOP,),
) -> DataFrame:
    """Deduplicate the tick stream, preserving state across restarts."""
    replay = Replay(spark, data_dir, "tick_messages", work_dir)
    return replay.appended(
        distinct_ticks(decode_messages(messages, schemas.QUOTE_PAYLOAD))
        for messages in replay.runs("received_at", stops)
    )


def stream_latest_quotes(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    stops: Sequence[datetime] = (LUNCH_STOP,),
) -> DataFrame:
    """Maintain a table of the latest tick per symbol across restarts."""
    replay = Replay(spark, data_dir, "tick_messages", work_dir)
    price_table = LatestPriceTable(replay.path("board"))
    for messages in replay.runs("received_at", stops):
        await_termination(
            price_table.follow(
                decode_messages(messages, schemas.QUOTE_PAYLOAD), replay.settings
            )
        )
    return price_table.read(spark)


def stream_live_bars_upsert(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    stops: Sequence[datetime] = (LUNCH_STOP,),
) -> DataFrame:
    """Upsert each bar as its ticks arrive, without waiting for the window to close."""
    replay = Replay(spark, data_dir, "tick_messages", work_dir)
    bar_table = LiveBarTable(replay.path("live_bars"))
    for messages in replay.runs("received_at", stops):
        await_termination(bar_table.follow(decode_messages(messages), replay.settings))
    return bar_table.read(spark)


def stream_sliding_bars(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Aggregate the tick stream into five-minute bars with a one-minute slide interval."""
    replay = Replay(spark, data_dir, "feed_ticks", work_dir)
    return replay.appended([aggregate_sliding_bars(with_event_time(replay.whole()))])


def stream_feed_silences(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Record gaps of more than two minutes in each symbol's ticks, including ongoing gaps."""
    replay = Replay(spark, data_dir, "feed_ticks", work_dir)
    gap_table = TickGapTable(replay.path("silences"))
    await_termination(
        gap_table.follow(with_event_time(replay.whole()), replay.settings)
    )
    return gap_table.read(spark)


def stream_alert_cooldown(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    stops: Sequence[datetime] = (MID_SESSION_STOP,),
) -> DataFrame:
    """Throttle notifications to one per symbol and alert type every 15 minutes, across restarts."""
    replay = Replay(spark, data_dir, "stock_alerts", work_dir)
    return replay.appended(
        notifications(alerts) for alerts in replay.runs("window_start", stops)
    )


def stream_volume_then_jump(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Escalate price jumps that follow a volume alert for the same symbol within five minutes."""
    replay = Replay(spark, data_dir, "stock_alerts", work_dir)
    return replay.appended([jumps_after_surges(replay.whole())])
