"""Batch queries over stored data for each stage of the alerting pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tickwright import schemas
from tickwright.functions.clock import MINUTE, shift_timestamp
from tickwright.operators.alerts import (
    apply_alert_rules,
    count_alerts_by_minute,
    is_high_volume,
    price_alerts,
    scan_for_alerts,
    volume_alerts,
)
from tickwright.operators.bars import BAR_KEY, build_bars
from tickwright.operators.baselines import (
    BASELINE_SPAN,
    compute_anchored_baseline,
    get_latest_window_start,
    with_batched_baseline,
    with_stored_baseline,
)
from tickwright.operators.skew import get_latest_start_and_skew
from tickwright.operators.ticks import decode_messages, filter_trading_hours
from tickwright.sources.console import preview
from tickwright.sources.dataset import read_table
from tickwright.sources.scratch import cached


def decode_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message into its partition, offset and typed fields, including bid and ask."""
    ticks = decode_messages(
        read_table(spark, data_dir, "tick_messages"), schemas.QUOTE_PAYLOAD
    )
    return ticks.select(
        "partition_id", "msg_offset", *schemas.FEED_TICK.names, "event_time"
    )


def session_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter archived ticks to trading hours and add their trade date and session."""
    ticks = filter_trading_hours(read_table(spark, data_dir, "tick_archive"))
    return ticks.select(
        "symbol", "price", "volume", "event_time", "trade_date", "session_name"
    )


def minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate archived ticks into one-minute bars, including late ticks a stream would drop."""
    return build_bars(read_table(spark, data_dir, "tick_archive"))


def price_jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each archived bar whose price range exceeds 5% of its low."""
    bars = read_table(spark, data_dir, "bar_archive")
    return price_alerts(bars.withColumn("window_start", col("bar_window.start")))


def trailing_volume_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored bar with its symbol's mean volume over the preceding five minutes."""
    return with_stored_baseline(read_table(spark, data_dir, "stock_summary")).select(
        *BAR_KEY,
        "total_volume",
        "baseline_rows",
        "baseline_volume",
        coalesce(is_high_volume(), lit(False)).alias("is_high"),
    )


def summary_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the price and volume alert rules to every summary table row, as a live run would."""
    return apply_alert_rules(
        with_stored_baseline(read_table(spark, data_dir, "stock_summary"))
    )


def anchored_volume_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's mean volume over the five minutes before the latest stored bar."""
    bars = read_table(spark, data_dir, "stock_summary")
    return compute_anchored_baseline(bars, get_latest_window_start(bars))


def anchored_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume alerts for a run with five-minute batches and one baseline per batch."""
    bars = read_table(spark, data_dir, "stock_summary")
    return volume_alerts(with_batched_baseline(bars, batch_width=5 * MINUTE))


def replay_session_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute price and volume alerts from the archived ticks within trading hours."""
    ticks = filter_trading_hours(read_table(spark, data_dir, "tick_archive"))
    return scan_for_alerts(build_bars(ticks))


def batch_alert_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bars and alerts per stored minute, and print the latest minute's bars and alerts."""
    bars = read_table(spark, data_dir, "stock_summary")
    start, (latest, skew) = col("window_start"), get_latest_start_and_skew(bars)
    with cached(
        bars.filter(start >= shift_timestamp(latest, -BASELINE_SPAN))
    ) as recent_bars:
        with_baseline = with_stored_baseline(recent_bars, crowding=skew)
        preview("Bars of the newest batch", recent_bars.filter(start == latest))
        preview(
            "Alerts of the newest batch",
            apply_alert_rules(with_baseline.filter(start == latest)),
        )
    return count_alerts_by_minute(with_stored_baseline(bars, crowding=skew))
