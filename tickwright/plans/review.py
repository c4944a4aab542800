"""Alert analysis: counts, causes, subsequent price moves and events the rules missed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickwright.operators.alert_review import (
    aggregate_alert_counts,
    compare_baseline_alerts,
    sessionize_alerts,
    find_top_surge_ticks,
    compute_post_jump_returns,
    sweep_thresholds,
)
from tickwright.operators.alerts import is_high_volume
from tickwright.operators.bars import get_bars_with_symbol, volume_series
from tickwright.operators.baselines import with_time_of_day_baseline
from tickwright.operators.co_jumps import (
    collect_jump_minutes,
    find_linked_groups,
    find_linked_pairs,
)
from tickwright.operators.hidden_jumps import find_rolling_jumps, compute_session_gaps
from tickwright.operators.tick_audits import recheck_jumps_without_outliers
from tickwright.sources.dataset import read_table


def alert_counts_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored alerts by day, symbol and type, with subtotals for dashboards."""
    return aggregate_alert_counts(read_table(spark, data_dir, "stock_alerts"))


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each symbol's alerts into episodes with gaps of at most five minutes."""
    return sessionize_alerts(read_table(spark, data_dir, "stock_alerts"))


def alert_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts each rule would raise on the stored bars at several thresholds."""
    return sweep_thresholds(
        get_bars_with_symbol(read_table(spark, data_dir, "stock_summary"))
    )


def baseline_mode_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily volume alert counts under trailing and five-minute batch-anchored baselines."""
    return compare_baseline_alerts(
        volume_series(read_table(spark, data_dir, "stock_summary"))
    )


def false_jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price-jump minutes, flagging false positives caused by outlier tick prices."""
    return recheck_jumps_without_outliers(read_table(spark, data_dir, "tick_archive"))


def alert_evidence_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each high-volume minute's three largest ticks, to tell block trades from bursts."""
    return find_top_surge_ticks(read_table(spark, data_dir, "tick_archive"))


def alert_price_aftermath(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prices and returns five and thirty minutes after each price-jump minute."""
    return compute_post_jump_returns(read_table(spark, data_dir, "tick_archive"))


def rolling_price_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minutes with a rolling 60-second price range above 5%, even across minute boundaries."""
    return find_rolling_jumps(read_table(spark, data_dir, "tick_archive"))


def session_gap_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's lunch-break and overnight price gaps."""
    return compute_session_gaps(read_table(spark, data_dir, "tick_archive"))


def time_of_day_volume_alerts(
    spark: SparkSession, data_dir: str, min_days: int = 3
) -> DataFrame:
    """Return bars above three times the trailing two-week median volume for their time of day."""
    bars = with_time_of_day_baseline(
        volume_series(read_table(spark, data_dir, "stock_summary"))
    )
    return bars.filter((col("history_days") >= min_days) & is_high_volume())


def co_jumping_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symbol pairs with at least two shared jump minutes and Jaccard similarity >= 0.1."""
    return find_linked_pairs(
        collect_jump_minutes(read_table(spark, data_dir, "stock_alerts"))
    )


def co_jumping_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into the connected components formed by co-jumping pairs."""
    return find_linked_groups(
        collect_jump_minutes(read_table(spark, data_dir, "stock_alerts"))
    )
