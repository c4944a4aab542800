"""Alert rules for intra-bar price jumps and high volume relative to a baseline."""

from dataclasses import dataclass
from datetime import timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from tickwright.functions.measures import percent_change, price_range
from tickwright.operators.baselines import (
    BASELINE_SPAN,
    with_anchored_baseline,
    with_baseline_from_history,
    with_trailing_baseline,
)

PRICE_JUMP = "PRICE_JUMP"
HIGH_VOLUME = "HIGH_VOLUME"

# Alert when a bar's range exceeds 5% of its low price, or its volume exceeds 3x the baseline.
JUMP_THRESHOLD = 0.05
VOLUME_FACTOR = 3.0


@dataclass(frozen=True)
class AlertRules:
    """Alert thresholds and baseline settings. Both comparisons are strict and use unrounded values.

    ``baseline`` controls how a streaming job evaluates a multi-minute batch. ``"trailing"``
    compares each bar with its own trailing window, so alerts are independent of batch boundaries.
    ``"anchored"`` compares all bars with the window preceding the batch's latest minute.
    """

    jump_threshold: float = JUMP_THRESHOLD
    volume_factor: float = VOLUME_FACTOR
    baseline_span: timedelta = BASELINE_SPAN
    baseline: Literal["trailing", "anchored"] = "trailing"

    def __post_init__(self) -> None:
        if self.baseline not in ("trailing", "anchored"):
            raise ValueError(
                f"baseline must be 'trailing' or 'anchored', not {self.baseline!r}"
            )


DEFAULT_RULES = AlertRules()


def is_price_jump(threshold: float = JUMP_THRESHOLD) -> Column:
    """Check whether a bar's price range exceeds the threshold, regardless of direction."""
    return price_range() > threshold


def is_high_volume(factor: float = VOLUME_FACTOR) -> Column:
    """Check whether a bar's volume exceeds ``factor`` times its ``baseline_volume``."""
    return col("total_volume") > col("baseline_volume") * factor


def price_alerts(bars: DataFrame, threshold: float = JUMP_THRESHOLD) -> DataFrame:
    """Return an alert with the low and high price of each bar whose range exceeds the threshold."""
    return _to_alert_rows(bars.filter(is_price_jump(threshold)), _price_alert_struct())


def volume_alerts(bars: DataFrame, factor: float = VOLUME_FACTOR) -> DataFrame:
    """Return an alert with the ``baseline_volume`` and actual volume of each high-volume bar."""
    return _to_alert_rows(bars.filter(is_high_volume(factor)), _volume_alert_struct())


def apply_alert_rules(bars: DataFrame, rules: AlertRules = DEFAULT_RULES) -> DataFrame:
    """Apply both alert rules in a single pass over bars that already have a baseline column."""
    is_jump = is_price_jump(rules.jump_threshold)
    is_surge = is_high_volume(rules.volume_factor)
    structs = array(
        when(is_jump, _price_alert_struct()), when(is_surge, _volume_alert_struct())
    )
    alerts = _to_alert_rows(bars.filter(is_jump | is_surge), explode(structs))
    return alerts.filter(col("alert_type").isNotNull())


def scan_for_alerts(bars: DataFrame, rules: AlertRules = DEFAULT_RULES) -> DataFrame:
    """Detect alerts in deduplicated bars, computing trailing baselines from the same bars."""
    return apply_alert_rules(with_trailing_baseline(bars, rules.baseline_span), rules)


def detect_batch_alerts(
    bars: DataFrame, history: DataFrame, rules: AlertRules = DEFAULT_RULES
) -> DataFrame:
    """Detect alerts in a batch of new bars. ``history`` must already include the batch."""
    add_baseline = (
        with_anchored_baseline
        if rules.baseline == "anchored"
        else with_baseline_from_history
    )
    return apply_alert_rules(add_baseline(bars, history, rules.baseline_span), rules)


def count_alerts_by_minute(
    bars: DataFrame, rules: AlertRules = DEFAULT_RULES
) -> DataFrame:
    """Count bars and alerts per minute. ``bars`` must already have a baseline column."""
    counts = bars.groupBy("window_start").agg(
        count("*").alias("bar_count"),
        count_if(is_price_jump(rules.jump_threshold)).alias("price_alerts"),
        count_if(is_high_volume(rules.volume_factor)).alias("volume_alerts"),
    )
    return counts.withColumn("alert_count", col("price_alerts") + col("volume_alerts"))


def counts_by_type() -> list[Column]:
    """Return the ``price_alerts`` and ``volume_alerts`` aggregates, which count alerts by type."""
    return [
        count_if(col("alert_type") == PRICE_JUMP).alias("price_alerts"),
        count_if(col("alert_type") == HIGH_VOLUME).alias("volume_alerts"),
    ]


def _price_alert_struct() -> Column:
    return _alert_struct(PRICE_JUMP, "low_price", "high_price")


def _volume_alert_struct() -> Column:
    return _alert_struct(HIGH_VOLUME, "baseline_volume", "total_volume")


def _alert_struct(alert_type: str, before_col: str, after_col: str) -> Column:
    return struct(
        lit(alert_type).alias("alert_type"),
        col(before_col).cast("double").alias("value_before"),
        col(after_col).cast("double").alias("value_after"),
    )


def _to_alert_rows(bars: DataFrame, alert_struct: Column) -> DataFrame:
    change = percent_change(col("value_before"), col("value_after"))
    return (
        bars.select("window_start", "symbol", alert_struct.alias("finding"))
        .select("window_start", "symbol", "finding.*")
        .withColumn("change_percentage", change)
    )
