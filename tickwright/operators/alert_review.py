"""Alert analysis: counts, sessionization, tick drill-downs, forward returns and backtests."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    count_if,
    desc,
    grouping_id,
    inline,
    lag,
    last,
    lit,
    struct,
    when,
)

from tickwright import schemas
from tickwright.functions.clock import (
    DAY,
    MINUTE,
    to_micros,
    micros_between,
    period_index,
    shift_timestamp,
)
from tickwright.functions.trading_hours import VIETNAM_CALENDAR, TradingCalendar
from tickwright.operators.alerts import (
    DEFAULT_RULES,
    HIGH_VOLUME,
    JUMP_THRESHOLD,
    PRICE_JUMP,
    AlertRules,
    is_high_volume,
    is_price_jump,
)
from tickwright.operators.bars import BAR_KEY, with_window_start
from tickwright.operators.baselines import with_batched_baseline, with_trailing_baseline
from tickwright.operators.charts import build_candles
from tickwright.operators.joins import join_lookup
from tickwright.operators.ordered import top_n_per_key, with_bounded_window
from tickwright.operators.ticks import filter_keyed_ticks
from tickwright.sources.scratch import materialize

SWEPT_JUMP_PERCENTS = (1, 2, 3, 5, 8, 10)
SWEPT_VOLUME_PERCENTS = (150, 200, 300, 500, 1000)

_COUNT_DIMENSIONS = ("trade_date", "symbol", "alert_type")
_GROUPING_SETS = {
    "day_symbol_type": ("trade_date", "symbol", "alert_type"),
    "day_type": ("trade_date", "alert_type"),
    "symbol_type": ("symbol", "alert_type"),
    "type": ("alert_type",),
}


def aggregate_alert_counts(
    alerts: DataFrame, calendar: TradingCalendar = VIETNAM_CALENDAR
) -> DataFrame:
    """Compute distinct alert counts and maximum change by day, symbol and type, with subtotals."""
    base_counts = (
        alerts.groupBy(*BAR_KEY, "alert_type")
        .agg(F.max("change_percentage").alias("max_change"))
        .groupBy(
            calendar.trade_date("window_start").alias("trade_date"),
            "symbol",
            "alert_type",
        )
        .agg(F.count("*").alias("alert_count"), F.max("max_change").alias("max_change"))
    )

    def is_level(group_keys: Sequence[str]) -> Column:
        bits = "".join("0" if name in group_keys else "1" for name in _COUNT_DIMENSIONS)
        return grouping_id() == int(bits, 2)

    level = coalesce(
        *(when(is_level(keys), name) for name, keys in _GROUPING_SETS.items())
    )
    return (
        base_counts.groupingSets(
            [list(keys) for keys in _GROUPING_SETS.values()], *_COUNT_DIMENSIONS
        )
        .agg(
            level.alias("group_level"),
            F.sum("alert_count").alias("alert_count"),
            F.max("max_change").alias("max_change"),
        )
        .select("group_level", *_COUNT_DIMENSIONS, "alert_count", "max_change")
    )


def deduplicate_alerts(alerts: DataFrame) -> DataFrame:
    """Deduplicate alerts from retried batches, keeping the version with the largest change."""
    value_cols = ("change_percentage", "value_after", "value_before")
    return (
        alerts.groupBy(*BAR_KEY, "alert_type")
        .agg(*(F.max(struct(*value_cols))[name].alias(name) for name in value_cols))
        .select(*schemas.ALERT.names)
    )


def sessionize_alerts(alerts: DataFrame, max_gap: timedelta = 5 * MINUTE) -> DataFrame:
    """Group each symbol's alerts into episodes, splitting at gaps longer than ``max_gap``.

    Days are sessionized in parallel. Only episodes near midnight, at most two per symbol and day,
    are then merged across days.
    """
    minute_alerts = (
        alerts.filter(col("symbol").isNotNull())
        .groupBy("symbol", col("window_start").alias("first_start"))
        .agg(
            bool_or(col("alert_type") == PRICE_JUMP).cast("long").alias("price_alerts"),
            bool_or(col("alert_type") == HIGH_VOLUME)
            .cast("long")
            .alias("volume_alerts"),
        )
        .withColumn("last_start", col("first_start"))
    )
    daily_episodes = _merge_adjacent_episodes(
        minute_alerts, period_index("first_start", DAY), max_gap
    )
    lookback_day = period_index(shift_timestamp("first_start", -max_gap), DAY)
    lookahead_day = period_index(shift_timestamp("last_start", max_gap), DAY)
    return _merge_adjacent_episodes(
        daily_episodes, when(lookback_day == lookahead_day, lookahead_day), max_gap
    )


def _merge_adjacent_episodes(
    episodes: DataFrame, group_key: Column, max_gap: timedelta
) -> DataFrame:
    window = Window.partitionBy("symbol", "group").orderBy("first_start")
    gap_micros = micros_between(lag("last_start").over(window), "first_start")
    return (
        episodes.withColumn("group", group_key)
        .withColumn("starts_anew", gap_micros > to_micros(max_gap))
        .withColumn("episode", count_if("starts_anew").over(window))
        .groupBy("symbol", "group", "episode")
        .agg(
            F.min("first_start").alias("first_start"),
            F.max("last_start").alias("last_start"),
            F.sum("price_alerts").alias("price_alerts"),
            F.sum("volume_alerts").alias("volume_alerts"),
        )
        .drop("group", "episode")
    )


def sweep_thresholds(
    bars: DataFrame,
    jump_percents: Sequence[int] = SWEPT_JUMP_PERCENTS,
    volume_percents: Sequence[int] = SWEPT_VOLUME_PERCENTS,
) -> DataFrame:
    """Count the deduplicated bars and the symbols each threshold would flag, in a single pass."""
    candidates = [
        *(
            (PRICE_JUMP, percent, is_price_jump(percent / 100))
            for percent in jump_percents
        ),
        *(
            (HIGH_VOLUME, percent, is_high_volume(percent / 100))
            for percent in volume_percents
        ),
    ]
    symbol_counts = (
        with_trailing_baseline(bars)
        .groupBy("symbol")
        .agg(
            F.count("*").alias("bars"),
            array(*(count_if(condition) for _, _, condition in candidates)).alias(
                "alerts"
            ),
        )
    )
    metrics = [
        struct(
            lit(alert_type).alias("alert_type"),
            lit(percent).alias("threshold_percent"),
            coalesce(F.sum(col("alerts")[index]), lit(0)).alias("alert_count"),
            count_if(col("alerts")[index] > 0).alias("symbol_count"),
        )
        for index, (alert_type, percent, _) in enumerate(candidates)
    ]
    return (
        symbol_counts.agg(
            array(*metrics).alias("outcomes"), F.sum("bars").alias("bars")
        )
        .select(inline("outcomes"), "bars")
        .withColumn("alert_share", col("alert_count") / col("bars"))
        .drop("bars")
    )


def compare_baseline_alerts(
    bars: DataFrame,
    batch_width: timedelta = 5 * MINUTE,
    rules: AlertRules = DEFAULT_RULES,
    calendar: TradingCalendar = VIETNAM_CALENDAR,
) -> DataFrame:
    """Count the deduplicated bars per day that alert under both baseline types or only one."""
    bars = materialize(bars.select(*BAR_KEY, "total_volume"), "bars")
    bars_by_baseline = {
        "trailing": with_trailing_baseline(bars, rules.baseline_span),
        "anchored": with_batched_baseline(bars, batch_width, rules.baseline_span),
    }
    trailing_alerts, anchored_alerts = (
        df.filter(is_high_volume(rules.volume_factor)).select(
            *BAR_KEY, lit(kind).alias("kind")
        )
        for kind, df in bars_by_baseline.items()
    )
    return (
        trailing_alerts.unionByName(anchored_alerts)
        .groupBy(*BAR_KEY)
        .agg(*(bool_or(col("kind") == kind).alias(kind) for kind in bars_by_baseline))
        .groupBy(calendar.trade_date("window_start").alias("trade_date"))
        .agg(
            count_if(col("trailing") & col("anchored")).alias("under_both"),
            count_if(~col("anchored")).alias("only_trailing"),
            count_if(~col("trailing")).alias("only_anchored"),
        )
    )


def find_top_surge_ticks(
    ticks: DataFrame, count: int = 3, rules: AlertRules = DEFAULT_RULES
) -> DataFrame:
    """Return the top ``count`` ticks by volume for each minute that triggers the volume rule."""
    valid_ticks = with_window_start(
        filter_keyed_ticks(ticks).filter(col("volume").isNotNull())
    )
    volumes = valid_ticks.groupBy(*BAR_KEY).agg(F.sum("volume").alias("total_volume"))
    surges = with_trailing_baseline(volumes, rules.baseline_span).filter(
        is_high_volume(rules.volume_factor)
    )
    sort_order = [desc("volume"), asc("event_time"), asc_nulls_last("price")]
    surge_ticks = join_lookup(
        valid_ticks, surges.select(*BAR_KEY, "total_volume"), BAR_KEY
    )
    ranked = top_n_per_key(surge_ticks, BAR_KEY, sort_order, count, "tick_rank")
    return ranked.select(
        *BAR_KEY, "total_volume", "tick_rank", "event_time", "price", "volume"
    )


def compute_post_jump_returns(
    ticks: DataFrame,
    horizon_minutes: Sequence[int] = (5, 30),
    threshold: float = JUMP_THRESHOLD,
) -> DataFrame:
    """Compute each price-jump minute's close, and its forward price and return at each horizon.

    Horizons end on minute boundaries, so the as-of price is the close of the last candle before
    the boundary. That candle is never older than the jump candle, which bounds the window.
    """

    def build_forward_prices(window: WindowSpec) -> dict[str, Column]:
        return {
            f"price_{minutes}m": last("close_price").over(
                window.rangeBetween(0, to_micros(minutes * MINUTE))
            )
            for minutes in horizon_minutes
        }

    candles = with_bounded_window(
        build_candles(ticks),
        ["symbol"],
        "window_start",
        build_forward_prices,
        ahead=max(horizon_minutes) * MINUTE,
    )
    return candles.filter(is_price_jump(threshold)).select(
        *BAR_KEY,
        col("close_price").alias("end_price"),
        *(f"price_{minutes}m" for minutes in horizon_minutes),
        *(
            (col(f"price_{minutes}m") / col("close_price") - 1).alias(
                f"return_{minutes}m"
            )
            for minutes in horizon_minutes
        ),
    )
