"""Detect price jumps that one-minute bars miss because they cross a minute or session boundary."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    desc,
    explode,
    greatest,
    lag,
    least,
    when,
)

from tickwright.functions.clock import (
    MINUTE,
    to_micros,
    shift_timestamp,
    micros_into_period,
)
from tickwright.functions.measures import relative_change
from tickwright.functions.trading_hours import VIETNAM_CALENDAR, TradingCalendar
from tickwright.operators.alerts import JUMP_THRESHOLD, is_price_jump
from tickwright.operators.bars import BAR_KEY, build_bars, with_window_start
from tickwright.operators.charts import close_price, open_price
from tickwright.operators.joins import join_lookup
from tickwright.operators.ordered import with_bounded_window
from tickwright.operators.ticks import filter_trading_hours, filter_priced_ticks


def find_rolling_jumps(
    ticks: DataFrame, threshold: float = JUMP_THRESHOLD
) -> DataFrame:
    """Find minutes in which any tick's trailing 60-second price range exceeds ``threshold``.

    The sliding window covers a prefix of the tick's minute and a suffix of the previous minute.
    Aligning both minutes by offset reduces it to a forward and a backward running min/max, so the
    cost per tick does not grow with the tick rate.
    """
    priced_ticks = filter_priced_ticks(ticks)
    source_ticks = with_window_start(priced_ticks).withColumnRenamed(
        "window_start", "source_start"
    )
    is_current_minute = col("source_start") == col("window_start")
    price = col("price")
    aligned = (
        join_lookup(
            source_ticks,
            _find_candidate_minutes(priced_ticks, threshold),
            ["symbol", "source_start"],
        )
        .groupBy(
            *BAR_KEY,
            "seen_by_bar",
            micros_into_period("event_time", MINUTE).alias("offset"),
        )
        .agg(
            F.max(when(is_current_minute, col("event_time"))).alias("event_time"),
            F.max(when(is_current_minute, price)).alias("own_high"),
            F.min(when(is_current_minute, price)).alias("own_low"),
            F.max(when(~is_current_minute, price)).alias("earlier_high"),
            F.min(when(~is_current_minute, price)).alias("earlier_low"),
        )
    )
    minute_window = Window.partitionBy(*BAR_KEY)
    prefix_frame = minute_window.orderBy("offset").rowsBetween(
        Window.unboundedPreceding, 0
    )
    suffix_frame = minute_window.orderBy(desc("offset")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    high = greatest(
        F.max("own_high").over(prefix_frame), F.max("earlier_high").over(suffix_frame)
    )
    low = least(
        F.min("own_low").over(prefix_frame), F.min("earlier_low").over(suffix_frame)
    )
    return (
        aligned.withColumns({"high": high, "low": low})
        .withColumn("range", relative_change(col("low"), col("high")))
        .filter(col("event_time").isNotNull() & (col("range") > threshold))
        .groupBy(*BAR_KEY)
        .agg(
            F.min("event_time").alias("first_hit"),
            F.max("range").alias("max_range"),
            bool_or("seen_by_bar").alias("seen_by_bar"),
        )
    )


def _find_candidate_minutes(priced_ticks: DataFrame, threshold: float) -> DataFrame:
    """Find minutes whose price range, combined with the previous minute, exceeds ``threshold``.

    Returns two rows per candidate, one for each source minute. No other minute can contain a
    rolling jump, so all remaining ticks can be skipped.
    """

    def two_minute_range(window: WindowSpec) -> dict[str, Column]:
        frame = window.rangeBetween(-to_micros(MINUTE), 0)
        low = F.min("low_price").over(frame)
        high = F.max("high_price").over(frame)
        return {"range": relative_change(low, high)}

    source_starts = array(shift_timestamp("window_start", -MINUTE), "window_start")
    return (
        with_bounded_window(
            build_bars(priced_ticks),
            ["symbol"],
            "window_start",
            two_minute_range,
            behind=MINUTE,
        )
        .filter(col("range") > threshold)
        .select(
            *BAR_KEY,
            is_price_jump(threshold).alias("seen_by_bar"),
            explode(source_starts).alias("source_start"),
        )
    )


def compute_session_gaps(
    ticks: DataFrame,
    threshold: float = JUMP_THRESHOLD,
    calendar: TradingCalendar = VIETNAM_CALENDAR,
) -> DataFrame:
    """Compute each symbol's relative close-to-open price change over lunch breaks and overnight."""
    sessions = (
        filter_trading_hours(filter_priced_ticks(ticks), calendar)
        .groupBy("symbol", "trade_date", "session_name")
        .agg(open_price(), close_price(), F.min("event_time").alias("first_tick"))
    )
    symbol_window = Window.partitionBy("symbol").orderBy("first_tick")
    gap = relative_change(col("previous_close"), col("open_price"))
    return (
        sessions.withColumn("previous_close", lag("close_price").over(symbol_window))
        .filter(col("previous_close").isNotNull())
        .select("symbol", "trade_date", "session_name", "previous_close", "open_price")
        .withColumns({"gap": gap, "is_jump": F.abs(gap) > threshold})
    )
