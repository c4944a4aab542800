"""Classify traded volume as buyer- or seller-initiated (Lee and Ready, 1991)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    last,
    max_by,
    min_by,
    try_divide,
    when,
)

from tickwright.functions.trading_hours import VIETNAM_CALENDAR, TradingCalendar
from tickwright.operators.bars import BAR_KEY, with_window_start
from tickwright.operators.ticks import filter_priced_ticks

_BUY, _SELL = 1, -1


def compute_order_flow(
    quotes: DataFrame, calendar: TradingCalendar = VIETNAM_CALENDAR
) -> DataFrame:
    """Compute buy, sell and unclassified volume and order ``imbalance`` per symbol and minute.

    The quote rule classifies a trade above the midpoint of a valid quote as a buy and one below
    it as a sell. Other trades fall back to the tick rule: the direction of the day's most recent
    price change, using the highest trade price at each timestamp.

    Ticks are pre-aggregated by timestamp and the tick rule is applied within each minute first.
    The daily window then sees only one row per minute, so a hot symbol spreads over many tasks.
    """
    price = col("price")
    bid = col("bid")
    ask = col("ask")
    volume = col("volume")
    quote_direction = when((bid > 0) & (bid <= ask), _direction(bid + ask, 2 * price))
    timestamp_totals = (
        filter_priced_ticks(quotes)
        .filter(volume > 0)
        .groupBy("symbol", "event_time")
        .agg(
            F.max(price).alias("price"),
            *_sum_volumes(_split_volume_by_side(volume, quote_direction)),
        )
    )

    minute_window = Window.partitionBy(*BAR_KEY).orderBy("event_time")
    minute_totals = (
        with_window_start(timestamp_totals)
        .withColumn("change", _direction(lag(price).over(minute_window), price))
        .withColumn("change", last("change", ignorenulls=True).over(minute_window))
        .groupBy(*BAR_KEY)
        .agg(
            min_by(price, "event_time").alias("open"),
            max_by(price, "event_time").alias("close"),
            max_by("change", "event_time").alias("last_change"),
            *_sum_volumes(_resolve_unclassified_volume(col("change"))),
        )
    )

    day_window = Window.partitionBy("symbol", "trade_date").orderBy("window_start")
    preceding_frame = day_window.rowsBetween(Window.unboundedPreceding, -1)
    previous_direction = last(
        coalesce("last_change", "opening"), ignorenulls=True
    ).over(preceding_frame)
    buy_volume = col("buy_volume")
    sell_volume = col("sell_volume")
    return (
        minute_totals.withColumn("trade_date", calendar.trade_date("window_start"))
        .withColumn("opening", _direction(lag("close").over(day_window), col("open")))
        .withColumn("opening", coalesce("opening", previous_direction))
        .withColumns(_resolve_unclassified_volume(col("opening")))
        .select(*BAR_KEY, buy_volume, sell_volume, "unknown_volume")
        .withColumn(
            "imbalance", try_divide(buy_volume - sell_volume, buy_volume + sell_volume)
        )
    )


def _direction(reference: Column, price: Column) -> Column:
    return when(price > reference, _BUY).when(price < reference, _SELL)


def _split_volume_by_side(volume: Column, direction: Column) -> dict[str, Column]:
    sides = {"buy_volume": _BUY, "sell_volume": _SELL, "unknown_volume": None}
    return {
        name: when(direction.eqNullSafe(side), volume).otherwise(0)
        for name, side in sides.items()
    }


def _resolve_unclassified_volume(direction: Column) -> dict[str, Column]:
    """Reassign ``unknown_volume`` to buy or sell volume where ``direction`` is not null."""
    reclassified = _split_volume_by_side(col("unknown_volume"), direction)
    return reclassified | {
        name: col(name) + reclassified[name] for name in ("buy_volume", "sell_volume")
    }


def _sum_volumes(volumes: dict[str, Column]) -> list[Column]:
    return [F.sum(volume).alias(name) for name, volume in volumes.items()]
