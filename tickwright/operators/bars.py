"""Aggregate ticks into bars and deduplicate stored bars.

Every aggregate here is partially computed before the shuffle, so a hot symbol does not cause skew.
After deduplication, a symbol has at most 1,440 bars per day regardless of its tick rate.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, struct

from tickwright import schemas
from tickwright.functions.clock import MINUTE, period_start, shift_timestamp

BAR_KEY = ("symbol", "window_start")

# Rank by volume first, because the highest-volume version of a bar is the most complete.
_VERSION_ORDER = ("total_volume", "avg_price", "high_price", "low_price")


def bar_aggregates() -> list[Column]:
    """Return aggregates for the four bar measures. Nulls are ignored and the mean is unweighted."""
    return [
        avg("price").alias("avg_price"),
        F.sum("volume").alias("total_volume"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
    ]


def tick_count() -> Column:
    """Count the ticks in a group."""
    return count("*").alias("tick_count")


def with_window_start(ticks: DataFrame, width: timedelta = MINUTE) -> DataFrame:
    """Add the ``window_start`` of each tick's bar, dropping ticks with a null ``event_time``."""
    valid_ticks = ticks.filter(col("event_time").isNotNull())
    return valid_ticks.withColumn("window_start", period_start("event_time", width))


def with_window_end(bars: DataFrame, width: timedelta = MINUTE) -> DataFrame:
    """Add ``window_end``, the bar's exclusive end timestamp."""
    return bars.withColumn("window_end", shift_timestamp("window_start", width))


def build_bars(ticks: DataFrame, width: timedelta = MINUTE) -> DataFrame:
    """Aggregate ticks into one bar per symbol and non-empty window. Null symbols form one group."""
    bars = with_window_start(ticks, width).groupBy(*BAR_KEY).agg(*bar_aggregates())
    return with_window_end(bars, width).select(*schemas.BAR.names)


def flatten_window(bars: DataFrame) -> DataFrame:
    """Flatten ``bar_window`` into leading start and end columns; drop bars with a null start."""
    other_cols = [name for name in bars.columns if name != "bar_window"]
    return bars.select(
        col("bar_window.start").alias("window_start"),
        col("bar_window.end").alias("window_end"),
        *other_cols,
    ).filter(col("window_start").isNotNull())


def best_version_aggregates(through: str = "low_price") -> list[Column]:
    """Return aggregates selecting the measures of a bar's top-ranked version. Nulls rank lowest.

    Measures after ``through`` in ``_VERSION_ORDER`` cannot affect earlier ones and are not read.
    """
    measure_cols = _VERSION_ORDER[: _VERSION_ORDER.index(through) + 1]
    best_version = F.max(struct(*measure_cols))
    return [best_version[name].alias(name) for name in measure_cols]


def distinct_bars(bars: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Deduplicate bars from retried batches or restarts, keeping one row per symbol and minute.

    ``within`` lists columns derived from ``window_start``, such as its day. They are preserved, and
    input already partitioned by symbol and one of these columns is not shuffled again.
    """
    deduplicated = bars.groupBy("symbol", *within, "window_start").agg(
        *best_version_aggregates(), F.max("window_end").alias("window_end")
    )
    return deduplicated.select(*schemas.BAR.names, *within)


def get_bars_with_symbol(bars: DataFrame) -> DataFrame:
    """Return deduplicated bars with a non-null symbol."""
    return distinct_bars(bars.filter(col("symbol").isNotNull()))


def price_series(bars: DataFrame) -> DataFrame:
    """Return ``avg_price`` per symbol and minute for deduplicated bars with a positive price."""
    valid_bars = bars.filter(col("symbol").isNotNull())
    deduplicated = valid_bars.groupBy(*BAR_KEY).agg(
        *best_version_aggregates(through="avg_price")
    )
    return deduplicated.filter(col("avg_price") > 0).select(*BAR_KEY, "avg_price")


def volume_series(bars: DataFrame) -> DataFrame:
    """Return the maximum non-null ``total_volume`` per symbol and minute."""
    valid_bars = bars.filter(
        col("symbol").isNotNull() & col("total_volume").isNotNull()
    )
    return valid_bars.groupBy(*BAR_KEY).agg(F.max("total_volume").alias("total_volume"))
