"""Price chart series: candles, bar rollups, forward-filled minutes, VWAP and Bollinger bands."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    explode,
    inline_outer,
    last,
    lead,
    lit,
    sequence,
    stddev_pop,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from tickwright import schemas
from tickwright.functions.clock import (
    DAY,
    MINUTE,
    floor_div,
    to_micros,
    period_index,
    period_start,
)
from tickwright.functions.trading_hours import VIETNAM_CALENDAR, TradingCalendar
from tickwright.operators.bars import (
    BAR_KEY,
    distinct_bars,
    tick_count,
    with_window_start,
)
from tickwright.operators.joins import join_lookup
from tickwright.operators.ordered import with_running_totals
from tickwright.operators.skew import MAX_BLOCK_ROWS, route_by_skew
from tickwright.operators.ticks import filter_priced_ticks

CHART_WIDTHS_MINUTES = (5, 15, 60, 1440)

# The aggregate function that merges each column's partial results into a period total.
_ROLLUP_AGGREGATES = {
    "bar_count": F.sum,
    "price_sum": F.sum,
    "price_count": F.sum,
    "total_volume": F.sum,
    "high_price": F.max,
    "low_price": F.min,
}


def open_price() -> Column:
    """Return the price of a group's earliest tick, breaking ties by lowest price."""
    return F.min(struct("event_time", "price"))["price"].alias("open_price")


def close_price() -> Column:
    """Return the price of a group's latest tick, breaking ties by highest price."""
    return F.max(struct("event_time", "price"))["price"].alias("close_price")


def build_candles(ticks: DataFrame) -> DataFrame:
    """Build one-minute candles from ticks with a valid price.

    Only positive volumes contribute to the total volume and VWAP.
    """
    positive_volume = when(col("volume") > 0, col("volume"))
    return (
        with_window_start(filter_priced_ticks(ticks))
        .groupBy(*BAR_KEY)
        .agg(
            open_price(),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            close_price(),
            tick_count(),
            coalesce(F.sum(positive_volume), lit(0)).alias("total_volume"),
            (F.sum(col("price") * positive_volume) / F.sum(positive_volume)).alias(
                "vwap"
            ),
        )
    )


def roll_up_stored_bars(
    stored_bars: DataFrame,
    widths: Sequence[int] = CHART_WIDTHS_MINUTES,
    max_block_rows: int = MAX_BLOCK_ROWS,
) -> DataFrame:
    """Apply :func:`roll_up_bars` to a table that may contain multiple versions of a bar.

    Deduplication and aggregation share one sort and one shuffle by symbol and widest period.
    Skewed symbols are deduplicated separately first, so that all of a period's versions do not end
    up in a single task.
    """
    widest_period = period_start("window_start", max(widths) * MINUTE)
    start_cols = _period_start_column_names(widths)
    versions = stored_bars.select(*schemas.BAR.names)
    deskewed = route_by_skew(
        versions, widest_period, lambda df: df, distinct_bars, max_block_rows
    )
    partitioned = _with_period_starts(
        deskewed.repartition("symbol", widest_period), start_cols
    )
    return roll_up_bars(
        distinct_bars(partitioned, within=list(start_cols.values())), widths
    )


def roll_up_bars(
    bars: DataFrame, widths: Sequence[int] = CHART_WIDTHS_MINUTES
) -> DataFrame:
    """Roll up deduplicated one-minute bars into epoch-aligned bars of each width in minutes.

    Bars are aggregated once at the greatest common divisor of the widths, and every width is
    derived from that result. Widths that divide one another use windows with the same sort order,
    so a task aggregates one period at a time instead of keeping all its periods in hash tables.
    """
    start_cols = _period_start_column_names(widths)
    base_width = math.gcd(*widths)

    def period_totals(width: int) -> Column:
        """Return a struct of totals on each period's first row, and null on all other rows."""
        partition_cols = [
            name for other_width, name in start_cols.items() if other_width % width == 0
        ]
        order_cols = [
            name for name in start_cols.values() if name not in partition_cols
        ]
        window = Window.partitionBy("symbol", *partition_cols).orderBy(
            *order_cols, "window_start"
        )
        full_frame = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        fields = [
            agg_fn(name).over(full_frame).alias(name)
            for name, agg_fn in _ROLLUP_AGGREGATES.items()
        ]
        return when(F.row_number().over(window) == 1, struct(*fields))

    agg_inputs = {
        "bar_count": lit(1),
        "price_sum": col("avg_price"),
        "price_count": col("avg_price").isNotNull().cast("int"),
    }
    base_totals = (
        _with_period_starts(bars, start_cols)
        .withColumns(agg_inputs)
        .withColumn("totals", period_totals(base_width))
        .filter(col("totals").isNotNull())
        .select(*BAR_KEY, *start_cols.values(), "totals.*")
    )
    periods = [
        struct(
            lit(width).alias("width_minutes"),
            col(start_cols[width]).alias("period_start"),
            (
                struct(*_ROLLUP_AGGREGATES)
                if width == base_width
                else period_totals(width)
            ).alias("totals"),
        )
        for width in widths
    ]
    return (
        base_totals.select("symbol", array(*periods).alias("periods"))
        .select("symbol", inline_outer("periods"))
        .filter(col("totals").isNotNull())
        .select(
            "width_minutes",
            "symbol",
            "period_start",
            "totals.bar_count",
            try_divide("totals.price_sum", "totals.price_count").alias("avg_price"),
            "totals.total_volume",
            "totals.high_price",
            "totals.low_price",
        )
    )


def _period_start_column_names(widths: Sequence[int]) -> dict[int, str]:
    """Map the widths and their GCD to period start column names, widest first."""
    widest_first = sorted({*widths, math.gcd(*widths)}, reverse=True)
    return {width: f"_start_{width}" for width in widest_first}


def _with_period_starts(bars: DataFrame, start_cols: Mapping[int, str]) -> DataFrame:
    """Add missing period start columns. Replacing existing ones would trigger another sort."""
    return bars.withColumns(
        {
            name: period_start("window_start", width * MINUTE)
            for width, name in start_cols.items()
            if name not in bars.columns
        }
    )


def forward_fill_sessions(
    bars: DataFrame, calendar: TradingCalendar = VIETNAM_CALENDAR
) -> DataFrame:
    """Return every minute of each session in which a symbol has a bar, forward-filling prices.

    Expects deduplicated bars. Each bar is exploded into the minutes up to the next bar, and a
    session's first bar also covers the minutes before it, which avoids joining to a minute grid.
    """
    start = unix_micros("window_start")
    step = to_micros(MINUTE)
    session_window = Window.partitionBy("symbol", "opens").orderBy("window_start")
    fill_ranges = (
        bars.withColumn("session", calendar.session_span("window_start"))
        .filter(calendar.is_open("window_start"))
        .select(*BAR_KEY, "avg_price", "total_volume", "session.*")
        .select(
            "symbol",
            "total_volume",
            start.alias("bar"),
            last("avg_price", ignorenulls=True).over(session_window).alias("price"),
            when(F.row_number().over(session_window) == 1, unix_micros("opens"))
            .otherwise(start)
            .alias("first"),
            coalesce(lead(start).over(session_window), unix_micros("closes")).alias(
                "end"
            ),
        )
    )
    minute, bar_start = col("minute"), col("bar")
    minutes = sequence("first", col("end") - step, lit(step).cast("long"))
    return fill_ranges.withColumn("minute", explode(minutes)).select(
        "symbol",
        timestamp_micros(minute).alias("window_start"),
        when(minute >= bar_start, col("price")).alias("price"),
        coalesce(when(minute == bar_start, col("total_volume")), lit(0)).alias(
            "total_volume"
        ),
        (minute != bar_start).alias("is_filled"),
    )


def with_day_vwap(
    ticks: DataFrame,
    calendar: TradingCalendar = VIETNAM_CALENDAR,
    max_block_rows: int = MAX_BLOCK_ROWS,
) -> DataFrame:
    """Return each valid trade with its symbol's cumulative volume and VWAP for the trading day."""
    columns = ("symbol", "event_time", "price", "volume")
    keys = ("symbol", "event_time")
    block = period_index("event_time", 10 * MINUTE)
    turnover = col("price") * col("volume")

    def with_day_totals(
        df: DataFrame, volume_col: Column, turnover_col: Column
    ) -> DataFrame:
        dated = df.withColumn("trade_date", calendar.trade_date("event_time"))
        amounts = {"day_volume": volume_col, "day_turnover": turnover_col}
        return with_running_totals(
            dated, ["symbol", "trade_date"], "event_time", block, amounts
        )

    def apply_window(trades: DataFrame) -> DataFrame:
        return with_day_totals(trades, col("volume"), turnover)

    def aggregate_and_join(trades: DataFrame) -> DataFrame:
        timestamp_totals = trades.groupBy(*keys).agg(
            F.sum("volume").alias("day_volume"), F.sum(turnover).alias("day_turnover")
        )
        running_totals = with_day_totals(
            timestamp_totals, col("day_volume"), col("day_turnover")
        )
        return join_lookup(trades, running_totals, keys)

    valid_trades = filter_priced_ticks(ticks).filter(col("volume") > 0).select(*columns)
    return route_by_skew(
        valid_trades, block, apply_window, aggregate_and_join, max_block_rows
    ).select(
        *columns,
        "day_volume",
        (col("day_turnover") / col("day_volume")).alias("day_vwap"),
    )


def compute_bollinger_bands(
    prices: DataFrame, length: int = 20, deviations: float = 2.0
) -> DataFrame:
    """Compute the moving average price over ``length`` bars, with upper and lower bands.

    The window frame counts bars rather than minutes, so it can span any time gap. Bars are
    therefore numbered first, then split into equal blocks that each overlap the previous one.
    """
    numbered = with_running_totals(
        prices,
        ["symbol"],
        "window_start",
        period_index("window_start", DAY),
        {"number": lit(1).cast("long")},
    )
    row_number = col("number")
    block_size = 50 * length
    own_block = floor_div(row_number, block_size)
    target_blocks = sequence(own_block, floor_div(row_number + length - 1, block_size))
    frame = (
        Window.partitionBy("symbol", "block")
        .orderBy("number")
        .rowsBetween(1 - length, 0)
    )
    mean = col("moving_mean")
    band_offset = col("deviation") * deviations
    return (
        numbered.withColumn("block", explode(target_blocks))
        .withColumns(
            {
                "moving_mean": avg("avg_price").over(frame),
                "deviation": stddev_pop("avg_price").over(frame),
            }
        )
        .filter((col("block") == own_block) & (row_number >= length))
        .select(
            *BAR_KEY,
            "avg_price",
            mean,
            (mean - band_offset).alias("lower_band"),
            (mean + band_offset).alias("upper_band"),
        )
    )
