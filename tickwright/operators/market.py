"""Per-symbol and market-wide statistics: returns, top movers, risk, spreads, breadth and beta.

``prices`` is always the output of :func:`tickwright.operators.bars.price_series`.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    covar_pop,
    exp,
    lag,
    lead,
    least,
    lit,
    ln,
    max_by,
    min_by,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from tickwright.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    to_micros,
    micros_between,
    period_index,
    period_start,
)
from tickwright.functions.measures import relative_change
from tickwright.functions.trading_hours import VIETNAM_CALENDAR, TradingCalendar
from tickwright.operators.bars import BAR_KEY
from tickwright.operators.joins import null_safe_join
from tickwright.operators.ordered import (
    top_n_per_key,
    with_bounded_window,
    with_running_totals,
)
from tickwright.operators.ticks import filter_keyed_ticks


def lag_one_minute(column: str, window: WindowSpec) -> Column:
    """Return ``column`` from the symbol's bar exactly one minute earlier, or null if missing."""
    gap_micros = micros_between(lag("window_start").over(window), "window_start")
    return when(gap_micros == to_micros(MINUTE), lag(column).over(window))


def get_consecutive_prices(prices: DataFrame) -> DataFrame:
    """Keep bars that have a bar in the previous minute, adding its price as ``earlier_price``."""

    def lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {"earlier_price": lag_one_minute("avg_price", window)}

    lagged = with_bounded_window(
        prices, ["symbol"], "window_start", lag_columns, behind=MINUTE
    )
    return lagged.filter(col("earlier_price").isNotNull())


def compute_minute_returns(prices: DataFrame) -> DataFrame:
    """Compute ``log_return`` between bars in consecutive minutes."""
    log_return = ln(col("avg_price") / col("earlier_price"))
    return get_consecutive_prices(prices).select(
        *BAR_KEY, log_return.alias("log_return")
    )


def find_top_movers(
    prices: DataFrame, count: int = 10, calendar: TradingCalendar = VIETNAM_CALENDAR
) -> DataFrame:
    """Return each day's top ``count`` gainers and losers by return from first bar to last."""
    day_return = col("day_return")
    daily_returns = (
        prices.groupBy(
            calendar.trade_date("window_start").alias("trade_date"), "symbol"
        )
        .agg(
            min_by("avg_price", "window_start").alias("first_price"),
            max_by("avg_price", "window_start").alias("last_price"),
        )
        .withColumn(
            "day_return", relative_change(col("first_price"), col("last_price"))
        )
        .filter(day_return != 0)
        .withColumn("direction", when(day_return > 0, "gainer").otherwise("loser"))
    )
    order_by = [F.abs(day_return).desc(), "symbol"]
    return top_n_per_key(
        daily_returns, ["trade_date", "direction"], order_by, count, "mover_rank"
    ).select(
        "trade_date",
        "direction",
        "mover_rank",
        "symbol",
        "first_price",
        "last_price",
        "day_return",
    )


def compute_daily_risk(
    prices: DataFrame, calendar: TradingCalendar = VIETNAM_CALENDAR
) -> DataFrame:
    """Compute realized volatility and maximum drawdown per symbol and trading day."""
    price, peak = col("avg_price"), col("peak")
    day_window = Window.partitionBy("symbol", "trade_date").orderBy("window_start")
    log_return = coalesce(ln(price / lag(price).over(day_window)), lit(0.0))
    return (
        prices.withColumn("trade_date", calendar.trade_date("window_start"))
        .withColumns({"log_return": log_return, "peak": F.max(price).over(day_window)})
        .groupBy("symbol", "trade_date")
        .agg(
            F.count("*").alias("bar_count"),
            sqrt(F.sum(col("log_return") * col("log_return"))).alias(
                "realized_volatility"
            ),
            F.max((peak - price) / peak).alias("max_drawdown"),
        )
    )


def compute_hourly_spreads(
    ticks: DataFrame, max_duration: timedelta = MINUTE
) -> DataFrame:
    """Compute the mean, maximum and time-weighted bid-ask spread per symbol and hour.

    Uses the tightest uncrossed quote at each timestamp. Each quote is weighted by the time until
    the next one, capped at ``max_duration``.
    """
    spread, duration = col("spread"), col("life")
    quotes = (
        filter_keyed_ticks(ticks)
        .filter((col("bid") > 0) & (col("bid") <= col("ask")))
        .groupBy("symbol", "event_time")
        .agg(F.min(col("ask") - col("bid")).alias("spread"))
    )

    def duration_columns(window: WindowSpec) -> dict[str, Column]:
        micros_to_next = micros_between("event_time", lead("event_time").over(window))
        return {"life": least(micros_to_next, lit(to_micros(max_duration)))}

    return (
        with_bounded_window(
            quotes,
            ["symbol"],
            "event_time",
            duration_columns,
            ahead=max_duration,
            block=15 * max_duration,
        )
        .groupBy("symbol", period_start("event_time", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("quote_count"),
            avg(spread).alias("mean_spread"),
            F.max(spread).alias("max_spread"),
            (F.sum(spread * duration) / F.sum(duration)).alias("time_weighted_spread"),
        )
    )


def compute_market_breadth(prices: DataFrame, base_level: float = 100.0) -> DataFrame:
    """Compute per-minute advance/decline counts and an equal-weighted market index."""
    price = col("avg_price")
    previous_price = col("earlier_price")
    breadth = (
        get_consecutive_prices(prices)
        .groupBy("window_start")
        .agg(
            count_if(price > previous_price).alias("advancers"),
            count_if(price < previous_price).alias("decliners"),
            count_if(price == previous_price).alias("unchanged"),
            avg(price / previous_price).alias("mean_ratio"),
        )
    )
    day = period_index("window_start", DAY)
    return (
        with_running_totals(
            breadth, [], "window_start", day, {"growth": ln("mean_ratio")}
        )
        .withColumn("index_level", base_level * exp("growth"))
        .drop("growth")
    )


def compute_betas(prices: DataFrame, min_returns: int = 30) -> DataFrame:
    """Compute each symbol's OLS beta and R-squared against the per-minute mean market return."""
    returns = compute_minute_returns(prices)
    market_returns = returns.groupBy("window_start").agg(
        avg("log_return").alias("market_return")
    )

    def variance(column: str) -> Column:
        # Detect constant series with min and max, since rounding can make their variance nonzero.
        return when(F.max(column) > F.min(column), var_pop(column))

    covariance = covar_pop("log_return", "market_return")
    beta = try_divide(covariance, variance("market_return"))
    return (
        null_safe_join(returns, market_returns, ["window_start"])
        .groupBy("symbol")
        .agg(
            F.count("*").alias("return_count"),
            beta.alias("beta"),
            (beta * try_divide(covariance, variance("log_return"))).alias("r_squared"),
        )
        .filter(col("return_count") >= min_returns)
    )
