"""Chart data and statistics for individual symbols and the overall market."""

from pyspark.sql import DataFrame, SparkSession

from tickwright.operators.bars import get_bars_with_symbol, price_series
from tickwright.operators.charts import (
    build_candles,
    forward_fill_sessions,
    compute_bollinger_bands,
    roll_up_stored_bars,
    with_day_vwap,
)
from tickwright.operators.market import (
    compute_betas,
    compute_market_breadth,
    compute_hourly_spreads,
    compute_minute_returns,
    compute_daily_risk,
    find_top_movers,
)
from tickwright.operators.order_flow import compute_order_flow
from tickwright.operators.peers import find_correlated_peers
from tickwright.operators.ticks import with_event_time
from tickwright.sources.dataset import read_table


def ohlc_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-minute OHLC candles with tick count and volume-weighted average price (VWAP)."""
    return build_candles(read_table(spark, data_dir, "tick_archive"))


def running_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trade with its symbol's cumulative intraday volume and VWAP."""
    return with_day_vwap(read_table(spark, data_dir, "tick_archive"))


def quote_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unweighted and time-weighted bid-ask spreads per symbol and hour."""
    return compute_hourly_spreads(
        with_event_time(read_table(spark, data_dir, "feed_ticks"))
    )


def order_flow_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute buy and sell volume per minute, classifying ticks by their bid and ask quotes."""
    return compute_order_flow(
        with_event_time(read_table(spark, data_dir, "feed_ticks"))
    )


def bar_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up stored bars to 5-minute, 15-minute, hourly and daily intervals."""
    return roll_up_stored_bars(read_table(spark, data_dir, "stock_summary"))


def filled_minute_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-free minute series per symbol and session, forward-filling prices."""
    return forward_fill_sessions(
        get_bars_with_symbol(read_table(spark, data_dir, "stock_summary"))
    )


def moving_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's 20-bar moving average with Bollinger Bands at 2 standard deviations."""
    return compute_bollinger_bands(_read_prices(spark, data_dir))


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten gainers and top ten losers."""
    return find_top_movers(_read_prices(spark, data_dir))


def daily_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute realized volatility and maximum drawdown per symbol and day."""
    return compute_daily_risk(_read_prices(spark, data_dir))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute advance/decline counts and an equal-weighted index for each minute."""
    return compute_market_breadth(_read_prices(spark, data_dir))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's beta and R-squared against market returns."""
    return compute_betas(_read_prices(spark, data_dir))


def correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's top three peers by correlation of one-minute returns."""
    return find_correlated_peers(compute_minute_returns(_read_prices(spark, data_dir)))


def _read_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_series(read_table(spark, data_dir, "stock_summary"))
