"""Tests that operators which split a skewed key across tasks match the single-task result."""

import random
from functools import partial

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lag, lit, repeat, unix_micros

from tests.builders import at, make_df
from tests.comparison import assert_rows, get_physical_plan, collect_sorted_rows
from tickwright.functions.clock import MINUTE, to_micros, period_index
from tickwright.operators.baselines import with_batched_baseline, with_stored_baseline
from tickwright.operators.charts import compute_bollinger_bands, with_day_vwap
from tickwright.operators.joins import join_lookup
from tickwright.operators.ordered import (
    long_trailing_mean,
    trailing_frame,
    with_bounded_window,
    with_lag,
    with_running_totals,
)
from tickwright.sources.dataset import read_table
from tickwright.sources.scratch import materialize

SMALL_BLOCK = 7 * MINUTE


def unsplit_symbol_window():
    return Window.partitionBy("symbol").orderBy(unix_micros("window_start"))


@pytest.fixture(scope="module")
def prices(spark):
    """Return a dense price series, a sparse one with empty blocks, and one with a null symbol."""
    rng = random.Random(1)
    rows = [
        (symbol, at(minute), rng.uniform(1, 9))
        for symbol, n_bars in {"HOT": 400, "RARE": 12, None: 40}.items()
        for minute in rng.sample(range(-300, 300), n_bars)
    ]
    return make_df(
        spark, "symbol string, window_start timestamp, avg_price double", rows
    )


def test_bounded_window_spans_multiple_blocks(prices):
    lookback, lookahead = 16 * MINUTE, 3 * MINUTE

    def sum_over_frame(window):
        frame = window.rangeBetween(-to_micros(lookback), to_micros(lookahead))
        return {"total": F.sum("avg_price").over(frame)}

    actual_df = with_bounded_window(
        prices,
        ["symbol"],
        "window_start",
        sum_over_frame,
        behind=lookback,
        ahead=lookahead,
        block=SMALL_BLOCK,
    )
    assert_rows(
        actual_df,
        collect_sorted_rows(
            prices.withColumns(sum_over_frame(unsplit_symbol_window()))
        ),
    )


def test_lag_finds_previous_row_across_empty_blocks(prices):
    block = period_index("window_start", SMALL_BLOCK)
    actual_df = with_lag(prices, ["symbol"], "window_start", block, also=["avg_price"])
    lags = [
        lag(name).over(unsplit_symbol_window())
        for name in ("window_start", "avg_price")
    ]
    assert_rows(actual_df, collect_sorted_rows(prices.select("*", *lags)))


def test_running_totals_span_blocks_and_include_ties(prices):
    duplicated_df = prices.unionByName(prices)
    block = period_index("window_start", SMALL_BLOCK)
    amounts = {"total": col("avg_price")}
    actual_df = with_running_totals(
        duplicated_df, ["symbol"], "window_start", block, amounts
    )
    assert_rows(
        actual_df,
        collect_sorted_rows(
            duplicated_df.select("*", F.sum("avg_price").over(unsplit_symbol_window()))
        ),
    )


def test_long_trailing_mean_matches_window_average(prices):
    actual_mean = long_trailing_mean(
        col("avg_price"), unsplit_symbol_window(), 30 * MINUTE
    )
    expected_mean = avg("avg_price").over(
        trailing_frame(unsplit_symbol_window(), 30 * MINUTE)
    )
    assert_rows(
        prices.select("*", actual_mean),
        collect_sorted_rows(prices.select("*", expected_mean)),
    )


def test_bollinger_bands_span_blocks(prices):
    frame = unsplit_symbol_window().rowsBetween(-2, 0)
    expected_df = prices.withColumns(
        {"mean": avg("avg_price").over(frame), "bars": count("*").over(frame)}
    )
    actual_df = compute_bollinger_bands(prices, length=3).drop(
        "lower_band", "upper_band"
    )
    assert_rows(
        actual_df, collect_sorted_rows(expected_df.filter("bars = 3").drop("bars"))
    )


@pytest.mark.parametrize(
    "max_block_rows", [0, 25], ids=["all symbols", "the hot symbols"]
)
@pytest.mark.parametrize(
    ("operator", "table"),
    [
        (with_stored_baseline, "stock_summary"),
        (partial(with_batched_baseline, batch_width=3 * MINUTE), "stock_summary"),
        (with_day_vwap, "tick_archive"),
    ],
)
def test_skewed_symbol_plan_matches_default_results(
    spark, awkward_data, operator, table, max_block_rows
):
    df = read_table(spark, awkward_data, table)
    assert_rows(
        operator(df, max_block_rows=max_block_rows), collect_sorted_rows(operator(df))
    )


@pytest.mark.parametrize(("symbol_length", "is_broadcast"), [(5, True), (5000, False)])
def test_lookup_is_broadcast_only_when_small_in_memory(
    spark, symbol_length, is_broadcast
):
    symbol = repeat(lit("A"), symbol_length).alias("symbol")
    duplicates_df = materialize(spark.range(1000).select(symbol), "copies")
    joined_df = join_lookup(
        duplicates_df,
        duplicates_df.groupBy("symbol").count(),
        ["symbol"],
        max_broadcast_bytes=4000,
    )
    assert ("Broadcast" in get_physical_plan(joined_df)) == is_broadcast
    assert "BuildLeft" not in get_physical_plan(joined_df)
    assert collect_sorted_rows(joined_df.select("count")) == [(1000,)] * 1000
