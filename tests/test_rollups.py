"""Tests for rolling up stored bars to wider periods. All symbols and prices are synthetic."""

import random
from collections import defaultdict
from statistics import mean

import pytest

from tests.builders import at, bar, make_df
from tests.comparison import (
    assert_rows,
    get_physical_plan,
    collect_sorted_rows,
    get_shuffle_columns,
)
from tickwright import schemas
from tickwright.functions.clock import EPOCH, MINUTE
from tickwright.operators.bars import distinct_bars
from tickwright.operators.charts import (
    CHART_WIDTHS_MINUTES,
    roll_up_bars,
    roll_up_stored_bars,
)
from tickwright.plans.market import bar_rollups


@pytest.fixture(scope="module")
def stored(spark):
    """Return bar versions and duplicates with nulls in every column, some not minute-aligned or pre-epoch."""
    rng = random.Random(3)
    window_starts = [
        *map(at, range(-140, -100)),
        at(0, 30),
        at(),
        EPOCH - MINUTE,
        EPOCH,
        None,
    ]

    def make_random_bar(symbol: str | None) -> tuple:
        price, high, low = rng.choices([None, -1.0, 0.0, 2.5, 7.0], k=3)
        return (
            rng.choice(window_starts),
            None,
            symbol,
            price,
            rng.choice([None, 0, 5]),
            high,
            low,
        )

    rows = [
        make_random_bar(symbol)
        for symbol in ["AAA"] * 150 + [None] * 100 + ["aaa", ""] * 8
    ]
    return make_df(spark, schemas.BAR, [*rows, bar("BLANK", 0, None, None)] * 2)


def brute_force_rollup(bars: list[tuple], widths: tuple[int, ...]) -> list[tuple]:
    periods = defaultdict(list)
    for start, _, symbol, *measures in bars:
        for width in widths:
            period_start = start and start - (start - EPOCH) % (width * MINUTE)
            periods[width, symbol, period_start].append(measures)

    def aggregate_non_null(agg_func, values):
        non_null = [value for value in values if value is not None]
        return agg_func(non_null) if non_null else None

    return [
        (*key, len(rows), *map(aggregate_non_null, (mean, sum, max, min), zip(*rows)))
        for key, rows in periods.items()
    ]


def test_rollup_uses_one_shuffle_and_one_sort_for_all_widths(spark, market_data):
    result_df = bar_rollups(spark, market_data)
    assert len(get_shuffle_columns(result_df)) == 1
    assert get_physical_plan(result_df).count(
        ") Sort\n"
    ) == 1 and "HashAggregate" not in get_physical_plan(result_df)


@pytest.mark.parametrize("widths", [CHART_WIDTHS_MINUTES, (4, 6, 14), (60,)])
def test_rollup_matches_brute_force_on_edge_case_bars(stored, widths):
    bars_df = distinct_bars(stored)
    expected = brute_force_rollup(collect_sorted_rows(bars_df), widths)
    assert_rows(roll_up_stored_bars(stored, widths), expected)
    assert_rows(roll_up_bars(bars_df, widths), expected)


def test_oversized_blocks_are_deduplicated_before_rollup(stored):
    result_df = roll_up_stored_bars(stored, max_block_rows=50)
    assert len(get_shuffle_columns(result_df)) == 2
    assert_rows(result_df, collect_sorted_rows(roll_up_stored_bars(stored)))


def test_empty_input_produces_empty_rollup(spark):
    assert_rows(roll_up_stored_bars(make_df(spark, schemas.BAR, [])), [])
