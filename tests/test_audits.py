"""Tests for audits with no SQL equivalent: approximate aggregates and symbol variants."""

from bisect import bisect_left, bisect_right

import pytest

from tests.builders import MARKET_OPEN, make_df, make_tick
from tests.comparison import assert_rows, collect_sorted_rows, run_sql
from tickwright import schemas
from tickwright.operators.tick_audits import find_symbol_variants
from tickwright.plans import audits
from tickwright.plans.shared_sql import DECODED_MESSAGES, minute, trade_date


@pytest.fixture(params=["awkward_data", "large_market_data"])
def data(request):
    return request.getfixturevalue(request.param)


def collect_by_key(result, key_length: int) -> dict[tuple, tuple]:
    return {row[:key_length]: row[key_length:] for row in collect_sorted_rows(result)}


def is_near_quantile(
    estimate: int, sorted_values: list[int], probability: float
) -> bool:
    """Return whether the estimate occurs in the values with a rank error of at most 0.2% + 1."""
    min_rank = bisect_left(sorted_values, estimate) + 1
    max_rank = bisect_right(sorted_values, estimate)
    tolerance = 0.002 * len(sorted_values) + 1
    return (
        min_rank <= max_rank
        and min_rank - tolerance
        <= probability * len(sorted_values)
        <= max_rank + tolerance
    )


def test_volume_quantiles(spark, data):
    sql = f"""
        SELECT symbol, {trade_date("event_time")}, list(volume ORDER BY volume) FROM tick_archive
        WHERE symbol IS NOT NULL AND event_time IS NOT NULL AND volume IS NOT NULL GROUP BY ALL"""
    exact = collect_by_key(run_sql(sql, data), 2)
    estimated = collect_by_key(audits.approx_volume_quantiles(spark, data), 2)
    assert estimated.keys() == exact.keys()
    for key, (count, *quantiles) in estimated.items():
        [volumes] = exact[key]
        assert count == len(volumes) and quantiles == sorted(quantiles)
        for estimate, probability in zip(quantiles, (0.5, 0.95, 0.99), strict=True):
            assert is_near_quantile(estimate, volumes, probability)


def test_ingest_lag(spark, data):
    sql = f"""
        SELECT partition_id, date_trunc('hour', received_at),
               list_sort(list(epoch_us(received_at) // 1000 - timestamp_ms))
        FROM {DECODED_MESSAGES} WHERE timestamp_ms IS NOT NULL GROUP BY ALL"""
    exact = collect_by_key(run_sql(sql, data), 2)
    estimated = collect_by_key(audits.approx_ingest_lag(spark, data), 2)
    assert estimated.keys() == exact.keys()
    for key, (*stats, median, p99) in estimated.items():
        [lags] = exact[key]
        assert stats == [len(lags), lags[-1], sum(lag > 60_000 for lag in lags)]
        assert is_near_quantile(median, lags, 0.5) and is_near_quantile(p99, lags, 0.99)


def test_archive_coverage(spark, data):
    sql = f"""
        SELECT archive_date, count(*), count(DISTINCT symbol),
               count(DISTINCT (symbol, {minute("event_time")}))
        FROM tick_archive WHERE symbol IS NOT NULL AND event_time IS NOT NULL
        GROUP BY ROLLUP (archive_date)"""
    exact = collect_by_key(run_sql(sql, data), 1)
    estimated = collect_by_key(audits.approx_archive_coverage(spark, data), 1)
    assert estimated.keys() == exact.keys()
    for key, (tick_count, *estimates) in estimated.items():
        assert tick_count == exact[key][0]
        assert estimates == pytest.approx(exact[key][1:], rel=0.05, abs=2)


def test_symbol_variants_map_to_most_frequent_spelling(spark):
    composed, decomposed = "Ê", "Ê"
    counts = {
        "AB": 3,
        "ab": 1,
        " AB": 2,
        "ＡＢ": 1,
        "A B": 1,
        composed: 1,
        decomposed: 1,
        None: 9,
    }
    ticks = [
        make_tick(symbol, MARKET_OPEN)
        for symbol, count in counts.items()
        for _ in range(count)
    ]
    assert_rows(
        find_symbol_variants(make_df(spark, schemas.TICK, ticks)),
        [
            ("ab", 1, "AB", 3),
            (" AB", 2, "AB", 3),
            ("ＡＢ", 1, "AB", 3),
            (composed, 1, decomposed, 1),
        ],
    )
