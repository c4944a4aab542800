"""Tests for bars, baselines and both alert rules, using cases small enough to verify by hand."""

import pytest

from tests.builders import at, bar, make_df, make_tick
from tests.comparison import assert_rows, collect_sorted_rows
from tickwright import schemas
from tickwright.functions.clock import MINUTE
from tickwright.operators.alerts import (
    HIGH_VOLUME,
    PRICE_JUMP,
    AlertRules,
    detect_batch_alerts,
    price_alerts,
    scan_for_alerts,
)
from tickwright.operators.bars import build_bars, distinct_bars

MIDNIGHT_OFFSET_MINUTES = -120


def test_bars_use_half_open_minute_windows_and_skip_nulls(spark):
    ticks = [
        make_tick("A", at(0), 100.0, 10),
        make_tick("A", at(0, 59.999), 106.0, None),
        make_tick("A", at(1), None, 2_000_000_000),
        make_tick("A", at(1), None, 2_000_000_000),
        make_tick("A", None),
        make_tick(None, at(0), 0.0, None),
    ]
    assert_rows(
        build_bars(make_df(spark, schemas.TICK, ticks)),
        [
            (at(0), at(1), "A", 103.0, 10, 106.0, 100.0),
            (at(1), at(2), "A", None, 4_000_000_000, None, None),
            (at(0), at(1), None, 0.0, None, 0.0, 0.0),
        ],
    )


def test_deduplication_keeps_most_complete_bar_intact(spark):
    expected = bar(None, 0, volume=5, low=2.0, high=3.0)
    versions = [
        bar(None, 0, volume=None, low=9.0),
        bar(None, 0, 5, low=1.0, high=8.0),
        expected,
        expected,
    ]
    assert_rows(distinct_bars(make_df(spark, schemas.BAR, versions)), [expected])


def test_price_rule(spark):
    bars = [
        bar("ABOVE", 0, low=180.0, high=200.0),
        bar("EXACT", 0, low=100.0, high=105.0),
        bar("HALF_UP", 0, low=800.0, high=849.0),
        bar("ZERO", 0, low=0.0, high=10.0),
        bar("UNKNOWN", 0, low=None),
        bar(None, 0, low=100.0, high=106.0),
    ]
    assert_rows(
        price_alerts(make_df(spark, schemas.BAR, bars)),
        [
            (at(0), "ABOVE", PRICE_JUMP, 180.0, 200.0, 11.11),
            (at(0), "HALF_UP", PRICE_JUMP, 800.0, 849.0, 6.13),
            (at(0), None, PRICE_JUMP, 100.0, 106.0, 6.0),
        ],
    )


def test_volume_rule(spark):
    volumes = {
        "FULL": {0: 100, 1: 100, 2: None, 3: 100, 4: 100, 5: 301},
        "EXACT": {0: 100, 1: 300},
        "GAP": {0: 100, 5: 400},
        "TOO_OLD": {0: 100, 6: 400},
        "ZERO": {0: 0, 1: 50},
        "FIRST": {0: 9999},
        "NIGHT": {MIDNIGHT_OFFSET_MINUTES - 3: 100, MIDNIGHT_OFFSET_MINUTES + 2: 400},
        None: {0: 100, 1: 1000},
    }
    bars = [
        bar(symbol, *minute_volume)
        for symbol, series in volumes.items()
        for minute_volume in series.items()
    ]
    assert_rows(
        scan_for_alerts(make_df(spark, schemas.BAR, bars)),
        [
            (at(5), "FULL", HIGH_VOLUME, 100.0, 301.0, 201.0),
            (at(5), "GAP", HIGH_VOLUME, 100.0, 400.0, 300.0),
            (at(1), "ZERO", HIGH_VOLUME, 0.0, 50.0, None),
            (
                at(MIDNIGHT_OFFSET_MINUTES + 2),
                "NIGHT",
                HIGH_VOLUME,
                100.0,
                400.0,
                300.0,
            ),
        ],
    )


def test_single_bar_can_trigger_both_custom_rules(spark):
    bars_df = make_df(
        spark, schemas.BAR, [bar("A", 0), bar("A", 9, volume=151, high=102.0)]
    )
    rules = AlertRules(
        jump_threshold=0.01, volume_factor=1.5, baseline_span=10 * MINUTE
    )
    assert collect_sorted_rows(scan_for_alerts(bars_df, rules), "alert_type") == [
        (HIGH_VOLUME,),
        (PRICE_JUMP,),
    ]


@pytest.mark.parametrize(
    ("baseline", "new_volumes", "baselines_exceeded"),
    [
        ("trailing", [400], [100.0]),
        ("anchored", [400], [100.0]),
        ("trailing", [400, 100], [100.0]),
        ("anchored", [400, 100], []),
        ("anchored", [4600, 100], [1000.0]),
    ],
)
def test_only_anchored_baseline_depends_on_batching(
    spark, baseline, new_volumes, baselines_exceeded
):
    batch = [
        bar("A", minute, volume) for minute, volume in enumerate(new_volumes, start=4)
    ]
    history_df = make_df(
        spark, schemas.BAR, [bar("A", minute) for minute in range(4)] + batch
    )
    alerts_df = detect_batch_alerts(
        make_df(spark, schemas.BAR, batch), history_df, AlertRules(baseline=baseline)
    )
    assert [alert.value_before for alert in alerts_df.collect()] == baselines_exceeded


def test_rejects_unknown_baseline():
    with pytest.raises(ValueError, match="trailing"):
        AlertRules(baseline="rolling")
