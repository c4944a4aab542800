"""Micro-batch streaming tests covering output timing, late data and state recovery on restart."""

import random
from dataclasses import replace
from pathlib import Path

import pytest

from tests.builders import (
    FileStreamSource,
    make_alert,
    at,
    make_messages,
    make_payload,
    make_tick,
)
from tests.comparison import assert_rows, collect_sorted_rows
from tickwright import schemas
from tickwright.functions.clock import DAY, EPOCH, MINUTE
from tickwright.operators.alerts import HIGH_VOLUME, PRICE_JUMP
from tickwright.operators.bars import build_bars, flatten_window
from tickwright.operators.lateness import late_ticks
from tickwright.operators.ticks import decode_messages
from tickwright.streaming import control
from tickwright.streaming.alerting import alerts_from_state
from tickwright.streaming.bars import LiveBarTable, closed_bars
from tickwright.streaming.control import await_termination
from tickwright.streaming.notifications import jumps_after_surges, notifications
from tickwright.streaming.quotes import LatestPriceTable, distinct_ticks
from tickwright.streaming.silences import TickGapTable
from tickwright.streaming.sinks import CheckpointMismatch, start_parquet_sink


class RestartingStream:
    """A streaming query that restarts from the same checkpoint for each batch of rows."""

    def __init__(self, source, transform, settings):
        self.inbox, self.settings = source, settings
        self.results = transform(source.stream())
        self.output = str(source.folder.parent / "output")

    def after(self, rows):
        """Process the given rows and return all output written so far."""
        self.inbox.deliver(rows)
        self.query = start_parquet_sink(self.results, self.output, self.settings)
        await_termination(self.query)
        return self.inbox.spark.read.schema(self.results.schema).parquet(self.output)

    def rows_in_state(self):
        return [
            operator.numRowsTotal for operator in self.query.lastProgress.stateOperators
        ]


@pytest.fixture
def ticks(spark, tmp_path):
    return FileStreamSource(spark, tmp_path, schemas.TICK)


@pytest.fixture
def alerts(spark, tmp_path):
    return FileStreamSource(spark, tmp_path, schemas.ALERT)


@pytest.fixture(params=["disk", "heap"])
def either_store(request, settings, monkeypatch):
    """Return settings for each state store provider, with row count tracking enabled."""
    track_rows_key = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
    monkeypatch.setitem(control._ROCKSDB_SETTINGS, track_rows_key, "true")
    return replace(settings, state_on_disk=request.param == "disk")


def test_closed_bar_is_emitted_once_and_excludes_late_ticks(ticks, either_store):
    stream = RestartingStream(ticks, closed_bars, either_store)
    steps = [
        ([10, 70], []),
        ([20, 119.999], []),
        ([120], [(at(0), 2)]),
        ([30, 80, 300], [(at(0), 2), (at(1), 3), (at(2), 1)]),
    ]
    for seconds, expected in steps:
        bars_df = stream.after(
            make_tick("A", at(seconds=second), volume=1) for second in seconds
        )
        assert (
            collect_sorted_rows(flatten_window(bars_df), "window_start", "total_volume")
            == expected
        )


@pytest.mark.parametrize("width", [MINUTE, 11 * MINUTE])
def test_pre_epoch_ticks_are_not_dropped_as_late(spark, ticks, settings, width):
    event_times = [
        EPOCH - 20_000 * DAY,
        EPOCH - 20 * MINUTE,
        EPOCH - MINUTE / 2,
        EPOCH,
        at(0),
    ]
    stream = RestartingStream(
        ticks, lambda df: flatten_window(closed_bars(df, width)), settings
    )
    bars_df = stream.after(make_tick("A", event_time) for event_time in event_times)
    assert_rows(
        bars_df,
        collect_sorted_rows(build_bars(spark.read.parquet(str(ticks.folder)), width))[
            :-1
        ],
    )


def test_lateness_audit_matches_ticks_dropped_by_stream(spark, tmp_path, settings):
    source = FileStreamSource(spark, tmp_path, schemas.MESSAGE)
    rng = random.Random(9)
    stream = RestartingStream(
        source, lambda df: closed_bars(decode_messages(df)), settings
    )
    symbols = [f"S{i}" for i in range(120)]
    for minute in range(4):
        payloads = [
            make_payload(symbol, at(minute, 30 * rng.randint(-8, 2)))
            for symbol in symbols[minute::4]
        ]
        stream.after(make_messages(payloads, received_at=at(minute, 59)))
    bars_df = stream.after(
        make_messages([make_payload("LAST", at(60))], received_at=at(60))
    )
    late_rows = collect_sorted_rows(
        late_ticks(spark.read.parquet(str(source.folder))), "symbol"
    )
    assert late_rows and sorted(
        symbol for (symbol,) in late_rows + collect_sorted_rows(bars_df, "symbol")
    ) == sorted(symbols)


def test_stateful_alerts_are_emitted_when_bar_closes(ticks, settings):
    stream = RestartingStream(ticks, alerts_from_state, settings)
    assert_rows(
        stream.after(
            [make_tick("A", at(0), volume=10), make_tick("A", at(5), volume=31)]
        ),
        [],
    )
    assert_rows(
        stream.after([make_tick("B", at(7))]),
        [(at(5), "A", HIGH_VOLUME, 10.0, 31.0, 210.0)],
    )


def test_sink_rejects_mismatched_output_and_checkpoint(ticks, settings, tmp_path):
    stream = RestartingStream(ticks, lambda df: df, settings)
    stream.after([make_tick("A", at(0))])
    with pytest.raises(CheckpointMismatch):
        start_parquet_sink(ticks.stream(), stream.output, settings.below("new"))
    with pytest.raises(CheckpointMismatch):
        start_parquet_sink(ticks.stream(), str(tmp_path / "new"), settings)


def test_tick_deduplication_evicts_expired_state(spark, tmp_path, either_store):
    source = FileStreamSource(spark, tmp_path, schemas.QUOTE)
    stream = RestartingStream(source, distinct_ticks, either_store)
    old, late, recent, newest = (
        (None, 1.0, 1, None, 2.0, at(minute)) for minute in (0, 4, 5, 9)
    )
    assert_rows(stream.after([old, old, recent]), [old, recent])
    assert_rows(stream.after([old, late, recent, newest]), [old, recent, newest])
    assert stream.rows_in_state() == [1]


def test_cooldown_and_muted_count_persist_across_restarts(alerts, either_store):
    stream = RestartingStream(alerts, notifications, either_store)
    stream.after(make_alert(None, minute, PRICE_JUMP) for minute in (10, 0, 10))
    notifications_df = stream.after(
        make_alert(None, minute, PRICE_JUMP) for minute in (10, 14, 15, 29, 31)
    )
    expected = [(at(0), 0), (at(15), 2), (at(31), 1)]
    assert (
        collect_sorted_rows(notifications_df, "window_start", "muted_before")
        == expected
    )


def test_surge_matches_jumps_within_five_minutes_then_expires(alerts, either_store):
    stream = RestartingStream(alerts, jumps_after_surges, either_store)
    stream.after([make_alert("A", 3, HIGH_VOLUME), make_alert("A", 3, PRICE_JUMP)])
    stream.after(make_alert("A", minute, PRICE_JUMP) for minute in (4, 4, 8, 9))
    pairs_df = stream.after([make_alert("A", 60, PRICE_JUMP)])
    assert_rows(pairs_df, [("A", at(3), at(4), 60), ("A", at(3), at(8), 300)])
    assert max(stream.rows_in_state()) == 1


def test_live_bars_are_idempotent_on_batch_replay(spark, ticks, settings, tmp_path):
    bar_table = LiveBarTable(str(tmp_path / "bars"))
    for batch in (
        [make_tick("A", at(0), 100.0), make_tick("A", at(500))],
        [make_tick("A", at(0), 104.0)],
    ):
        ticks.deliver(batch)
        await_termination(bar_table.follow(ticks.stream(), settings))
    # Simulate a crash after the last batch was written but before Spark committed it.
    Path(settings.checkpoint, "commits", "1").unlink()
    await_termination(bar_table.follow(ticks.stream(), settings))
    actual = collect_sorted_rows(
        bar_table.read(spark), "window_start", "avg_price", "tick_count"
    )
    assert actual == [(at(0), 102.0, 2), (at(500), 100.0, 1)]


def test_small_batch_writes_only_changed_live_bars(spark, ticks, settings, tmp_path):
    bar_table = LiveBarTable(str(tmp_path / "bars"))
    row_counts = []
    for batch_index in range(9):
        symbols = ["S0"] if batch_index else [f"S{i}" for i in range(100)]
        ticks.deliver(
            make_tick(symbol, at(0), float(batch_index)) for symbol in symbols
        )
        await_termination(bar_table.follow(ticks.stream(), settings))
        row_counts.append(bar_table.folder.read(spark).count())
    assert row_counts == [100, 101, 102, 103, 104, 105, 106, 100, 101]
    assert collect_sorted_rows(bar_table.read(spark), "avg_price", "tick_count") == [
        (0.0, 1)
    ] * 99 + [(4.0, 9)]


def test_late_tick_does_not_overwrite_latest_price(spark, tmp_path, settings):
    source = FileStreamSource(spark, tmp_path, schemas.MESSAGE)
    price_table = LatestPriceTable(str(tmp_path / "board"))
    quotes_df = decode_messages(source.stream(), schemas.QUOTE_PAYLOAD)
    for offset, (minute, price) in enumerate([(5, 1.0), (5, 2.0), (4, 3.0)]):
        source.deliver(
            make_messages([make_payload("A", at(minute), price)], first_offset=offset)
        )
        await_termination(price_table.follow(quotes_df, settings))
    assert collect_sorted_rows(price_table.read(spark), "price", "tick_count") == [
        (2.0, 3)
    ]


def test_small_batch_writes_only_changed_symbols_to_price_table(
    spark, tmp_path, settings
):
    source = FileStreamSource(spark, tmp_path, schemas.MESSAGE)
    price_table = LatestPriceTable(str(tmp_path / "board"))
    quotes_df = decode_messages(source.stream(), schemas.QUOTE_PAYLOAD)
    row_counts = []
    for batch_index in range(9):
        symbols = ["S0"] if batch_index else [f"S{i}" for i in range(100)]
        source.deliver(
            make_messages(
                make_payload(symbol, at(batch_index), float(batch_index))
                for symbol in symbols
            )
        )
        await_termination(price_table.follow(quotes_df, settings))
        row_counts.append(price_table.folder.read(spark).count())
    assert row_counts == [100, 101, 102, 103, 104, 105, 106, 100, 101]
    assert collect_sorted_rows(price_table.read(spark), "price", "tick_count") == [
        (0.0, 1)
    ] * 99 + [(8.0, 9)]


def test_tick_gap_is_reported_while_open_and_closed_by_next_tick(
    spark, ticks, settings, tmp_path
):
    gap_table = TickGapTable(str(tmp_path / "silences"))
    steps = [
        ([("A", 0), ("B", 0), ("B", 2)], []),
        ([("B", 3)], [("A", at(0), None)]),
        ([("A", 4), ("B", 1)], [("A", at(0), at(4))]),
        ([("A", 7)], [("A", at(0), at(4)), ("A", at(4), at(7)), ("B", at(3), None)]),
    ]
    for batch, expected in steps:
        ticks.deliver(make_tick(symbol, at(minute)) for symbol, minute in batch)
        await_termination(gap_table.follow(ticks.stream(), settings))
        assert_rows(gap_table.read(spark), expected)
