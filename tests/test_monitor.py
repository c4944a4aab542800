"""End-to-end tests for the market monitor."""

from dataclasses import replace
from datetime import UTC, datetime
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import FileStreamSource, at, make_messages, make_payload
from tests.comparison import assert_rows
from tickwright import schemas
from tickwright.functions.clock import DAY, MINUTE, SECOND
from tickwright.operators.alerts import HIGH_VOLUME, PRICE_JUMP, AlertRules
from tickwright.plans.live import anchored_monitor_run
from tickwright.sources.jdbc import JdbcTable
from tickwright.sources.tables import ALERTS, SUMMARY, ParquetTable
from tickwright.sources.topics import ParquetTopic
from tickwright.streaming.monitor import Monitor
from tickwright.streaming.sinks import CheckpointMismatch

QUIET_MINUTE_PAYLOADS = [make_payload("A", at(0)), make_payload("B", at(2))]
VOLATILE_MINUTE_PAYLOADS = [
    make_payload("A", at(3), 100.0, 20),
    make_payload("A", at(3), 110.0, 20),
    make_payload("B", at(5)),
]


@pytest.fixture
def inbox(spark, tmp_path):
    return FileStreamSource(spark, tmp_path, schemas.MESSAGE)


@pytest.fixture
def monitor(inbox, tmp_path, settings):
    return Monitor(
        topic=ParquetTopic(str(inbox.folder)),
        tick_archive=str(tmp_path / "ticks"),
        bar_archive=str(tmp_path / "bars"),
        summary=ParquetTable(str(tmp_path / "summary"), SUMMARY),
        alerts=ParquetTable(str(tmp_path / "alerts"), ALERTS),
        settings=settings,
        start_from="earliest",
    )


@pytest.mark.parametrize("chained", [False, True])
def test_live_run_starts_at_latest_offset_and_resumes(spark, inbox, monitor, chained):
    live_monitor = replace(
        monitor,
        start_from="latest",
        chained=chained,
        settings=replace(monitor.settings, trigger=SECOND / 2),
    )
    inbox.deliver(make_messages([make_payload("MISSED", at(0))], received_at=at(0)))
    with live_monitor.start(spark) as streams:
        streams.catch_up()
        inbox.deliver(make_messages([*QUIET_MINUTE_PAYLOADS, None], received_at=at(2)))
        streams.catch_up()
    inbox.deliver(
        make_messages(
            [*VOLATILE_MINUTE_PAYLOADS, make_payload("LATE", at(0))], received_at=at(5)
        )
    )
    with live_monitor.start(spark) as streams:
        streams.catch_up()
    assert_rows(
        live_monitor.sink_counts(spark),
        [
            ("A", 3, 2, 2, 1, 1),
            ("B", 2, 1, 1, 0, 0),
            ("LATE", 1, 0, 0, 0, 0),
            (None, 1, 0, 0, 0, 0),
        ],
    )


def test_catch_up_and_live_runs_can_alternate_on_same_database(
    spark, inbox, monitor, database_url
):
    catch_up_monitor = replace(
        monitor,
        summary=JdbcTable(database_url, "stock_summary", SUMMARY),
        alerts=JdbcTable(database_url, "stock_alerts", ALERTS),
        rules=AlertRules(baseline="anchored"),
    )
    live_monitor = replace(
        catch_up_monitor, settings=replace(monitor.settings, trigger=SECOND / 2)
    )
    inbox.deliver(make_messages(QUIET_MINUTE_PAYLOADS))
    catch_up_monitor.run(spark)
    inbox.deliver(make_messages(VOLATILE_MINUTE_PAYLOADS[:1]))
    with live_monitor.start(spark) as streams:
        streams.catch_up()
    inbox.deliver(make_messages(VOLATILE_MINUTE_PAYLOADS[1:]))
    catch_up_monitor.run(spark)
    assert_rows(
        live_monitor.sink_counts(spark), [("A", 3, 2, 2, 1, 1), ("B", 2, 1, 1, 0, 0)]
    )


def test_trading_hours_only_excludes_off_hours_ticks_from_bars(
    spark, inbox, monitor, capsys
):
    inbox.deliver(
        make_messages([make_payload("EARLY", at(-1)), *VOLATILE_MINUTE_PAYLOADS])
    )
    replace(monitor, trading_hours_only=True, show_batches=True).run(spark)
    expected = [("A", 2, 1, 1, 1, 0), ("B", 1, 0, 0, 0, 0), ("EARLY", 1, 0, 0, 0, 0)]
    assert_rows(monitor.sink_counts(spark), expected)
    stdout = capsys.readouterr().out
    assert "Batch 1, alerts: 1" in stdout and "Batch 0" not in stdout


def test_max_ahead_prevents_future_tick_from_advancing_watermark(spark, inbox, monitor):
    guarded_monitor = replace(monitor, max_ahead=MINUTE)
    for batch in (
        [make_payload("AHEAD", datetime.now(UTC) + DAY)],
        QUIET_MINUTE_PAYLOADS,
    ):
        inbox.deliver(make_messages(batch))
        guarded_monitor.run(spark)
    expected = [("A", 1, 1, 1, 0, 0), ("B", 1, 0, 0, 0, 0), ("AHEAD", 1, 0, 0, 0, 0)]
    assert_rows(guarded_monitor.sink_counts(spark), expected)


def test_stream_failure_stops_all_streams(spark, inbox, monitor, monkeypatch):
    def failing_append(df):
        raise ConnectionError("the database is down")

    monkeypatch.setattr(monitor.summary, "append", failing_append)
    inbox.deliver(make_messages(QUIET_MINUTE_PAYLOADS))
    with pytest.raises(StreamingQueryException, match="the database is down"):
        replace(monitor, settings=replace(monitor.settings, trigger=SECOND)).run(spark)
    assert not spark.streams.active


@pytest.mark.parametrize("chained", [False, True])
def test_run_on_empty_topic_stops_at_deadline(spark, monitor, chained):
    live_monitor = replace(
        monitor, chained=chained, settings=replace(monitor.settings, trigger=SECOND)
    )
    live_monitor.run(spark, until=datetime.now(UTC) + 2 * SECOND)
    assert not spark.streams.active
    assert_rows(live_monitor.sink_counts(spark), [])


def test_startup_failure_stops_already_started_streams(spark, inbox, monitor, tmp_path):
    inbox.deliver(make_messages([make_payload("A", at(0))]))
    monitor.run(spark)
    fresh_settings = replace(
        monitor.settings, checkpoint=str(tmp_path / "fresh"), trigger=SECOND
    )
    with pytest.raises(CheckpointMismatch, match="bars"):
        replace(
            monitor, settings=fresh_settings, tick_archive=str(tmp_path / "fresh_ticks")
        ).start(spark)
    assert not spark.streams.active


def test_restart_rejects_config_incompatible_with_checkpoint(spark, monitor):
    monitor.run(spark)
    for overrides in ({"chained": True}, {"bar_width": 30 * SECOND}):
        with pytest.raises(CheckpointMismatch):
            replace(monitor, **overrides).start(spark)


def test_session_run_continues_for_two_triggers_after_close(spark, inbox, monitor):
    close = datetime.now(UTC) + 3 * SECOND
    calendar = SimpleNamespace(next_close=lambda now: close)
    live_monitor = replace(
        monitor, calendar=calendar, settings=replace(monitor.settings, trigger=SECOND)
    )
    inbox.deliver(make_messages(QUIET_MINUTE_PAYLOADS))
    live_monitor.run_session(spark)
    assert datetime.now(UTC) >= close + 2 * SECOND and not spark.streams.active
    monitor.run(spark)
    assert_rows(
        monitor.sink_counts(spark), [("A", 1, 1, 1, 0, 0), ("B", 1, 0, 0, 0, 0)]
    )


def test_anchored_run_uses_one_baseline_per_batch(spark, inbox, tmp_path, capsys):
    first_batch = [make_payload("A", at(minute), volume=10) for minute in (0, 1)] + [
        make_payload("B", at(3))
    ]
    second_batch = [
        make_payload("A", at(1), volume=9000),
        make_payload("A", at(2), volume=200),
        make_payload("A", at(3), 100.0, 5),
        make_payload("A", at(3), 110.0, 5),
        make_payload("A", at(4), volume=40),
        make_payload("B", at(6)),
    ]
    inbox.deliver(
        make_messages(first_batch, received_at=at(3))
        + make_messages(second_batch, received_at=at(6))
    )
    inbox.folder.rename(tmp_path / "tick_messages.parquet")
    # The tick for minute 1 is late, so the baseline anchored at minute 4 is (10 + 10 + 200 + 10) / 4.
    assert_rows(
        anchored_monitor_run(spark, str(tmp_path), stops=[at(4)]),
        [
            (at(2), "A", HIGH_VOLUME, 57.5, 200.0, 247.83, at(4)),
            (at(3), "A", PRICE_JUMP, 100.0, 110.0, 10.0, at(4)),
        ],
    )
    titles = [
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("Batch")
    ]
    assert titles == ["Batch 1, bars: 2", "Batch 3, bars: 4", "Batch 3, alerts: 2"]
