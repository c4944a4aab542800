"""Tests for deployment config files and end-to-end CLI runs on a small deployment."""

from datetime import UTC, date, datetime
from pathlib import Path

import pytest

from tests.builders import make_alert, at, bar, make_df, make_tick
from tests.comparison import assert_rows, collect_sorted_rows
from tickwright import schemas
from tickwright.cli import main
from tickwright.config import ConfigError, load_monitor
from tickwright.functions.clock import MINUTE
from tickwright.functions.trading_hours import VIETNAM_CALENDAR
from tickwright.jobs.archive_care import DailyTotals, EventDayArchive, TieredArchive
from tickwright.jobs.screening import ScreenedMessages
from tickwright.operators.alerts import DEFAULT_RULES, HIGH_VOLUME
from tickwright.plans.catalog import PLANS
from tickwright.sources.dataset import TABLES

EXAMPLE = Path(__file__).parents[1] / "examples" / "site.toml"
NEXT_DAY_OFFSET_MINUTES = 1440


@pytest.fixture
def site(tmp_path) -> str:
    path = tmp_path / "site.toml"
    path.write_text(f"""
        topic.path = "{tmp_path}/topic"
        archives = {{ ticks = "{tmp_path}/ticks", bars = "{tmp_path}/bars" }}
        tables.path = "{tmp_path}/tables"
        [streams]
        checkpoint = "{tmp_path}/checkpoint"
        start_from = "earliest"
        state_partitions = 2
    """)
    return str(path)


def test_example_config_matches_defaults_and_reads_password_from_env(monkeypatch):
    monkeypatch.delenv("MARKET_DB_PASSWORD", raising=False)
    with pytest.raises(ConfigError, match="MARKET_DB_PASSWORD"):
        load_monitor(EXAMPLE)
    # Dummy password used only in this test.
    monkeypatch.setenv("MARKET_DB_PASSWORD", "not-a-secret")
    monitor = load_monitor(EXAMPLE)
    assert monitor.alerts.properties["password"] == "not-a-secret"
    assert (monitor.start_from, monitor.settings.trigger) == ("latest", MINUTE)
    assert (monitor.rules, monitor.calendar) == (DEFAULT_RULES, VIETNAM_CALENDAR)


@pytest.mark.parametrize(
    ("written", "instead", "complaint"),
    [
        ("state_partitions", "state_partition", "state_partition"),
        ("archives =", "# archives =", "archives"),
        ('"earliest"', '"oldest"', "oldest"),
        ('"earliest"', "2025-07-18T09:00:00", "time zone"),
        ("state_partitions = 2", "bar_seconds = 0", "bar"),
        (
            "[streams]",
            'calendar = { zone = "Mars/Base", sessions = [] }\n[streams]',
            "Mars",
        ),
    ],
)
def test_invalid_setting_is_reported_before_startup(
    site, capsys, written, instead, complaint
):
    Path(site).write_text(Path(site).read_text().replace(written, instead))
    with pytest.raises(SystemExit):
        main(["monitor", site, "--until", "caught-up"])
    assert complaint in capsys.readouterr().err.replace(site, "")


def test_published_ticks_raise_alerts(spark, site, tmp_path, caplog, capsys):
    now = datetime.now(UTC).replace(second=0, microsecond=0)
    ticks = [
        make_tick("A", now - MINUTE),
        make_tick("A", now, volume=40),
        make_tick(None, now + 2 * MINUTE),
    ]
    make_df(spark, schemas.TICK, ticks).write.parquet(f"{tmp_path}/feed")
    main(["publish", site, f"{tmp_path}/feed"])
    main(["monitor", site, "--until", "caught-up"])
    main(["screen", site, f"{tmp_path}/screened"])
    alerts_df = load_monitor(site).alerts.read(spark)
    assert_rows(alerts_df, [(now, "A", HIGH_VOLUME, 10.0, 40.0, 300.0)])
    assert "tick_archive, batch 0: 3 rows" in caplog.text
    main(["status", site])
    assert "|3|2|2|0|1|" in capsys.readouterr().out.replace(" ", "")
    main(["export", site, f"{tmp_path}/data"])
    assert_rows(
        PLANS["summary_alerts"](spark, f"{tmp_path}/data"),
        collect_sorted_rows(alerts_df),
    )
    assert {path.stem for path in (tmp_path / "data").iterdir()} == set(TABLES)
    screened = ScreenedMessages(f"{tmp_path}/screened")
    assert collect_sorted_rows(screened.clean(spark), "volume") == [(10,), (40,)]
    [(status, value)] = collect_sorted_rows(
        screened.quarantine(spark), "status", "msg_value"
    )
    assert status == "bad_symbol" and value.startswith(b'{"price":100.0')


def test_publish_rejects_table_without_tick_schema(spark, site, tmp_path):
    make_df(spark, schemas.BAR, [bar("A", 0)]).write.parquet(f"{tmp_path}/feed")
    with pytest.raises(SystemExit, match="price"):
        main(["publish", site, f"{tmp_path}/feed"])
    assert not (tmp_path / "topic").exists()


def test_backfill_and_repair_jobs_respect_since_date(spark, site):
    monitor = load_monitor(site)
    since_args = ["--since", "2024-01-03"]
    midnight = NEXT_DAY_OFFSET_MINUTES - 120
    volumes = {midnight - 2: 10, midnight - 1: 190, midnight: 400}
    archived_bars = [
        ({"start": start, "end": end}, *fields, start.date())
        for start, end, *fields in (
            bar("A", *minute_volume) for minute_volume in volumes.items()
        )
    ]
    make_df(spark, schemas.ARCHIVED_BAR, archived_bars).write.parquet(
        monitor.bar_archive
    )
    ticks = [
        (*make_tick("C", at(minute)), at(minute).date())
        for minute in (0, NEXT_DAY_OFFSET_MINUTES)
    ]
    make_df(spark, schemas.ARCHIVED_TICK, ticks).write.parquet(monitor.tick_archive)
    monitor.summary.append(
        make_df(
            spark, schemas.BAR, [bar("B", 0), bar("B", NEXT_DAY_OFFSET_MINUTES)] * 2
        )
    )
    monitor.alerts.append(
        make_df(
            spark,
            schemas.ALERT,
            [make_alert("B", NEXT_DAY_OFFSET_MINUTES, HIGH_VOLUME)] * 2,
        )
    )

    for job in ("restore-summary", "backfill-summary", "repair-summary"):
        main([job, site, *since_args])
    repaired_bars = [
        bar("A", midnight, 400),
        bar("B", NEXT_DAY_OFFSET_MINUTES),
        bar("C", NEXT_DAY_OFFSET_MINUTES, 10),
    ]
    assert_rows(monitor.summary.read(spark), [bar("B", 0), bar("B", 0), *repaired_bars])
    for job in ("backfill-alerts", "repair-alerts"):
        main([job, site, *since_args])
    expected_alerts = [
        make_alert("A", midnight, HIGH_VOLUME),
        make_alert("B", NEXT_DAY_OFFSET_MINUTES, HIGH_VOLUME),
    ]
    assert_rows(monitor.alerts.read(spark), expected_alerts)


def test_archive_jobs_skip_in_progress_partition(spark, site, tmp_path):
    days = [date(2024, 1, 2), date(2024, 1, 4), date.max]
    ticks_df = make_df(
        spark, schemas.ARCHIVED_TICK, [(*make_tick("A", at(0)), day) for day in days]
    )
    ticks_df.write.partitionBy("archive_date").parquet(load_monitor(site).tick_archive)
    main(["daily-totals", site, f"{tmp_path}/totals"])
    main(["retain", site, f"{tmp_path}/tiers", "--keep-days", "2"])
    main(["compact", site, f"{tmp_path}/compact"])
    assert collect_sorted_rows(
        DailyTotals(f"{tmp_path}/totals").read(spark), "tick_count"
    ) == [(2,)]
    tiers = collect_sorted_rows(
        TieredArchive(f"{tmp_path}/tiers").holdings(spark), "archive_date", "tier"
    )
    assert tiers == [(days[0], "bars"), (days[1], "ticks")]
    assert len(EventDayArchive(f"{tmp_path}/compact").read(spark).inputFiles()) == 1


def test_lists_queries_and_writes_results(spark, awkward_data, tmp_path, capsys):
    main(["queries"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        PLANS
    )
    main(["query", "minute_bars", awkward_data, "--output", f"{tmp_path}/bars"])
    expected = collect_sorted_rows(PLANS["minute_bars"](spark, awkward_data))
    assert_rows(spark.read.parquet(f"{tmp_path}/bars"), expected)
