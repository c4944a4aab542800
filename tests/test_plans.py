"""Tests comparing each plan with its reference SQL on realistic and edge-case data."""

import importlib
import inspect
import re

import pyarrow.parquet as pq
import pytest

from tests.builders import make_arrow_table
from tests.comparison import (
    assert_matches_sql,
    assert_rows,
    get_physical_plan,
    collect_sorted_rows,
)
from tickwright import schemas
from tickwright.plans.catalog import PLANS
from tickwright.session import overridden
from tickwright.sources.dataset import TABLES, read_table
from tickwright.streaming.replay import STATE_ON_DISK_SETTING


def get_reference_sql(name: str) -> str | None:
    sql_module = importlib.import_module(f"{PLANS[name].__module__}_sql")
    return getattr(sql_module, name.upper(), None)


PLANS_WITH_SQL = [name for name in PLANS if get_reference_sql(name)]
# Plans that depend on intermediate statistics, which are undefined for an empty table.
MODEL_PLANS = [
    name for name, plan in PLANS.items() if plan.__module__.endswith("modelling")
] + [
    "anchored_volume_baseline",
    "archive_retention_rollup",
    "co_jumping_groups",
    "correlated_peers",
    "incremental_daily_totals",
    "stream_feed_silences",
    "archive_compact_by_event_date",
    "batch_alert_report",
    "curate_tick_archive",
]
# One plan for each kind of streaming state.
STATEFUL_PLANS = [
    "scheduled_restart_bars",
    "stream_sliding_bars",
    "stream_alert_feed",
    "stream_dedupe_ticks",
    "stream_alert_cooldown",
    "stream_volume_then_jump",
]


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_matches_sql_on_market_data_without_cross_joins(spark, market_data, name):
    result_df = PLANS[name](spark, market_data)
    assert not re.findall(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result_df)
    )
    assert_matches_sql(result_df, get_reference_sql(name), market_data)


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_matches_sql_on_edge_case_data_and_is_idempotent(
    spark, awkward_data, tmp_path, name
):
    plan = PLANS[name]
    accepts_work_dir = "work_dir" in inspect.signature(plan).parameters
    for options in [{"work_dir": str(tmp_path)}] * 2 if accepts_work_dir else [{}]:
        result_df = plan(spark, awkward_data, **options)
        assert_matches_sql(result_df, get_reference_sql(name), awkward_data)


@pytest.mark.parametrize("name", STATEFUL_PLANS)
def test_matches_sql_with_rocksdb_state_store(spark, awkward_data, tmp_path, name):
    with overridden(spark, {STATE_ON_DISK_SETTING: "true"}):
        result_df = PLANS[name](spark, awkward_data, str(tmp_path))
    assert list(tmp_path.rglob("*.zip")) and not list(tmp_path.rglob("*.delta"))
    assert_matches_sql(result_df, get_reference_sql(name), awkward_data)


@pytest.mark.parametrize("name", MODEL_PLANS)
def test_empty_tables_produce_empty_result(spark, tmp_path, name):
    for table, schema in TABLES.items():
        pq.write_table(make_arrow_table(schema, []), tmp_path / f"{table}.parquet")
    assert collect_sorted_rows(PLANS[name](spark, str(tmp_path))) == []


@pytest.mark.parametrize(
    ("name", "shuffles", "columns_read"),
    [
        ("decode_ticks", 0, 3),
        ("session_ticks", 0, 4),
        ("price_jump_alerts", 0, 4),
        ("minute_bars", 1, 4),
        ("trailing_volume_baseline", 1, 3),
        ("anchored_volume_baseline", 1, 3),
        ("replay_session_alerts", 2, 4),
    ],
)
def test_alerting_plans_scan_once_with_expected_shuffle_count(
    spark, market_data, name, shuffles, columns_read
):
    plan = get_physical_plan(PLANS[name](spark, market_data))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == shuffles
    assert re.findall(r"Scan parquet\s+Output \[(\d+)\]", plan) == [str(columns_read)]
    assert plan.count("from_json(") <= 1


@pytest.mark.parametrize(
    ("name", "passes"),
    [
        ("anchored_volume_alerts", 2),
        ("false_jump_alerts", 2),
        ("batch_alert_report", 3),
    ],
    ids=["anchored", "false jumps", "report with its preview of the newest minutes"],
)
def test_table_scan_count_including_eager_jobs(
    spark, market_data, monkeypatch, name, passes
):
    rows_read = spark.sparkContext.accumulator(0)
    row_counts = []

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def read_table_with_counter(*args):
        df = read_table(*args)
        row_counts.append(df.count())
        return df.mapInArrow(count_rows, df.schema)

    monkeypatch.setattr(f"{PLANS[name].__module__}.read_table", read_table_with_counter)
    assert collect_sorted_rows(PLANS[name](spark, market_data))
    assert rows_read.value == passes * row_counts[0]


def test_published_ticks_decode_to_original_feed(spark, awkward_data):
    published_df = PLANS["publish_ticks"](spark, awkward_data)
    feed_df = read_table(spark, awkward_data, "feed_ticks")
    assert_rows(
        published_df.select(*schemas.FEED_TICK.names), collect_sorted_rows(feed_df)
    )
    assert all(
        key == symbol
        for key, symbol in collect_sorted_rows(published_df, "msg_key", "symbol")
    )


def test_batch_report_prints_latest_minute_in_full(spark, awkward_data, capsys):
    PLANS["batch_alert_report"](spark, awkward_data)
    stdout = capsys.readouterr().out
    assert (
        "Bars of the newest batch" in stdout and "Alerts of the newest batch" in stdout
    )
    assert "2025-07-18 13:04:00" in stdout and "2025-07-18 13:03:00" not in stdout
