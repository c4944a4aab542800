"""Tests that the summary table behaves the same on the Parquet and JDBC backends."""

from dataclasses import replace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from tests.builders import at, bar, make_df
from tests.comparison import assert_rows, get_physical_plan, collect_sorted_rows
from tickwright import schemas
from tickwright.operators.alerts import HIGH_VOLUME, PRICE_JUMP
from tickwright.sources.jdbc import JdbcTable
from tickwright.sources.tables import ALERTS, SUMMARY, ParquetTable
from tickwright.streaming.alerting import BarAlertWriter

NEXT_DAY_OFFSET_MINUTES = 1440


@pytest.fixture(params=["folder", "database"])
def new_table(request, tmp_path, database_url):
    def make_table(name, layout):
        if request.param == "folder":
            return ParquetTable(str(tmp_path / name), layout)
        return JdbcTable(database_url, name, layout)

    return make_table


@pytest.fixture
def summary(new_table):
    return new_table("summary", SUMMARY)


@pytest.fixture
def bars(spark):
    return lambda *rows: make_df(spark, schemas.BAR, rows)


def test_insert_missing_adds_only_new_keys(spark, summary, bars):
    assert_rows(summary.read(spark), [])
    existing_rows = [bar("A", 0), bar("A", 0), bar(None, 0)]
    new_rows = [bar("A ", 0), bar("A", NEXT_DAY_OFFSET_MINUTES)]
    summary.append(bars(*existing_rows))
    summary.insert_missing(
        bars(bar("A", 0, volume=1), bar(None, 0, volume=1), *new_rows)
    )
    summary.insert_missing(bars())
    assert_rows(summary.read(spark), existing_rows + new_rows)


def test_upsert_atomically_replaces_rows_with_matching_keys(spark, summary, bars):
    unchanged_rows = [
        bar("B", 0),
        bar("B", 0),
        bar("A", 1),
        bar("A", NEXT_DAY_OFFSET_MINUTES),
    ]
    new_rows = [bar("A", 0, volume=1), bar(None, 0, volume=None), bar("C", 2)]
    summary.append(bars(bar("A", 0), bar("A", 0), bar(None, 0), *unchanged_rows))
    summary.upsert(bars(*new_rows))
    failing_expr = (
        when(col("symbol") == "B", raise_error("lost")).otherwise(0).cast("long")
    )
    with pytest.raises(PySparkException, match="lost"):
        summary.upsert(
            bars(*unchanged_rows)
            .repartition(3)
            .withColumn("total_volume", failing_expr)
        )
    assert_rows(summary.read(spark), unchanged_rows + new_rows)


def test_read_between_uses_half_open_interval(spark, summary, bars):
    rows_in_range = [bar("A", 1), bar("A", 61), bar("A", NEXT_DAY_OFFSET_MINUTES)]
    summary.append(
        bars(bar("A", 0), *rows_in_range, bar("A", NEXT_DAY_OFFSET_MINUTES + 1))
    )
    assert_rows(
        summary.read_between(spark, at(1), at(NEXT_DAY_OFFSET_MINUTES + 1)),
        rows_in_range,
    )


def test_retry_of_partially_written_batch_is_idempotent(
    spark, new_table, summary, bars, monkeypatch
):
    alerts = new_table("alerts", ALERTS)
    history = [bar("A", 0, 100), bar("A", 0, 100)]
    batch = [bar("A", 1, 400), bar(None, 1, high=110.0)]
    summary.append(bars(*history))
    writer = BarAlertWriter(summary, alerts)
    original_append = type(alerts).append

    def append_bars_only(table, df):
        if table is alerts:
            raise ConnectionError
        original_append(table, df)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(type(alerts), "append", append_bars_only)
        writer.record(bars(*batch), 0)
    assert_rows(alerts.read(spark), [])
    for _ in range(2):
        writer.record(bars(*batch), 0)
    assert_rows(summary.read(spark), history + batch)
    alert_rows = collect_sorted_rows(alerts.read(spark), "symbol", "alert_type")
    assert alert_rows == [("A", HIGH_VOLUME), (None, PRICE_JUMP)]


def test_parquet_read_prunes_partitions_and_pushes_down_time_filter(
    spark, tmp_path, bars
):
    summary = ParquetTable(str(tmp_path), SUMMARY)
    summary.append(bars(bar("A", 0), bar("A", NEXT_DAY_OFFSET_MINUTES)))
    result_df = summary.read_between(spark, at(0), at(5))
    assert len(result_df.inputFiles()) == 1
    assert "GreaterThanOrEqual(window_start" in get_physical_plan(result_df)


def test_parquet_append_compacts_small_files(spark, tmp_path, bars):
    summary = ParquetTable(str(tmp_path), SUMMARY, rebalance=False)
    minutes = range(270)
    day_df = bars(*(bar("A", minute) for minute in minutes)).coalesce(1)
    max_file_count = 0
    for minute in minutes:
        summary.append(day_df.filter(col("window_start") == at(minute)))
        max_file_count = max(max_file_count, len(list(tmp_path.rglob("*.parquet"))))
    assert max_file_count <= 21 and len(summary.read(spark).inputFiles()) == 11
    assert_rows(summary.read(spark), collect_sorted_rows(day_df))


def test_jdbc_table_supports_column_name_mapping(spark, database_url, bars):
    summary = JdbcTable(
        database_url, "summary", SUMMARY, column_names={"window_start": "minute"}
    )
    summary.upsert(bars(bar("A", 0)))
    assert "minute" in spark.read.jdbc(database_url, "summary").columns
    assert_rows(summary.read(spark), [bar("A", 0)])


def test_jdbc_task_retry_does_not_duplicate_rows(
    spark, database_url, bars, monkeypatch
):
    summary = JdbcTable(database_url, "summary", SUMMARY)
    original_write = JdbcTable._write
    pending_retries = [True]

    def write_with_simulated_retry(table, df, name):
        original_write(table, df, name)
        if not df.isEmpty() and pending_retries and pending_retries.pop():
            original_write(table, df, name)

    monkeypatch.setattr(JdbcTable, "_write", write_with_simulated_retry)
    summary.append(bars(bar("A", 0)))
    assert not pending_retries
    assert_rows(summary.read(spark), [bar("A", 0)])
    tables_df = spark.read.jdbc(database_url, "sys.systables").filter("tabletype = 'T'")
    assert collect_sorted_rows(tables_df, "TABLENAME") == [("SUMMARY",)]


def test_jdbc_table_repr_omits_credentials(database_url):
    table = JdbcTable(database_url, "summary", SUMMARY)
    # Dummy password used only in this test.
    assert "not-a-secret" not in repr(
        replace(table, properties={"password": "not-a-secret"})
    )
