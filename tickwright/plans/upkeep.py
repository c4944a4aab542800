"""Maintenance jobs run against working copies of a dataset's tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from tickwright.jobs.archive_care import DailyTotals, EventDayArchive, TieredArchive
from tickwright.jobs.backfill import (
    REPAIRED_SUMMARY_LAYOUT,
    backfill_alerts,
    backfill_summary,
    repair_alerts,
    repair_summary,
    restore_summary,
)
from tickwright.jobs.curation import CuratedArchive
from tickwright.jobs.screening import ScreenedMessages
from tickwright.operators.tick_audits import summarize_archive
from tickwright.plans.workspace import (
    create_work_table,
    resolve_work_path,
    create_working_copy,
)
from tickwright.sources.dataset import read_table
from tickwright.sources.tables import ParquetTable


def summary_backfill_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert bars rebuilt from the tick archive and return the updated summary table."""
    summary = create_working_copy(spark, data_dir, work_dir, "stock_summary")
    backfill_summary(read_table(spark, data_dir, "tick_archive"), summary)
    return summary.read(spark)


def summary_restore_from_archive(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Restore missing bars from the bar archive and return the updated summary table."""
    summary = create_working_copy(spark, data_dir, work_dir, "stock_summary")
    restore_summary(read_table(spark, data_dir, "bar_archive"), summary)
    return summary.read(spark)


def summary_dedupe(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate the summary table by symbol and minute, adding copy and version counts."""
    repaired = ParquetTable(
        resolve_work_path(spark, work_dir, "repaired_summary"), REPAIRED_SUMMARY_LAYOUT
    )
    repair_summary(read_table(spark, data_dir, "stock_summary"), repaired)
    return repaired.read(spark)


def alert_backfill_merge(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Recompute missing alerts from the bar archive and return the updated alert table."""
    alerts = create_working_copy(spark, data_dir, work_dir, "stock_alerts")
    backfill_alerts(read_table(spark, data_dir, "bar_archive"), alerts)
    return alerts.read(spark)


def alert_table_dedupe(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rewrite the alert table without the duplicates left by retried batches."""
    repaired = create_work_table(spark, work_dir, "stock_alerts")
    repair_alerts(read_table(spark, data_dir, "stock_alerts"), repaired)
    return repaired.read(spark)


def archive_compact_by_event_date(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Repartition the tick archive by event date and count each day's total and moved rows."""
    archive = EventDayArchive(resolve_work_path(spark, work_dir, "ticks_by_event_date"))
    archive.refile(read_table(spark, data_dir, "tick_archive"))
    moved_count = count_if(col("archive_date") != col("event_date")).alias("moved_rows")
    return summarize_archive(archive.read(spark), "event_date", moved_count)


def archive_retention_rollup(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Retain three days of ticks, roll older days up into bars, and return counts per tier."""
    archive = TieredArchive(resolve_work_path(spark, work_dir, "tiered_archive"))
    archive.load(read_table(spark, data_dir, "tick_archive"))
    archive.expire(spark)
    return archive.holdings(spark)


def incremental_daily_totals(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load daily totals per symbol incrementally: older archive dates first, then the latest."""
    ticks = read_table(spark, data_dir, "tick_archive")
    latest_date = lit(ticks.agg(F.max("archive_date")).first()[0])
    totals = DailyTotals(resolve_work_path(spark, work_dir, "daily_totals"))
    totals.load(ticks.filter(col("archive_date") < latest_date))
    totals.load(ticks)
    return totals.read(spark)


def validate_messages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Route each message to a clean or quarantine table and return its validation status."""
    screened = ScreenedMessages(resolve_work_path(spark, work_dir, "screened"))
    screened.screen(read_table(spark, data_dir, "tick_messages"))
    return screened.statuses(spark)


def curate_tick_archive(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Split the tick archive into clean and quarantined ticks, and return the clean bars."""
    archive = CuratedArchive(resolve_work_path(spark, work_dir, "curated"))
    archive.curate(read_table(spark, data_dir, "tick_archive"))
    return archive.bars(spark)
