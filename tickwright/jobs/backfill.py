"""Backfill and repair the summary and alert tables from the archives."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickwright import schemas
from tickwright.functions.clock import MINUTE
from tickwright.operators.alert_review import deduplicate_alerts
from tickwright.operators.alerts import DEFAULT_RULES, AlertRules, scan_for_alerts
from tickwright.operators.bar_audits import deduplicate_bars_with_counts
from tickwright.operators.bars import build_bars, distinct_bars, flatten_window
from tickwright.sources.tables import SUMMARY, TableSpec, Table

REPAIRED_SUMMARY_LAYOUT = TableSpec(
    schemas.build_schema(schemas.BAR, copies=schemas.LONG, versions=schemas.LONG),
    SUMMARY.key,
)


def backfill_summary(
    ticks: DataFrame, summary_table: Table, width: timedelta = MINUTE
) -> None:
    """Rebuild bars from archived ticks and upsert them into the summary table."""
    summary_table.upsert(build_bars(ticks, width))


def restore_summary(archived_bars: DataFrame, summary_table: Table) -> None:
    """Insert archived bars missing from the summary table, leaving existing bars unchanged."""
    summary_table.insert_missing(distinct_bars(flatten_window(archived_bars)))


def repair_summary(source_df: DataFrame, target_table: Table) -> None:
    """Deduplicate bars by symbol and minute and upsert them into ``target_table``.

    The target may be the source table. A table with :data:`REPAIRED_SUMMARY_LAYOUT` also stores
    the copy and version counts.
    """
    target_table.upsert(deduplicate_bars_with_counts(source_df))


def repair_alerts(source_df: DataFrame, target_table: Table) -> None:
    """Deduplicate alerts and upsert them into ``target_table``, which may be the source table."""
    target_table.upsert(deduplicate_alerts(source_df))


def backfill_alerts(
    archived_bars: DataFrame,
    alert_table: Table,
    rules: AlertRules = DEFAULT_RULES,
    since: datetime | None = None,
) -> None:
    """Apply both alert rules to archived bars and insert missing alerts into the alert table.

    Bars that start before ``since`` are used only as baseline history.
    """
    alerts = scan_for_alerts(distinct_bars(flatten_window(archived_bars)), rules)
    alert_table.insert_missing(
        alerts.filter(col("window_start") >= since) if since else alerts
    )
