"""Tick archive maintenance: compaction, retention and daily aggregation."""

import uuid
from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from tickwright import schemas
from tickwright.functions.clock import utc_date
from tickwright.functions.trading_hours import VIETNAM_CALENDAR, TradingCalendar
from tickwright.operators.bars import (
    BAR_KEY,
    bar_aggregates,
    tick_count,
    with_window_end,
    with_window_start,
)
from tickwright.operators.totals import (
    add_totals,
    aggregate_tick_totals,
    with_mean_price,
)
from tickwright.sources import files
from tickwright.sources.dataset import compute_checksums, write_parquet
from tickwright.sources.folders import PartitionedStore


class ArchiveMismatch(RuntimeError):
    """Raised when the target directory contains rows that are not in the source archive."""


class EventDayArchive:
    """Archived ticks in compacted plain Parquet files, partitioned by UTC event date."""

    _SCHEMA = schemas.build_schema(schemas.ARCHIVED_TICK, event_date=schemas.DATE)

    def __init__(self, path: str) -> None:
        self.path = path

    def refile(self, ticks: DataFrame) -> None:
        """Sync the target directory to match ``ticks`` exactly, preserving duplicates.

        The archive is append-only, so only missing rows need to be written. A rerun writes
        nothing, a retry after a failure completes the copy, and no file is ever deleted. If the
        target contains other rows, it is left unchanged and :class:`ArchiveMismatch` is raised.
        """
        spark = ticks.sparkSession
        source_df = ticks.withColumn("event_date", utc_date("event_time")).select(
            *self._SCHEMA.names
        )
        files.ensure_directory(spark, self.path)
        if not files.matching(spark, self.path, "event_date=*"):
            self._add(source_df)
            return
        target_df = self.read(spark)
        is_mismatched_date = col("archive_date").isin(
            _find_mismatched_dates(source_df, target_df)
        )
        source_df = source_df.filter(is_mismatched_date)
        target_df = target_df.filter(is_mismatched_date)
        if not target_df.exceptAll(source_df).isEmpty():
            raise ArchiveMismatch(
                f"{self.path} holds ticks of another archive; use a new folder"
            )
        self._add(source_df.exceptAll(target_df))

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all ticks, including their ``event_date``."""
        return _scan(spark, self.path, self._SCHEMA)

    def _add(self, df: DataFrame) -> None:
        write_parquet(df.hint("rebalance", "event_date"), self.path, ["event_date"])


class TieredArchive:
    """An archive that keeps recent days as ticks and older days as one-minute bars.

    The tiers are plain Parquet directories, ``ticks`` and ``bars``, partitioned by archive date.
    Each partition is published atomically. If a date is in both tiers, bars take precedence.
    """

    _BAR = schemas.build_schema(schemas.BAR_WITH_TICK_COUNT, archive_date=schemas.DATE)

    def __init__(self, path: str) -> None:
        self.tick_path = f"{path}/ticks"
        self.bar_path = f"{path}/bars"
        self._days_loaded: set[date] = set()

    def load(self, ticks: DataFrame) -> None:
        """Load ticks from completed archive days, skipping dates already in either tier."""
        spark = ticks.sparkSession
        existing_dates = _list_partition_dates(
            spark, self.tick_path
        ) | _list_partition_dates(spark, self.bar_path)
        self._days_loaded |= _add_date_partitions(
            _exclude_dates(ticks, existing_dates), self.tick_path
        )
        files.ensure_directory(spark, self.bar_path)

    def expire(self, spark: SparkSession, keep_days: int = 3) -> list[str]:
        """Roll up tick partitions at least ``keep_days`` older than the latest one into bars.

        Bars are written before ticks are deleted, so a failure in between loses no data. Only tick
        files written by this run are deleted. Expired partitions from earlier runs are left to the
        caller: their paths are returned, and deleting them removes all remaining expired ticks.
        """
        tick_dates = _list_partition_dates(spark, self.tick_path)
        latest_date = max(tick_dates, default=None)
        expired_dates = {
            day for day in tick_dates if (latest_date - day).days >= keep_days
        }
        if expired_dates := expired_dates - _list_partition_dates(spark, self.bar_path):
            bars = (
                with_window_start(
                    self.ticks(spark).filter(col("archive_date").isin(expired_dates))
                )
                .groupBy("archive_date", *BAR_KEY)
                .agg(*bar_aggregates(), tick_count())
            )
            _add_date_partitions(
                with_window_end(bars).hint("rebalance", "archive_date"), self.bar_path
            )
        # A partition with only null event times produces no bars but must still expire.
        for day in expired_dates:
            files.ensure_directory(spark, f"{self.bar_path}/archive_date={day}")

        pending_cleanup_paths = []
        for day in sorted(tick_dates & _list_partition_dates(spark, self.bar_path)):
            partition_path = f"{self.tick_path}/archive_date={day}"
            if day in self._days_loaded:
                fs, hadoop_path = files.get_fs_and_path(spark, partition_path)
                fs.delete(hadoop_path, True)
            else:
                pending_cleanup_paths.append(partition_path)
        return pending_cleanup_paths

    def ticks(self, spark: SparkSession) -> DataFrame:
        """Read the ticks for dates that have not expired."""
        df = _scan(spark, self.tick_path, schemas.ARCHIVED_TICK)
        return _exclude_dates(df, _list_partition_dates(spark, self.bar_path))

    def bars(self, spark: SparkSession) -> DataFrame:
        """Read the bars for expired dates, including their tick counts."""
        return _scan(spark, self.bar_path, self._BAR)

    def holdings(self, spark: SparkSession) -> DataFrame:
        """Return the tier, stored row count, tick count and volume per archive date and symbol."""
        keys = ("archive_date", "symbol")
        ticks = self.ticks(spark).select(
            *keys,
            lit("ticks").alias("tier"),
            lit(1).alias("tick_count"),
            col("volume").alias("total_volume"),
        )
        bars = self.bars(spark).select(
            *keys, lit("bars").alias("tier"), "tick_count", "total_volume"
        )
        return (
            ticks.unionByName(bars)
            .groupBy(*keys, "tier")
            .agg(
                count("*").alias("stored_rows"),
                F.sum("tick_count").alias("tick_count"),
                F.sum("total_volume").alias("total_volume"),
            )
        )


class DailyTotals:
    """Totals per trading day and symbol, updated incrementally by archive date."""

    _KEY = ("trade_date", "symbol")

    def __init__(self, path: str, calendar: TradingCalendar = VIETNAM_CALENDAR) -> None:
        schema = schemas.build_schema(
            trade_date=schemas.DATE, symbol=schemas.STRING, **schemas.TOTALS
        )
        self.folder = PartitionedStore(path, schema, "trade_date")
        self.calendar = calendar

    def load(self, ticks: DataFrame) -> None:
        """Merge ticks from completed archive days into the totals, skipping dates already loaded.

        A late-arriving tick updates the trading day it belongs to. The list of loaded dates is
        committed together with the totals, so no date can be counted twice.
        """
        loaded_dates = self.folder.progress(ticks.sparkSession) or []
        new_ticks = _exclude_dates(ticks, map(date.fromisoformat, loaded_dates))
        new_dates = [
            row.archive_date
            for row in new_ticks.select("archive_date").distinct().collect()
        ]
        if not new_dates:
            return
        dated_ticks = new_ticks.filter(col("event_time").isNotNull()).withColumn(
            "trade_date", self.calendar.trade_date("event_time")
        )
        self.folder.merge(
            aggregate_tick_totals(dated_ticks, self._KEY),
            partial(add_totals, keys=self._KEY),
            progress=sorted([*loaded_dates, *(day.isoformat() for day in new_dates)]),
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the tick count, mean price, volume, high and low per trading day and symbol."""
        totals = with_mean_price(self.folder.read(spark))
        return totals.select(*self._KEY, "tick_count", *schemas.BAR_MEASURES)


def _scan(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(files.literal_glob(path))


def _list_partition_dates(spark: SparkSession, path: str) -> set[date]:
    names = files.matching(spark, path, "archive_date=*")
    return {date.fromisoformat(name.partition("=")[2]) for name in names}


def _add_date_partitions(df: DataFrame, path: str) -> set[date]:
    """Write new date partitions to a hidden staging directory, then publish each atomically."""
    spark = df.sparkSession
    staging_path = f"{path}/_staging-{uuid.uuid4().hex}"
    fs, hadoop_path = files.get_fs_and_path(spark, staging_path)
    try:
        write_parquet(df, staging_path, ["archive_date"])
        dates = _list_partition_dates(spark, staging_path)
        for day in dates:
            files.publish(
                spark,
                f"{staging_path}/archive_date={day}",
                f"{path}/archive_date={day}",
            )
        return dates
    finally:
        fs.delete(hadoop_path, True)


def _find_mismatched_dates(source_df: DataFrame, target_df: DataFrame) -> list[date]:
    source_checksums, target_checksums = (
        compute_checksums(ticks, "archive_date") for ticks in (source_df, target_df)
    )
    return list({day for day, *_ in source_checksums ^ target_checksums})


def _exclude_dates(ticks: DataFrame, dates: Iterable[date]) -> DataFrame:
    """Filter out the given archive dates; partition pruning avoids reading them."""
    return ticks.filter(~col("archive_date").isin(list(dates)))
