"""Summary and alert tables, organized by ``window_start``, with idempotent writes.

Neither table has a primary key, and Spark may replay a batch. Writes therefore check for existing
rows first, reading only the time ranges covered by the new rows, so their cost scales with the
batch size rather than the table size. Concurrent writers are not supported.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    timestamp_micros,
    unix_date,
    unix_micros,
)
from pyspark.sql.types import StructType

from tickwright import schemas
from tickwright.functions.clock import (
    DAY,
    EPOCH,
    ZERO,
    epoch_micros,
    to_micros,
    shift_timestamp,
    utc_date,
)
from tickwright.operators.joins import null_safe_join
from tickwright.sources.folders import PartitionedStore
from tickwright.sources.scratch import cached


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and key columns. Keys are compared with null-safe equality."""

    schema: StructType
    key: tuple[str, ...]


SUMMARY = TableSpec(schemas.BAR, ("window_start", "symbol"))
ALERTS = TableSpec(schemas.ALERT, ("window_start", "symbol", "alert_type"))
ANCHORED_ALERTS = TableSpec(
    schemas.build_schema(schemas.ALERT, batch_anchor=schemas.TIMESTAMP), ALERTS.key
)


class TimeRange(NamedTuple):
    """A range within one UTC day, from ``first`` to ``last`` inclusive, in epoch microseconds."""

    day: str
    first: int
    last: int


def get_daily_ranges(df: DataFrame, lookback: timedelta = ZERO) -> list[TimeRange]:
    """Return one range per day, covering each ``window_start`` and the ``lookback`` before it.

    Splitting by day prevents an outlier timestamp (e.g. from 1970) from causing a full table scan.
    """
    lookback_start = shift_timestamp("window_start", -lookback)
    day = explode(sequence(utc_date(lookback_start), utc_date("window_start")))
    day_start_micros = unix_date("day").cast("long") * to_micros(DAY)
    ranges_df = (
        df.withColumn("day", day)
        .groupBy("day")
        .agg(F.min(lookback_start).alias("first"), F.max("window_start").alias("last"))
        .select(
            col("day").cast("string"),
            greatest(unix_micros("first"), day_start_micros),
            least(unix_micros("last"), day_start_micros + to_micros(DAY) - 1),
        )
    )
    return [TimeRange(*row) for row in ranges_df.collect()]


def split_range_by_day(start: datetime, end: datetime) -> list[TimeRange]:
    """Split ``[start, end)`` into one time range per UTC day."""
    first_micros = epoch_micros(start)
    last_micros = epoch_micros(end) - 1
    micros_per_day = to_micros(DAY)
    return [
        TimeRange(
            (EPOCH + day * DAY).date().isoformat(),
            max(first_micros, day * micros_per_day),
            min(last_micros, (day + 1) * micros_per_day - 1),
        )
        for day in range(
            first_micros // micros_per_day, last_micros // micros_per_day + 1
        )
    ]


class Table(ABC):
    """Storage-independent interface for the summary and alert tables."""

    layout: TableSpec

    @abstractmethod
    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the table has not been written yet."""

    @abstractmethod
    def read_slices(
        self, spark: SparkSession, time_ranges: Sequence[TimeRange]
    ) -> DataFrame:
        """Read rows with ``window_start`` in the given ranges; may include rows between ranges."""

    @abstractmethod
    def append(self, df: DataFrame) -> None:
        """Append rows without checking for existing keys."""

    @abstractmethod
    def upsert(self, df: DataFrame) -> None:
        """Atomically upsert rows, replacing all existing rows with a matching key."""

    def read_between(
        self, spark: SparkSession, start: datetime, end: datetime
    ) -> DataFrame:
        """Read rows with ``window_start`` in ``[start, end)``, using predicate pushdown."""
        return self.read_slices(spark, split_range_by_day(start, end))

    def insert_missing(
        self, df: DataFrame, time_ranges: Sequence[TimeRange] | None = None
    ) -> None:
        """Insert the rows whose key is not already in the table.

        Pass ``time_ranges`` that cover ``df`` to avoid an extra pass over the data.
        """
        if time_ranges is None:
            with cached(df):
                self.insert_missing(df, get_daily_ranges(df))
        elif time_ranges:
            existing_keys_df = self.read_slices(df.sparkSession, time_ranges).select(
                *self.layout.key
            )
            self.append(
                null_safe_join(
                    df, existing_keys_df.distinct(), self.layout.key, "left_anti"
                )
            )

    def _overlay(self, existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        columns = self.layout.schema.names
        unmatched_df = null_safe_join(
            existing_df.select(*columns), updates_df, self.layout.key, "left_anti"
        )
        return unmatched_df.unionByName(updates_df.select(*columns))


class ParquetTable(Table):
    """A Parquet table partitioned by the UTC date of ``window_start``."""

    def __init__(self, path: str, layout: TableSpec, rebalance: bool = True) -> None:
        self.layout = layout
        schema = schemas.build_schema(layout.schema, window_date=schemas.DATE)
        self.folder = PartitionedStore(path, schema, "window_date", rebalance)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.folder.read(spark).drop("window_date")

    def read_slices(
        self, spark: SparkSession, time_ranges: Sequence[TimeRange]
    ) -> DataFrame:
        lower = timestamp_micros(
            lit(min((time_range.first for time_range in time_ranges), default=0))
        )
        upper = timestamp_micros(
            lit(max((time_range.last for time_range in time_ranges), default=0))
        )
        df = self.folder.read(spark, {time_range.day for time_range in time_ranges})
        return df.filter(col("window_start").between(lower, upper)).drop("window_date")

    def append(self, df: DataFrame) -> None:
        self.folder.extend(self._dated(df))

    def upsert(self, df: DataFrame) -> None:
        if not self.folder.partitions(df.sparkSession):
            self.replace_days(df)
            return
        with cached(df):
            partitions = self.folder.partitions_of(self._dated(df))
            self.replace_days(
                self._overlay(self.folder.read(df.sparkSession, partitions), df)
            )

    def replace_days(self, df: DataFrame) -> None:
        """Atomically overwrite the date partitions present in ``df``."""
        self.folder.replace(self._dated(df))

    @staticmethod
    def _dated(df: DataFrame) -> DataFrame:
        return df.withColumn("window_date", utc_date("window_start"))
