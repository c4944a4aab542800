"""Market monitor that streams one topic to tick and bar archives and summary and alert tables."""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, current_timestamp, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tickwright import schemas
from tickwright.functions.clock import MINUTE, ZERO, shift_timestamp
from tickwright.functions.trading_hours import VIETNAM_CALENDAR, TradingCalendar
from tickwright.operators.alerts import DEFAULT_RULES, AlertRules, counts_by_type
from tickwright.operators.ticks import decode_messages, filter_trading_hours
from tickwright.sources import files
from tickwright.sources.dataset import stream_parquet
from tickwright.sources.tables import Table
from tickwright.sources.topics import StartPosition, Topic, validate_start_position
from tickwright.streaming.alerting import BarAlertWriter
from tickwright.streaming.archives import (
    archive_bars,
    archive_ticks,
    read_bar_archive,
    read_tick_archive,
)
from tickwright.streaming.bars import WATERMARK_DELAY, closed_bars
from tickwright.streaming.control import StreamGroup, StreamSettings
from tickwright.streaming.sinks import CheckpointMismatch
from tickwright.streaming.watermarks import TIME_SHIFT_YEARS

# Number of times per trigger interval that a chained query polls for upstream output.
_LOOKS = 6


@dataclass(frozen=True)
class Monitor:
    """Runs three streaming queries on one topic: tick archive, bar archive, and summary/alerts.

    Each query has its own checkpoint under ``settings.checkpoint`` and resumes independently, so a
    slow database never blocks the archives. With ``trading_hours_only``, ticks outside the
    calendar's sessions are archived but excluded from bars. The same applies to ticks more than
    ``max_ahead`` in the future, since a single one would advance the watermark and make all
    subsequent ticks late.

    By default, each query reads the topic independently. With ``chained``, bars are built from the
    tick archive and the tables from the bar archive. Each message is then fetched and parsed once
    instead of three times, and all sinks receive the same ticks and bars. ``chained`` cannot be
    changed after the first start.

    The first bars and alerts of each micro-batch are printed unless ``show_batches`` is disabled.
    """

    topic: Topic
    tick_archive: str
    bar_archive: str
    summary: Table
    alerts: Table
    settings: StreamSettings
    start_from: StartPosition = "latest"
    bar_width: timedelta = MINUTE
    lateness: timedelta = WATERMARK_DELAY
    rules: AlertRules = DEFAULT_RULES
    calendar: TradingCalendar = VIETNAM_CALENDAR
    trading_hours_only: bool = False
    max_ahead: timedelta | None = None
    chained: bool = False
    show_batches: bool = True

    def __post_init__(self) -> None:
        validate_start_position(self.start_from)
        if self.bar_width <= ZERO or self.lateness < ZERO:
            raise ValueError(
                "bars need a width above zero and a lateness that is not negative"
            )

    def start(self, spark: SparkSession) -> StreamGroup:
        """Start the three queries. Chained queries without a trigger run sequentially."""
        config = {
            "chained": self.chained,
            "bar_seconds": self.bar_width.total_seconds(),
            "clock_lead_years": TIME_SHIFT_YEARS,
        }
        saved_config = files.read_or_create_json(
            spark, f"{self.settings.checkpoint}/monitor.json", lambda: config
        )
        if saved_config != config:
            raise CheckpointMismatch(
                f"{self.settings.checkpoint} is for {saved_config}, not {config}"
            )
        return StreamGroup(self._start_each(spark))

    def run(self, spark: SparkSession, until: datetime | None = None) -> None:
        """Run until the queries end or ``until`` is reached. If one fails, stop all and raise."""
        with self.start(spark) as group:
            group.wait(until)

    def run_session(self, spark: SparkSession) -> None:
        """Run through the current or next trading session, plus two triggers for late ticks."""
        session_close = self.calendar.next_close(datetime.now(UTC))
        self.run(spark, until=session_close + 2 * (self.settings.trigger or ZERO))

    def sink_counts(self, spark: SparkSession) -> DataFrame:
        """Return per-symbol row counts for the four sinks, with alerts counted by type."""
        sinks = {
            "raw_rows": read_tick_archive(spark, self.tick_archive),
            "archived_bars": read_bar_archive(spark, self.bar_archive),
            "summary_bars": self.summary.read(spark),
        }
        combined_df = self.alerts.read(spark).select("symbol", "alert_type")
        for name, sink_df in sinks.items():
            tagged_df = sink_df.select("symbol", lit(name).alias("sink"))
            combined_df = combined_df.unionByName(tagged_df, allowMissingColumns=True)
        row_counts = [count_if(col("sink") == name).alias(name) for name in sinks]
        return combined_df.groupBy("symbol").agg(*row_counts, *counts_by_type())

    def _start_each(self, spark: SparkSession) -> Iterator[StreamingQuery]:
        settings = self.settings
        ticks = decode_messages(
            self.topic.stream(spark, settings.checkpoint, self.start_from)
        )
        archive_query = archive_ticks(
            ticks, self.tick_archive, settings.below("tick_archive")
        )
        yield archive_query
        if self.chained:
            ticks = self._output_of(
                archive_query, spark, self.tick_archive, schemas.ARCHIVED_TICK
            )
            settings = replace(
                settings, trigger=settings.trigger and settings.trigger / _LOOKS
            )

        bars = closed_bars(self._counted(ticks), self.bar_width, self.lateness)
        archive_query = archive_bars(
            bars, self.bar_archive, settings.below("bar_archive")
        )
        yield archive_query
        if self.chained:
            bars = self._output_of(
                archive_query, spark, self.bar_archive, schemas.ARCHIVED_BAR
            )

        writer = BarAlertWriter(
            self.summary, self.alerts, self.rules, self.show_batches
        )
        yield writer.follow(bars.drop("archive_date"), settings.below("tables"))

    def _counted(self, ticks: DataFrame) -> DataFrame:
        if self.max_ahead is not None:
            max_event_time = shift_timestamp(current_timestamp(), self.max_ahead)
            ticks = ticks.filter(col("event_time") <= max_event_time)
        return (
            filter_trading_hours(ticks, self.calendar)
            if self.trading_hours_only
            else ticks
        )

    def _output_of(
        self,
        archive_query: StreamingQuery,
        spark: SparkSession,
        path: str,
        schema: StructType,
    ) -> DataFrame:
        if self.settings.trigger is None:
            archive_query.awaitTermination()
        return stream_parquet(spark, path, schema)
