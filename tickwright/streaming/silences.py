"""Per-symbol gap detection for the tick feed."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from tickwright import schemas
from tickwright.functions.clock import (
    DAY,
    MINUTE,
    to_micros,
    micros_between,
    period_index,
    utc_date,
)
from tickwright.operators.ordered import with_lag
from tickwright.operators.ticks import filter_keyed_ticks
from tickwright.sources.folders import PartitionedStore
from tickwright.sources.scratch import cached
from tickwright.streaming.control import StreamSettings
from tickwright.streaming.sinks import start_merge_sink

_LATEST = "latest"


class TickGapTable:
    """A table of gaps in which a symbol had no ticks for longer than ``gap_threshold``.

    Closed gaps are partitioned by end date. An additional partition holds each symbol's latest
    tick, flagged as an open gap once it lags the latest tick of any symbol by more than the
    threshold. Gaps are based on the ticks seen when they close; later batches do not retract them.

    Custom per-key state would route all of a symbol's ticks through one task. Instead, ticks are
    pre-aggregated to the first and last event time per bucket of width ``gap_threshold``. No gap
    is missed, because none can fit inside a single bucket.
    """

    def __init__(self, path: str, gap_threshold: timedelta = 2 * MINUTE) -> None:
        schema = schemas.build_schema(
            symbol=schemas.STRING,
            last_seen=schemas.TIMESTAMP,
            resumed_at=schemas.TIMESTAMP,
            is_silence=schemas.BOOLEAN,
            section=schemas.STRING,
        )
        self.folder = PartitionedStore(path, schema, "section")
        self.limit = gap_threshold

    def follow(self, ticks: DataFrame, settings: StreamSettings) -> StreamingQuery:
        """Start a query that updates the table from a stream of ticks."""
        event_times = (
            filter_keyed_ticks(ticks)
            .filter(col("timestamp_ms") > 0)
            .select("symbol", "event_time")
        )
        return start_merge_sink(event_times, self.folder, self._absorb, settings)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return all gaps. ``resumed_at`` is null for gaps that are still open."""
        gaps = self.folder.read(spark).filter("is_silence")
        return gaps.select("symbol", "last_seen", "resumed_at")

    def _absorb(self, ticks: DataFrame, batch_id: int) -> None:
        with cached(self._bursts(ticks)) as active_intervals:
            max_event_micros = active_intervals.agg(
                unix_micros(F.max("last_seen"))
            ).first()[0]
            latest_ticks = self._latest(active_intervals, max_event_micros)
            updates = self._ended(active_intervals).unionByName(
                latest_ticks, allowMissingColumns=True
            )
            self.folder.append(updates, progress=batch_id, emptying=[_LATEST])

    def _bursts(self, ticks: DataFrame) -> DataFrame:
        """Return each symbol's latest stored tick and the intervals of activity that follow it."""
        stored_latest = self.folder.read(ticks.sparkSession, [_LATEST]).select(
            "symbol", "last_seen"
        )
        return (
            ticks.groupBy("symbol", period_index("event_time", self.limit))
            .agg(
                F.min("event_time").alias("resumed_at"),
                F.max("event_time").alias("last_seen"),
            )
            .join(stored_latest.toDF("symbol", "known"), "symbol", "left")
            .filter(col("known").isNull() | (col("last_seen") > col("known")))
            .select("symbol", "resumed_at", "last_seen")
            .withColumn("section", utc_date("resumed_at").cast("string"))
            .unionByName(stored_latest, allowMissingColumns=True)
        )

    def _ended(self, active_intervals: DataFrame) -> DataFrame:
        return (
            with_lag(
                active_intervals,
                ["symbol"],
                "last_seen",
                period_index("last_seen", DAY),
            )
            .filter(
                micros_between("previous_last_seen", "resumed_at")
                > to_micros(self.limit)
            )
            .withColumns(
                {"last_seen": col("previous_last_seen"), "is_silence": lit(True)}
            )
        )

    def _latest(
        self, active_intervals: DataFrame, max_event_micros: int | None
    ) -> DataFrame:
        is_stale = lit(max_event_micros) - unix_micros("last_seen") > to_micros(
            self.limit
        )
        return (
            active_intervals.groupBy("symbol")
            .agg(F.max("last_seen").alias("last_seen"))
            .withColumns({"is_silence": is_stale, "section": lit(_LATEST)})
        )
