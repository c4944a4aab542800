"""Utilities for starting streaming queries and managing them as a group."""

from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import UTC, datetime, timedelta
from typing import Self

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickwright.functions.clock import MINUTE, to_interval_string
from tickwright.session import WRITE_SETTINGS, overridden
from tickwright.sources import files

_POLL_SECONDS = 0.1

_BASE_STREAM_SETTINGS = {
    **WRITE_SETTINGS,
    # A final no-data micro-batch is needed to emit the bars closed by the last ticks.
    "spark.sql.streaming.noDataMicroBatches.enabled": "true",
    # Each query has one source. If the plan branches, an idle branch must not block state eviction.
    "spark.sql.streaming.multipleWatermarkPolicy": "max",
}
_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}
# Live micro-batches are small, so changelog checkpointing is faster than snapshotting the state.
_ROCKSDB_LIVE_SETTINGS = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true"
}
# An availableNow run may have far more state partitions than fit in memory.
_ROCKSDB_CATCH_UP_SETTINGS = {"spark.sql.streaming.stateStore.unloadOnCommit": "true"}
# On local paths without Hadoop's native library, the default manager forks a process per rename.
_LOCAL_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}


@dataclass(frozen=True)
class StreamSettings:
    """Checkpoint, trigger and state store settings for a streaming query.

    If ``trigger`` is ``None``, the query processes all available data and stops.
    ``state_partitions`` defaults to the number of shuffle partitions. ``state_on_disk`` stores
    state in RocksDB so that a large backlog cannot exhaust the heap. Neither state setting can be
    changed after the first start.
    """

    checkpoint: str
    trigger: timedelta | None = MINUTE
    state_partitions: int | None = None
    state_on_disk: bool = True

    def below(self, name: str) -> Self:
        """Return a copy of these settings that checkpoints to the subdirectory ``name``."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        """Start a query from a configured writer, using the checkpoint path as the query name."""
        writer = writer.queryName(self.checkpoint).option(
            "checkpointLocation", self.checkpoint
        )
        if self.trigger is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=to_interval_string(self.trigger))
        # A query copies the session config when it starts.
        with overridden(spark, self._spark_settings(spark)):
            return writer.start()

    def _spark_settings(self, spark: SparkSession) -> dict[str, str]:
        settings = dict(_BASE_STREAM_SETTINGS)
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        if self.state_on_disk:
            settings |= _ROCKSDB_SETTINGS
            settings |= (
                _ROCKSDB_CATCH_UP_SETTINGS
                if self.trigger is None
                else _ROCKSDB_LIVE_SETTINGS
            )
        if files.is_local(spark, self.checkpoint):
            settings |= _LOCAL_CHECKPOINT_SETTINGS
        return settings


class StreamGroup:
    """Streaming queries with a shared lifecycle. Exiting the ``with`` block stops them all."""

    def __init__(self, queries: Iterable[StreamingQuery]) -> None:
        """Register queries as they start. If one fails to start, stop those already running."""
        self.queries: list[StreamingQuery] = []
        try:
            for query in queries:
                self.queries.append(query)
        except BaseException:
            self.stop()
            raise

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.stop()

    def wait(self, until: datetime | None = None) -> None:
        """Block until all queries terminate or ``until`` is reached. Raise as soon as any fails."""
        while True:
            active_queries = [query for query in self.queries if query.isActive]
            for query in self.queries:
                if query not in active_queries:
                    query.awaitTermination()
            if not active_queries or (until and datetime.now(UTC) >= until):
                return
            active_queries[0].awaitTermination(_POLL_SECONDS)

    def catch_up(self) -> None:
        """Block until every query has processed all available source data."""
        for query in self.queries:
            query.processAllAvailable()

    def stop(self) -> None:
        """Stop all queries. An interrupted micro-batch is reprocessed on restart."""
        for query in self.queries:
            query.stop()


def await_termination(query: StreamingQuery) -> None:
    """Wait for a self-terminating query, and stop it if the wait is interrupted."""
    with StreamGroup([query]) as group:
        group.wait()
