"""Streaming sinks: Parquet append, foreachBatch and merge."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickwright.session import overridden
from tickwright.sources import files
from tickwright.sources.folders import PartitionedStore
from tickwright.streaming.control import StreamSettings

BatchHandler = Callable[[DataFrame, int], None]


class CheckpointMismatch(RuntimeError):
    """Raised at startup when a query's checkpoint does not match its output or settings."""


def start_parquet_sink(
    df: DataFrame, path: str, settings: StreamSettings, partition_by: Sequence[str] = ()
) -> StreamingQuery:
    """Append a stream to a Parquet directory with exactly-once semantics."""
    spark = df.sparkSession
    _validate_checkpoint(
        spark,
        settings,
        path,
        files.get_max_file_number(spark, f"{path}/_spark_metadata"),
    )
    writer = (
        df.writeStream.format("parquet").option("path", path).partitionBy(*partition_by)
    )
    return settings.start(spark, writer)


def start_foreach_batch_sink(
    df: DataFrame, handler: BatchHandler, settings: StreamSettings
) -> StreamingQuery:
    """Pass each micro-batch to ``handler``, which must be idempotent as batches can be retried."""

    def process_batch_with_aqe(batch_df: DataFrame, batch_id: int) -> None:
        # Spark disables adaptive query execution (AQE) for stateful streams. The handler runs
        # regular batch queries, which need AQE to split skewed joins and to size output files.
        with overridden(batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}):
            handler(batch_df, batch_id)

    return settings.start(
        df.sparkSession, df.writeStream.foreachBatch(process_batch_with_aqe)
    )


def start_merge_sink(
    df: DataFrame,
    store: PartitionedStore,
    merge_batch: BatchHandler,
    settings: StreamSettings,
) -> StreamingQuery:
    """Merge each micro-batch into ``store`` exactly once using ``merge_batch``.

    ``merge_batch`` must commit the batch ID as the store's progress atomically with its rows.
    """
    spark = df.sparkSession
    _validate_checkpoint(spark, settings, store.path, store.progress(spark))

    def merge_if_uncommitted(batch_df: DataFrame, batch_id: int) -> None:
        if store.progress(spark) != batch_id:
            # Readers have had a full trigger interval to finish with files the last batch replaced.
            store.prune(spark)
            merge_batch(batch_df, batch_id)

    return start_foreach_batch_sink(df, merge_if_uncommitted, settings)


def _validate_checkpoint(
    spark: SparkSession,
    settings: StreamSettings,
    output_path: str,
    last_written_id: int | None,
) -> None:
    """Raise if the output's last batch ID is inconsistent with the checkpoint.

    Sinks skip batch IDs they have already written. A new checkpoint restarts at batch 0, so its
    first batches would be silently dropped.
    """
    committed_id, written_id, started_id = (
        -1 if batch_id is None else batch_id
        for batch_id in (
            files.get_max_file_number(spark, f"{settings.checkpoint}/commits"),
            last_written_id,
            files.get_max_file_number(spark, f"{settings.checkpoint}/offsets"),
        )
    )
    if not committed_id <= written_id <= started_id:
        raise CheckpointMismatch(
            f"{output_path} holds {written_id + 1} batches, but {settings.checkpoint} records "
            f"{committed_id + 1}; resume with the output's own checkpoint, or use a new pair"
        )
