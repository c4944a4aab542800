"""Tick and bar Parquet archives written by the live job, both partitioned by processing date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickwright import schemas
from tickwright.operators.ticks import with_archive_date
from tickwright.streaming.control import StreamSettings
from tickwright.streaming.sinks import start_parquet_sink


def archive_ticks(
    ticks: DataFrame,
    path: str,
    settings: StreamSettings,
    processed_at: str | None = None,
) -> StreamingQuery:
    """Archive all decoded messages, including late and malformed ones, without a shuffle.

    Rows are partitioned by the current date, or by the date of the ``processed_at`` column if given.
    """
    archive_df = with_archive_date(ticks, processed_at).select(
        *schemas.ARCHIVED_TICK.names
    )
    return start_parquet_sink(archive_df, path, settings, ["archive_date"])


def archive_bars(
    bars: DataFrame, path: str, settings: StreamSettings
) -> StreamingQuery:
    """Archive closed bars with their nested window struct, partitioned by the current date."""
    archive_df = with_archive_date(bars).select(*schemas.ARCHIVED_BAR.names)
    return start_parquet_sink(archive_df, path, settings, ["archive_date"])


def read_tick_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read ticks from all committed batches; filters on ``archive_date`` prune partitions."""
    return spark.read.schema(schemas.ARCHIVED_TICK).parquet(path)


def read_bar_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read bars from all committed batches; filters on ``archive_date`` prune partitions."""
    return spark.read.schema(schemas.ARCHIVED_BAR).parquet(path)
