"""Deduplication and a latest-price table for streams of quotes (ticks with bid and ask)."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, timestamp_millis
from pyspark.sql.streaming import StreamingQuery

from tickwright import schemas
from tickwright.operators.ticks import filter_keyed_ticks
from tickwright.sources.folders import PartitionedStore
from tickwright.streaming.bars import WATERMARK_DELAY
from tickwright.streaming.control import StreamSettings
from tickwright.streaming.repeats import deduplicate_within_watermark
from tickwright.streaming.sinks import start_merge_sink
from tickwright.streaming.watermarks import unshift_time


def distinct_ticks(
    ticks: DataFrame, lateness: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """Deduplicate ticks by their parsed values, keeping only event times after the Unix epoch."""
    # The state store compares doubles bitwise; adding zero normalizes -0.0 to 0.0.
    normalized_prices = {name: col(name) + 0.0 for name in ("price", "bid", "ask")}
    valid_ticks = ticks.filter(
        col("event_time") > timestamp_millis(lit(0))
    ).withColumns(normalized_prices)
    deduplicated_ticks = deduplicate_within_watermark(
        valid_ticks.select(*schemas.QUOTE.names), "event_time", lateness
    )
    return deduplicated_ticks.withColumn("event_time", unshift_time("event_time"))


class LatestPriceTable:
    """A table of the latest priced tick per symbol. A late tick never overwrites a newer one.

    Each micro-batch writes only the symbols it updates, and reads select the latest row per
    symbol. Older batches are compacted as they accumulate, so each symbol has only a few rows.
    """

    # Ordering columns that determine the latest tick, followed by the value columns.
    _RECENCY = ("event_time", "received_at", "partition_id", "msg_offset")
    _SHOWN = ("price", "volume", "bid", "ask")

    def __init__(self, path: str) -> None:
        schema = schemas.build_schema(
            schemas.QUOTE,
            received_at=schemas.TIMESTAMP,
            partition_id=schemas.LONG,
            msg_offset=schemas.LONG,
            tick_count=schemas.LONG,
            section=schemas.STRING,
        )
        self.folder = PartitionedStore(path, schema, "section")

    def follow(self, ticks: DataFrame, settings: StreamSettings) -> StreamingQuery:
        """Start a query that updates the table from a stream of decoded messages."""
        priced_ticks = filter_keyed_ticks(ticks).filter(col("price").isNotNull())
        quotes = priced_ticks.select("symbol", *self._RECENCY, *self._SHOWN)
        quotes_with_count = quotes.withColumn("tick_count", lit(1))
        return start_merge_sink(quotes_with_count, self.folder, self._absorb, settings)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the latest tick and the number of priced ticks for each symbol."""
        return self._newest(self.folder.read(spark)).select(
            *schemas.QUOTE.names, "tick_count"
        )

    def _absorb(self, quotes: DataFrame, batch_id: int) -> None:
        self.folder.extend(self._newest(quotes), self._newest, progress=batch_id)

    def _newest(self, quotes: DataFrame) -> DataFrame:
        return (
            quotes.groupBy("symbol")
            .agg(
                F.max(struct(*self._RECENCY, *self._SHOWN)).alias("newest"),
                F.sum("tick_count").alias("tick_count"),
            )
            .select("symbol", "newest.*", "tick_count")
            .withColumn("section", lit("board"))
        )
