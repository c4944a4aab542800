"""Streaming aggregation of ticks into bars, either emitted on close or updated incrementally."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.streaming import StreamingQuery

from tickwright import schemas
from tickwright.functions.clock import HOUR, MINUTE, to_interval_string, period_index
from tickwright.operators.bars import (
    BAR_KEY,
    bar_aggregates,
    flatten_window,
    tick_count,
    with_window_end,
    with_window_start,
)
from tickwright.operators.totals import (
    add_totals,
    aggregate_tick_totals,
    with_mean_price,
)
from tickwright.sources.folders import PartitionedStore
from tickwright.streaming.control import StreamSettings
from tickwright.streaming.sinks import start_merge_sink
from tickwright.streaming.watermarks import unshift_time, with_shifted_watermark

WATERMARK_DELAY = MINUTE


def closed_bars(
    ticks: DataFrame, width: timedelta = MINUTE, lateness: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """Emit each bar once, with a ``bar_window`` struct, when any tick is ``lateness`` past its end.

    Late ticks for a closed bar are dropped. Open bars are checkpointed and survive restarts.
    """
    return _unshift_bar_window(
        aggregate_shifted_bars(ticks, width, width, lateness, bar_aggregates()), width
    )


def aggregate_sliding_bars(
    ticks: DataFrame,
    width: timedelta = 5 * MINUTE,
    slide: timedelta = MINUTE,
    lateness: timedelta = WATERMARK_DELAY,
) -> DataFrame:
    """Aggregate ticks into sliding-window bars with tick counts, emitting each once on close."""
    bars = aggregate_shifted_bars(
        ticks, width, slide, lateness, [*bar_aggregates(), tick_count()]
    )
    return flatten_window(_unshift_bar_window(bars, slide))


def aggregate_shifted_bars(
    ticks: DataFrame,
    width: timedelta,
    slide: timedelta,
    lateness: timedelta,
    agg_exprs: list[Column],
) -> DataFrame:
    """Return closed bars in shifted time (see :mod:`watermarks`) for chained stateful operators."""
    timestamped_ticks = ticks.select("symbol", "price", "volume", "event_time").dropna(
        subset="event_time"
    )
    window = F.window(
        "event_time", to_interval_string(width), to_interval_string(slide)
    )
    watermarked_ticks = with_shifted_watermark(
        timestamped_ticks, "event_time", lateness, slide
    )
    return watermarked_ticks.groupBy(window.alias("bar_window"), "symbol").agg(
        *agg_exprs
    )


def _unshift_bar_window(bars: DataFrame, slide: timedelta) -> DataFrame:
    bounds = (
        unshift_time(f"bar_window.{bound}", slide).alias(bound)
        for bound in ("start", "end")
    )
    return bars.withColumn("bar_window", struct(*bounds))


class LiveBarTable:
    """A table of one-minute bars that includes open bars and accepts arbitrarily late ticks.

    Keeping every bar in streaming state would cause unbounded state growth. Instead, each batch is
    aggregated independently and appends partial aggregates for only the bars it affects. These are
    merged on read, and compaction of older batches keeps the number of rows per bar small.
    """

    _KEY = ("epoch_hour", *BAR_KEY)

    def __init__(self, path: str) -> None:
        schema = schemas.build_schema(
            epoch_hour=schemas.LONG,
            symbol=schemas.STRING,
            window_start=schemas.TIMESTAMP,
            **schemas.TOTALS,
        )
        self.folder = PartitionedStore(path, schema, "epoch_hour")

    def follow(self, ticks: DataFrame, settings: StreamSettings) -> StreamingQuery:
        """Start a streaming query that updates the table from ``ticks``."""
        return start_merge_sink(
            ticks.select(*schemas.TICK.names), self.folder, self._absorb, settings
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all bars, including open ones, with their tick counts."""
        totals = add_totals(self.folder.read(spark), BAR_KEY)
        return with_window_end(with_mean_price(totals)).select(
            *schemas.BAR_WITH_TICK_COUNT.names
        )

    def _absorb(self, ticks: DataFrame, batch_id: int) -> None:
        keyed_ticks = with_window_start(ticks).withColumn(
            "epoch_hour", period_index("event_time", HOUR)
        )
        combine_fn = partial(add_totals, keys=self._KEY)
        self.folder.extend(
            aggregate_tick_totals(keyed_ticks, self._KEY), combine_fn, progress=batch_id
        )
