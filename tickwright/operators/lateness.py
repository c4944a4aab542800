"""Identify the recorded ticks that a streaming run would drop from its bars as late data.

A streaming run processes one batch per trigger interval of ``received_at``. A tick is late if its
minute ended at or before the watermark: the maximum event time of earlier batches minus the allowed
lateness.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
    when,
)

from tickwright.functions.clock import (
    MINUTE,
    SECOND,
    floor_div,
    period_index,
    shift_timestamp,
)
from tickwright.operators.bars import BAR_KEY, with_window_start
from tickwright.operators.joins import join_lookup
from tickwright.operators.ticks import decode_messages
from tickwright.sources.scratch import materialize

SWEPT_DELAYS = tuple(seconds * SECOND for seconds in (0, 30, 60, 120, 300, 900))

_BATCHES_PER_BLOCK = 1440


def late_ticks(
    messages: DataFrame, lateness: timedelta = MINUTE, trigger: timedelta = MINUTE
) -> DataFrame:
    """Return each late message's partition, offset and tick fields, with its batch's watermark."""
    columns = ("partition_id", "msg_offset", "symbol", "volume", "event_time")
    # The ticks are scanned twice; rereading a narrow table is much cheaper than reparsing the JSON.
    ticks = materialize(
        _assign_tick_batches(messages, trigger).select("batch", *columns), "ticks"
    )
    return (
        _with_prior_max_event_time(with_window_start(ticks))
        .filter(_is_late(lateness))
        .select(
            *columns, shift_timestamp("newest_before", -lateness).alias("watermark")
        )
    )


def compute_lateness_costs(
    messages: DataFrame,
    delays: Sequence[timedelta] = SWEPT_DELAYS,
    trigger: timedelta = MINUTE,
) -> DataFrame:
    """Count the dropped ticks and affected bars for each watermark delay in ``delays``."""
    arrivals = (
        _assign_tick_batches(messages, trigger)
        .groupBy("batch", *BAR_KEY)
        .agg(count("*").alias("ticks"), F.max("event_time").alias("event_time"))
    )
    delay_by_column = {f"lost_{index}": delay for index, delay in enumerate(delays)}
    bars = (
        _with_prior_max_event_time(materialize(arrivals, "arrivals"))
        .groupBy(*BAR_KEY)
        .agg(
            F.sum("ticks").alias("ticks"),
            *(
                F.sum(when(_is_late(delay), col("ticks"))).alias(name)
                for name, delay in delay_by_column.items()
            ),
        )
    )
    costs = [
        struct(
            lit(delay // SECOND).alias("delay_seconds"),
            coalesce(F.sum(name), lit(0)).alias("late_ticks"),
            count(name).alias("bars_affected"),
            (coalesce(F.sum(name), lit(0)) / F.sum("ticks")).alias("late_share"),
        )
        for name, delay in delay_by_column.items()
    ]
    return bars.agg(array(*costs).alias("costs")).select(inline("costs"))


def _assign_tick_batches(messages: DataFrame, trigger: timedelta) -> DataFrame:
    ticks = with_window_start(decode_messages(messages))
    return ticks.withColumn("batch", period_index("received_at", trigger))


def _with_prior_max_event_time(df: DataFrame) -> DataFrame:
    """Add ``newest_before``, the maximum ``event_time`` across all earlier batches.

    The running maximum is partitioned into blocks of batches, so only one row per block needs a
    global sort.
    """

    def prior_max(window: Window) -> Column:
        return F.max("newest").over(window.rowsBetween(Window.unboundedPreceding, -1))

    batches = (
        df.groupBy("batch")
        .agg(F.max("event_time").alias("newest"))
        .withColumn("block", floor_div(col("batch"), _BATCHES_PER_BLOCK))
    )
    blocks = (
        batches.groupBy("block")
        .agg(F.max("newest").alias("newest"))
        .select("block", prior_max(Window.orderBy("block")).alias("newest"))
    )
    block_window = Window.partitionBy("block").orderBy(asc_nulls_first("batch"))
    prior_max_by_batch = batches.unionByName(blocks, allowMissingColumns=True).select(
        "batch", prior_max(block_window).alias("newest_before")
    )
    return join_lookup(df, prior_max_by_batch, ["batch"])


def _is_late(lateness: timedelta) -> Column:
    return shift_timestamp("window_start", MINUTE + lateness) <= col("newest_before")
