"""Throttling and correlation of streaming alerts for notifications."""

from collections.abc import Iterable, Iterator
from datetime import timedelta
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    sequence,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tickwright.functions.clock import (
    MINUTE,
    SECOND,
    to_interval_string,
    to_micros,
    micros_between,
    period_index,
    shift_timestamp,
)
from tickwright.operators.alerts import HIGH_VOLUME, PRICE_JUMP
from tickwright.streaming.bars import WATERMARK_DELAY
from tickwright.streaming.repeats import deduplicate_within_watermark
from tickwright.streaming.watermarks import unshift_time

_NOTIFICATION_SCHEMA = "symbol string, alert_type string, start long, muted_before long"
_COOLDOWN_STATE_SCHEMA = "last_start long, quiet_until long, muted long"


def notifications(
    alerts: DataFrame,
    pause: timedelta = 15 * MINUTE,
    lateness: timedelta = WATERMARK_DELAY,
) -> DataFrame:
    """Emit at most one alert per symbol and type every ``pause``, with a count of muted alerts.

    Muted alerts do not extend the cooldown. Rows within a micro-batch may be out of order, but an
    alert is dropped if an earlier batch contained a newer alert with the same symbol and type, or
    any alert that is newer by ``lateness``.

    Alerts are first deduplicated in parallel, so even for a hot symbol the cooldown function
    receives at most one row per minute of event time in the batch.
    """
    alert_keys = alerts.select("symbol", "alert_type", "window_start")
    throttled_alerts = (
        deduplicate_within_watermark(alert_keys, "window_start", lateness)
        .select(
            "symbol",
            "alert_type",
            unix_micros(unshift_time("window_start")).alias("start"),
        )
        .groupBy("symbol", "alert_type")
        .applyInPandasWithState(
            partial(_apply_cooldown, pause=to_micros(pause)),
            _NOTIFICATION_SCHEMA,
            _COOLDOWN_STATE_SCHEMA,
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
    return throttled_alerts.select(
        "symbol",
        "alert_type",
        timestamp_micros("start").alias("window_start"),
        "muted_before",
    )


def _apply_cooldown(
    key: tuple, frames: Iterable[pd.DataFrame], state: GroupState, pause: int
) -> Iterator[pd.DataFrame]:
    """Update one key's cooldown state from its distinct window starts and yield unmuted alerts."""
    min_timestamp = np.iinfo(np.int64).min
    last_start, cooldown_end, muted_count = (
        state.get if state.exists else (min_timestamp, min_timestamp, 0)
    )
    starts = np.sort(np.concatenate([frame["start"].to_numpy() for frame in frames]))
    output_rows = []
    for start in starts[starts > last_start].tolist():
        if start < cooldown_end:
            muted_count += 1
        else:
            output_rows.append((*key, start, muted_count))
            cooldown_end, muted_count = start + pause, 0
        last_start = start
    state.update((last_start, cooldown_end, muted_count))
    if output_rows:
        yield pd.DataFrame(
            output_rows, columns=["symbol", "alert_type", "start", "muted_before"]
        )


def jumps_after_surges(
    alerts: DataFrame,
    within: timedelta = 5 * MINUTE,
    lateness: timedelta = WATERMARK_DELAY,
) -> DataFrame:
    """Join each volume alert to the same symbol's price jumps that start up to ``within`` later.

    The join key includes a time bucket to limit skew. Joining on symbol alone would send all of a
    hot symbol's alerts to one task and compare every pair.
    """

    def get_window_starts(alert_type: str, time_col: str) -> DataFrame:
        filtered_alerts = alerts.where(
            (col("alert_type") == alert_type) & col("symbol").isNotNull()
        )
        starts = filtered_alerts.select("symbol", col("window_start").alias(time_col))
        return deduplicate_within_watermark(starts, time_col, lateness)

    surge_ts = col("volume_start")
    jump_ts = col("jump_start")
    bucket_width = 4 * within
    candidate_buckets = sequence(
        period_index(surge_ts, bucket_width),
        period_index(shift_timestamp(surge_ts, within), bucket_width),
    )
    surges = get_window_starts(HIGH_VOLUME, "volume_start").withColumn(
        "slot", explode(candidate_buckets)
    )
    jumps = get_window_starts(PRICE_JUMP, "jump_start").withColumn(
        "slot", period_index(jump_ts, bucket_width)
    )
    lead_seconds = micros_between(surge_ts, jump_ts) / to_micros(SECOND)
    return (
        surges.join(jumps, ["symbol", "slot"])
        # Spark uses this time range condition to evict state for alerts that can no longer match.
        .where(
            (jump_ts > surge_ts)
            & (jump_ts <= surge_ts + expr(f"INTERVAL {to_interval_string(within)}"))
        )
        .select(
            "symbol", surge_ts, jump_ts, lead_seconds.cast("int").alias("lead_seconds")
        )
        .withColumns(
            {
                "volume_start": unshift_time(surge_ts),
                "jump_start": unshift_time(jump_ts),
            }
        )
    )
