"""DuckDB reference queries for :mod:`tickwright.plans.recovery`."""

from tickwright.plans.shared_sql import (
    ALERT_COUNTS,
    ARCHIVED_BARS,
    DECODED_MESSAGES,
    aggregate_bars_sql,
    deduplicate_bars_sql,
    minute,
    utc_date,
    with_baseline_sql,
)

SCHEDULED_RESTART_BARS = f"""
WITH ticks AS (
    SELECT *, (received_at >= TIMESTAMPTZ '2025-07-18 05:00:00+00')::INT
            + (received_at >= TIMESTAMPTZ '2025-07-18 09:00:00+00')::INT AS run
    FROM {DECODED_MESSAGES}),
runs AS (SELECT run, max(event_time) AS newest FROM ticks GROUP BY run),
on_time AS (
    FROM ticks ANTI JOIN runs
    ON runs.run < ticks.run AND {minute("event_time")} + INTERVAL 2 MINUTE <= runs.newest)
FROM {aggregate_bars_sql("on_time")}
WHERE window_end <= (SELECT max(newest) FROM runs) - INTERVAL 1 MINUTE"""

RAW_ARCHIVE_RESUME = f"""
SELECT {utc_date("received_at")} AS archive_date, symbol, count(*) AS row_count,
       sum(volume)::BIGINT AS total_volume,
       min(event_time) AS first_event, max(event_time) AS last_event
FROM {DECODED_MESSAGES}
WHERE received_at >= TIMESTAMPTZ '2025-07-18 02:07:00+00'
GROUP BY ALL"""

ALERT_BATCH_RETRY = f"""
WITH bars AS {deduplicate_bars_sql(ARCHIVED_BARS)}
SELECT window_start, symbol, total_volume, {ALERT_COUNTS}
FROM {with_baseline_sql("bars", "bars")}
GROUP BY window_start, symbol, total_volume"""
