"""DuckDB SQL equivalents of the plans in :mod:`tickwright.plans.feeds`."""

from tickwright.plans.shared_sql import BAR_MEASURES, DECODED_MESSAGES, minute

_FEED_SUBQUERY = (
    "(SELECT *, timezone('UTC', epoch_ms(timestamp_ms)) AS event_time FROM feed_ticks)"
)

STREAM_DEDUPE_TICKS = f"""
WITH ticks AS (
    SELECT *, received_at < TIMESTAMPTZ '2025-07-18 05:00:00+00' AS in_first_run
    FROM {DECODED_MESSAGES} WHERE timestamp_ms > 0 AND event_time IS NOT NULL)
SELECT DISTINCT symbol, price, volume, bid, ask, event_time
FROM ticks
WHERE in_first_run OR coalesce(
    event_time > (SELECT max(event_time) FROM ticks WHERE in_first_run) - INTERVAL 1 MINUTE,
    true)"""

STREAM_LATEST_QUOTES = f"""
SELECT symbol, price, volume, bid, ask, event_time,
       count(*) OVER (PARTITION BY symbol) AS tick_count
FROM {DECODED_MESSAGES}
WHERE symbol IS NOT NULL AND price IS NOT NULL AND event_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY symbol
    ORDER BY event_time DESC, received_at DESC, partition_id DESC, msg_offset DESC) = 1"""

STREAM_LIVE_BARS_UPSERT = f"""
SELECT {minute("event_time")} AS window_start,
       {minute("event_time")} + INTERVAL 1 MINUTE AS window_end,
       symbol, {BAR_MEASURES}, count(*) AS tick_count
FROM {DECODED_MESSAGES} WHERE event_time IS NOT NULL GROUP BY ALL"""

STREAM_SLIDING_BARS = f"""
WITH ticks AS {_FEED_SUBQUERY},
spread AS (
    SELECT *, {minute("event_time")} - to_minutes(unnest(range(5))) AS window_start
    FROM ticks WHERE event_time IS NOT NULL)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end,
       symbol, {BAR_MEASURES}, count(*) AS tick_count
FROM spread
WHERE window_start + INTERVAL 6 MINUTE <= (SELECT max(event_time) FROM ticks)
GROUP BY ALL"""

STREAM_FEED_SILENCES = f"""
WITH times AS (
    SELECT DISTINCT symbol, event_time FROM {_FEED_SUBQUERY} WHERE symbol IS NOT NULL AND timestamp_ms > 0)
SELECT symbol, event_time AS last_seen,
       lead(event_time) OVER (PARTITION BY symbol ORDER BY event_time) AS resumed_at
FROM times
QUALIFY coalesce(resumed_at, max(event_time) OVER ()) > last_seen + INTERVAL 120 SECOND"""

STREAM_ALERT_COOLDOWN = """
WITH RECURSIVE alerts AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, alert_type ORDER BY window_start) AS number
    FROM (SELECT DISTINCT symbol, alert_type, window_start FROM stock_alerts)),
notified AS (
    SELECT *, 0::BIGINT AS muted_before FROM alerts WHERE number = 1
    UNION ALL
    SELECT later.symbol, later.alert_type, min(later.window_start), min(later.number),
           min(later.number - notified.number - 1)
    FROM notified JOIN alerts AS later
    ON later.symbol IS NOT DISTINCT FROM notified.symbol AND later.alert_type = notified.alert_type
        AND later.window_start >= notified.window_start + INTERVAL 15 MINUTE
    GROUP BY later.symbol, later.alert_type)
SELECT symbol, alert_type, window_start, muted_before FROM notified"""

STREAM_VOLUME_THEN_JUMP = """
SELECT DISTINCT symbol, surge.window_start AS volume_start, jump.window_start AS jump_start,
       epoch(jump.window_start - surge.window_start)::INTEGER AS lead_seconds
FROM stock_alerts AS surge JOIN stock_alerts AS jump USING (symbol)
WHERE surge.alert_type = 'HIGH_VOLUME' AND jump.alert_type = 'PRICE_JUMP'
  AND jump.window_start > surge.window_start
  AND jump.window_start <= surge.window_start + INTERVAL 5 MINUTE"""
