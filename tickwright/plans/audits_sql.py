"""DuckDB SQL queries giving exact results for plans in :mod:`tickwright.plans.audits`."""

from tickwright.plans.shared_sql import (
    ARCHIVED_BARS,
    DECODED_MESSAGES,
    minute,
    session_name,
    trade_date,
    utc_date,
)

_TICKS_WITH_PRIOR_MAX_TIME_CTE = f"""
ticks AS (
    SELECT *, {minute("received_at")} AS batch, {minute("event_time")} AS window_start
    FROM {DECODED_MESSAGES} WHERE event_time IS NOT NULL),
batches AS (
    SELECT batch, max(max(event_time)) OVER (
        ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
    FROM ticks GROUP BY batch),
judged AS (FROM ticks JOIN batches USING (batch))"""

PAYLOAD_FIELD_DRIFT = f"""
WITH fields AS (
    SELECT DISTINCT partition_id, msg_offset, received_at, field.key AS field_name,
           CASE WHEN field.type = 'VARCHAR' THEN 'string'
                WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(field.type) END AS json_type
    FROM {DECODED_MESSAGES} AS message, json_each(message.payload) AS field)
SELECT {utc_date("received_at")} AS received_date, field_name, json_type, count(*) AS message_count,
       field_name IN ('symbol', 'price', 'volume', 'timestamp') AS is_declared
FROM fields GROUP BY ALL"""

OFFSET_GAP_AUDIT = """
SELECT partition_id, lag(msg_offset) OVER in_order + 1 AS first_missing,
       msg_offset - 1 AS last_missing,
       msg_offset - lag(msg_offset) OVER in_order - 1 AS missing_count,
       lag(received_at) OVER in_order AS received_before, received_at AS received_after
FROM tick_messages
WINDOW in_order AS (PARTITION BY partition_id ORDER BY msg_offset)
QUALIFY missing_count > 0"""

LATE_TICK_AUDIT = f"""
WITH {_TICKS_WITH_PRIOR_MAX_TIME_CTE}
SELECT partition_id, msg_offset, symbol, volume, event_time,
       newest_before - INTERVAL 1 MINUTE AS watermark
FROM judged WHERE window_start + INTERVAL 1 MINUTE <= watermark"""

LATENESS_SWEEP = f"""
WITH {_TICKS_WITH_PRIOR_MAX_TIME_CTE}
SELECT delay_seconds, count(event_time) AS late_ticks,
       count(DISTINCT (symbol, window_start)) FILTER (event_time IS NOT NULL) AS bars_affected,
       count(event_time) / nullif((SELECT count(*) FROM ticks), 0) AS late_share
FROM (SELECT unnest([0, 30, 60, 120, 300, 900]) AS delay_seconds)
LEFT JOIN judged ON window_start + to_seconds(60 + delay_seconds) <= newest_before
GROUP BY delay_seconds"""

HEAVY_HITTER_SYMBOLS = """
SELECT hour_start, symbol, (sum(count(*)) OVER (PARTITION BY hour_start))::BIGINT AS hour_messages,
       count(*) AS message_estimate
FROM (SELECT date_trunc('hour', received_at) AS hour_start, decode(msg_key) AS symbol
      FROM tick_messages WHERE msg_key IS NOT NULL)
GROUP BY hour_start, symbol
QUALIFY 50 * message_estimate >= hour_messages"""

RESENT_TICK_AUDIT = f"""
SELECT symbol, {minute("event_time")} AS window_start, count(*) AS tick_count,
       count(*) FILTER (is_resent) AS resent_ticks, sum(volume)::BIGINT AS total_volume,
       sum(volume * is_resent::INTEGER)::BIGINT AS resent_volume
FROM (SELECT *, row_number() OVER (PARTITION BY symbol, price, volume, bid, ask, event_time) > 1
                AS is_resent
      FROM {DECODED_MESSAGES} WHERE event_time IS NOT NULL)
GROUP BY ALL HAVING resent_ticks > 0"""

BAD_PRICE_PRINTS = f"""
SELECT symbol, event_time, price, volume, median(price) OVER bar AS median_price
FROM tick_archive WHERE symbol IS NOT NULL AND event_time IS NOT NULL AND price IS NOT NULL
WINDOW bar AS (PARTITION BY symbol, {minute("event_time")})
QUALIFY count(*) OVER bar >= 3 AND 5 * abs(price - median_price) > abs(median_price)"""

RECONCILE_BAR_SINKS = f"""
WITH stored AS (
    SELECT *, 'archive' AS store FROM {ARCHIVED_BARS}
    UNION ALL BY NAME
    SELECT *, 'summary' AS store FROM stock_summary),
bars AS (
    SELECT symbol, window_start,
           list_sort(list(DISTINCT version) FILTER (store = 'archive')) AS archived,
           list_sort(list(DISTINCT version) FILTER (store = 'summary')) AS summarized
    FROM (SELECT *, (avg_price, total_volume, high_price, low_price) AS version FROM stored)
    GROUP BY ALL)
SELECT {trade_date("window_start")} AS trade_date, symbol,
       count(*) FILTER (archived IS NOT DISTINCT FROM summarized) AS matching,
       count(*) FILTER (archived IS DISTINCT FROM summarized
                        AND archived IS NOT NULL AND summarized IS NOT NULL) AS differing,
       count(*) FILTER (summarized IS NULL) AS only_archive,
       count(*) FILTER (archived IS NULL) AS only_summary
FROM bars GROUP BY ALL"""

MISSING_BAR_GAPS = f"""
WITH stored AS (
    SELECT DISTINCT symbol, window_start FROM stock_summary
    WHERE symbol IS NOT NULL AND {session_name("window_start")} IS NOT NULL),
trading_minutes AS (
    FROM (SELECT unnest(range(min(window_start), max(window_start), INTERVAL 1 MINUTE)) AS minute
          FROM stored)
    WHERE {session_name("minute")} IS NOT NULL),
missing AS (
    SELECT symbol, minute
    FROM (SELECT symbol, min(window_start) AS first, max(window_start) AS last
          FROM stored GROUP BY symbol) AS lives
    JOIN trading_minutes ON minute BETWEEN lives.first AND lives.last
    EXCEPT
    FROM stored)
SELECT symbol, min(minute) AS gap_start, max(minute) + INTERVAL 1 MINUTE AS gap_end,
       count(*)::INTEGER AS missing_minutes
FROM (SELECT *, epoch(minute) - 60 * row_number() OVER (PARTITION BY symbol ORDER BY minute) AS run
      FROM missing)
GROUP BY symbol, run"""

FEED_OUTAGES = f"""
WITH stored AS (
    SELECT window_start FROM stock_summary WHERE {session_name("window_start")} IS NOT NULL),
missing AS (
    FROM (SELECT unnest(range(min(window_start), max(window_start), INTERVAL 1 MINUTE)) AS minute
          FROM stored)
    WHERE {session_name("minute")} IS NOT NULL AND minute NOT IN (FROM stored))
SELECT min(minute) AS gap_start, max(minute) + INTERVAL 1 MINUTE AS gap_end,
       count(*)::INTEGER AS missing_minutes
FROM (SELECT *, epoch(minute) - 60 * row_number() OVER (ORDER BY minute) AS run FROM missing)
GROUP BY run"""
