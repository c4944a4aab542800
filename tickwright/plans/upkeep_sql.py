"""DuckDB reference queries for :mod:`tickwright.plans.upkeep`."""

from tickwright.plans.shared_sql import (
    ARCHIVED_BARS,
    BAR_COLUMNS,
    BAR_MEASURES,
    DECODED_MESSAGES,
    PRICE_RANGE,
    detect_alerts_sql,
    aggregate_bars_sql,
    deduplicate_bars_sql,
    minute,
    trade_date,
    utc_date,
    with_baseline_sql,
)

_BAR_JOIN_CONDITION = """stored.window_start = new.window_start
    AND stored.symbol IS NOT DISTINCT FROM new.symbol"""

SUMMARY_BACKFILL_UPSERT = f"""
WITH new AS {aggregate_bars_sql("tick_archive")}
SELECT {BAR_COLUMNS} FROM stock_summary AS stored ANTI JOIN new ON {_BAR_JOIN_CONDITION}
UNION ALL
FROM new"""

SUMMARY_RESTORE_FROM_ARCHIVE = f"""
SELECT {BAR_COLUMNS} FROM stock_summary
UNION ALL
FROM {deduplicate_bars_sql(ARCHIVED_BARS)} AS new ANTI JOIN stock_summary AS stored ON {_BAR_JOIN_CONDITION}"""

SUMMARY_DEDUPE = f"""
WITH stored AS (
    SELECT symbol, window_start, count(*) AS copies,
           count(DISTINCT (avg_price, total_volume, high_price, low_price)) AS versions
    FROM stock_summary GROUP BY ALL)
SELECT new.*, copies, versions
FROM {deduplicate_bars_sql("stock_summary")} AS new JOIN stored ON {_BAR_JOIN_CONDITION}"""

ALERT_BACKFILL_MERGE = f"""
WITH bars AS {deduplicate_bars_sql(ARCHIVED_BARS)}, judged AS {with_baseline_sql("bars", "bars")}
SELECT window_start, symbol, alert_type, value_before, value_after, change_percentage
FROM stock_alerts
UNION ALL
FROM {detect_alerts_sql("judged")} AS new
ANTI JOIN stock_alerts AS stored ON {_BAR_JOIN_CONDITION} AND stored.alert_type = new.alert_type"""

ALERT_TABLE_DEDUPE = """
SELECT window_start, symbol, alert_type, value_before, value_after, change_percentage
FROM stock_alerts
QUALIFY row_number() OVER (
    PARTITION BY window_start, symbol, alert_type
    ORDER BY change_percentage DESC NULLS LAST, value_after DESC, value_before DESC) = 1"""

ARCHIVE_COMPACT_BY_EVENT_DATE = f"""
SELECT event_date, symbol, count(*) AS row_count,
       count(*) FILTER (archive_date <> event_date) AS moved_rows,
       sum(volume)::BIGINT AS total_volume,
       min(event_time) AS first_event, max(event_time) AS last_event
FROM (SELECT *, {utc_date("event_time")} AS event_date FROM tick_archive)
GROUP BY event_date, symbol"""

ARCHIVE_RETENTION_ROLLUP = f"""
WITH aged AS (SELECT *, max(archive_date) OVER () - archive_date >= 3 AS expired FROM tick_archive)
SELECT archive_date, symbol, if(expired, 'bars', 'ticks') AS tier,
       if(expired, count(DISTINCT {minute("event_time")}), count(*)) AS stored_rows,
       count(*) AS tick_count, sum(volume)::BIGINT AS total_volume
FROM aged WHERE NOT expired OR event_time IS NOT NULL
GROUP BY archive_date, symbol, expired"""

INCREMENTAL_DAILY_TOTALS = f"""
SELECT {trade_date("event_time")} AS trade_date, symbol, count(*) AS tick_count, {BAR_MEASURES}
FROM tick_archive WHERE event_time IS NOT NULL GROUP BY ALL"""

VALIDATE_MESSAGES = f"""
SELECT partition_id, msg_offset, CASE
    WHEN payload IS NULL THEN 'malformed'
    WHEN symbol IS NULL OR replace(symbol, ' ', '') = '' THEN 'bad_symbol'
    WHEN msg_key IS DISTINCT FROM encode(symbol) THEN 'key_mismatch'
    WHEN price IS NULL OR price <= 0 THEN 'bad_price'
    WHEN volume IS NULL OR volume < 0 THEN 'bad_volume'
    WHEN timestamp_ms IS NULL
        OR abs(timestamp_ms::HUGEINT * 1000 - epoch_us(received_at)) > 7 * 86400e6 THEN 'bad_time'
    ELSE 'ok' END AS status
FROM {DECODED_MESSAGES}"""

# DuckDB has no NFKC. For ticker symbols, NFC plus full-width to half-width mapping is equivalent.
_FULL_WIDTH_CHARS = "chr(12288) || array_to_string([chr(code::INT) FOR code IN range(65281, 65375)], '')"
_HALF_WIDTH_CHARS = "array_to_string([chr(code::INT) FOR code IN range(32, 127)], '')"

CURATE_TICK_ARCHIVE = f"""
WITH spelt AS (
    SELECT * REPLACE (translate(
        trim(nfc_normalize(translate(symbol, {_FULL_WIDTH_CHARS}, {_HALF_WIDTH_CHARS})), ' '),
        'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS symbol)
    FROM tick_archive),
prints AS (
    SELECT symbol, event_time, price, volume, {minute("event_time")} AS window_start,
           count(*) AS copies
    FROM spelt WHERE symbol <> '' AND price > 0 AND volume >= 0
        AND abs({utc_date("event_time")} - archive_date) <= 7
    GROUP BY ALL),
judged AS (
    SELECT *, count(*) OVER bar < 3
              OR 5 * abs(price - median(price) OVER bar) <= median(price) OVER bar AS kept
    FROM prints WINDOW bar AS (PARTITION BY symbol, window_start)),
bars AS (
    SELECT symbol, window_start, count(*) FILTER (kept) AS tick_count,
           sum(copies - 1)::BIGINT AS repeat_count, count(*) FILTER (NOT kept) AS stray_count,
           avg(price) FILTER (kept) AS avg_price, max(price) FILTER (kept) AS high_price,
           min(price) FILTER (kept) AS low_price, sum(volume) FILTER (kept)::BIGINT AS total_volume
    FROM judged GROUP BY ALL)
SELECT * EXCLUDE (baseline_volume), coalesce({PRICE_RANGE} > 0.05, false) AS price_jump,
       coalesce(total_volume > 3 * baseline_volume, false) AS high_volume
FROM {with_baseline_sql("bars", "bars")}"""
