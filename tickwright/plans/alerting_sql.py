"""DuckDB SQL equivalents of the plans in :mod:`tickwright.plans.alerting`."""

from tickwright.plans.shared_sql import (
    ALERT_COUNTS,
    DECODED_MESSAGES,
    detect_alerts_sql,
    aggregate_bars_sql,
    session_name,
    trade_date,
    with_baseline_sql,
)

DECODE_TICKS = f"""
SELECT partition_id, msg_offset, symbol, price, volume, bid, ask, timestamp_ms, event_time
FROM {DECODED_MESSAGES}"""

SESSION_TICKS = f"""
SELECT symbol, price, volume, event_time, {trade_date("event_time")} AS trade_date,
       {session_name("event_time")} AS session_name
FROM tick_archive WHERE session_name IS NOT NULL"""

MINUTE_BARS = f"FROM {aggregate_bars_sql('tick_archive')}"

PRICE_JUMP_ALERTS = f"""
WITH bars AS (
    SELECT *, bar_window.start AS window_start, NULL::DOUBLE AS baseline_volume FROM bar_archive)
FROM {detect_alerts_sql("bars")}"""

TRAILING_VOLUME_BASELINE = f"""
SELECT symbol, window_start, total_volume,
       (SELECT count(past.total_volume) FROM stock_summary AS past
        WHERE past.symbol = bar.symbol AND past.window_start < bar.window_start
          AND past.window_start >= bar.window_start - INTERVAL 5 MINUTE) AS baseline_rows,
       baseline_volume, coalesce(total_volume > 3 * baseline_volume, false) AS is_high
FROM {with_baseline_sql("stock_summary", "stock_summary")} AS bar"""

SUMMARY_ALERTS = f"""
WITH judged AS {with_baseline_sql("stock_summary", "stock_summary")}
FROM {detect_alerts_sql("judged")}"""

ANCHORED_VOLUME_BASELINE = """
SELECT symbol, anchor, count(*) AS history_rows, avg(total_volume) AS baseline_volume
FROM (SELECT *, max(window_start) OVER () AS anchor FROM stock_summary)
WHERE window_start >= anchor - INTERVAL 5 MINUTE AND window_start < anchor
GROUP BY ALL"""

ANCHORED_VOLUME_ALERTS = f"""
WITH batched AS (
    SELECT *, max(window_start) OVER (PARTITION BY floor(epoch(window_start) / 300)) AS anchor
    FROM stock_summary),
judged AS (
    SELECT *, (
        SELECT sum(past.total_volume)::DOUBLE / count(past.total_volume) FROM stock_summary AS past
        WHERE past.symbol = bar.symbol AND past.window_start < bar.anchor
          AND past.window_start >= bar.anchor - INTERVAL 5 MINUTE) AS baseline_volume
    FROM batched AS bar)
FROM {detect_alerts_sql("judged")} WHERE alert_type = 'HIGH_VOLUME'"""

REPLAY_SESSION_ALERTS = f"""
WITH ticks AS ({SESSION_TICKS}),
bars AS {aggregate_bars_sql("ticks")},
judged AS {with_baseline_sql("bars", "bars")}
FROM {detect_alerts_sql("judged")}"""

BATCH_ALERT_REPORT = f"""
SELECT *, price_alerts + volume_alerts AS alert_count
FROM (SELECT window_start, count(*) AS bar_count, {ALERT_COUNTS}
      FROM {with_baseline_sql("stock_summary", "stock_summary")} GROUP BY window_start)"""
