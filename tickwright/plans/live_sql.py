"""DuckDB SQL equivalents of the plans in :mod:`tickwright.plans.live`."""

from tickwright.plans.shared_sql import (
    ALERT_COUNTS,
    BAR_COLUMNS,
    DECODED_MESSAGES,
    detect_alerts_sql,
    aggregate_bars_sql,
    minute,
    session_name,
    trade_date,
    utc_date,
    with_baseline_sql,
)

_CLOSED_BARS_CTE = f"""
closed AS (
    FROM {aggregate_bars_sql("ticks")}
    WHERE window_end <= (SELECT max(event_time) FROM ticks) - INTERVAL 1 MINUTE)"""

_TICKS_AND_CLOSED_BARS_CTE = f"ticks AS {DECODED_MESSAGES}, {_CLOSED_BARS_CTE}"

_EXTENDED_SUMMARY_CTE = f"""
extended AS (
    SELECT {BAR_COLUMNS} FROM stock_summary
    UNION ALL
    FROM closed ANTI JOIN stock_summary AS stored
    ON stored.window_start = closed.window_start
        AND stored.symbol IS NOT DISTINCT FROM closed.symbol)"""

STREAM_RAW_ARCHIVE = f"""
SELECT symbol, price, volume, timestamp_ms, event_time, {utc_date("received_at")} AS archive_date
FROM {DECODED_MESSAGES}"""

STREAM_BAR_ARCHIVE = f"WITH {_TICKS_AND_CLOSED_BARS_CTE} FROM closed"

STREAM_SUMMARY_TABLE = (
    f"WITH {_TICKS_AND_CLOSED_BARS_CTE}, {_EXTENDED_SUMMARY_CTE} FROM extended"
)

STREAM_ALERT_TABLE = f"""
WITH {_TICKS_AND_CLOSED_BARS_CTE}, {_EXTENDED_SUMMARY_CTE}, judged AS {with_baseline_sql("closed", "extended")}
FROM {detect_alerts_sql("judged")}"""

STREAM_ALERT_FEED = f"""
WITH {_TICKS_AND_CLOSED_BARS_CTE}, judged AS {with_baseline_sql("closed", "closed")}
FROM {detect_alerts_sql("judged")}"""

MARKET_MONITOR_APP = f"""
WITH {_TICKS_AND_CLOSED_BARS_CTE},
raw AS (SELECT symbol, count(*) AS raw_rows FROM ticks GROUP BY symbol),
judged AS (
    SELECT symbol, count(*) AS bars, {ALERT_COUNTS}
    FROM {with_baseline_sql("closed", "closed")} GROUP BY symbol)
SELECT raw.symbol, raw_rows, coalesce(bars, 0) AS archived_bars, coalesce(bars, 0) AS summary_bars,
       coalesce(price_alerts, 0) AS price_alerts, coalesce(volume_alerts, 0) AS volume_alerts
FROM raw LEFT JOIN judged ON raw.symbol IS NOT DISTINCT FROM judged.symbol"""

LIVE_SESSION_RUN = f"""
WITH opens AS (
    SELECT timezone('Asia/Ho_Chi_Minh', day + min(if(session = 'morning', TIME '09:00', '13:00')))
           AS opened
    FROM (SELECT {trade_date("received_at")} AS day, {session_name("received_at")} AS session
          FROM tick_messages)
    WHERE session IS NOT NULL GROUP BY day),
received AS (FROM {DECODED_MESSAGES} ASOF JOIN opens ON received_at >= opened),
ticks AS (
    FROM received
    ANTI JOIN (SELECT opened, max(event_time) AS newest FROM received GROUP BY ALL) AS run
    ON run.opened < received.opened AND {minute("event_time")} + INTERVAL 2 MINUTE <= run.newest),
{_CLOSED_BARS_CTE}, {_EXTENDED_SUMMARY_CTE}, judged AS {with_baseline_sql("closed", "extended")}
SELECT window_start, symbol, alert_type, value_before, value_after, change_percentage
FROM stock_alerts
UNION ALL
FROM {detect_alerts_sql("judged")} AS new ANTI JOIN stock_alerts AS stored
ON stored.window_start = new.window_start AND stored.alert_type = new.alert_type
    AND stored.symbol IS NOT DISTINCT FROM new.symbol"""

ANCHORED_MONITOR_RUN = f"""
WITH ticks AS (
    SELECT *, (received_at >= TIMESTAMPTZ '2025-07-18 02:09:00+00')::INT
            + (received_at >= TIMESTAMPTZ '2025-07-18 02:10:00+00')::INT
            + (received_at >= TIMESTAMPTZ '2025-07-18 09:00:00+00')::INT AS run
    FROM {DECODED_MESSAGES}),
runs AS (SELECT run, max(event_time) AS newest FROM ticks GROUP BY run),
on_time AS (
    FROM ticks ANTI JOIN runs
    ON runs.run < ticks.run AND {minute("event_time")} + INTERVAL 2 MINUTE <= runs.newest),
closed AS (
    SELECT bar.*, min(run) AS batch FROM {aggregate_bars_sql("on_time")} AS bar
    JOIN runs ON window_end + INTERVAL 1 MINUTE <= newest GROUP BY ALL),
batched AS (SELECT *, max(window_start) OVER (PARTITION BY batch) AS batch_anchor FROM closed),
judged AS (
    SELECT bar.*, (
        SELECT sum(past.total_volume)::DOUBLE / count(past.total_volume) FROM closed AS past
        WHERE past.symbol = bar.symbol AND past.window_start < batch_anchor
          AND past.window_start >= batch_anchor - INTERVAL 5 MINUTE) AS baseline_volume
    FROM batched AS bar)
FROM {detect_alerts_sql("judged")}
JOIN (SELECT DISTINCT window_start, batch_anchor FROM batched) USING (window_start)"""
