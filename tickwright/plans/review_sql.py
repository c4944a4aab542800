"""DuckDB reference queries for :mod:`tickwright.plans.review`."""

from tickwright.plans.shared_sql import (
    BARS_WITH_SYMBOL,
    PRICE_RANGE,
    PRICED_TICKS,
    VOLUME_SERIES,
    aggregate_bars_sql,
    minute,
    session_name,
    trade_date,
    with_baseline_sql,
)

_CO_JUMPING_PAIRS_CTE = """
jumps AS (
    SELECT *, count(*) OVER (PARTITION BY symbol) AS minutes
    FROM (SELECT DISTINCT symbol, window_start FROM stock_alerts
          WHERE alert_type = 'PRICE_JUMP' AND symbol IS NOT NULL)),
pairs AS (
    SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS shared_minutes,
           a.minutes + b.minutes - count(*) AS either_minutes
    FROM jumps AS a JOIN jumps AS b ON a.window_start = b.window_start AND a.symbol < b.symbol
    GROUP BY a.symbol, b.symbol, a.minutes, b.minutes
    HAVING shared_minutes >= 2 AND 10 * shared_minutes >= either_minutes)"""

ALERT_COUNTS_ROLLUP = f"""
SELECT CASE grouping(trade_date, symbol)
           WHEN 0 THEN 'day_symbol_type' WHEN 1 THEN 'day_type'
           WHEN 2 THEN 'symbol_type' ELSE 'type' END AS group_level,
       trade_date, symbol, alert_type, count(*) AS alert_count, max(change) AS max_change
FROM (SELECT window_start, {trade_date("window_start")} AS trade_date, symbol, alert_type,
             max(change_percentage) AS change
      FROM stock_alerts GROUP BY ALL)
GROUP BY alert_type, CUBE (trade_date, symbol)"""

ALERT_EPISODES = """
WITH marked AS (
    SELECT *, window_start - INTERVAL 5 MINUTE
              > lag(window_start) OVER (PARTITION BY symbol ORDER BY window_start) AS starts_anew
    FROM (SELECT DISTINCT symbol, window_start, alert_type FROM stock_alerts
          WHERE symbol IS NOT NULL))
SELECT symbol, min(window_start) AS first_start, max(window_start) AS last_start,
       count(*) FILTER (alert_type = 'PRICE_JUMP') AS price_alerts,
       count(*) FILTER (alert_type = 'HIGH_VOLUME') AS volume_alerts
FROM (SELECT *, count(*) FILTER (starts_anew) OVER (
          PARTITION BY symbol ORDER BY window_start) AS episode
      FROM marked)
GROUP BY symbol, episode"""

ALERT_THRESHOLD_SWEEP = f"""
WITH bars AS {BARS_WITH_SYMBOL},
settings AS (
    SELECT 'PRICE_JUMP' AS alert_type, unnest([1, 2, 3, 5, 8, 10]) AS threshold_percent
    UNION ALL
    SELECT 'HIGH_VOLUME', unnest([150, 200, 300, 500, 1000]))
SELECT alert_type, threshold_percent, count(symbol) AS alert_count,
       count(DISTINCT symbol) AS symbol_count,
       count(symbol) / nullif((SELECT count(*) FROM bars), 0) AS alert_share
FROM settings LEFT JOIN {with_baseline_sql("bars", "bars")} ON if(
    alert_type = 'PRICE_JUMP',
    {PRICE_RANGE} > threshold_percent / 100,
    total_volume > threshold_percent / 100 * baseline_volume)
GROUP BY alert_type, threshold_percent"""

BASELINE_MODE_COMPARISON = f"""
WITH bars AS (
    SELECT *, max(window_start) OVER (PARTITION BY floor(epoch(window_start) / 300)) AS anchor
    FROM {VOLUME_SERIES}),
judged AS (
    SELECT window_start, coalesce(total_volume > 3 * baseline_volume, false) AS by_trailing,
           coalesce(total_volume > 3 * (
               SELECT sum(past.total_volume)::DOUBLE / count(*) FROM bars AS past
               WHERE past.symbol = bar.symbol AND past.window_start < bar.anchor
                 AND past.window_start >= bar.anchor - INTERVAL 5 MINUTE), false) AS by_anchored
    FROM {with_baseline_sql("bars", "bars")} AS bar)
SELECT {trade_date("window_start")} AS trade_date,
       count(*) FILTER (by_trailing AND by_anchored) AS under_both,
       count(*) FILTER (NOT by_anchored) AS only_trailing,
       count(*) FILTER (NOT by_trailing) AS only_anchored
FROM judged WHERE by_trailing OR by_anchored GROUP BY ALL"""

FALSE_JUMP_ALERTS = f"""
WITH ticks AS (
    SELECT symbol, {minute("event_time")} AS window_start, price,
           if(count(*) OVER bar >= 3
              AND 5 * abs(price - median(price) OVER bar) > abs(median(price) OVER bar),
              NULL, price) AS sound
    FROM tick_archive WHERE symbol IS NOT NULL AND event_time IS NOT NULL AND price IS NOT NULL
    WINDOW bar AS (PARTITION BY symbol, {minute("event_time")}))
SELECT symbol, window_start, (max(price) - min(price)) / nullif(min(price), 0) AS price_range,
       count(*) - count(sound) AS stray_ticks,
       (max(sound) - min(sound)) / nullif(min(sound), 0) AS clean_range,
       coalesce(clean_range <= 0.05, true) AS is_false
FROM ticks GROUP BY symbol, window_start HAVING price_range > 0.05"""

ALERT_EVIDENCE_TICKS = f"""
WITH ticks AS (
    FROM tick_archive WHERE symbol IS NOT NULL AND event_time IS NOT NULL AND volume IS NOT NULL),
bars AS {aggregate_bars_sql("ticks")}
SELECT bar.symbol, window_start, total_volume,
       (row_number() OVER (
           PARTITION BY bar.symbol, window_start
           ORDER BY volume DESC, event_time, price NULLS LAST))::INTEGER AS tick_rank,
       event_time, price, volume
FROM {with_baseline_sql("bars", "bars")} AS bar
JOIN ticks ON ticks.symbol = bar.symbol AND {minute("event_time")} = window_start
WHERE total_volume > 3 * baseline_volume
QUALIFY tick_rank <= 3"""

ALERT_PRICE_AFTERMATH = f"""
WITH ticks AS (SELECT symbol, event_time, price, volume FROM {PRICED_TICKS}),
instants AS (SELECT symbol, event_time, max(price) AS price FROM ticks GROUP BY ALL)
SELECT bar.symbol, window_start, at_end.price AS end_price,
       soon.price AS price_5m, later.price AS price_30m,
       soon.price / at_end.price - 1 AS return_5m, later.price / at_end.price - 1 AS return_30m
FROM (FROM {aggregate_bars_sql("ticks")} WHERE {PRICE_RANGE} > 0.05) AS bar
ASOF JOIN instants AS at_end ON at_end.symbol = bar.symbol AND at_end.event_time < window_end
ASOF JOIN instants AS soon
    ON soon.symbol = bar.symbol AND soon.event_time < window_end + INTERVAL 5 MINUTE
ASOF JOIN instants AS later
    ON later.symbol = bar.symbol AND later.event_time < window_end + INTERVAL 30 MINUTE"""

ROLLING_PRICE_JUMPS = f"""
WITH ranges AS (
    SELECT symbol, window_start, event_time,
           (max(price) OVER recent - min(price) OVER recent) / min(price) OVER recent AS rolling,
           (max(price) OVER bar - min(price) OVER bar) / min(price) OVER bar AS whole_minute
    FROM {PRICED_TICKS}
    WINDOW bar AS (PARTITION BY symbol, window_start),
           recent AS (PARTITION BY symbol ORDER BY epoch_us(event_time)
                      RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW))
SELECT symbol, window_start, min(event_time) AS first_hit, max(rolling) AS max_range,
       bool_or(whole_minute > 0.05) AS seen_by_bar
FROM ranges WHERE rolling > 0.05 GROUP BY ALL"""

SESSION_GAP_JUMPS = f"""
WITH sessions AS (
    SELECT symbol, {trade_date("event_time")} AS trade_date,
           {session_name("event_time")} AS session_name, min(event_time) AS first_tick,
           first(price ORDER BY event_time, price) AS open_price,
           last(price ORDER BY event_time, price) AS close_price
    FROM {PRICED_TICKS} WHERE session_name IS NOT NULL GROUP BY ALL)
SELECT symbol, trade_date, session_name, previous_close, open_price,
       (open_price - previous_close) / previous_close AS gap, abs(gap) > 0.05 AS is_jump
FROM (SELECT *, lag(close_price) OVER (PARTITION BY symbol ORDER BY first_tick) AS previous_close
      FROM sessions)
WHERE previous_close IS NOT NULL"""

TIME_OF_DAY_VOLUME_ALERTS = f"""
WITH bars AS {VOLUME_SERIES}
SELECT bar.symbol, bar.window_start, bar.total_volume, count(*)::INTEGER AS history_days,
       median(past.total_volume)::DOUBLE AS baseline_volume
FROM (SELECT *, window_start - to_hours(24 * unnest(range(1, 15))) AS earlier FROM bars) AS bar
JOIN bars AS past ON past.symbol = bar.symbol AND past.window_start = bar.earlier
GROUP BY bar.symbol, bar.window_start, bar.total_volume
HAVING history_days >= 3 AND bar.total_volume > 3 * baseline_volume"""

CO_JUMPING_PAIRS = f"""
WITH {_CO_JUMPING_PAIRS_CTE}
SELECT *, shared_minutes / either_minutes AS overlap FROM pairs"""

CO_JUMPING_GROUPS = f"""
WITH RECURSIVE {_CO_JUMPING_PAIRS_CTE},
links AS (SELECT symbol_a, symbol_b FROM pairs UNION ALL SELECT symbol_b, symbol_a FROM pairs),
reachable AS (
    SELECT DISTINCT symbol, symbol AS member FROM jumps
    UNION
    SELECT symbol, symbol_b FROM reachable JOIN links ON symbol_a = member)
SELECT symbol, min(member) AS group_symbol, count(*) AS group_size FROM reachable GROUP BY symbol"""
