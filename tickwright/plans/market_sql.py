"""DuckDB SQL equivalents of the plans in :mod:`tickwright.plans.market`."""

from tickwright.plans.shared_sql import (
    BARS_WITH_SYMBOL,
    PRICE_SERIES,
    PRICED_TICKS,
    deduplicate_bars_sql,
    minute,
    session_name,
    trade_date,
)

_CONSECUTIVE_PRICES_CTE = f"""
prices AS {PRICE_SERIES},
steps AS (
    SELECT bar.*, earlier.avg_price AS earlier_price,
           ln(bar.avg_price / earlier.avg_price) AS log_return
    FROM prices AS bar JOIN prices AS earlier
    ON earlier.symbol = bar.symbol
        AND earlier.window_start = bar.window_start - INTERVAL 1 MINUTE)"""

OHLC_CANDLES = f"""
SELECT symbol, window_start, first(price ORDER BY event_time, price) AS open_price,
       max(price) AS high_price, min(price) AS low_price,
       last(price ORDER BY event_time, price) AS close_price, count(*) AS tick_count,
       coalesce(sum(volume) FILTER (volume > 0), 0)::BIGINT AS total_volume,
       sum(price * volume) FILTER (volume > 0) / sum(volume) FILTER (volume > 0) AS vwap
FROM {PRICED_TICKS} GROUP BY symbol, window_start"""

RUNNING_VWAP = f"""
SELECT symbol, event_time, price, volume, (sum(volume) OVER so_far)::BIGINT AS day_volume,
       sum(price * volume) OVER so_far / sum(volume) OVER so_far AS day_vwap
FROM {PRICED_TICKS} WHERE volume > 0
WINDOW so_far AS (PARTITION BY symbol, {trade_date("event_time")} ORDER BY event_time)"""

QUOTE_SPREADS = """
WITH quotes AS (
    SELECT symbol, timestamp_ms, min(ask - bid) AS spread,
           least(60000, lead(timestamp_ms) OVER (PARTITION BY symbol ORDER BY timestamp_ms)
                        - timestamp_ms) AS life
    FROM feed_ticks
    WHERE symbol IS NOT NULL AND timestamp_ms IS NOT NULL AND 0 < bid AND bid <= ask
    GROUP BY symbol, timestamp_ms)
SELECT symbol, timezone('UTC', date_trunc('hour', epoch_ms(timestamp_ms))) AS hour_start,
       count(*) AS quote_count, avg(spread) AS mean_spread, max(spread) AS max_spread,
       sum(spread * life) / sum(life) AS time_weighted_spread
FROM quotes GROUP BY ALL"""

BAR_ROLLUPS = f"""
SELECT width_minutes, symbol,
       to_timestamp(floor(epoch(window_start) / 60 / width_minutes) * 60 * width_minutes)
           AS period_start,
       count(*) AS bar_count, avg(avg_price) AS avg_price,
       sum(total_volume)::BIGINT AS total_volume,
       max(high_price) AS high_price, min(low_price) AS low_price
FROM (SELECT *, unnest([5, 15, 60, 1440]) AS width_minutes FROM {deduplicate_bars_sql("stock_summary")})
GROUP BY ALL"""

FILLED_MINUTE_GRID = f"""
WITH bars AS {BARS_WITH_SYMBOL},
sessions AS (
    SELECT DISTINCT symbol, {trade_date("window_start")} AS day,
           {session_name("window_start")} AS session
    FROM bars WHERE session IS NOT NULL),
grid AS (
    SELECT *, timezone('Asia/Ho_Chi_Minh', day + to_minutes(
        unnest(if(session = 'morning', range(540, 690), range(780, 900))))) AS window_start
    FROM sessions)
SELECT symbol, window_start,
       last_value(avg_price IGNORE NULLS) OVER (
           PARTITION BY symbol, day, session ORDER BY window_start) AS price,
       coalesce(total_volume, 0) AS total_volume, window_end IS NULL AS is_filled
FROM grid LEFT JOIN bars USING (symbol, window_start)"""

MOVING_PRICE_BANDS = f"""
SELECT *, avg(avg_price) OVER twenty AS moving_mean,
       avg(avg_price) OVER twenty - 2 * stddev_pop(avg_price) OVER twenty AS lower_band,
       avg(avg_price) OVER twenty + 2 * stddev_pop(avg_price) OVER twenty AS upper_band
FROM {PRICE_SERIES}
WINDOW twenty AS (PARTITION BY symbol ORDER BY window_start ROWS 19 PRECEDING)
QUALIFY count(*) OVER twenty = 20"""

DAILY_TOP_MOVERS = f"""
WITH moves AS (
    SELECT {trade_date("window_start")} AS trade_date, symbol,
           arg_min(avg_price, window_start) AS first_price,
           arg_max(avg_price, window_start) AS last_price,
           (last_price - first_price) / first_price AS day_return
    FROM {PRICE_SERIES} GROUP BY trade_date, symbol)
SELECT trade_date, if(day_return > 0, 'gainer', 'loser') AS direction,
       (row_number() OVER (
           PARTITION BY trade_date, day_return > 0
           ORDER BY abs(day_return) DESC, symbol))::INTEGER AS mover_rank,
       symbol, first_price, last_price, day_return
FROM moves WHERE day_return <> 0
QUALIFY mover_rank <= 10"""

DAILY_RISK = f"""
SELECT symbol, trade_date, count(*) AS bar_count,
       sqrt(coalesce(sum(log_return * log_return), 0)) AS realized_volatility,
       max((peak - avg_price) / peak) AS max_drawdown
FROM (SELECT *, {trade_date("window_start")} AS trade_date, max(avg_price) OVER so_far AS peak,
             ln(avg_price / lag(avg_price) OVER so_far) AS log_return
      FROM {PRICE_SERIES}
      WINDOW so_far AS (PARTITION BY symbol, {trade_date("window_start")} ORDER BY window_start))
GROUP BY ALL"""

MARKET_BREADTH = f"""
WITH {_CONSECUTIVE_PRICES_CTE}
SELECT *, 100 * product(mean_ratio) OVER (ORDER BY window_start) AS index_level
FROM (SELECT window_start, count(*) FILTER (avg_price > earlier_price) AS advancers,
             count(*) FILTER (avg_price < earlier_price) AS decliners,
             count(*) FILTER (avg_price = earlier_price) AS unchanged,
             avg(avg_price / earlier_price) AS mean_ratio
      FROM steps GROUP BY window_start)"""

MARKET_BETA = f"""
WITH {_CONSECUTIVE_PRICES_CTE}
SELECT symbol, count(*) AS return_count,
       if(count(DISTINCT market) > 1, regr_slope(log_return, market), NULL) AS beta,
       if(count(DISTINCT market) > 1 AND count(DISTINCT log_return) > 1,
          regr_r2(log_return, market), NULL) AS r_squared
FROM (SELECT *, avg(log_return) OVER (PARTITION BY window_start) AS market FROM steps)
GROUP BY symbol HAVING return_count >= 30"""

CORRELATED_PEERS = f"""
WITH {_CONSECUTIVE_PRICES_CTE},
pairs AS (
    SELECT a.symbol, b.symbol AS peer, count(*) AS shared_minutes,
           corr(a.log_return, b.log_return) AS correlation
    FROM steps AS a JOIN steps AS b ON a.window_start = b.window_start AND a.symbol <> b.symbol
    GROUP BY a.symbol, b.symbol
    HAVING count(*) >= 30
       AND min(a.log_return) < max(a.log_return) AND min(b.log_return) < max(b.log_return))
SELECT symbol,
       (row_number() OVER (
           PARTITION BY symbol ORDER BY round(correlation, 12) DESC, peer))::INTEGER AS peer_rank,
       peer, shared_minutes, correlation
FROM pairs QUALIFY peer_rank <= 3"""

ORDER_FLOW_IMBALANCE = f"""
WITH ticks AS (
    SELECT *, timezone('UTC', epoch_ms(timestamp_ms)) AS event_time FROM feed_ticks
    WHERE symbol IS NOT NULL AND timestamp_ms IS NOT NULL AND price > 0 AND volume > 0),
instants AS (
    SELECT symbol, event_time, {trade_date("event_time")} AS day, max(price) AS highest
    FROM ticks GROUP BY ALL),
changes AS (
    SELECT symbol, day, event_time AS changed_at,
           sign(highest - lag(highest) OVER (PARTITION BY symbol, day ORDER BY event_time))
           AS change
    FROM instants QUALIFY change <> 0),
sided AS (
    SELECT ticks.*, coalesce(
        CASE WHEN 0 < bid AND bid <= ask THEN nullif(sign(2 * price - (bid + ask)), 0) END,
        change, 0) AS side
    FROM ticks ASOF LEFT JOIN changes
    ON changes.symbol = ticks.symbol AND day = {trade_date("event_time")}
        AND event_time >= changed_at)
SELECT symbol, {minute("event_time")} AS window_start,
       sum(if(side = 1, volume, 0))::BIGINT AS buy_volume,
       sum(if(side = -1, volume, 0))::BIGINT AS sell_volume,
       sum(if(side = 0, volume, 0))::BIGINT AS unknown_volume,
       (buy_volume - sell_volume) / nullif(buy_volume + sell_volume, 0) AS imbalance
FROM sided GROUP BY symbol, window_start"""
