"""DuckDB SQL fragments shared by the plans' reference queries."""


def _json_field(name: str, sql_type: str) -> str:
    json_types = "'BIGINT', 'UBIGINT'" + (", 'DOUBLE'" if sql_type == "DOUBLE" else "")
    return (
        f"CASE WHEN json_type(payload, '$.{name}') IN ({json_types}) "
        f"THEN try_cast(payload ->> '{name}' AS {sql_type}) END"
    )


def minute(timestamp: str) -> str:
    """Return SQL that truncates a timestamp to the minute."""
    return f"date_trunc('minute', {timestamp})"


def utc_date(timestamp: str) -> str:
    """Return SQL for a timestamp's UTC date."""
    return f"timezone('UTC', {timestamp})::DATE"


def to_exchange_time(timestamp: str) -> str:
    """Return SQL that converts a timestamp to the exchange's time zone."""
    return f"timezone('Asia/Ho_Chi_Minh', {timestamp})"


def trade_date(timestamp: str) -> str:
    """Return SQL for a timestamp's date in the exchange's time zone."""
    return f"{to_exchange_time(timestamp)}::DATE"


def session_name(timestamp: str) -> str:
    """Return SQL for a timestamp's trading session, which is null outside trading hours."""
    local_time = f"{to_exchange_time(timestamp)}::TIME"
    return f"""CASE WHEN isodow({to_exchange_time(timestamp)}) > 5 THEN NULL
        WHEN {local_time} >= TIME '09:00' AND {local_time} < TIME '11:30' THEN 'morning'
        WHEN {local_time} >= TIME '13:00' AND {local_time} < TIME '15:00' THEN 'afternoon' END"""


def aggregate_bars_sql(ticks: str) -> str:
    """Return SQL that aggregates the ``ticks`` relation into one-minute bars."""
    return f"""(
    SELECT {minute("event_time")} AS window_start,
           {minute("event_time")} + INTERVAL 1 MINUTE AS window_end, symbol, {BAR_MEASURES}
    FROM {ticks} WHERE event_time IS NOT NULL GROUP BY ALL)"""


def deduplicate_bars_sql(bars: str) -> str:
    """Return SQL that keeps the highest-volume version of each bar, breaking ties by price."""
    return f"""(
    SELECT {BAR_COLUMNS} FROM {bars}
    QUALIFY row_number() OVER (
        PARTITION BY symbol, window_start
        ORDER BY total_volume DESC NULLS LAST, avg_price DESC NULLS LAST,
                 high_price DESC NULLS LAST, low_price DESC NULLS LAST) = 1)"""


def with_baseline_sql(bars: str, history: str) -> str:
    """Return SQL that adds the symbol's prior five-minute mean ``history`` volume to each bar."""
    return f"""(
    SELECT bar.*, (
        SELECT sum(past.total_volume)::DOUBLE / count(past.total_volume) FROM {history} AS past
        WHERE past.symbol = bar.symbol AND past.window_start < bar.window_start
          AND past.window_start >= bar.window_start - INTERVAL 5 MINUTE) AS baseline_volume
    FROM {bars} AS bar)"""


def detect_alerts_sql(bars: str) -> str:
    """Return SQL that detects price-jump and high-volume alerts in bars with a baseline."""
    return f"""(
    SELECT *, round(((value_after - value_before) / nullif(value_before, 0) * 100)
                    ::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS change_percentage
    FROM (SELECT window_start, symbol, 'PRICE_JUMP' AS alert_type,
                 low_price AS value_before, high_price AS value_after
          FROM {bars} WHERE {PRICE_RANGE} > 0.05
          UNION ALL
          SELECT window_start, symbol, 'HIGH_VOLUME', baseline_volume, total_volume::DOUBLE
          FROM {bars} WHERE total_volume > 3 * baseline_volume))"""


BAR_COLUMNS = (
    "window_start, window_end, symbol, avg_price, total_volume, high_price, low_price"
)

BAR_MEASURES = """avg(price) AS avg_price, sum(volume)::BIGINT AS total_volume,
    max(price) AS high_price, min(price) AS low_price"""

PRICE_RANGE = "(high_price - low_price) / nullif(low_price, 0)"

ALERT_COUNTS = f"""count(*) FILTER ({PRICE_RANGE} > 0.05) AS price_alerts,
    count(*) FILTER (total_volume > 3 * baseline_volume) AS volume_alerts"""

DECODED_MESSAGES = f"""(
SELECT *, try(timezone('UTC', epoch_ms(timestamp_ms))) AS event_time
FROM (SELECT partition_id, msg_offset, msg_key, received_at, payload,
             payload ->> 'symbol' AS symbol,
             {_json_field("price", "DOUBLE")} AS price,
             {_json_field("volume", "INTEGER")} AS volume,
             {_json_field("bid", "DOUBLE")} AS bid,
             {_json_field("ask", "DOUBLE")} AS ask,
             {_json_field("timestamp", "BIGINT")} AS timestamp_ms
      FROM (SELECT *, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS payload
            FROM (SELECT *, try(decode(msg_value)) AS text FROM tick_messages))))"""

ARCHIVED_BARS = """(
SELECT bar_window.start AS window_start, bar_window."end" AS window_end,
       symbol, avg_price, total_volume, high_price, low_price
FROM bar_archive WHERE bar_window.start IS NOT NULL)"""

PRICED_TICKS = f"""(
SELECT *, {minute("event_time")} AS window_start FROM tick_archive
WHERE symbol IS NOT NULL AND event_time IS NOT NULL AND price > 0)"""

BARS_WITH_SYMBOL = (
    f"(FROM {deduplicate_bars_sql('stock_summary')} WHERE symbol IS NOT NULL)"
)

PRICE_SERIES = f"(SELECT symbol, window_start, avg_price FROM {BARS_WITH_SYMBOL} WHERE avg_price > 0)"

VOLUME_SERIES = """(
SELECT symbol, window_start, max(total_volume) AS total_volume FROM stock_summary
WHERE symbol IS NOT NULL AND total_volume IS NOT NULL GROUP BY ALL)"""
