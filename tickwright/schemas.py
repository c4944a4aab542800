"""The record layouts that flow through the system, from topic message to alert."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def build_schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """A schema of nullable columns, after those of ``base`` if one is given."""
    added = [StructField(name, kind) for name, kind in columns.items()]
    return StructType([*(base or []), *added])


MESSAGE = build_schema(
    partition_id=LONG,
    msg_offset=LONG,
    msg_key=BINARY,
    msg_value=BINARY,
    received_at=TIMESTAMP,
)

# The JSON fields of a tick on the wire, in order; the timestamp is in epoch milliseconds.
QUOTE_PAYLOAD = build_schema(
    symbol=STRING, price=DOUBLE, volume=INT, bid=DOUBLE, ask=DOUBLE, timestamp=LONG
)
# The fields that bars and alerts need.
TRADE_PAYLOAD = build_schema(symbol=STRING, price=DOUBLE, volume=INT, timestamp=LONG)

FEED_TICK = build_schema(
    symbol=STRING, price=DOUBLE, volume=INT, bid=DOUBLE, ask=DOUBLE, timestamp_ms=LONG
)
QUOTE = build_schema(
    symbol=STRING,
    price=DOUBLE,
    volume=INT,
    bid=DOUBLE,
    ask=DOUBLE,
    event_time=TIMESTAMP,
)
TICK = build_schema(
    symbol=STRING, price=DOUBLE, volume=INT, timestamp_ms=LONG, event_time=TIMESTAMP
)
ARCHIVED_TICK = build_schema(TICK, archive_date=DATE)

BAR_MEASURES = {
    "avg_price": DOUBLE,
    "total_volume": LONG,
    "high_price": DOUBLE,
    "low_price": DOUBLE,
}
BAR = build_schema(
    window_start=TIMESTAMP, window_end=TIMESTAMP, symbol=STRING, **BAR_MEASURES
)
BAR_WITH_TICK_COUNT = build_schema(BAR, tick_count=LONG)
ARCHIVED_BAR = build_schema(
    bar_window=build_schema(start=TIMESTAMP, end=TIMESTAMP),
    symbol=STRING,
    **BAR_MEASURES,
    archive_date=DATE,
)

# Bar measures in a form that can be added up: the mean is kept as a sum and a count.
TOTALS = {
    "tick_count": LONG,
    "price_sum": DOUBLE,
    "price_count": LONG,
    "total_volume": LONG,
    "high_price": DOUBLE,
    "low_price": DOUBLE,
}

ALERT = build_schema(
    window_start=TIMESTAMP,
    symbol=STRING,
    alert_type=STRING,
    value_before=DOUBLE,
    value_after=DOUBLE,
    change_percentage=DOUBLE,
)
