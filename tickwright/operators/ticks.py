"""Decode, encode and filter ticks. All transforms are stateless and work in batch and streaming."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, current_timestamp, explode, struct, when
from pyspark.sql.types import StructType

from tickwright import schemas
from tickwright.functions.clock import from_epoch_millis, utc_date
from tickwright.functions.payload import (
    extract_raw_number,
    is_canonical_tick,
    parse_payload,
    unwrap_payload,
    extract_canonical_field,
    to_payload,
)
from tickwright.functions.trading_hours import VIETNAM_CALENDAR, TradingCalendar

# Maps payload field names to column names where they differ.
_COLUMN_NAMES = {"timestamp": "timestamp_ms"}


def decode_messages(
    messages: DataFrame, schema: StructType = schemas.TRADE_PAYLOAD
) -> DataFrame:
    """Add the payload's fields, ``event_time`` and ``is_well_formed`` to every message.

    No message is dropped. A missing or mistyped field becomes null without affecting the others;
    if the payload is not a JSON object, all fields are null. ``schema`` selects which fields of
    :data:`tickwright.schemas.QUOTE_PAYLOAD` to decode.

    Parsing dominates the cost of any job on the topic. Canonical ticks skip the JSON parser, which
    saves up to 25% of the parsing cost, and every other payload is parsed exactly once.
    """
    value = col("msg_value")
    is_canonical = col("_is_plain")
    tick = col("_tick")
    canonical_struct = struct(
        *(extract_canonical_field(value, name) for name in schema.names)
    )
    parsed_fields = {name: col("_object")[name] for name in schema.names}
    if "symbol" in parsed_fields:
        parsed_fields["symbol"] = extract_raw_number(
            value, "symbol", parsed_fields["symbol"]
        )
    parsed_struct = struct(
        *(field.alias(name) for name, field in parsed_fields.items())
    )
    tick_struct = when(is_canonical, canonical_struct).when(
        col("_object").isNotNull(), parsed_struct
    )
    fields = {_COLUMN_NAMES.get(name, name): tick[name] for name in schema.names}
    decoded = (
        messages.withColumn("_is_plain", is_canonical_tick(value))
        .withColumn("_envelope", when(~is_canonical, parse_payload(value, schema)))
        .withColumn("_object", unwrap_payload("_envelope", value))
        # explode() blocks predicate pushdown, so downstream filters cannot trigger a second parse.
        .withColumn("_tick", explode(array(tick_struct)))
        .withColumns({**fields, "is_well_formed": tick.isNotNull()})
        .drop("_is_plain", "_envelope", "_object", "_tick")
    )
    return with_event_time(decoded)


def encode_ticks(ticks: DataFrame) -> DataFrame:
    """Serialize each tick as a message keyed by symbol, with ``bid`` and ``ask`` if present."""
    missing_columns = {"bid", "ask"} - set(ticks.columns)
    field_names = (
        name for name in schemas.QUOTE_PAYLOAD.names if name not in missing_columns
    )
    fields = [col(_COLUMN_NAMES.get(name, name)).alias(name) for name in field_names]
    return ticks.select(
        col("symbol").cast("binary").alias("msg_key"),
        to_payload(*fields).alias("msg_value"),
    )


def with_event_time(ticks: DataFrame) -> DataFrame:
    """Add ``event_time`` by converting ``timestamp_ms`` to a timestamp."""
    return ticks.withColumn("event_time", from_epoch_millis(col("timestamp_ms")))


def with_archive_date(
    df: DataFrame, processed_at: Column | str | None = None
) -> DataFrame:
    """Add ``archive_date``, the UTC date of ``processed_at`` (the current time by default)."""
    processing_time = current_timestamp() if processed_at is None else processed_at
    return df.withColumn("archive_date", utc_date(processing_time))


def filter_trading_hours(
    ticks: DataFrame, calendar: TradingCalendar = VIETNAM_CALENDAR
) -> DataFrame:
    """Keep ticks within trading hours and add ``trade_date`` and ``session_name``."""
    session_columns = {
        "trade_date": calendar.trade_date("event_time"),
        "session_name": calendar.session_name("event_time"),
    }
    return ticks.filter(calendar.is_open("event_time")).withColumns(session_columns)


def filter_keyed_ticks(ticks: DataFrame) -> DataFrame:
    """Keep ticks with a non-null ``symbol`` and ``event_time``."""
    return ticks.filter(col("symbol").isNotNull() & col("event_time").isNotNull())


def filter_priced_ticks(ticks: DataFrame) -> DataFrame:
    """Keep ticks with a non-null ``symbol`` and ``event_time`` and a positive ``price``."""
    return filter_keyed_ticks(ticks).filter(col("price") > 0)
