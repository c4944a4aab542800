"""Audits of topic messages: validation, field usage, offset gaps, ingest lag and hot keys."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    map_keys,
    map_values,
    struct,
    substr,
    transform,
    trim,
    try_subtract,
    unix_millis,
    when,
    zip_with,
)
from pyspark.sql.types import MapType

from tickwright import schemas
from tickwright.functions.clock import (
    DAY,
    HOUR,
    MILLISECOND,
    MINUTE,
    floor_div,
    period_start,
    shift_timestamp,
    utc_date,
)
from tickwright.functions.payload import (
    is_canonical_tick,
    json_type,
    parse_payload,
    unwrap_payload,
    prefix_json_strings,
)
from tickwright.operators.joins import null_safe_join
from tickwright.operators.ordered import with_lag
from tickwright.operators.ticks import decode_messages

STATUS_OK = "ok"

_OFFSETS_PER_BLOCK = 100_000
# At this size the KLL sketch is exact for small groups and has about 0.04% error for large ones.
_LAG_SKETCH_SIZE = 8192


def with_status(messages: DataFrame, max_clock_skew: timedelta = 7 * DAY) -> DataFrame:
    """Decode messages and add ``status``: the first check that fails, or ``"ok"``."""
    symbol = col("symbol")
    checks = {
        "malformed": col("is_well_formed"),
        "bad_symbol": trim(symbol) != "",
        "key_mismatch": col("msg_key") == symbol.cast("binary"),
        "bad_price": col("price") > 0,
        "bad_volume": col("volume") >= 0,
        "bad_time": col("event_time").between(
            shift_timestamp("received_at", -max_clock_skew),
            shift_timestamp("received_at", max_clock_skew),
        ),
    }
    failures = [when(~passed.eqNullSafe(True), name) for name, passed in checks.items()]
    decoded = decode_messages(messages, schemas.QUOTE_PAYLOAD)
    return decoded.withColumn("status", coalesce(*failures, lit(STATUS_OK)))


def count_field_usage(messages: DataFrame) -> DataFrame:
    """Count messages by received date, top-level field name and JSON type.

    Nearly all messages share a few schemas, so messages are counted by schema first and only the
    distinct schemas are exploded into fields. Canonical ticks have a known schema and skip parsing.
    """
    value = col("msg_value")
    is_canonical = col("is_plain")
    prefixed_json = col("marked")
    map_type = MapType(schemas.STRING, schemas.STRING)
    schema_counts = (
        messages.withColumn("is_plain", is_canonical_tick(value))
        .withColumn("marked", when(~is_canonical, prefix_json_strings(value)))
        .withColumn("envelope", parse_payload(prefixed_json, map_type))
        .withColumn("fields", unwrap_payload("envelope", prefixed_json))
        .groupBy(
            utc_date("received_at").alias("received_date"),
            is_canonical,
            transform(map_keys("fields"), lambda name: substr(name, lit(2))).alias(
                "names"
            ),
            transform(map_values("fields"), json_type).alias("types"),
        )
        .count()
    )

    def make_field_struct(name: Column, field_type: Column) -> Column:
        return struct(name.alias("field_name"), field_type.alias("json_type"))

    canonical_fields = [
        make_field_struct(
            lit(field.name), lit("string" if field.name == "symbol" else "number")
        )
        for field in schemas.QUOTE_PAYLOAD
    ]
    parsed_fields = array_distinct(zip_with("names", "types", make_field_struct))
    used_fields = when(is_canonical, array(*canonical_fields)).otherwise(parsed_fields)
    return (
        schema_counts.select("received_date", "count", inline(used_fields))
        .groupBy("received_date", "field_name", "json_type")
        .agg(F.sum("count").alias("message_count"))
        .withColumn("is_declared", col("field_name").isin(schemas.TRADE_PAYLOAD.names))
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges per partition, with the receipt times before and after each."""
    offset = col("msg_offset")
    previous_offset = col("previous_msg_offset")
    lagged = with_lag(
        messages.select("partition_id", "msg_offset", "received_at"),
        ["partition_id"],
        "msg_offset",
        floor_div(offset, _OFFSETS_PER_BLOCK),
        also=["received_at"],
    )
    return lagged.filter(offset - previous_offset > 1).select(
        "partition_id",
        (previous_offset + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - previous_offset - 1).alias("missing_count"),
        col("previous_received_at").alias("received_before"),
        col("received_at").alias("received_after"),
    )


def compute_ingest_lag(messages: DataFrame) -> DataFrame:
    """Compute ingest lag statistics per partition and hour. The p50 and p99 are approximate."""
    lag = try_subtract(unix_millis("received_at"), "timestamp_ms")
    hourly_stats = (
        decode_messages(messages, schemas.build_schema(timestamp=schemas.LONG))
        .withColumn("lag", lag)
        .filter(col("lag").isNotNull())
        .groupBy("partition_id", period_start("received_at", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("message_count"),
            F.max("lag").alias("max_lag_ms"),
            count_if(col("lag") > MINUTE // MILLISECOND).alias("over_minute"),
            kll_sketch_agg_bigint("lag", _LAG_SKETCH_SIZE).alias("sketch"),
        )
    )
    quantiles = {
        "lag_p50_ms": kll_sketch_get_quantile_bigint("sketch", lit(0.5)),
        "lag_p99_ms": kll_sketch_get_quantile_bigint("sketch", lit(0.99)),
    }
    return hourly_stats.withColumns(quantiles).drop("sketch")


def find_hot_keys(messages: DataFrame, min_percent: int = 2) -> DataFrame:
    """Find symbols that account for at least ``min_percent`` of an hour's keyed messages.

    Counts are exact. Payloads are never read, and only counts per hour and key are shuffled.
    """
    counts = (
        messages.filter(col("msg_key").isNotNull())
        .groupBy(
            period_start("received_at", HOUR).alias("hour_start"),
            col("msg_key").cast("string").alias("symbol"),
        )
        .agg(count("*").alias("message_estimate"))
    )
    totals = counts.groupBy("hour_start").agg(
        F.sum("message_estimate").alias("hour_messages")
    )
    return (
        null_safe_join(counts, totals, ["hour_start"])
        .filter(col("message_estimate") * 100 >= col("hour_messages") * min_percent)
        .select("hour_start", "symbol", "hour_messages", "message_estimate")
    )
