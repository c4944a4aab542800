"""Parse and serialize JSON message payloads."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    left,
    lit,
    md5,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    struct,
    substring_index,
    to_json,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StructType

from tickwright.schemas import DOUBLE, INT, LONG, QUOTE_PAYLOAD, STRING, build_schema

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_FIELD = "_seal"

# Patterns for values that are valid JSON and need no unescaping.
_CANONICAL_INTEGER_PATTERN = r"(?:[1-9]\d*|0)"
_CANONICAL_VALUE_PATTERNS = {
    STRING: r'"\w*"',
    DOUBLE: rf"{_CANONICAL_INTEGER_PATTERN}(?:\.\d+|)",
    INT: _CANONICAL_INTEGER_PATTERN,
    LONG: _CANONICAL_INTEGER_PATTERN,
}


def parse_payload(payload: Column, schema: StructType | MapType) -> Column:
    """Parse UTF-8 bytes into an envelope for :func:`unwrap_payload`.

    Spark stops parsing after the first JSON value and ignores trailing content. To detect that,
    the payload is parsed as the first of two array elements. The second is a sentinel containing
    the payload's own hash, which a payload cannot forge to close the array early.
    """
    suffix = concat(lit(f',{{"{_SENTINEL_FIELD}":"'), md5(payload), lit('"}]')).cast(
        "binary"
    )
    text = try_validate_utf8(concat(lit(b"["), payload, suffix).cast("string"))
    element_schema = (
        build_schema(schema, **{_SENTINEL_FIELD: STRING})
        if isinstance(schema, StructType)
        else schema
    )
    return from_json(text, ArrayType(element_schema), _STRICT_JSON_OPTIONS)


def unwrap_payload(envelope: Column | str, payload: Column) -> Column:
    """Return the parsed payload if it is exactly one well-formed JSON object, otherwise null."""
    has_valid_sentinel = get(envelope, 1)[_SENTINEL_FIELD] == md5(payload)
    return when((size(envelope) == 2) & has_valid_sentinel, get(envelope, 0))


def extract_raw_number(payload: Column, field_name: str, parsed: Column) -> Column:
    """Recover the original literal of a number parsed as a string: ``1e3``, not ``1000.0``."""
    text = payload.cast("string")
    raw_number = regexp_extract(text, rf'"{field_name}"\s*:\s*(-?\d[\d.eE+-]*)', 1)
    was_quoted = text.contains(concat(lit('"'), parsed, lit('"')))
    matches_parsed = parsed.try_cast(DOUBLE) == raw_number.try_cast(DOUBLE)
    return when(~was_quoted & matches_parsed, raw_number).otherwise(parsed)


def prefix_json_strings(payload: Column) -> Column:
    """Prefix every JSON string in a payload with ``s``, including field names.

    This lets :func:`json_type` infer each value's type after it has been parsed as a string.
    """
    text = try_validate_utf8(payload.cast("string"))
    return regexp_replace(text, r'"((?:[^"\\]++|\\.)*+"?)', '"s$1').cast("binary")


def is_canonical_tick(payload: Column) -> Column:
    """Check whether a payload is a tick in the publisher's exact canonical format."""
    fields_pattern = ",".join(
        f'"{field.name}":{_CANONICAL_VALUE_PATTERNS[field.dataType]}'
        for field in QUOTE_PAYLOAD
    )
    return payload.cast("string").rlike(rf"\A\{{{fields_pattern}\}}\z")


def extract_canonical_field(payload: Column, field_name: str) -> Column:
    """Extract a field by scanning from the nearer end of the payload.

    The payload must pass :func:`is_canonical_tick`.
    """
    data_type = QUOTE_PAYLOAD[field_name].dataType
    fields_before = QUOTE_PAYLOAD.names.index(field_name)
    text = payload.cast("string")
    fields_after = len(QUOTE_PAYLOAD) - fields_before - 1
    if fields_before <= fields_after:
        value = substring_index(substring_index(text, ",", fields_before + 1), ":", -1)
    else:
        suffix = substring_index(text, ":", -fields_after - 1)
        value = substring_index(suffix, "," if fields_after else "}", 1)
    return (
        replace(value, lit('"')) if data_type == STRING else value.try_cast(data_type)
    ).alias(field_name)


def to_payload(*fields: Column) -> Column:
    """Serialize columns, in order, to a UTF-8 JSON object, omitting null fields."""
    return to_json(struct(*fields), {"ignoreNullFields": "true"}).cast("binary")


def json_type(marked_value: Column) -> Column:
    """Return the JSON type name of a payload value processed by :func:`prefix_json_strings`."""
    first_char = left(marked_value, lit(1))
    return (
        when(first_char.isNull(), "null")
        .when(first_char == "s", "string")
        .when(first_char.isin("t", "f"), "boolean")
        .when(first_char == "[", "array")
        .when(first_char == "{", "object")
        .otherwise("number")
    )
