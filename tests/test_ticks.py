"""Tests for the tick wire format and the trading calendar."""

import json
from datetime import UTC, date, datetime, time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import (
    MARKET_OPEN,
    at,
    make_df,
    make_messages,
    to_epoch_millis,
    make_tick,
)
from tests.comparison import assert_rows, collect_sorted_rows
from tickwright import schemas
from tickwright.functions.trading_hours import (
    VIETNAM_CALENDAR,
    Session,
    TradingCalendar,
)
from tickwright.operators.ticks import (
    decode_messages,
    encode_ticks,
    filter_trading_hours,
    with_archive_date,
    with_event_time,
)

UNPARSEABLE_ROW = (None, None, None, None, False)
# Synthetic payloads, deliberately malformed for the test.
PAYLOAD_CASES = {
    b'{"symbol":"A","price":1.5,"volume":2,"bid":1,"ask":2,"timestamp":3}': (
        "A",
        1.5,
        2,
        3,
        True,
    ),
    b' {"timestamp": 3,\n "volume": 2, "price": 15e-1, "symbol": "A"}\n': (
        "A",
        1.5,
        2,
        3,
        True,
    ),
    b'{"old":{"price":9},"symbol":" \\u00ca","Price":1}': (
        " Ê",
        None,
        None,
        None,
        True,
    ),
    b'{"symbol":"A","price":"1.5","volume":2.0,"timestamp":"3"}': (
        "A",
        None,
        None,
        None,
        True,
    ),
    b'{"symbol":"A","price":"NaN","volume":[2],"timestamp":3}': (
        "A",
        None,
        None,
        3,
        True,
    ),
    b'{"symbol":"A","price":1,"volume":2147483648,"bid":1,"ask":2,"timestamp":3}': (
        ("A", 1.0, None, 3, True)
    ),
    b'{"symbol":7,"price":-1,"volume":-2,"timestamp":-3}': ("7", -1.0, -2, -3, True),
    b'{"symbol":1e3,"price":1e3}': ("1e3", 1000.0, None, None, True),
    b'{"symbol":"1000","was":{"symbol":1e3}}': ("1000", None, None, None, True),
    b'{"symbol":"A","dup":{"k":1,"k":2},"price":1}': ("A", 1.0, None, None, True),
    b"{}": (None, None, None, None, True),
    b'{"symbol":"A","price":01,"volume":2,"bid":1,"ask":2,"timestamp":3}': UNPARSEABLE_ROW,
    b'{"symbol":"A","price":1,"volume":2,"bid":1,"ask":2,"timestamp":3} more': UNPARSEABLE_ROW,
    b'{"symbol":"A"},{"symbol":"B"}': UNPARSEABLE_ROW,
    b'{"symbol":"A"},null]': UNPARSEABLE_ROW,
    b'{"symbol":"A"},{"_seal":"0"}]': UNPARSEABLE_ROW,
    b'{"symbol":"A","price":1,"vol': UNPARSEABLE_ROW,
    b'{"symbol":"\xff"}': UNPARSEABLE_ROW,
    b"{'symbol':'A'}": UNPARSEABLE_ROW,
    b'[{"symbol":"A"}]': UNPARSEABLE_ROW,
    b"null": UNPARSEABLE_ROW,
    b"not json": UNPARSEABLE_ROW,
    b"": UNPARSEABLE_ROW,
    None: UNPARSEABLE_ROW,
}

PRICE_STRATEGY = st.integers(0, 10**6).map(float) | st.floats(
    allow_nan=False, allow_infinity=False
)
FEED_TICK_STRATEGY = st.tuples(
    st.text("ABC") | st.text() | st.none(),
    PRICE_STRATEGY | st.none(),
    st.integers(-(2**31), 2**31 - 1) | st.none(),
    PRICE_STRATEGY,
    PRICE_STRATEGY,
    st.integers(-(2**63), 2**63 - 1) | st.none(),
)


def test_decode_nulls_only_invalid_fields_unless_payload_is_malformed(spark):
    decoded_df = decode_messages(
        make_df(spark, schemas.MESSAGE, make_messages(PAYLOAD_CASES))
    )
    fields = ("symbol", "price", "volume", "timestamp_ms", "is_well_formed")
    assert {
        row[0]: row[1:] for row in collect_sorted_rows(decoded_df, "msg_value", *fields)
    } == PAYLOAD_CASES


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(FEED_TICK_STRATEGY, min_size=40, max_size=60))
def test_encode_decode_round_trip(spark, ticks):
    encoded_df = encode_ticks(make_df(spark, schemas.FEED_TICK, ticks))
    decoded_df = decode_messages(encoded_df, schemas.QUOTE_PAYLOAD).select(
        *schemas.FEED_TICK.names
    )
    assert [tuple(row) for row in decoded_df.collect()] == ticks


def test_messages_are_keyed_by_symbol_and_omit_null_fields(spark):
    ticks_df = make_df(spark, schemas.TICK, [make_tick("Ê", MARKET_OPEN, price=None)])
    [(key, value)] = collect_sorted_rows(encode_ticks(ticks_df))
    assert key == "Ê".encode()
    expected_fields = [
        ("symbol", "Ê"),
        ("volume", 10),
        ("timestamp", to_epoch_millis(MARKET_OPEN)),
    ]
    assert list(json.loads(value).items()) == expected_fields


def test_event_time_preserves_milliseconds_and_is_null_on_overflow(spark):
    timestamps_df = make_df(
        spark,
        "timestamp_ms long",
        [(to_epoch_millis(MARKET_OPEN) + 123,), (2**62,), (None,)],
    )
    result_df = with_event_time(timestamps_df).select("event_time")
    assert_rows(result_df, [(at(seconds=0.123),), (None,), (None,)])


def test_archive_date_defaults_to_utc_processing_date(spark):
    ticks_df = make_df(spark, schemas.TICK, [make_tick("A", MARKET_OPEN)])
    start_date = datetime.now(UTC).date()
    assert (
        start_date
        <= with_archive_date(ticks_df).first().archive_date
        <= datetime.now(UTC).date()
    )
    assert with_archive_date(ticks_df, "event_time").first().archive_date == date(
        2024, 1, 2
    )


def test_sessions_include_open_and_exclude_close(spark):
    in_session = {
        MARKET_OPEN: "morning",
        at(150, -0.001): "morning",
        at(240): "afternoon",
    }
    out_of_session = [at(0, -0.001), at(150), at(360), at(4 * 1440 + 30), None]
    ticks_df = make_df(
        spark,
        schemas.TICK,
        [make_tick("A", event_time) for event_time in (*in_session, *out_of_session)],
    )
    assert_rows(
        filter_trading_hours(ticks_df).select(
            "event_time", "session_name", "trade_date"
        ),
        [
            (event_time, name, date(2024, 1, 2))
            for event_time, name in in_session.items()
        ],
    )


def test_sessions_follow_daylight_saving(spark):
    calendar = TradingCalendar(
        "Europe/London", (Session("day", time(8, 0), time(16, 35)),)
    )
    winter, summer = (datetime(2024, month, 2, 7, 30, tzinfo=UTC) for month in (1, 7))
    ticks_df = make_df(
        spark, schemas.TICK, [make_tick("A", winter), make_tick("A", summer)]
    )
    assert collect_sorted_rows(
        filter_trading_hours(ticks_df, calendar), "event_time"
    ) == [(summer,)]


@pytest.mark.parametrize(
    ("now", "close"),
    [(at(-5), at(150)), (at(150), at(360)), (at(3 * 1440 + 360), at(6 * 1440 + 150))],
    ids=["before the open", "at lunch", "on Friday evening"],
)
def test_next_close(now, close):
    assert VIETNAM_CALENDAR.next_close(now) == close


def test_invalid_calendars_are_rejected():
    morning, afternoon = VIETNAM_CALENDAR.sessions
    with pytest.raises(ValueError, match="open before"):
        Session("night", time(22, 0), time(2, 0))
    with pytest.raises(ValueError, match="in order"):
        TradingCalendar("UTC", (afternoon, morning))
    with pytest.raises(ValueError, match="weekdays"):
        TradingCalendar("UTC", (morning,), weekdays=(7,))
