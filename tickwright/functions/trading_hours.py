"""The exchange's trading calendar, as column expressions on event time."""

import math
from dataclasses import dataclass
from datetime import datetime, time
from itertools import pairwise
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    from_utc_timestamp,
    lit,
    struct,
    timestamp_micros,
    to_utc_timestamp,
    unix_date,
    when,
)

from tickwright.functions.clock import (
    DAY,
    EPOCH,
    MINUTE,
    to_micros,
    micros_into_period,
    utc_date,
    utc_minute_of_day,
)

_MINUTES_PER_DAY = DAY // MINUTE


@dataclass(frozen=True)
class Session:
    """A daily trading session, ``[opens, closes)`` in whole minutes of exchange local time."""

    name: str
    opens: time
    closes: time

    def __post_init__(self) -> None:
        if self.open_minute >= self.close_minute:
            raise ValueError(f"session {self.name!r} must open before it closes")

    @property
    def open_minute(self) -> int:
        """Minutes from local midnight to the open."""
        return self.opens.hour * 60 + self.opens.minute

    @property
    def close_minute(self) -> int:
        """Minutes from local midnight to the close."""
        return self.closes.hour * 60 + self.closes.minute

    @property
    def minutes(self) -> int:
        """Session duration in minutes."""
        return self.close_minute - self.open_minute


@dataclass(frozen=True)
class TradingCalendar:
    """An exchange's time zone, chronological sessions and trading weekdays (Monday is 0)."""

    zone: str
    sessions: tuple[Session, ...]
    weekdays: tuple[int, ...] = (0, 1, 2, 3, 4)

    def __post_init__(self) -> None:
        if not self.sessions or any(
            a.closes > b.opens for a, b in pairwise(self.sessions)
        ):
            raise ValueError(
                "a calendar needs sessions that are in order and do not overlap"
            )
        if not self.weekdays or not set(self.weekdays) <= set(range(7)):
            raise ValueError("a calendar needs weekdays from 0 (Monday) to 6 (Sunday)")

    @property
    def minutes_per_day(self) -> int:
        """Total trading minutes across a day's sessions."""
        return sum(session.minutes for session in self.sessions)

    def trade_date(self, timestamp: Column | str) -> Column:
        """Return the date of ``timestamp`` in the exchange's time zone."""
        return utc_date(self._wall_clock(timestamp))

    def is_open(self, timestamp: Column | str) -> Column:
        """Check whether ``timestamp`` falls within a session; null input yields null.

        Spark re-evaluates repeated expressions in a filter. Looking up the timestamp's slot in
        the week needs only one conversion to local time, regardless of the number of sessions.
        """
        bounds = [
            (session.open_minute, session.close_minute) for session in self.sessions
        ]
        slot_minutes = math.gcd(
            _MINUTES_PER_DAY, *(minute for bound in bounds for minute in bound)
        )
        open_slots = [
            ((weekday - EPOCH.weekday()) % 7 * _MINUTES_PER_DAY + minute)
            // slot_minutes
            for weekday in self.weekdays
            for open_minute, close_minute in bounds
            for minute in range(open_minute, close_minute, slot_minutes)
        ]
        slot = micros_into_period(self._wall_clock(timestamp), 7 * DAY) / to_micros(
            slot_minutes * MINUTE
        )
        return slot.cast("int").isin(open_slots)

    def session_name(self, timestamp: Column | str) -> Column:
        """Return the session name for ``timestamp``, or null outside trading hours."""
        return self._by_session(
            timestamp, [lit(session.name) for session in self.sessions]
        )

    def session_span(self, timestamp: Column | str) -> Column:
        """Return ``opens`` and ``closes`` for the session containing ``timestamp``, or null."""
        date = self.trade_date(timestamp)
        return self._by_session(
            timestamp, [self._span(date, session) for session in self.sessions]
        )

    def spans_on(self, date: Column | str) -> Column:
        """Return an array of session intervals for a local date, or null on a non-trading day."""
        spans = [self._span(date, session) for session in self.sessions]
        return when(self._is_trading_day(date), array(*spans))

    def minutes_traded(self, timestamp: Column | str) -> Column:
        """Count whole trading minutes since the day's first open; null outside trading hours."""
        minute = self._minute_of_day(timestamp)
        prior_minutes = 0
        elapsed = []
        for session in self.sessions:
            elapsed.append(minute - session.open_minute + prior_minutes)
            prior_minutes += session.minutes
        return self._by_session(timestamp, elapsed)

    def next_close(self, after: datetime) -> datetime:
        """Return the first session close strictly later than ``after``."""
        zone = ZoneInfo(self.zone)
        days = (after.astimezone(zone).date() + offset * DAY for offset in range(8))
        closes = (
            datetime.combine(day, session.closes, zone)
            for day in days
            if day.weekday() in self.weekdays
            for session in self.sessions
        )
        return next(close for close in closes if close > after)

    def _wall_clock(self, timestamp: Column | str) -> Column:
        return from_utc_timestamp(timestamp, self.zone)

    def _minute_of_day(self, timestamp: Column | str) -> Column:
        return utc_minute_of_day(self._wall_clock(timestamp))

    def _is_trading_day(self, date: Column | str) -> Column:
        return F.weekday(date).isin(*self.weekdays)

    def _by_session(self, timestamp: Column | str, values: list[Column]) -> Column:
        minute = self._minute_of_day(timestamp)
        cases = [
            when(
                (minute >= session.open_minute) & (minute < session.close_minute), value
            )
            for session, value in zip(self.sessions, values, strict=True)
        ]
        return when(self._is_trading_day(self.trade_date(timestamp)), coalesce(*cases))

    def _span(self, date: Column | str, session: Session) -> Column:
        def minute_to_timestamp(minute: int) -> Column:
            local_micros = (
                unix_date(date).cast("long") * _MINUTES_PER_DAY + minute
            ) * to_micros(MINUTE)
            return to_utc_timestamp(timestamp_micros(local_micros), self.zone)

        return struct(
            minute_to_timestamp(session.open_minute).alias("opens"),
            minute_to_timestamp(session.close_minute).alias("closes"),
        )


# Trading hours of the Vietnamese stock market.
VIETNAM_CALENDAR = TradingCalendar(
    zone="Asia/Ho_Chi_Minh",
    sessions=(
        Session("morning", time(9, 0), time(11, 30)),
        Session("afternoon", time(13, 0), time(15, 0)),
    ),
)
