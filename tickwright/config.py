"""Load a deployment's TOML config; see ``examples/site.toml`` for all settings."""

import os
import tomllib
from collections.abc import Mapping, Sequence
from typing import Any
from zoneinfo import available_timezones

from tickwright.functions.clock import MINUTE, SECOND
from tickwright.functions.trading_hours import (
    VIETNAM_CALENDAR,
    Session,
    TradingCalendar,
)
from tickwright.operators.alerts import AlertRules
from tickwright.operators.baselines import BASELINE_SPAN
from tickwright.sources.jdbc import JdbcTable
from tickwright.sources.tables import ALERTS, SUMMARY, ParquetTable, Table
from tickwright.sources.topics import ParquetTopic, KafkaTopic
from tickwright.streaming.bars import WATERMARK_DELAY
from tickwright.streaming.control import StreamSettings
from tickwright.streaming.monitor import Monitor

ConfigSection = Mapping[str, Any]


class ConfigError(ValueError):
    """Raised when a config file has a missing, unknown or invalid setting."""


def load_monitor(path: str) -> Monitor:
    """Build a monitor, including its topic and sinks, from a config file."""
    try:
        with open(path, "rb") as file:
            return _build_monitor(**tomllib.load(file))
    except (OSError, TypeError, ValueError) as error:
        raise ConfigError(f"{path}: {error}") from error


def _build_monitor(
    topic: ConfigSection,
    archives: ConfigSection,
    tables: ConfigSection,
    streams: ConfigSection,
    rules: ConfigSection | None = None,
    calendar: ConfigSection | None = None,
) -> Monitor:
    return Monitor(
        topic=ParquetTopic(**topic) if "path" in topic else KafkaTopic(**topic),
        rules=_build_alert_rules(**(rules or {})),
        calendar=_build_calendar(**calendar) if calendar else VIETNAM_CALENDAR,
        **_parse_archive_config(**archives),
        **(
            _build_folder_tables(**tables)
            if "path" in tables
            else _build_jdbc_tables(**tables)
        ),
        **_parse_stream_config(**streams),
    )


def _parse_archive_config(ticks: str, bars: str) -> dict[str, str]:
    return {"tick_archive": ticks, "bar_archive": bars}


def _build_folder_tables(
    path: str, summary: str = "stock_summary", alerts: str = "stock_alerts"
) -> dict[str, Table]:
    return {
        "summary": ParquetTable(f"{path}/{summary}", SUMMARY),
        "alerts": ParquetTable(f"{path}/{alerts}", ALERTS),
    }


def _build_jdbc_tables(
    url: str,
    summary: str = "stock_summary",
    alerts: str = "stock_alerts",
    password_variable: str | None = None,
    properties: ConfigSection | None = None,
    **options: Any,
) -> dict[str, Table]:
    properties = dict(properties or {})
    if password_variable:
        if password_variable not in os.environ:
            raise ValueError(f"the environment variable {password_variable} is not set")
        properties["password"] = os.environ[password_variable]
    return {
        "summary": JdbcTable(url, summary, SUMMARY, properties, **options),
        "alerts": JdbcTable(url, alerts, ALERTS, properties, **options),
    }


def _parse_stream_config(
    checkpoint: str,
    trigger_seconds: float = MINUTE / SECOND,
    state_partitions: int | None = None,
    bar_seconds: float = MINUTE / SECOND,
    lateness_seconds: float = WATERMARK_DELAY / SECOND,
    max_ahead_seconds: float | None = None,
    **options: Any,
) -> dict[str, Any]:
    return {
        "settings": StreamSettings(
            checkpoint, trigger_seconds * SECOND, state_partitions
        ),
        "bar_width": bar_seconds * SECOND,
        "lateness": lateness_seconds * SECOND,
        "max_ahead": None if max_ahead_seconds is None else max_ahead_seconds * SECOND,
        **options,
    }


def _build_alert_rules(
    baseline_seconds: float = BASELINE_SPAN / SECOND, **options: Any
) -> AlertRules:
    return AlertRules(baseline_span=baseline_seconds * SECOND, **options)


def _build_calendar(
    zone: str,
    sessions: Sequence[ConfigSection],
    weekdays: Sequence[int] = VIETNAM_CALENDAR.weekdays,
) -> TradingCalendar:
    if zone not in available_timezones():
        raise ValueError(f"there is no time zone {zone!r}")
    return TradingCalendar(
        zone, tuple(Session(**session) for session in sessions), tuple(weekdays)
    )
