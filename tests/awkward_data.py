"""Synthetic dataset full of edge cases that are rare in real data.

Values are sampled from short lists, so ties and exact threshold values are common. Timestamps
cluster around market opens and closes, UTC and exchange-local midnight, and the drill cutoffs.
The data is skewed: a third of the rows share one symbol.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.builders import make_arrow_table, to_epoch_millis
from tickwright.functions.clock import DAY, EPOCH, MILLISECOND, MINUTE, SECOND
from tickwright.sources.dataset import TABLES

SAMPLE_SYMBOLS = (
    ["HOT"] * 6 + ["AAA"] * 3 + ["BBB"] * 3 + ["aaa", "AAA ", "", "ＡＡＡ", "Ê", None]
)
SAMPLE_PRICES = [100.0] * 4 + [
    101.0,
    102.5,
    105.0,
    106.0,
    120.0,
    1000.0,
    0.0,
    -0.0,
    -100.0,
    None,
]
SAMPLE_VOLUMES = [10] * 4 + [20, 30, 31, 100, 1000, 0, -10, 2**31 - 1, None]
# Synthetic payloads that are intentionally malformed.
MALFORMED_PAYLOADS = [
    None,
    b"",
    b"heartbeat",
    b"[1,2]",
    b"{}",
    b'{"symbol":"AAA","pri',
    b'{"symbol":7}',
]
MALFORMED_PAYLOADS += [
    b'{"symbol":"AAA","price":1},null]',
    b'{"symbol":"A","dup":{"k":1,"k":2},"after":1}',
]
# Null, epoch seconds misread as milliseconds, and timestamps at or before the epoch.
OUTLIER_TIMESTAMPS = [
    None,
    EPOCH + 1_735_230 * SECOND,
    EPOCH,
    EPOCH - MILLISECOND,
    EPOCH - 400 * DAY,
]


def write_edge_case_data(output_dir: Path, seed: int = 7) -> None:
    """Write each table as a directory of two Parquet files."""
    rng = random.Random(seed)
    tables = {
        "tick_messages": _random_messages(rng),
        "feed_ticks": _with_duplicates(
            rng, [_random_feed_tick(rng) for _ in range(900)]
        ),
        "tick_archive": _with_duplicates(
            rng, [_random_archived_tick(rng) for _ in range(3000)]
        ),
        "bar_archive": _with_duplicates(
            rng, [_random_archived_bar(rng) for _ in range(900)]
        ),
        "stock_summary": _with_duplicates(
            rng, [_random_bar(rng, _random_summary_time(rng)) for _ in range(3000)]
        ),
        "stock_alerts": _with_duplicates(rng, [_random_alert(rng) for _ in range(500)]),
    }
    tables["bar_history"] = list(tables["stock_summary"])
    overlapping_bars = tables["bar_archive"][::3]
    tables["stock_summary"] += [
        (*row[0].values(), *row[1:-1]) for row in overlapping_bars
    ]
    for name, rows in tables.items():
        (output_dir / f"{name}.parquet").mkdir()
        for part in range(2):
            table = make_arrow_table(TABLES[name], rows[part::2])
            pq.write_table(table, output_dir / f"{name}.parquet" / f"{part}.parquet")


def _random_time(rng: random.Random, month: int, days: list[int]) -> datetime:
    boundary_minute = rng.choice(
        [0, 2 * 60, 2 * 60 + 6, 4 * 60 + 30, 5 * 60, 6 * 60, 17 * 60]
    )
    minute = datetime(2025, month, rng.choice(days), tzinfo=UTC)
    minute += (boundary_minute + rng.randint(-4, 4)) * MINUTE
    return minute + rng.choice([0, 0, 1, 15_000, 30_000, 59_999]) * MILLISECOND


def _random_tick_time(
    rng: random.Random, month: int, days: list[int]
) -> datetime | None:
    return (
        rng.choice(OUTLIER_TIMESTAMPS)
        if rng.random() < 0.03
        else _random_time(rng, month, days)
    )


def _random_summary_time(rng: random.Random) -> datetime:
    return _random_time(rng, 7, [3, 4, 10, 11, 12, 14, 17, 18])


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    all_rows = rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * 30
    return rng.sample(all_rows, len(all_rows))


def _random_feed_tick(rng: random.Random, days: tuple[int, ...] = (22,)) -> tuple:
    price, bid, ask = rng.choices(SAMPLE_PRICES, k=3)
    event_time_ms = to_epoch_millis(_random_tick_time(rng, 7, list(days)))
    return (
        rng.choice(SAMPLE_SYMBOLS),
        price,
        rng.choice(SAMPLE_VOLUMES),
        bid,
        ask,
        event_time_ms,
    )


def _random_messages(rng: random.Random) -> list[tuple]:
    rows, next_offsets = [], {0: 99_900, 1: 0}
    for tick in _with_duplicates(
        rng, [_random_feed_tick(rng, (18, 21)) for _ in range(1500)]
    ):
        symbol, event_time_ms = tick[0], tick[-1]
        fields = dict(
            zip(("symbol", "price", "volume", "bid", "ask", "timestamp"), tick)
        )
        if rng.random() < 0.1:
            name = rng.choice(["price", "volume", "timestamp", "Price", "extra"])
            fields[name] = rng.choice(["12", 1.5, True, [1], {"price": 1}])
        value = json.dumps(
            fields, separators=rng.choice([(",", ":"), (", ", ": ")])
        ).encode()
        if rng.random() < 0.03:
            value = rng.choice(MALFORMED_PAYLOADS)
        key = symbol.encode() if symbol is not None and rng.random() < 0.95 else None
        is_recent = event_time_ms is not None and event_time_ms > 10**12
        received_at = (
            datetime.fromtimestamp(event_time_ms / 1000, UTC)
            if is_recent
            else _random_time(rng, 7, [18])
        )
        received_at += rng.choice([0] * 6 + [-2, 59, 60, 61, 120, 400, 4000]) * SECOND
        partition = rng.choice([0, 1])
        next_offsets[partition] += rng.choice([1] * 30 + [2, 9, 250_000])
        rows.append((partition, next_offsets[partition], key, value, received_at))
    return rows


def _random_archived_tick(rng: random.Random) -> tuple:
    event_time = _random_tick_time(rng, 7, [3, 4, 5, 7, 8])
    archived_at = (
        event_time
        if event_time and event_time.year > 1970
        else _random_time(rng, 7, [3, 8])
    )
    archived_at += rng.choice([0] * 9 + [1]) * DAY
    symbol = rng.choice(SAMPLE_SYMBOLS)
    price = rng.choice(SAMPLE_PRICES)
    volume = rng.choice(SAMPLE_VOLUMES)
    return (
        symbol,
        price,
        volume,
        to_epoch_millis(event_time),
        event_time,
        archived_at.date(),
    )


def _random_bar(rng: random.Random, event_time: datetime) -> tuple:
    start = event_time.replace(second=0, microsecond=0)
    mean, high, low = rng.choices(SAMPLE_PRICES, k=3)
    return (
        start,
        start + MINUTE,
        rng.choice(SAMPLE_SYMBOLS),
        mean,
        rng.choice(SAMPLE_VOLUMES),
        high,
        low,
    )


def _random_archived_bar(rng: random.Random) -> tuple:
    start, end, *bar_values = _random_bar(rng, _random_time(rng, 6, [16, 20]))
    return (
        {"start": start, "end": end},
        *bar_values,
        (start + timedelta(hours=8)).date(),
    )


def _random_alert(rng: random.Random) -> tuple:
    alert_time = rng.choice(
        [_random_time(rng, 5, [26, 27]), _random_time(rng, 6, [16])]
    )
    if rng.random() < 0.08:
        alert_time = EPOCH + rng.randint(-4, 2) * MINUTE
    alert_type = rng.choice(["PRICE_JUMP", "HIGH_VOLUME"])
    change = rng.choice([6.0, 300.0, None])
    return (
        alert_time.replace(second=0, microsecond=0),
        rng.choice(SAMPLE_SYMBOLS),
        alert_type,
        1.0,
        2.0,
        change,
    )
