"""Test data builders. All symbols, prices and payloads in the tests are synthetic."""

import json
import uuid
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickwright import schemas
from tickwright.functions.clock import MINUTE, epoch_micros

# Market open on a Tuesday: 09:00 in the exchange's time zone.
MARKET_OPEN = datetime(2024, 1, 2, 2, 0, tzinfo=UTC)


def at(minutes: float = 0, seconds: float = 0) -> datetime:
    """Return the timestamp at the given offset from market open."""
    return MARKET_OPEN + timedelta(minutes=minutes, seconds=seconds)


def to_epoch_millis(timestamp: datetime | None) -> int | None:
    return timestamp and epoch_micros(timestamp) // 1000


def make_arrow_table(schema: StructType, rows: Iterable[tuple]) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[tuple]
) -> DataFrame:
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(struct_type, rows), struct_type)


def make_tick(
    symbol: str | None, event_time: datetime | None, price=100.0, volume=10
) -> tuple:
    return symbol, price, volume, to_epoch_millis(event_time), event_time


def bar(symbol: str | None, minute: int, volume=100, low=100.0, high=None) -> tuple:
    return (
        at(minute),
        at(minute) + MINUTE,
        symbol,
        low,
        volume,
        low if high is None else high,
        low,
    )


def make_alert(symbol: str | None, minute: int, alert_type: str) -> tuple:
    return at(minute), symbol, alert_type, 100.0, 400.0, 300.0


def make_payload(
    symbol: str | None, event_time: datetime, price=100.0, volume=10
) -> bytes:
    fields = zip(
        schemas.QUOTE_PAYLOAD.names,
        (symbol, price, volume, 99.0, 101.0, to_epoch_millis(event_time)),
    )
    return json.dumps(dict(fields), separators=(",", ":")).encode()


def make_messages(
    payloads: Iterable[bytes | None], received_at=MARKET_OPEN, first_offset=0
) -> list[tuple]:
    return [
        (0, offset, b"AAA", value, received_at)
        for offset, value in enumerate(payloads, first_offset)
    ]


class FileStreamSource:
    """Streaming source backed by a directory that tests append Parquet files to."""

    def __init__(self, spark: SparkSession, folder: Path, schema: StructType) -> None:
        self.spark = spark
        self.folder = folder / "inbox"
        self.schema = schema
        self.folder.mkdir()

    def deliver(self, rows: Iterable[tuple]) -> None:
        temp_path = self.folder / f".{uuid.uuid4().hex}.parquet"
        pq.write_table(make_arrow_table(self.schema, rows), temp_path)
        temp_path.rename(self.folder / temp_path.name.lstrip("."))

    def stream(self) -> DataFrame:
        return self.spark.readStream.schema(self.schema).parquet(str(self.folder))
