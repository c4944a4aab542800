"""The tick topic, backed by Kafka or by a Parquet directory of recorded messages."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from typing import Literal, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    timestamp_micros,
    unix_micros,
)

from tickwright import schemas
from tickwright.functions.clock import epoch_micros
from tickwright.sources import files
from tickwright.sources.dataset import stream_parquet, write_parquet

StartPosition = Literal["earliest", "latest"] | datetime


def validate_start_position(start: StartPosition) -> None:
    """Raise unless ``start`` is ``"earliest"``, ``"latest"`` or a timezone-aware datetime."""
    if start not in ("earliest", "latest") and not (
        isinstance(start, datetime) and start.tzinfo
    ):
        raise ValueError(
            f"start from 'earliest', 'latest' or a time with time zone, not '{start}'"
        )


class Topic(Protocol):
    """A message log with the schema :data:`tickwright.schemas.MESSAGE`."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic as a batch."""

    def stream(
        self, spark: SparkSession, checkpoint_dir: str, start: StartPosition = "latest"
    ) -> DataFrame:
        """Read the topic as a stream, for jobs that checkpoint under ``checkpoint_dir``.

        ``start`` selects the oldest message, the next one to arrive, or the first one received at
        or after a given time. It only applies to the first run; restarts resume from the checkpoint.
        """

    def publish(self, messages: DataFrame) -> None:
        """Publish one message per row, using the ``msg_key`` and ``msg_value`` columns."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    ``options`` are passed through to the connector, for example ``maxOffsetsPerTrigger`` to limit
    a catch-up batch. A partition is split across tasks once it exceeds ``messages_per_task``, so
    skew from a high-volume symbol does not delay the batch.
    """

    servers: str
    name: str = "stock-ticks"
    fail_on_data_loss: bool = False
    messages_per_task: int = 1_000_000
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._as_messages(
            spark.read.load(format="kafka", **self.read_options("earliest"))
        )

    def stream(
        self, spark: SparkSession, checkpoint_dir: str, start: StartPosition = "latest"
    ) -> DataFrame:
        return self._as_messages(
            spark.readStream.load(format="kafka", **self.read_options(start))
        )

    def publish(self, messages: DataFrame) -> None:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }
        records = messages.select(
            col("msg_key").alias("key"), col("msg_value").alias("value")
        )
        records.write.save(format="kafka", mode="append", **options)

    def read_options(self, start: StartPosition) -> dict[str, str]:
        """Build the Kafka connector options for reading from ``start``."""
        if isinstance(start, datetime):
            start_options = {
                "startingTimestamp": str(epoch_micros(start) // 1000),
                "startingOffsetsByTimestampStrategy": "latest",
            }
        else:
            start_options = {"startingOffsets": start}
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "failOnDataLoss": str(self.fail_on_data_loss).lower(),
            "maxRecordsPerPartition": str(self.messages_per_task),
            **start_options,
            **self.options,
        }

    @staticmethod
    def _as_messages(records: DataFrame) -> DataFrame:
        return records.select(
            col("partition").cast("long"), "offset", "key", "value", "timestamp"
        ).toDF(*schemas.MESSAGE.names)


@dataclass(frozen=True)
class ParquetTopic:
    """A Parquet-backed topic for replaying recorded messages or running without a broker."""

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(schemas.MESSAGE).parquet(self.path)

    def stream(
        self, spark: SparkSession, checkpoint_dir: str, start: StartPosition = "latest"
    ) -> DataFrame:
        messages = self._all_messages(spark)
        start_file = f"{checkpoint_dir}/topic-start.json"
        start_micros = files.read_or_create_json(
            spark, start_file, lambda: self._first_receipt(spark, start)
        )
        if start_micros is None:
            return messages
        return messages.filter(
            col("received_at") >= timestamp_micros(lit(start_micros))
        )

    def publish(self, messages: DataFrame) -> None:
        """Append messages with one topic partition per task and offsets above the current max."""
        spark = messages.sparkSession
        files.ensure_directory(spark, self.path)
        next_offset = self.read(spark).agg(F.max("msg_offset") + 1).first()[0] or 0
        index_in_partition = monotonically_increasing_id().bitwiseAND(2**33 - 1)
        records = messages.select(
            spark_partition_id().cast("long").alias("partition_id"),
            (index_in_partition + next_offset).alias("msg_offset"),
            "msg_key",
            "msg_value",
            current_timestamp().alias("received_at"),
        )
        write_parquet(records, self.path)

    def _all_messages(self, spark: SparkSession) -> DataFrame:
        return stream_parquet(spark, self.path, schemas.MESSAGE)

    def _first_receipt(self, spark: SparkSession, start: StartPosition) -> int | None:
        """Return the ``received_at`` lower bound in epoch microseconds; ``None`` if unbounded."""
        validate_start_position(start)
        if start == "latest":
            return (
                self.read(spark).agg(unix_micros(F.max("received_at")) + 1).first()[0]
            )
        return None if start == "earliest" else epoch_micros(start)
