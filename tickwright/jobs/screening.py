"""Validate a topic dump and split it into clean ticks and quarantined messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tickwright import schemas
from tickwright.operators.message_audits import STATUS_OK, with_status
from tickwright.sources.folders import PartitionedStore

_MESSAGE_POSITION_COLUMNS = ("partition_id", "msg_offset")


class ScreenedMessages:
    """The clean and quarantine tables, stored as two partitions of one directory.

    A single write populates both, so each payload is parsed once and lands in exactly one table.
    """

    def __init__(self, path: str) -> None:
        schema = schemas.build_schema(
            schemas.MESSAGE,
            **{field.name: field.dataType for field in schemas.QUOTE},
            status=schemas.STRING,
            table=schemas.STRING,
        )
        self.folder = PartitionedStore(path, schema, "table", rebalance=False)

    def screen(self, messages: DataFrame) -> None:
        """Validate all messages, writing valid ones decoded and invalid ones as raw bytes."""
        is_valid = col("status") == STATUS_OK
        routed_df = with_status(messages).withColumns(
            {
                "table": when(is_valid, "clean").otherwise("quarantine"),
                **{name: when(is_valid, col(name)) for name in schemas.QUOTE.names},
                **{
                    name: when(~is_valid, col(name))
                    for name in ("msg_key", "msg_value")
                },
            }
        )
        self.folder.replace_all(routed_df)

    def clean(self, spark: SparkSession) -> DataFrame:
        """Return the ticks that passed validation, with their topic partition and offset."""
        return self.folder.read(spark, ["clean"]).select(
            *_MESSAGE_POSITION_COLUMNS, *schemas.QUOTE.names
        )

    def quarantine(self, spark: SparkSession) -> DataFrame:
        """Return the invalid messages as received, with the check that each one failed."""
        return self.folder.read(spark, ["quarantine"]).select(
            *schemas.MESSAGE.names, "status"
        )

    def statuses(self, spark: SparkSession) -> DataFrame:
        """Return the topic partition, offset and status of every message in both tables."""
        return self.folder.read(spark).select(*_MESSAGE_POSITION_COLUMNS, "status")
