"""Replay of a recorded table through the streaming jobs, in one run or across restarts."""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tickwright.sources.dataset import TABLES, read_table, stream_parquet, table_path
from tickwright.sources.scratch import create_scratch_dir
from tickwright.sources.topics import ParquetTopic, Topic
from tickwright.streaming.control import StreamSettings, await_termination
from tickwright.streaming.sinks import start_parquet_sink

# Session config key that makes replays store state in RocksDB instead of on the heap.
STATE_ON_DISK_SETTING = "spark.tickwright.replay.stateOnDisk"

# Target number of input rows per state partition for each state store type.
_ROWS_ON_DISK, _ROWS_ON_HEAP = 4_000_000, 500_000
# Above this limit, file and shuffle block overhead outweighs the benefit of smaller partitions.
_MAX_STATE_PARTITIONS = 50_000
# This glob matches nothing, because Spark ignores files whose names start with a dot.
_NO_FILE = ".none"


class Replay:
    """Replays one table of a dataset, writing checkpoints and output to a working directory.

    ``work_dir`` defaults to a new scratch directory. Reusing a directory resumes the replay from
    its checkpoint.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        table: str,
        work_dir: str | None = None,
    ) -> None:
        self.spark = spark
        self.recording = table_path(data_dir, table)
        self.schema = TABLES[table]
        self.work_dir = work_dir or create_scratch_dir(spark, "replay")
        # Spark cannot repartition state once a query starts, but the input size is known up front.
        row_count = read_table(spark, data_dir, table).count()
        on_disk = spark.conf.get(STATE_ON_DISK_SETTING, "false").lower() == "true"
        target_partitions = math.ceil(
            row_count / (_ROWS_ON_DISK if on_disk else _ROWS_ON_HEAP)
        )
        num_partitions = max(
            min(target_partitions, _MAX_STATE_PARTITIONS),
            spark.sparkContext.defaultParallelism,
        )
        self.settings = StreamSettings(
            checkpoint=self.path("checkpoint"),
            trigger=None,
            state_partitions=num_partitions,
            state_on_disk=on_disk,
        )

    def path(self, name: str) -> str:
        """Return the path of ``name`` in the working directory."""
        return f"{self.work_dir}/{name}"

    def whole(self) -> DataFrame:
        """Return the table as a stream with all rows available at once."""
        return self._stream("*")

    def runs(
        self, arrival_col: str, cutoffs: Sequence[datetime]
    ) -> Iterator[DataFrame]:
        """Yield one streaming DataFrame per run, each adding the next segment of the table.

        The table is split on ``arrival_col`` at each of the ``cutoffs``. No data is copied: each
        segment is a separate source that matches no files until its run is reached.
        """
        segment_filters = _build_segment_filters(arrival_col, cutoffs)
        for run_index in range(len(segment_filters)):
            sources = (
                self._stream("*" if segment_index <= run_index else _NO_FILE).filter(
                    segment_filter
                )
                for segment_index, segment_filter in enumerate(segment_filters)
            )
            yield reduce(DataFrame.unionByName, sources)

    def topics(self, cutoffs: Sequence[datetime]) -> Iterator[Topic]:
        """Yield a topic for each of the :meth:`runs`, containing the messages received so far."""
        for messages in self.runs("received_at", cutoffs):
            yield _RecordedTopic(self.recording, messages)

    def appended(self, runs: Iterable[DataFrame]) -> DataFrame:
        """Append each run's results to Parquet in sequence and return the combined output.

        The runs share a checkpoint, so each one resumes from the previous run.
        """
        output_path = self.path("output")
        for result_df in runs:
            await_termination(start_parquet_sink(result_df, output_path, self.settings))
        return self.spark.read.schema(result_df.schema).parquet(output_path)

    def _stream(self, glob_pattern: str) -> DataFrame:
        return stream_parquet(
            self.spark, self.recording, self.schema, pathGlobFilter=glob_pattern
        )


@dataclass(frozen=True)
class _RecordedTopic(ParquetTopic):
    """A topic that streams only the recorded messages in ``arrived``."""

    arrived: DataFrame

    def _all_messages(self, spark: SparkSession) -> DataFrame:
        return self.arrived


def _build_segment_filters(
    arrival_col: str, cutoffs: Sequence[datetime]
) -> list[Column]:
    """Build filters that split a table at the cutoffs into half-open ``[start, end)`` segments."""
    bounds = [
        lit(True),
        *(col(arrival_col) >= cutoff for cutoff in cutoffs),
        lit(False),
    ]
    return [start & ~end for start, end in pairwise(bounds)]
