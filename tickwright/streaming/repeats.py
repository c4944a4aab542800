"""Streaming deduplication."""

from collections.abc import Iterable, Iterator
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame

from tickwright.streaming.watermarks import with_shifted_watermark


def deduplicate_within_watermark(
    df: DataFrame, time_col: str, lateness: timedelta
) -> DataFrame:
    """Emit each distinct row once on arrival, leaving ``time_col`` shifted for watermarking.

    A row stays in state until the maximum event time is ``lateness`` past its own. Rows that
    arrive that late are dropped.

    Unlike aggregation, streaming deduplication has no map-side combine, so a producer repeatedly
    sending one message would overload a single task. Duplicates within each Arrow batch are
    therefore dropped before the shuffle.
    """
    batch_deduplicated_df = df.mapInArrow(_deduplicate_per_batch, df.schema)
    return with_shifted_watermark(
        batch_deduplicated_df, time_col, lateness
    ).dropDuplicates()


def _deduplicate_per_batch(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = pa.Table.from_batches([batch]).group_by(
            batch.schema.names, use_threads=False
        )
        yield from groups.aggregate([]).to_batches()
