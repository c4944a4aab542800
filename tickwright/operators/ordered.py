"""Skew-resistant window functions.

``Window.partitionBy("symbol")`` sorts all of a symbol's rows in a single task, and one symbol can
hold a third of the data. These operators split each key's rows into blocks that are processed in
parallel, passing only boundary rows or partial aggregates between blocks.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    explode,
    lag,
    lead,
    lit,
    max_by,
    sequence,
    try_divide,
    unix_micros,
)

from tickwright.functions.clock import DAY, ZERO, floor_div, to_micros

_BLOCK_COL = "_block"
_CARRIED_COL = "_carried"
_MICROS_COL = "_micros"


def with_bounded_window(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    *,
    behind: timedelta = ZERO,
    ahead: timedelta = ZERO,
    block: timedelta = DAY,
) -> DataFrame:
    """Add window columns with a maximum lookback of ``behind`` and lookahead of ``ahead``.

    ``build_columns`` receives the key's window, ordered by epoch microseconds. Rows near a block
    boundary are replicated to neighbouring blocks, so one shuffle is enough. Rows with a null
    ``time_col`` are dropped.
    """
    epoch_micros = col(_MICROS_COL)
    block_micros = to_micros(block)
    target_blocks = sequence(
        floor_div(epoch_micros - to_micros(ahead), block_micros),
        floor_div(epoch_micros + to_micros(behind), block_micros),
    )
    return (
        df.withColumn(_MICROS_COL, unix_micros(time_col))
        .withColumn(_BLOCK_COL, explode(target_blocks))
        .withColumns(
            dict(
                build_columns(
                    Window.partitionBy(*keys, _BLOCK_COL).orderBy(_MICROS_COL)
                )
            )
        )
        .filter(col(_BLOCK_COL) == floor_div(epoch_micros, block_micros))
        .drop(_BLOCK_COL, _MICROS_COL)
    )


def trailing_frame(window: WindowSpec, span: timedelta) -> WindowSpec:
    """Return the frame ``[time - span, time)`` for a window from :func:`with_bounded_window`."""
    return window.rangeBetween(-to_micros(span), -1)


def long_trailing_mean(value: Column, window: WindowSpec, span: timedelta) -> Column:
    """Compute the mean over :func:`trailing_frame` for long spans of similar-magnitude values.

    Spark re-aggregates a sliding frame for every row. Subtracting two running sums makes the cost
    independent of the span, but the result inherits their rounding error.
    """
    preceding_frame = window.rangeBetween(Window.unboundedPreceding, -1)
    expired_frame = window.rangeBetween(Window.unboundedPreceding, -to_micros(span) - 1)
    total = F.sum(value).over(preceding_frame) - coalesce(
        F.sum(value).over(expired_frame), lit(0.0)
    )
    return try_divide(
        total, F.count(value).over(preceding_frame) - F.count(value).over(expired_frame)
    )


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    block: Column,
    also: Sequence[str] = (),
) -> DataFrame:
    """Add ``previous_<column>`` from the key's previous row, regardless of the gap between them.

    Lags ``order_col``, which must be unique within a key, and the columns in ``also``. ``block``
    must be non-decreasing in ``order_col``. Only the last row of each block enters the key's
    cross-block window.
    """
    blocked = df.withColumn(_BLOCK_COL, block)
    carry_rows = (
        blocked.groupBy(*keys, _BLOCK_COL)
        .agg(
            F.max(order_col).alias(order_col),
            *(max_by(name, order_col).alias(name) for name in also),
        )
        .withColumn(
            _BLOCK_COL,
            lead(_BLOCK_COL).over(Window.partitionBy(*keys).orderBy(_BLOCK_COL)),
        )
        .filter(col(_BLOCK_COL).isNotNull())
    )
    block_window = Window.partitionBy(*keys, _BLOCK_COL).orderBy(order_col)
    lag_columns = {
        f"previous_{name}": lag(name).over(block_window) for name in (order_col, *also)
    }
    return _apply_window_with_overlap(blocked, carry_rows, lag_columns)


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    block: Column,
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add a running total of each measure per key, including the current row and its ties.

    ``order_col`` must not be null, and ``block`` must be non-decreasing in it. Only one row of
    subtotals per block enters the key's cross-block window.
    """
    blocked = df.withColumns({_BLOCK_COL: block, **measures})
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy(_BLOCK_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_rows = (
        blocked.groupBy(*keys, _BLOCK_COL)
        .agg(*(F.sum(name).alias(name) for name in measures))
        .withColumns({name: F.sum(name).over(preceding_blocks) for name in measures})
    )
    block_window = Window.partitionBy(*keys, _BLOCK_COL).orderBy(
        asc_nulls_first(order_col)
    )
    return _apply_window_with_overlap(
        blocked, carry_rows, {name: F.sum(name).over(block_window) for name in measures}
    )


def _apply_window_with_overlap(
    blocked: DataFrame, carry_rows: DataFrame, columns: dict[str, Column]
) -> DataFrame:
    """Compute window columns with each block's carry-over row included, then drop those rows."""
    return (
        blocked.unionByName(
            carry_rows.withColumn(_CARRIED_COL, lit(True)), allowMissingColumns=True
        )
        .withColumns(columns)
        .filter(col(_CARRIED_COL).isNull())
        .drop(_BLOCK_COL, _CARRIED_COL)
    )


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    count: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``count`` rows per key by ``order_by``, numbered from 1 in ``rank_col``.

    For counts up to 1000 Spark also applies the limit before the shuffle, so each task shuffles
    at most ``count`` rows for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= count)
