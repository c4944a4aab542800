"""Detect skewed symbols and route them to a separate query plan."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from tickwright.functions.clock import DAY, period_index

Transform = Callable[[DataFrame], DataFrame]

MAX_BLOCK_ROWS = 100_000
_MAX_TRACKED_SYMBOLS = 1000


@dataclass(frozen=True)
class SymbolSkew:
    """Symbols that exceed the row limit in at least one time block.

    If there are more than 1,000 of them, every symbol is treated as skewed.
    """

    symbols: list[str | None]

    @classmethod
    def among(cls, block_counts: DataFrame, limit: int = MAX_BLOCK_ROWS) -> Self:
        """Detect skewed symbols from a DataFrame with one (``symbol``, ``count``) row per block."""
        skewed_symbols = (
            block_counts.filter(col("count") > limit).select("symbol").distinct()
        )
        return cls(
            [row.symbol for row in skewed_symbols.take(_MAX_TRACKED_SYMBOLS + 1)]
        )

    def choose(
        self, df: DataFrame, default_transform: Transform, skew_transform: Transform
    ) -> DataFrame:
        """Route each symbol to one of two equivalent transforms.

        Partitioning by time cannot split rows with the same timestamp, so skewed symbols use
        ``skew_transform``, which pre-aggregates and joins back. That costs several shuffles, so
        all other symbols use ``default_transform``.
        """
        if not self.symbols:
            return default_transform(df)
        if len(self.symbols) > _MAX_TRACKED_SYMBOLS:
            return skew_transform(df)
        non_null_symbols = [symbol for symbol in self.symbols if symbol is not None]
        symbol = col("symbol")
        is_skewed = when(symbol.isNull(), None in self.symbols).otherwise(
            symbol.isin(non_null_symbols)
        )
        return default_transform(df.filter(~is_skewed)).unionByName(
            skew_transform(df.filter(is_skewed))
        )


def route_by_skew(
    df: DataFrame,
    block: Column,
    default_transform: Transform,
    skew_transform: Transform,
    limit: int = MAX_BLOCK_ROWS,
) -> DataFrame:
    """Find blocks over ``limit`` rows in one narrow scan, then apply :meth:`SymbolSkew.choose`."""
    skew = SymbolSkew.among(df.groupBy("symbol", block).count(), limit)
    return skew.choose(df, default_transform, skew_transform)


def get_latest_start_and_skew(
    bars: DataFrame, limit: int = MAX_BLOCK_ROWS
) -> tuple[Column, SymbolSkew]:
    """Return the latest ``window_start`` as a literal and the skewed symbols, in one scan.

    A symbol is skewed if it has more than ``limit`` rows on any day.
    """
    daily_stats = bars.groupBy("symbol", period_index("window_start", DAY)).agg(
        (count("*") > limit).alias("is_crowded"), F.max("window_start").alias("newest")
    )
    summary_rows = (
        daily_stats.groupBy(
            "is_crowded", when(col("is_crowded"), col("symbol")).alias("symbol")
        )
        .agg(unix_micros(F.max("newest")).alias("newest"))
        .orderBy(desc("newest"))
        .take(_MAX_TRACKED_SYMBOLS + 2)
    )
    latest_start = timestamp_micros(
        lit(summary_rows[0].newest if summary_rows else None).cast("long")
    )
    return latest_start, SymbolSkew(
        [row.symbol for row in summary_rows if row.is_crowded]
    )
