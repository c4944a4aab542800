"""Tiled pairwise comparison of symbols, in the style of block matrix multiplication.

A self-join on the minute would produce and shuffle one row per symbol pair per minute. Instead,
symbols are partitioned into tiles that fit in memory. Each task compares two tiles with vectorized
operations and emits only the pairs needed for the result.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, greatest, least, lit, sequence

from tickwright.functions.clock import floor_div

_MAX_TASKS_PER_CORE = 16


def choose_tile_count(spark: SparkSession, min_tiles: float) -> int:
    """Return at least ``min_tiles``, increased if needed so that tile pairs occupy every core."""
    return max(
        math.ceil(min_tiles), math.isqrt(2 * spark.sparkContext.defaultParallelism - 1)
    )


def replicate_to_tile_pairs(
    df: DataFrame, num_tiles: int, paired_tiles: Column | None = None
) -> DataFrame:
    """Replicate each row to every ``tile_pair`` that includes its ``tile``.

    If given, ``paired_tiles`` restricts which tiles the row's tile is paired with. ``is_left`` and
    ``is_right`` indicate the row's side of the pair; both are true when a tile is paired with
    itself. Tile pairs are distributed evenly across partitions.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        num_tiles * (num_tiles + 1) // 2,
        max(num_tiles, _MAX_TASKS_PER_CORE * num_cores),
    )
    all_tiles = sequence(lit(0), lit(num_tiles - 1))
    tile = col("tile")
    other_tile = col("other_tile")
    left_tile = least(tile, other_tile)
    right_tile = greatest(tile, other_tile)
    pair_id = floor_div(right_tile * (right_tile + 1), 2) + left_tile
    return (
        df.withColumn(
            "other_tile", explode(all_tiles if paired_tiles is None else paired_tiles)
        )
        .withColumn("tile_pair", pair_id.cast("int"))
        .withColumns({"is_left": tile <= other_tile, "is_right": tile >= other_tile})
        .drop("tile", "other_tile")
        .repartitionById(num_partitions, "tile_pair")
    )
