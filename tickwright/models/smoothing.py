"""Exponentially weighted moving average (EWMA) volume baseline."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    lit,
    min_by,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
)

from tickwright.functions.clock import DAY, MINUTE, period_index
from tickwright.operators.bars import BAR_KEY

# Maximum base-10 exponent for scaling terms within a block, well below double overflow.
_MAX_SCALE_DIGITS = 260


def compute_ewma_baseline(volumes: DataFrame, weight: float = 1 / 3) -> DataFrame:
    """Return each bar with the EWMA of earlier volumes, using smoothing factor ``weight``.

    The level starts at the symbol's first volume and is not reset at gaps. The recurrence is
    linear, so it can be parallelized. With ``d = 1 - weight``, the level after bar ``i`` of a
    block is ``d**i * (entry + sum(weight * volume[j] / d**j for j <= i))``, a cumulative sum.
    Blocks are summed in parallel, and a sequential pass over one row per block then computes each
    block's starting level, ``entry``.
    """
    if not 0 < weight < 1:
        raise ValueError(f"weight must lie strictly between 0 and 1, not {weight}")
    decay = 1 - weight
    block_width = min(DAY, int(_MAX_SCALE_DIGITS / -math.log10(decay)) * MINUTE)
    block_window = Window.partitionBy("symbol", "block").orderBy("window_start")
    preceding = block_window.rowsBetween(Window.unboundedPreceding, -1)
    terms = (
        volumes.withColumn("block", period_index("window_start", block_width))
        # Otherwise the join below infers this filter on one side only and scans the bars twice.
        .filter(col("block").isNotNull())
        .withColumn("position", row_number().over(block_window))
        .withColumn("term", weight * col("total_volume") / F.pow(decay, "position"))
    )
    level = F.pow(decay, col("position") - 1) * (col("entry") + col("earlier_terms"))
    has_history = (col("block_number") > 0) | (col("position") > 1)
    summed = terms.withColumn(
        "earlier_terms", coalesce(F.sum("term").over(preceding), lit(0.0))
    )
    return summed.join(
        _compute_block_start_levels(terms, decay), ["symbol", "block"]
    ).select(
        *BAR_KEY, "total_volume", when(has_history, level).alias("baseline_volume")
    )


def _compute_block_start_levels(terms: DataFrame, decay: float) -> DataFrame:
    """Compute each block's starting EWMA level and its index within the symbol."""
    summary = struct(
        "block",
        F.pow(decay, count("*")).alias("decay"),
        F.sum("term").alias("terms"),
        min_by("total_volume", "position").cast("double").alias("first_volume"),
    )

    def append_end_level(levels: Column, block: Column) -> Column:
        return array_append(
            levels, block["decay"] * (element_at(levels, -1) + block["terms"])
        )

    levels = aggregate(
        "blocks", array(col("blocks")[0]["first_volume"]), append_end_level
    )
    return (
        terms.groupBy("symbol", "block")
        .agg(summary.alias("summary"))
        .groupBy("symbol")
        .agg(sort_array(collect_list("summary")).alias("blocks"))
        .select("symbol", col("blocks.block").alias("block"), levels.alias("entry"))
        .select("symbol", posexplode(arrays_zip("block", "entry")))
        .select("symbol", col("pos").alias("block_number"), "col.*")
    )
