"""Per-symbol baseline volume, computed by iterative outlier removal (sigma clipping).

Clipping can take dozens of iterations, but each needs only the symbol's totals and most extreme
volumes. One pass over the bars aggregates these into a row of bounded size, and as many iterations
as possible run on that row. A symbol that exhausts its extremes before converging gets another pass
with its current bounds. Clipping uses integer arithmetic, so a volume exactly on a bound is kept.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    shiftright,
    sort_array,
)

from tickwright.operators.ordered import top_n_per_key
from tickwright.sources.scratch import materialize

_CLIP_RESULT_SCHEMA = {
    "symbol": "string",
    "bar_count": "long",
    "kept_bars": "long",
    "baseline_volume": "double",
    "volume_stddev": "double",
    "lowest": "long",
    "highest": "long",
    "is_settled": "boolean",
}


def compute_sigma_clipped_baseline(
    volumes: DataFrame, deviations: int = 3, extremes: int = 1000
) -> DataFrame:
    """Return each symbol's volume mean and standard deviation, clipped at ``deviations`` sigma.

    ``extremes`` is the number of volumes collected per tail in each pass; it affects only the cost.
    """
    schema = ", ".join(f"{name} {dtype}" for name, dtype in _CLIP_RESULT_SCHEMA.items())
    clip = partial(_clip_symbols, deviations=deviations)
    volumes = materialize(volumes.select("symbol", "total_volume"), "volumes")
    remaining = volumes.withColumn("bar_count", lit(None).cast("long"))
    converged_dfs = []
    while True:
        results = materialize(
            _summarize_volumes(remaining, extremes).mapInPandas(clip, schema), "clipped"
        )
        converged_dfs.append(results.where("is_settled"))
        unconverged = results.where(~col("is_settled"))
        if unconverged.isEmpty():
            return reduce(DataFrame.unionByName, converged_dfs).drop(
                "lowest", "highest", "is_settled"
            )
        remaining = volumes.join(unconverged, "symbol").where(
            col("total_volume").between(col("lowest"), col("highest"))
        )


def _summarize_volumes(volumes: DataFrame, extremes: int) -> DataFrame:
    """Aggregate each symbol's exact totals and smallest and largest volumes, most extreme last."""
    volume = col("total_volume")
    decimal_volume = volume.cast("decimal(19, 0)")

    def aggregate_tail(name: str, is_upper: bool) -> DataFrame:
        order = volume.desc() if is_upper else volume.asc()
        return (
            top_n_per_key(volumes, ["symbol"], [order], extremes, "rank")
            .groupBy("symbol")
            .agg(sort_array(collect_list(volume), asc=is_upper).alias(name))
        )

    totals = volumes.groupBy("symbol").agg(
        coalesce(F.max("bar_count"), F.count("*")).alias("bar_count"),
        F.count("*").alias("bars_left"),
        F.sum(decimal_volume).alias("total"),
        # Split one factor into 32-bit halves, as full squares could overflow Spark's decimal type.
        F.sum(decimal_volume * shiftright(volume, 32)).alias("upper_squares"),
        F.sum(decimal_volume * volume.bitwiseAND(2**32 - 1)).alias("lower_squares"),
    )
    return totals.join(aggregate_tail("smallest", False), "symbol").join(
        aggregate_tail("largest", True), "symbol"
    )


def _clip_symbols(
    frames: Iterable[pd.DataFrame], deviations: int
) -> Iterator[pd.DataFrame]:
    for frame in frames:
        results = [
            _sigma_clip(summary, deviations)
            for summary in frame.itertuples(index=False)
        ]
        yield pd.DataFrame(results, columns=list(_CLIP_RESULT_SCHEMA))


def _sigma_clip(summary: tuple, deviations: int) -> tuple:
    """Clip until an iteration removes nothing or either tail's collected volumes are exhausted."""
    count = int(summary.bars_left)
    total = int(summary.total)
    sum_squares = (int(summary.upper_squares) << 32) + int(summary.lower_squares)
    smallest = summary.smallest.tolist()
    largest = summary.largest.tolist()
    while True:
        scaled_variance = count * sum_squares - total * total
        scaled_margin = math.isqrt(deviations * deviations * scaled_variance)
        lower_bound = max(smallest[-1], -((scaled_margin - total) // count))
        upper_bound = min(largest[-1], (total + scaled_margin) // count)
        outliers = []
        while smallest and smallest[-1] < lower_bound:
            outliers.append(smallest.pop())
        while largest and largest[-1] > upper_bound:
            outliers.append(largest.pop())
        if not (outliers and smallest and largest):
            moments = (count, total / count, math.sqrt(scaled_variance) / count)
            return (
                summary.symbol,
                summary.bar_count,
                *moments,
                lower_bound,
                upper_bound,
                not outliers,
            )
        count -= len(outliers)
        total -= sum(outliers)
        sum_squares -= sum(volume * volume for volume in outliers)
