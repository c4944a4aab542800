"""Separating how much a symbol trades from when the market trades.

The model is ``ln(volume) = symbol effect + minute-of-day effect``, by least squares. Given the
minute effects, a symbol's effect is just its mean residual. Substituting that leaves one linear
equation per minute of the day, at most 1,440 however many symbols there are. The cluster sums up
those equations and they are solved directly, with no iteration and no convergence to wait for.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    exp,
    lit,
    ln,
    struct,
)

from tickwright.functions.clock import DAY, MINUTE, utc_minute_of_day
from tickwright.operators.bars import BAR_KEY
from tickwright.operators.joins import join_lookup
from tickwright.sources.scratch import materialize

_MINUTES_PER_DAY = DAY // MINUTE
# Directions that the data does not determine have singular values below this, relatively.
_RANK_TOLERANCE = 1e-12


def estimate_expected_volumes(volumes: DataFrame) -> DataFrame:
    """Each bar of positive volume, with the volume expected of its symbol at that time of day."""
    bars = volumes.where(col("total_volume") > 0).withColumn(
        "minute", utc_minute_of_day("window_start")
    )
    cell = struct(
        "minute", count("*").alias("bars"), F.sum(ln("total_volume")).alias("logs")
    )
    symbols = materialize(
        bars.groupBy("symbol", "minute")
        .agg(cell.alias("cell"))
        .groupBy("symbol")
        .agg(collect_list("cell").alias("cells")),
        "cells",
    )
    minute_effects = lit(_fit_minute_effects(symbols))
    residuals = aggregate(
        "cells",
        lit(0.0),
        lambda total, cell: total
        + cell["logs"]
        - cell["bars"] * minute_effects[cell["minute"]],
    )
    bar_count = aggregate("cells.bars", lit(0.0), lambda total, bars: total + bars)
    sizes = symbols.select("symbol", (residuals / bar_count).alias("symbol_effect"))
    expected = exp(col("symbol_effect") + minute_effects[col("minute")])
    return join_lookup(bars, sizes, ["symbol"]).select(
        *BAR_KEY, "total_volume", expected.alias("expected_volume")
    )


def _fit_minute_effects(symbols: DataFrame) -> np.ndarray:
    """The least-squares effect of each minute of the day, up to a constant that symbols absorb."""
    entries = (
        symbols.select("cells.minute", "cells.bars", "cells.logs")
        .mapInPandas(_accumulate_normal_equations, "row int, column int, value double")
        .groupBy("row", "column")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    equations = np.zeros((_MINUTES_PER_DAY, _MINUTES_PER_DAY + 1))
    equations[entries["row"].to_numpy(), entries["column"].to_numpy()] = entries[
        "value"
    ].to_numpy()
    used = np.flatnonzero(equations.diagonal())
    effects = np.zeros(_MINUTES_PER_DAY)
    effects[used], *_ = np.linalg.lstsq(
        equations[np.ix_(used, used)], equations[used, -1], rcond=_RANK_TOLERANCE
    )
    return effects


def _accumulate_normal_equations(
    frames: Iterable[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    """One task's share of the equations; the last column is their right-hand side."""
    equations = np.zeros((_MINUTES_PER_DAY, _MINUTES_PER_DAY + 1))
    for frame in frames:
        symbol = np.repeat(np.arange(len(frame)), frame["minute"].map(len))
        used, minute = np.unique(
            np.concatenate(frame["minute"].tolist()), return_inverse=True
        )
        bars, logs = np.zeros((2, len(frame), len(used)))
        bars[symbol, minute] = np.concatenate(frame["bars"].tolist())
        logs[symbol, minute] = np.concatenate(frame["logs"].tolist())
        shares = bars / bars.sum(axis=1, keepdims=True)
        equations[np.ix_(used, used)] += np.diag(bars.sum(axis=0)) - shares.T @ bars
        equations[used, -1] += logs.sum(axis=0) - shares.T @ logs.sum(axis=1)
    row, column = np.nonzero(equations)
    yield pd.DataFrame({"row": row, "column": column, "value": equations[row, column]})
