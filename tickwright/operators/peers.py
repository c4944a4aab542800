"""Exact top-N correlated peers per symbol, computed without shuffling a row per symbol pair.

Every pair is a candidate, so the computation is quadratic in the number of symbols and is split
into tiles (see :mod:`tickwright.operators.tiles`). Each task accumulates running sums over two
tiles' returns, one day at a time, and emits only each symbol's top peers. Task memory depends on
the tile size, not on the number of symbols or the length of the history.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    collect_list,
    desc,
    lit,
    pmod,
    size,
    struct,
    xxhash64,
)

from tickwright.functions.clock import DAY, period_index, utc_minute_of_day
from tickwright.operators.ordered import top_n_per_key
from tickwright.operators.tiles import replicate_to_tile_pairs, choose_tile_count
from tickwright.sources.scratch import materialize

_CANDIDATE_SCHEMA = (
    "symbol string, peer string, shared_minutes long, correlation double, score double"
)

# Correlations equal to this many decimals are tied; smaller differences are rounding error.
_SCORE_DECIMALS = 12
# A series is treated as constant if its variance is at most this fraction of its mean square.
_RELATIVE_VARIANCE_TOLERANCE = 1e-12
_SYMBOLS_PER_BATCH = 128


def find_correlated_peers(
    returns: DataFrame, count: int = 3, min_shared: int = 30, tile_symbols: int = 2048
) -> DataFrame:
    """Return each symbol's top ``count`` peers by Pearson correlation over their shared minutes.

    A pair needs at least ``min_shared`` shared minutes, and neither symbol's ``log_return`` may be
    constant over them.
    """
    packed_returns = materialize(_pack_returns_by_day(returns, min_shared), "returns")
    num_symbols = packed_returns.agg(approx_count_distinct("symbol")).first()[0]
    num_tiles = choose_tile_count(returns.sparkSession, num_symbols / tile_symbols)
    candidates = (
        replicate_to_tile_pairs(
            packed_returns.withColumn("tile", pmod(xxhash64("symbol"), lit(num_tiles))),
            num_tiles,
        )
        .sortWithinPartitions("tile_pair", "day")
        .mapInArrow(
            partial(_top_peers_per_tile_pair, count=count, min_shared=min_shared),
            _CANDIDATE_SCHEMA,
        )
    )
    return top_n_per_key(
        candidates, ["symbol"], [desc("score"), "peer"], count, "peer_rank"
    ).select("symbol", "peer_rank", "peer", "shared_minutes", "correlation")


def _pack_returns_by_day(returns: DataFrame, min_returns: int) -> DataFrame:
    """Collect returns into arrays of at most 1,440 values, one row per symbol and day.

    Symbols with fewer than ``min_returns`` returns in total cannot qualify and are dropped.
    """
    point = struct(
        utc_minute_of_day("window_start").cast("short").alias("minute"), "log_return"
    )
    return (
        returns.groupBy("symbol", period_index("window_start", DAY).alias("day"))
        .agg(collect_list(point).alias("points"))
        .withColumn(
            "return_count", F.sum(size("points")).over(Window.partitionBy("symbol"))
        )
        .filter(col("return_count") >= min_returns)
        .select(
            "symbol",
            "day",
            col("points.minute").alias("minutes"),
            col("points.log_return").alias("returns"),
        )
    )


def _top_peers_per_tile_pair(
    batches: Iterable[pa.RecordBatch], count: int, min_shared: int
) -> Iterator[pa.RecordBatch]:
    for pair_batches in _runs(batches, "tile_pair"):
        left, right, sums = _pairwise_sums(pair_batches)
        sides = [(left, right, sums)]
        if not left.equals(right):
            sides.append((right, left, sums.transpose(0, 2, 1)))
        for symbols, peers, side_sums in sides:
            for start in range(0, len(symbols), _SYMBOLS_PER_BATCH):
                chunk = slice(start, start + _SYMBOLS_PER_BATCH)
                correlation = _correlation(side_sums[:, chunk], min_shared)
                if len(sides) == 1:
                    np.fill_diagonal(correlation[:, chunk], np.nan)
                yield _select_top_peers(
                    symbols[chunk], peers, side_sums[0, chunk], correlation, count
                )


def _runs(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Group batches sorted by ``column`` into one iterator of batch slices per distinct value."""

    def split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        boundaries = np.flatnonzero(np.diff(batch[column].to_numpy())) + 1
        return (
            batch[start:end] for start, end in pairwise([0, *boundaries, len(batch)])
        )

    chunks = (chunk for batch in batches for chunk in split_batch(batch))
    return (
        group for _, group in groupby(chunks, lambda chunk: chunk[column][0].as_py())
    )


def _pairwise_sums(
    batches: Iterable[pa.RecordBatch],
) -> tuple[pa.Array, pa.Array, np.ndarray]:
    """Return both tiles' symbols and pairwise sums of 1, x, y, xx, yy, xy over shared minutes."""
    left = right = pa.array([], pa.string())
    sums = np.zeros((6, 0, 0))
    for day_batches in _runs(batches, "day"):
        batch = pa.concat_batches(list(day_batches))
        active_minutes = np.flatnonzero(np.bincount(batch["minutes"].flatten()))
        left, x, x_mask = _build_day_matrix(
            batch.filter(batch["is_left"]), left, active_minutes
        )
        right, y, y_mask = _build_day_matrix(
            batch.filter(batch["is_right"]), right, active_minutes
        )
        if sums.shape[1:] != (len(left), len(right)):
            pad_width = [
                (0, 0),
                (0, len(left) - sums.shape[1]),
                (0, len(right) - sums.shape[2]),
            ]
            sums = np.pad(sums, pad_width)
        factors = [
            (x_mask, y_mask),
            (x, y_mask),
            (x_mask, y),
            (x * x, y_mask),
            (x_mask, y * y),
            (x, y),
        ]
        for total, (left_factor, right_factor) in zip(sums, factors, strict=True):
            total += left_factor @ right_factor.T
    return left, right, sums


def _build_day_matrix(
    batch: pa.RecordBatch, known_symbols: pa.Array, minutes: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return all symbols seen so far, a day's symbol-by-minute returns and their presence mask."""
    symbols = pc.unique(
        pa.concat_arrays([known_symbols, batch["symbol"].cast(known_symbols.type)])
    )
    symbol_indices = pc.index_in(batch["symbol"], symbols).take(
        batch["minutes"].value_parent_indices()
    )
    indices = symbol_indices.to_numpy(), np.searchsorted(
        minutes, batch["minutes"].flatten()
    )
    values, mask = np.zeros((2, len(symbols), len(minutes)))
    values[indices], mask[indices] = batch["returns"].flatten(), 1.0
    return symbols, values, mask


def _correlation(sums: np.ndarray, min_shared: int) -> np.ndarray:
    """Compute Pearson correlation per pair; NaN for too few shared minutes or a constant series."""
    n, x, y, xx, yy, xy = sums
    x_scaled_var = n * xx - x * x
    y_scaled_var = n * yy - y * y
    is_valid = (
        (n >= min_shared)
        & (x_scaled_var > _RELATIVE_VARIANCE_TOLERANCE * n * xx)
        & (y_scaled_var > _RELATIVE_VARIANCE_TOLERANCE * n * yy)
    )
    denominator = np.sqrt(np.where(is_valid, x_scaled_var * y_scaled_var, np.nan))
    return np.clip((n * xy - x * y) / denominator, -1.0, 1.0)


def _select_top_peers(
    symbols: pa.Array,
    peers: pa.Array,
    shared_minutes: np.ndarray,
    correlation: np.ndarray,
    count: int,
) -> pa.RecordBatch:
    name_order = pc.sort_indices(peers).to_numpy()
    score = correlation.round(_SCORE_DECIMALS)
    top_indices = name_order[
        np.argsort(-score[:, name_order], axis=1, kind="stable")[:, :count]
    ]
    rows = np.repeat(np.arange(len(symbols)), top_indices.shape[1])
    cols = top_indices.ravel()
    candidates = {
        "symbol": symbols.take(rows),
        "peer": peers.take(cols),
        "shared_minutes": shared_minutes[rows, cols].astype(np.int64),
        "correlation": correlation[rows, cols],
        "score": score[rows, cols],
    }
    return pa.record_batch(candidates).filter(~np.isnan(candidates["score"]))
