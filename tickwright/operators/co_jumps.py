"""Find symbols whose prices tend to jump in the same minutes.

Shared minutes are counted per tile pair (see :mod:`tickwright.operators.tiles`), and only linked
pairs are emitted as rows. Prefix filtering (Bayardo, Ma and Srikant, 2007) prevents a market-wide
jump from causing an all-pairs comparison. A symbol that needs ``k`` shared minutes for any match
can prune its ``k - 1`` most frequent minutes from candidate generation, because every true match
also shares one of the remaining minutes. Pruned minutes are then checked for the candidate pairs
that can still qualify, so the result is exact.

Tiles group symbols with similar jump counts and first jump times. A symbol is replicated only to
tiles whose jump count range and time range allow a link with it.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    pmod,
    sequence,
    sha2,
    sort_array,
    unhex,
    unix_micros,
    when,
    xxhash64,
)

from tickwright.functions.clock import DAY, floor_div, to_micros
from tickwright.operators.alerts import PRICE_JUMP
from tickwright.operators.bars import BAR_KEY
from tickwright.operators.components import connected_components
from tickwright.operators.joins import null_safe_join
from tickwright.operators.tiles import replicate_to_tile_pairs, choose_tile_count
from tickwright.sources.scratch import materialize

JUMPS_PER_TILE = 1_000_000

_WEEK_MICROS = to_micros(7 * DAY)
_LINK_SCHEMA = "one string, other string, shared_minutes long, either_minutes long"
# Approximate number of co-occurrences (two symbols in one minute) a task holds in memory at once.
_COOCCURRENCES_PER_BATCH = 250_000


@dataclass(frozen=True)
class LinkRule:
    """Thresholds for linking two symbols.

    The symbols must share at least ``min_shared`` jump minutes, and the Jaccard similarity of
    their jump minutes must be at least ``1 / one_in``.
    """

    min_shared: int = 2
    one_in: int = 10

    def is_met(self, shared: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        """Return whether ``shared`` minutes link a pair whose jump counts sum to ``size_sum``."""
        return (shared >= self.min_shared) & (shared * self.one_in >= size_sum - shared)

    def fewest_shared(self, jump_counts: np.ndarray) -> np.ndarray:
        """Return the minimum number of shared minutes any link requires, for each jump count."""
        return np.maximum(self.min_shared, -(-jump_counts // self.one_in))


DEFAULT_LINK_RULE = LinkRule()


def collect_jump_minutes(alerts: DataFrame) -> DataFrame:
    """Collect each symbol's price-jump alert ``minutes`` as a sorted array of epoch microseconds.

    Alerts are deduplicated first, so the time range bounds the array size regardless of how many
    alerts a symbol has.
    """
    return (
        alerts.filter((col("alert_type") == PRICE_JUMP) & col("symbol").isNotNull())
        .select(*BAR_KEY)
        .distinct()
        .groupBy("symbol")
        .agg(sort_array(collect_list(unix_micros("window_start"))).alias("minutes"))
    )


def find_linked_pairs(
    jumps: DataFrame,
    rule: LinkRule = DEFAULT_LINK_RULE,
    jumps_per_tile: int = JUMPS_PER_TILE,
) -> DataFrame:
    """Return all symbol pairs that satisfy ``rule``, with the Jaccard similarity as ``overlap``."""
    links = _compute_links(materialize(jumps, "jumps"), rule, jumps_per_tile)
    return links.select(
        least("one", "other").alias("symbol_a"),
        greatest("one", "other").alias("symbol_b"),
        "shared_minutes",
        "either_minutes",
        (col("shared_minutes") / col("either_minutes")).alias("overlap"),
    )


def find_linked_groups(
    jumps: DataFrame,
    rule: LinkRule = DEFAULT_LINK_RULE,
    jumps_per_tile: int = JUMPS_PER_TILE,
) -> DataFrame:
    """Return each symbol with the minimum symbol and the size of its connected component.

    Linkable symbols with identical jump minutes are all linked to each other and have the same
    links to other symbols, so only one representative, their ``node``, is searched.
    """
    symbol = col("symbol")
    can_link = F.size("minutes") >= rule.min_shared
    hashed = jumps.withColumn("digest", unhex(sha2(col("minutes").cast("string"), 256)))
    representatives = hashed.groupBy("digest").agg(
        F.min(when(can_link, symbol)).alias("node")
    )
    symbols = materialize(
        null_safe_join(hashed, representatives, ["digest"]).withColumn(
            "node", coalesce("node", symbol)
        ),
        "jumps",
    )
    links = _compute_links(symbols.filter(symbol == col("node")), rule, jumps_per_tile)
    components = connected_components(links.select("one", "other"))
    members = symbols.join(components, "node", "left").select(
        symbol, coalesce("component", "node").alias("component")
    )
    groups = members.groupBy("component").agg(
        F.min(symbol).alias("group_symbol"), count("*").alias("group_size")
    )
    return null_safe_join(members, groups, ["component"]).drop("component")


def assign_tile_pairs(
    jumps: DataFrame, rule: LinkRule, jumps_per_tile: int
) -> DataFrame:
    """Replicate each symbol to every pairing of its own tile with a tile that may contain a match.

    Symbols are bucketed by log2 of their jump count and the week of their first jump, so the bucket
    table grows only with the time range. The sorted buckets are then split into tiles by
    cumulative jump count.
    """
    size = F.size("minutes")
    first_jump = get("minutes", 0)
    last_jump = element_at("minutes", -1)
    bucketed = jumps.withColumns(
        {"scale": floor(log2(size)), "week": floor_div(first_jump, _WEEK_MICROS)}
    )
    bound_aggs = F.min(size), F.max(size), F.min(first_jump), F.max(last_jump)
    bucket_rows = sorted(
        bucketed.groupBy("scale", "week").agg(F.sum(size), *bound_aggs).collect()
    )
    buckets = np.array(bucket_rows, np.int64).reshape(-1, 7)
    ends = buckets[:, 2].cumsum()
    starts = ends - buckets[:, 2]
    total_jumps = int(ends.max(initial=0))
    num_tiles = choose_tile_count(jumps.sparkSession, total_jumps / jumps_per_tile)
    tile_size = total_jumps // num_tiles + 1

    def is_candidate_tile(tile: Column) -> Column:
        min_size, max_size, earliest, latest = (
            get(bound, tile) for bound in tile_bounds
        )
        sizes_compatible = (min_size <= size * rule.one_in) & (
            size <= max_size * rule.one_in
        )
        return sizes_compatible & (earliest <= last_jump) & (first_jump <= latest)

    buckets_by_tile = [
        buckets[(starts < offset + tile_size) & (ends > offset)]
        for offset in range(0, total_jumps, tile_size)
    ]
    tile_bounds = [
        lit(
            np.array(
                [agg_fn(tile_buckets[:, column]) for tile_buckets in buckets_by_tile],
                np.int64,
            )
        )
        for column, agg_fn in enumerate([np.min, np.max, np.min, np.max], start=3)
    ]
    bucket_offsets = pa.table(
        [*buckets.T[:3], starts], names=["scale", "week", "jumps", "start"]
    )
    position = col("start") + pmod(xxhash64("symbol"), col("jumps"))
    tiled = bucketed.join(
        broadcast(jumps.sparkSession.createDataFrame(bucket_offsets)), ["scale", "week"]
    )
    tiled = tiled.select(
        "symbol", "minutes", floor_div(position, tile_size).alias("tile")
    )
    return replicate_to_tile_pairs(
        tiled,
        num_tiles,
        F.filter(sequence(lit(0), lit(num_tiles - 1)), is_candidate_tile),
    )


def _compute_links(jumps: DataFrame, rule: LinkRule, jumps_per_tile: int) -> DataFrame:
    def find_tile_pair_links(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches)
        left, right = (
            _Tile(rows.filter(rows[side])) for side in ("is_left", "is_right")
        )
        is_self_join = left.symbols.equals(right.symbols)
        for left_idx, right_idx, shared in _search_tile_pair(left, right, rule):
            union_sizes = left.sizes[left_idx] + right.sizes[right_idx] - shared
            links = pa.record_batch(
                [
                    left.symbols.take(left_idx),
                    right.symbols.take(right_idx),
                    shared,
                    union_sizes,
                ],
                names=["one", "other", "shared_minutes", "either_minutes"],
            )
            yield links.filter(left_idx < right_idx) if is_self_join else links

    linkable = jumps.filter(F.size("minutes") >= rule.min_shared).select(
        "symbol", "minutes"
    )
    tile_pairs = assign_tile_pairs(linkable, rule, jumps_per_tile).groupBy("tile_pair")
    return tile_pairs.applyInArrow(find_tile_pair_links, _LINK_SCHEMA)


class _Tile:
    """A tile's symbols and jump counts, with flat arrays of each jump's minute and symbol index."""

    def __init__(self, rows: pa.Table) -> None:
        minute_lists = rows["minutes"].combine_chunks()
        self.symbols = rows["symbol"].combine_chunks()
        self.sizes = minute_lists.value_lengths().to_numpy().astype(np.int64)
        self.minute = minute_lists.flatten().to_numpy()
        self.owner = np.repeat(np.arange(len(rows)), self.sizes)

    def per_symbol(self, values: np.ndarray) -> np.ndarray:
        """Sum per-jump values by symbol."""
        return np.bincount(self.owner, values, len(self.sizes)).astype(np.int64)


def _search_tile_pair(
    left: _Tile, right: _Tile, rule: LinkRule
) -> Iterator[np.ndarray]:
    """Yield the links between two tiles in batches.

    Each batch has three rows: left symbol indices, right symbol indices and shared minute counts.
    """
    minute_order = np.argsort(right.minute, kind="stable")
    stride = max(len(right.sizes), 1)
    minutes = right.minute[minute_order]
    postings = right.owner[minute_order]
    # Each left jump matches a slice of ``postings``. The slice's offset also identifies its minute.
    match_offsets = np.searchsorted(minutes, left.minute)
    match_counts = np.searchsorted(minutes, left.minute, side="right") - match_offsets
    right_keys = np.searchsorted(minutes, minutes) * stride + postings

    is_pruned = _prunable_jump_mask(left, match_counts, rule)
    pruned_counts = left.per_symbol(is_pruned)
    pruned_minutes = match_offsets[is_pruned]
    pruned_offsets = np.cumsum(pruned_counts) - pruned_counts
    scan_counts = np.where(is_pruned, 0, match_counts)
    batch_ids = (np.cumsum(left.per_symbol(scan_counts)) // _COOCCURRENCES_PER_BATCH)[
        left.owner
    ]

    for jump_idx in np.split(
        np.arange(len(batch_ids)), np.flatnonzero(np.diff(batch_ids)) + 1
    ):
        cooccurrences = np.repeat(left.owner[jump_idx] * stride, scan_counts[jump_idx])
        cooccurrences += postings[
            _concat_ranges(match_offsets[jump_idx], scan_counts[jump_idx])
        ]
        pair_keys, shared = np.unique(cooccurrences, return_counts=True)
        left_idx, right_idx = np.divmod(pair_keys, stride)
        is_candidate = rule.is_met(
            shared + pruned_counts[left_idx],
            left.sizes[left_idx] + right.sizes[right_idx],
        )
        left_idx = left_idx[is_candidate]
        right_idx = right_idx[is_candidate]
        shared = shared[is_candidate]

        pair_idx = np.repeat(np.arange(len(left_idx)), pruned_counts[left_idx])
        probe_keys = (
            pruned_minutes[
                _concat_ranges(pruned_offsets[left_idx], pruned_counts[left_idx])
            ]
            * stride
            + right_idx[pair_idx]
        )
        is_shared = (
            right_keys.take(np.searchsorted(right_keys, probe_keys), mode="clip")
            == probe_keys
        )
        shared += np.bincount(pair_idx[is_shared], minlength=len(left_idx))
        is_link = rule.is_met(shared, left.sizes[left_idx] + right.sizes[right_idx])
        yield np.stack([left_idx, right_idx, shared])[:, is_link]


def _prunable_jump_mask(
    tile: _Tile, match_counts: np.ndarray, rule: LinkRule
) -> np.ndarray:
    """Flag jumps outside their symbol's prefix that have more matches than the entire prefix."""
    rank = np.empty_like(match_counts)
    rank[np.lexsort((-match_counts, tile.owner))] = _concat_ranges(
        np.ones_like(tile.sizes), tile.sizes
    )
    in_prefix = rank >= rule.fewest_shared(tile.sizes)[tile.owner]
    return ~in_prefix & (
        match_counts > tile.per_symbol(match_counts * in_prefix)[tile.owner]
    )


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )
