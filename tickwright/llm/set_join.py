"""An exact set-similarity join that finds every set that is a near-duplicate of an earlier one.

Sets are grouped into posting lists by their rarest tokens, and :mod:`set_filters` prunes nearly all
pairs. Only the remaining candidates are verified against the full sets. One verified match resolves
a set, so the join runs in passes: each unresolved set checks its nearest candidate, then its
nearest 32, and so on, until it matches or runs out of candidates. This avoids enumerating all pairs
in a near-duplicate cluster.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, bool_or, col, explode, lit, struct
from pyspark.sql.pandas.types import from_arrow_schema

from tickwright.llm.arrays import (
    offsets_from_sizes,
    from_blobs,
    pack_by_key,
    split_batches,
)
from tickwright.llm.set_filters import (
    ENTRY_FIELDS,
    RARITY_BITS,
    Entries,
    get_counter_indices,
    build_prefix_entries,
    get_rarity_ranks,
    screen,
)
from tickwright.llm.tiling import group_by_address, assign_tiles
from tickwright.llm.words import mix64
from tickwright.operators.joins import broadcast_if_small
from tickwright.operators.ordered import top_n_per_key
from tickwright.sources.scratch import Workbench

ID_COLUMNS = ["major", "minor"]
MAX_LIST_ENTRIES = 32_768

_SHARD_ENTRIES = 50_000
_COUNTERS_PER_TASK = 2**13
_QUOTA_GROWTH = 32
_CANDIDATE_TYPE = pa.struct(
    {"major": pa.int64(), "minor": pa.int64(), "distance": pa.int64()}
)
_FILTER_RESULT_SCHEMA = pa.schema(
    {
        **{name: pa.from_numpy_dtype(dtype) for name, dtype in ENTRY_FIELDS.items()},
        "split": pa.bool_(),
        "candidates": pa.list_(_CANDIDATE_TYPE),
    }
)


def find_near_duplicate_ids(
    workbench: Workbench,
    sets: DataFrame,
    threshold: float,
    max_list_entries: int = MAX_LIST_ENTRIES,
) -> DataFrame:
    """Return the IDs of sets whose Jaccard similarity to an earlier set is at least ``threshold``.

    ``sets`` must be a materialized table. The long columns ``major`` and ``minor`` identify and
    order its rows, and ``tokens`` is a non-empty blob of distinct, well-mixed 64-bit hashes.
    Posting lists that may exceed ``max_list_entries`` are split across tasks, which does not affect
    the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie above 0 and at most at 1")
    exact_threshold = Fraction(threshold).limit_denominator(10_000)
    max_candidates = 1
    token_counts = _count_tokens(sets)
    shards = (
        int(int(token_counts.sum()) * (1 - exact_threshold) + sets.count())
        // _SHARD_ENTRIES
        + 1
    )

    postings = workbench.store(
        _generate_initial_candidates(
            sets, token_counts, exact_threshold, shards, max_list_entries
        ),
        "screened",
    )
    candidate_sets = workbench.store(
        _semi_join(workbench, sets, postings.select(*ID_COLUMNS)), "contested"
    )
    pass_results = all_results = workbench.store(
        _verify_candidates(postings, candidate_sets, exact_threshold, max_candidates),
        "verified",
    )
    while not (pending := pass_results.where(col("more") & ~col("matched"))).isEmpty():
        max_candidates *= _QUOTA_GROWTH
        entries = _get_pending_postings(
            workbench, postings, pending.select(*ID_COLUMNS)
        )
        postings = workbench.store(
            _generate_pending_candidates(
                entries, exact_threshold, max_candidates, shards, max_list_entries
            ),
            "screened",
        )
        pass_results = workbench.store(
            _verify_candidates(
                postings, candidate_sets, exact_threshold, max_candidates
            ),
            "verified",
        )
        all_results = all_results.union(pass_results)
    return all_results.where("matched").select(*ID_COLUMNS)


def _count_tokens(sets: DataFrame) -> np.ndarray:
    """Count the sets containing each token, using a fixed number of hashed counters.

    Collisions are safe: any token order shared by all tasks gives the exact result, and putting
    rare tokens first is only an optimization.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2**RARITY_BITS, np.int64)
        for batch in split_batches(batches, "tokens"):
            np.add.at(
                counts,
                get_counter_indices(from_blobs(batch["tokens"], np.uint64)[0]),
                1,
            )
        nonzero_idx = np.flatnonzero(counts).astype(np.int32)
        yield pack_by_key(
            nonzero_idx // _COUNTERS_PER_TASK,
            counters=nonzero_idx,
            counts=counts[nonzero_idx],
        )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(_COUNTERS_PER_TASK, np.int64)
        for batch in batches:
            counters = from_blobs(batch["counters"], np.int32)[0] % _COUNTERS_PER_TASK
            np.add.at(totals, counters, from_blobs(batch["counts"], np.int64)[0])
        yield pa.record_batch(
            {"address": batch["address"][:1], "totals": [totals.tobytes()]}
        )

    partial_counts = sets.select("tokens").mapInArrow(
        count_partition, "address long, counters binary, counts binary"
    )
    merged_counts = (
        partial_counts.groupBy("address")
        .applyInArrow(merge_counts, "address long, totals binary")
        .toArrow()
    )
    totals = np.zeros(2**RARITY_BITS, np.int64).reshape(-1, _COUNTERS_PER_TASK)
    for address, blob in zip(*merged_counts.to_pydict().values(), strict=True):
        totals[address] = np.frombuffer(blob, np.int64)
    return totals.ravel()


def _generate_initial_candidates(
    sets: DataFrame,
    token_counts: np.ndarray,
    threshold: Fraction,
    shards: int,
    max_list_entries: int,
) -> DataFrame:
    """Run the first pass, salting long posting lists and filtering each split independently."""
    rarest_first = np.argsort(token_counts, kind="stable")
    ranks = np.argsort(rarest_first).astype(np.int32)
    splits_by_rank = (token_counts[rarest_first] // max_list_entries + 1).astype(
        np.int32
    )
    rarity = sets.sparkSession.sparkContext.broadcast((ranks, splits_by_rank))

    def filter_shard(shard: pa.Table) -> pa.Table:
        fields = {**ENTRY_FIELDS, "tile": np.int32}
        entries = {
            name: from_blobs(shard[name], dtype)[0] for name, dtype in fields.items()
        }
        entries["probing"] = entries["member"] = np.ones(len(entries["token"]), bool)
        return _filter_postings(entries, threshold, 1, split=entries["tile"] > 0)

    schema = ", ".join(
        ["address long", *(f"{name} binary" for name in (*ENTRY_FIELDS, "tile"))]
    )
    packed_postings = sets.mapInArrow(
        partial(_emit_postings, rarity, threshold, shards), schema
    )
    return group_by_address(packed_postings, shards).applyInArrow(
        filter_shard, from_arrow_schema(_FILTER_RESULT_SCHEMA)
    )


def _emit_postings(
    rarity: Broadcast,
    threshold: Fraction,
    shards: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield postings packed by shard. Unsplit lists use tile 0; splits are numbered from 1."""
    ranks, splits_by_rank = rarity.value
    for batch in split_batches(batches, "tokens"):
        ids = {name: batch[name].to_numpy() for name in ID_COLUMNS}
        entries = build_prefix_entries(
            *from_blobs(batch["tokens"], np.uint64), ids, ranks, threshold
        )
        num_splits = splits_by_rank[get_rarity_ranks(entries["token"])]
        salt = mix64((entries["major"] ^ entries["minor"]).view(np.uint64)).view(
            np.int64
        )
        tile = ((salt % num_splits + 1) * (num_splits > 1)).astype(np.int32)
        yield pack_by_key((entries["token"] + tile) % shards, **entries, tile=tile)


def _semi_join(workbench: Workbench, df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``df`` to ``keys``, broadcasting the keys to avoid a shuffle if they are small."""
    distinct_keys = workbench.store(keys.distinct(), "keys")
    return df.join(broadcast_if_small(distinct_keys), keys.columns, "left_semi")


def _get_pending_postings(
    workbench: Workbench, postings: DataFrame, pending_ids: DataFrame
) -> DataFrame:
    """Return the remaining postings of lists with a pending set, marking that set ``probing``."""
    tokens = _semi_join(workbench, postings, pending_ids).select("token")
    entries = _semi_join(workbench, postings, tokens).select(*ENTRY_FIELDS).distinct()
    flagged_entries = entries.join(
        pending_ids.withColumn("probing", lit(True)), ID_COLUMNS, "left"
    )
    return flagged_entries.fillna({"probing": False})


def _generate_pending_candidates(
    entries: DataFrame,
    threshold: Fraction,
    max_candidates: int,
    shards: int,
    max_list_entries: int,
) -> DataFrame:
    """Run a follow-up pass in which only pending sets probe, against entire posting lists."""

    def filter_shard(shard: pa.Table) -> pa.Table:
        columns = {name: shard[name].to_numpy() for name in shard.column_names}
        return _filter_postings(
            columns, threshold, max_candidates, split=np.zeros(len(shard), bool)
        )

    # In any similar pair, the smaller set passes the positional filter for a set of its own size.
    numerator, denominator = threshold.as_integer_ratio()
    size = col("size").cast("long")
    can_match_same_size = (size - col("position")) * (
        numerator + denominator
    ) >= 2 * size * numerator
    entries = entries.withColumn("promising", can_match_same_size)
    return (
        assign_tiles(entries, "token", struct(*ID_COLUMNS), lit(1), max_list_entries)
        .withColumn("address", (col("token") + col("tile")) % shards)
        .groupBy("address")
        .applyInArrow(filter_shard, from_arrow_schema(_FILTER_RESULT_SCHEMA))
    )


def _filter_postings(
    entries: Entries, threshold: Fraction, max_candidates: int, split: np.ndarray
) -> pa.Table:
    """Return the postings to retain, fetching one extra candidate to detect whether more exist."""
    result = screen(entries, threshold, max_candidates + 1)
    candidate_ids = [entries[name][result.partners] for name in ID_COLUMNS]
    candidates = pa.ListArray.from_arrays(
        pa.array(
            offsets_from_sizes(np.bincount(result.probes, minlength=len(split))),
            pa.int32(),
        ),
        pa.StructArray.from_arrays(
            [*candidate_ids, result.distances], type=_CANDIDATE_TYPE
        ),
    )
    columns = [*(entries[name] for name in ENTRY_FIELDS), split, candidates]
    return pa.table(columns, schema=_FILTER_RESULT_SCHEMA).filter(
        result.involved | split
    )


def _verify_candidates(
    postings: DataFrame, sets: DataFrame, threshold: Fraction, max_candidates: int
) -> DataFrame:
    """Verify each set's candidates and return whether any ``matched`` and ``more`` may remain."""

    @arrow_udf("boolean")
    def is_similar(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = zip(left.to_pylist(), right.to_pylist(), strict=True)
        return pa.array([_jaccard(*pair) >= threshold for pair in pairs], pa.bool_())

    pairs = postings.select(
        *ID_COLUMNS, explode("candidates").alias("candidate")
    ).distinct()
    ranked_pairs = top_n_per_key(
        pairs,
        ID_COLUMNS,
        ["candidate.distance", "candidate"],
        max_candidates + 1,
        "rank",
    )
    candidate_id = struct(*(col("candidate")[name].alias(name) for name in ID_COLUMNS))
    candidate_tokens = sets.select(
        struct(*ID_COLUMNS).alias("partner"), col("tokens").alias("theirs")
    )
    verified_pairs = (
        ranked_pairs.join(sets, ID_COLUMNS)
        .withColumn("partner", candidate_id)
        .join(candidate_tokens, "partner")
        .select(
            *ID_COLUMNS, is_similar("tokens", "theirs"), col("rank") > max_candidates
        )
    )
    partially_scanned = postings.where("split").select(
        *ID_COLUMNS, lit(False), lit(True)
    )
    return (
        verified_pairs.union(partially_scanned)
        .toDF(*ID_COLUMNS, "matched", "more")
        .groupBy(*ID_COLUMNS)
        .agg(bool_or("matched").alias("matched"), bool_or("more").alias("more"))
    )


def _jaccard(left: bytes, right: bytes) -> Fraction:
    left_tokens = memoryview(left).cast("Q")
    right_tokens = memoryview(right).cast("Q")
    overlap = len(set(left_tokens).intersection(right_tokens))
    return Fraction(overlap, len(left_tokens) + len(right_tokens) - overlap)
