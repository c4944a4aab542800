"""Cluster near-duplicate documents by the weighted Jaccard similarity of their shingles.

1. Deduplicate identical texts and compute two shingle *weightings*: TF-IDF and raw counts.
2. Use consistent weighted sampling to assign each text to one LSH bucket per band and weighting.
3. Pick the most central text of each bucket as its *hub*, and verify each text against its hubs.
4. Verify only the texts that do not match a hub against its other candidates, one tile at a time.

Two texts match if they are similar under either weighting. TF-IDF downweights boilerplate that
appears in only one of them. However, it also downweights the content shared by a cluster of near
duplicates but not their edits, so their similarity drops as the cluster grows. Raw counts are
independent of the rest of the corpus.

The result is the same as verifying all pairs in every bucket, but a large cluster of near
duplicates costs about one comparison per text and is never loaded into a single task.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    exists,
    explode,
    isnull,
    length,
    monotonically_increasing_id,
    octet_length,
    sha2,
    shiftright,
    size,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tickwright.llm.arrays import from_blobs, ranges, split_batches
from tickwright.llm.columns import (
    derive_from_lookup,
    unique_column_name,
    null_to_empty,
    record,
)
from tickwright.llm.shingle_counts import (
    DocumentFrequencies,
    count_shingles,
    find_shared_shingles,
)
from tickwright.llm.tiling import assign_tiles
from tickwright.llm.weighted_minhash import WeightedSampler
from tickwright.operators.components import connected_components
from tickwright.operators.joins import null_safe_join
from tickwright.operators.ordered import top_n_per_key
from tickwright.sources.scratch import Workbench

ArrayOrColumn = np.ndarray | Column

_BLOCK_BITS = 11
# Tolerance for rounding error in weight sums, so a similarity equal to the threshold still matches.
_EPSILON = 1e-9
_WEIGHTINGS = 2
# ``total`` and ``shareable`` hold one value per weighting; ``weights`` does so for each shingle.
_VECTOR_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "centrality": pa.float64(),
        "bands": pa.list_(pa.int64()),
        "total": pa.list_(pa.float64()),
        "shareable": pa.list_(pa.float64()),
        "shingles": pa.binary(),
        "weights": pa.binary(),
    }
)


@dataclass(frozen=True)
class NearDedupConfig:
    """Similarity and LSH parameters for near-duplicate detection.

    A pair with similarity s shares no bucket with probability ``(1 - s ** rows) ** bands``: by
    default 6 in 100,000 at 0.8, and 3 in ten million at 0.85. ``tile_bytes`` limits how much data a
    task compares at once and does not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    rows: int = 6
    seed: int = 0
    tile_bytes: int = 2 * 2**20


def group_near_duplicates(
    documents: DataFrame, config: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Add ``cluster_id`` (the lowest ``doc_id`` in the cluster), ``cluster_size`` and ``kept``.

    A cluster is a connected component of the near-duplicate graph, and the document with its lowest
    id is marked as kept. Words are compared ignoring case and punctuation. Two texts are near
    duplicates if they reach the threshold with shingles weighted either by count, or by count times
    ``1 + ln((1 + N) / (1 + n))``, where ``n`` of the ``N`` distinct texts contain the shingle.

    A text shorter than the shingle size becomes a single shingle. Texts with no words match only
    exact duplicates, and null text is treated as empty. Null ids sort last, so ``cluster_id`` is
    null only if every id in the cluster is null. Rows with the same id and text get the same
    result. Texts are never truncated. Empty input returns no rows. Other columns are preserved
    unless their names collide with an added column.
    """

    def build_cluster_columns(cluster: Column) -> Column:
        is_kept = cluster["leads"] & col("doc_id").eqNullSafe(cluster["cluster_id"])
        return record(
            cluster_id=cluster["cluster_id"],
            cluster_size=cluster["cluster_size"],
            kept=is_kept,
        )

    return derive_from_lookup(
        documents,
        _text_digest(),
        _cluster_texts(documents, config),
        build_cluster_columns,
    )


def drop_near_duplicates(
    documents: DataFrame, config: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Keep exactly one row per :func:`group_near_duplicates` cluster, without adding columns."""
    key_col = unique_column_name(documents, "key")
    rank_col = unique_column_name(documents, "copy")
    representatives = _cluster_texts(documents, config).where("leads")
    kept_keys = representatives.select(
        record(text=col("key"), id=col("cluster_id")).alias(key_col)
    )
    keyed_docs = documents.withColumn(
        key_col, record(text=_text_digest(), id=col("doc_id"))
    )
    kept_docs = keyed_docs.join(kept_keys, key_col, "left_semi")
    return top_n_per_key(kept_docs, [key_col], [key_col], 1, rank_col).drop(
        key_col, rank_col
    )


def _text_digest() -> Column:
    return unhex(sha2(null_to_empty("text"), 256))


def _cluster_texts(documents: DataFrame, config: NearDedupConfig) -> DataFrame:
    """Map each text digest (``key``) to its cluster; ``leads`` flags the cluster representative."""
    distinct_texts = (
        documents.groupBy(null_to_empty("text").alias("text"))
        .agg(F.min("doc_id").alias("first_id"), count("*").alias("copies"))
        .withColumns({"key": _text_digest(), "bytes": octet_length("text")})
        .withColumn("node", monotonically_increasing_id())
    )
    with Workbench(documents.sparkSession) as workbench:
        texts = workbench.store(distinct_texts, "texts")
        vectors = workbench.store(_build_vectors(workbench, texts, config), "vectors")
        hub_edges = workbench.store(_verify_hub_edges(vectors, config), "spokes")
        edges = hub_edges.where("linked").select("node", "hub")
        edges = workbench.store(
            edges.union(_link_unmatched_nodes(hub_edges, vectors, config)), "links"
        )

        members = texts.drop("text").join(connected_components(edges), "node", "left")
        component_id = coalesce("component", "node")
        members = workbench.store(members.withColumn("group", component_id), "members")
        sort_key = record(
            unnamed=isnull("first_id"), id=col("first_id"), key=col("key")
        )
        clusters = members.groupBy("group").agg(
            F.min(sort_key).alias("leader"), F.sum("copies").alias("cluster_size")
        )
        assignments = null_safe_join(members, clusters, ["group"]).select(
            "key",
            col("leader.id").alias("cluster_id"),
            "cluster_size",
            (col("key") == col("leader.key")).alias("leads"),
        )
        return workbench.deliver(assignments, "near-duplicates")


def _build_vectors(
    workbench: Workbench, texts: DataFrame, config: NearDedupConfig
) -> DataFrame:
    """Compute shingle weights and LSH band keys for each text that could have a near duplicate."""
    corpus_size, text_bytes = texts.agg(count("*"), F.sum("bytes")).first()
    blocks = texts.select(
        shiftright("node", _BLOCK_BITS).alias("block"), "node", "text"
    )
    shared_shingles = workbench.store(
        find_shared_shingles(blocks, text_bytes or 0, config.shingle_words), "shared"
    )

    def vectorize_block(block: pa.Table, frequency_table: pa.Table) -> pa.Table:
        rows = _compute_shingle_weights(
            block, DocumentFrequencies(frequency_table), corpus_size, config
        )
        return pa.Table.from_pylist(list(rows), _VECTOR_SCHEMA)

    cogrouped = blocks.groupBy("block").cogroup(shared_shingles.groupBy("block"))
    return cogrouped.applyInArrow(vectorize_block, from_arrow_schema(_VECTOR_SCHEMA))


def _compute_shingle_weights(
    block: pa.Table,
    frequencies: DocumentFrequencies,
    corpus_size: int,
    config: NearDedupConfig,
) -> Iterator[dict]:
    """Yield a weighted shingle vector for each text that could have a near duplicate.

    Shingles unique to one text never overlap, so their weight is stored only in ``total``. If they
    outweigh what the threshold allows under both weightings, the text cannot match and is skipped.
    """
    sampler = WeightedSampler(config.bands, config.rows, config.seed)
    shingle_counts = count_shingles(block["text"], config.shingle_words)
    for node, (shingles, counts) in zip(
        block["node"].to_pylist(), shingle_counts, strict=True
    ):
        doc_freqs = frequencies.of(shingles)
        weights = np.array(
            [counts * (1 + np.log((1 + corpus_size) / (1 + doc_freqs))), counts]
        )
        is_shared = doc_freqs > 1
        total = weights.sum(axis=1)
        shared_total = weights[:, is_shared].sum(axis=1)
        if (
            len(shingles)
            and _is_similar(shared_total, total + shared_total, config.threshold).any()
        ):
            yield {
                "node": node,
                # Cosine similarity to the sum of all texts; highest for a cluster's original text.
                "centrality": doc_freqs.sum() / np.sqrt(len(doc_freqs)),
                "bands": np.concatenate(
                    [sampler.band_keys(shingles, w) for w in weights]
                ),
                "total": total,
                "shareable": shared_total,
                "shingles": shingles[is_shared].tobytes(),
                "weights": weights.T[is_shared].tobytes(),
            }


def _verify_hub_edges(vectors: DataFrame, config: NearDedupConfig) -> DataFrame:
    """Compare each ``node`` with each distinct ``hub`` of its buckets; ``linked`` flags matches."""
    buckets = vectors.select("node", "centrality", explode("bands").alias("bucket"))
    hubs = buckets.groupBy("bucket").agg(
        F.max(struct("centrality", "node"))["node"].alias("hub")
    )
    candidates = null_safe_join(buckets, hubs, ["bucket"]).where(
        col("node") != col("hub")
    )
    hub_edges = candidates.select("node", "hub").distinct()
    weights = vectors.select("node", "total", "shingles", "weights")
    hub_weights = weights.toDF("hub", "hub_total", "hub_shingles", "hub_weights")
    return (
        hub_edges.join(weights, "node")
        .join(hub_weights, "hub")
        .mapInArrow(
            partial(_verify_pairs, config.threshold),
            "node long, hub long, linked boolean",
        )
    )


def _verify_pairs(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def is_match(pair: dict) -> bool:
        _, node_indices, hub_indices = np.intersect1d(
            np.frombuffer(pair["shingles"], np.uint64),
            np.frombuffer(pair["hub_shingles"], np.uint64),
            assume_unique=True,
            return_indices=True,
        )
        overlaps = np.minimum(
            np.frombuffer(pair["weights"]).reshape(-1, _WEIGHTINGS)[node_indices],
            np.frombuffer(pair["hub_weights"]).reshape(-1, _WEIGHTINGS)[hub_indices],
        ).sum(axis=0)
        return _is_similar(
            overlaps, np.add(pair["total"], pair["hub_total"]), threshold
        ).any()

    for batch in split_batches(batches, "shingles"):
        match_flags = pa.array(map(is_match, batch.to_pylist()), pa.bool_())
        yield batch.select(["node", "hub"]).append_column("linked", match_flags)


def _is_similar(
    overlap: ArrayOrColumn, combined_total: ArrayOrColumn, threshold: float
) -> ArrayOrColumn:
    return overlap / (combined_total - overlap) >= threshold - _EPSILON


def _link_unmatched_nodes(
    hub_edges: DataFrame, vectors: DataFrame, config: NearDedupConfig
) -> DataFrame:
    """Find edges from texts that do not match a hub to others sharing a bucket with that hub."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        edges = np.array(
            list(_find_spanning_edges(tile, config.threshold)), np.int64
        ).reshape(-1, 2)
        return pa.table({"node": edges[:, 0], "hub": edges[:, 1]})

    # In any matching pair, at least one text would also match a hypothetical text with the same
    # shared shingles and an equal weight of unique shingles.
    passes_prefilter = exists(
        arrays_zip("shareable", "total"),
        lambda sums: _is_similar(
            sums["shareable"], 2 * sums["total"], config.threshold
        ),
    )
    vector_bytes = length("shingles") + length("weights") + 8 * size("bands")
    sizes = vectors.select(
        "node", passes_prefilter.alias("promising"), vector_bytes.alias("bytes")
    )
    sized_edges = hub_edges.join(sizes, "node").withColumn("probing", ~col("linked"))
    return (
        assign_tiles(sized_edges, "hub", col("node"), col("bytes"), config.tile_bytes)
        .join(vectors, "node")
        .groupBy("hub", "tile")
        .applyInArrow(find_tile_edges, "node long, hub long")
    )


def _find_spanning_edges(tile: pa.Table, threshold: float) -> Iterator[tuple[int, int]]:
    """Yield a tile's matching pairs that share a band, skipping pairs already connected."""
    nodes = tile["node"].to_numpy()
    is_linked, is_probe, is_member = (
        tile[name].to_numpy() for name in ("linked", "probing", "member")
    )
    bands, all_totals, all_shared_totals = (
        tile[name].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
        for name in ("bands", "total", "shareable")
    )
    all_weights = from_blobs(tile["weights"], np.float64)[0].reshape(-1, _WEIGHTINGS)
    weightings = zip(all_weights.T, all_totals.T, all_shared_totals.T, strict=True)
    shingles, offsets = from_blobs(tile["shingles"], np.uint64)
    vocabulary, vocab_indices = np.unique(shingles, return_inverse=True)
    sizes = np.diff(offsets)
    dense_probe = np.zeros(len(vocabulary))
    components = np.where(is_linked, -1, np.arange(len(tile)))

    for probe, (weights, totals, shared_totals) in product(
        np.flatnonzero(is_probe), weightings
    ):
        # Each pair of probes occurs in both orders; compare it only from the higher node id.
        is_eligible = (
            is_member
            & (components != components[probe])
            & (is_linked | (nodes < nodes[probe]))
        )
        max_overlap = np.minimum(shared_totals, shared_totals[probe])
        candidates = np.flatnonzero(
            is_eligible & _is_similar(max_overlap, totals + totals[probe], threshold)
        )
        candidates = candidates[(bands[candidates] == bands[probe]).any(axis=1)]
        if not len(candidates):
            continue
        probe_slice = slice(offsets[probe], offsets[probe + 1])
        candidate_entries = ranges(offsets[candidates], sizes[candidates])
        dense_probe[vocab_indices[probe_slice]] = weights[probe_slice]
        min_weights = np.minimum(
            dense_probe[vocab_indices[candidate_entries]], weights[candidate_entries]
        )
        dense_probe[vocab_indices[probe_slice]] = 0
        overlaps = np.add.reduceat(
            min_weights, np.cumsum(sizes[candidates]) - sizes[candidates]
        )
        matches = candidates[
            _is_similar(overlaps, totals[probe] + totals[candidates], threshold)
        ]
        matched_components, first_indices = np.unique(
            components[matches], return_index=True
        )
        yield from (
            (nodes[probe], neighbor) for neighbor in nodes[matches[first_indices]]
        )
        components[np.isin(components, matched_components)] = components[probe]
