"""Compute exact document frequencies of word shingles and route them back to their documents.

A corpus has about as many distinct shingles as words, so the frequency table is too large to
broadcast or join cheaply. Instead, each *block* of documents pre-aggregates its shingle counts and
shuffles them, as packed blobs, to the owning shards. Each shard sums the partial counts and returns
only shingles found in two or more documents. Even the most frequent shingle costs only one entry
per block.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickwright.llm.arrays import (
    from_blobs,
    pack_by_key,
    find_run_offsets,
    split_batches,
    iter_column_slices,
    decode_strings,
)
from tickwright.llm.words import shingles, split_words

# Bytes of input text per shard, or roughly 700,000 shingles of typical prose.
_SHARD_TEXT_BYTES = 4 * 2**20


def count_shingles(
    texts: pa.Array, shingle_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct shingles in ascending order, with their occurrence counts."""
    for row_slice in iter_column_slices(texts):
        for words in split_words(decode_strings(texts[row_slice])).per_text():
            yield np.unique(shingles(words, shingle_size), return_counts=True)


def find_shared_shingles(
    texts: DataFrame, text_bytes: int, shingle_size: int
) -> DataFrame:
    """Return, per ``block``, the packed frequencies of shingles found in multiple ``text`` rows.

    ``text_bytes`` is the total text size and determines the number of shards. A block must have at
    most 65,535 rows, which should be contiguous. Read each block's output with
    :class:`DocumentFrequencies`.
    """
    num_shards = text_bytes // _SHARD_TEXT_BYTES + 1

    def count_per_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            block_ids = batch["block"].to_numpy()
            for start, end in pairwise(find_run_offsets(block_ids)):
                doc_shingles = [
                    hashes
                    for hashes, _ in count_shingles(
                        batch["text"][start:end], shingle_size
                    )
                ]
                hashes, counts = np.unique(
                    np.concatenate(doc_shingles), return_counts=True
                )
                packed = pack_by_key(
                    hashes % num_shards,
                    shingles=hashes,
                    counts=counts.astype(np.uint16),
                )
                yield packed.append_column(
                    "block", pa.array(np.full(len(packed), block_ids[start]))
                )

    def merge_counts(shard: pa.Table) -> pa.Table:
        hashes, offsets = from_blobs(shard["shingles"], np.uint64)
        _, inverse = np.unique(hashes, return_inverse=True)
        totals = np.bincount(inverse, from_blobs(shard["counts"], np.uint16)[0]).astype(
            np.int64
        )[inverse]
        block_ids = np.repeat(shard["block"].to_numpy(), np.diff(offsets))
        is_shared = totals > 1
        return pa.table(
            pack_by_key(
                block_ids[is_shared],
                shingles=hashes[is_shared],
                counts=totals[is_shared],
            )
        )

    schema = "address long, shingles binary, counts binary"
    partial_counts = texts.select("block", "text").mapInArrow(
        count_per_block, f"{schema}, block long"
    )
    frequencies = partial_counts.groupBy("address").applyInArrow(merge_counts, schema)
    return frequencies.withColumnRenamed("address", "block")


class DocumentFrequencies:
    """Document frequency lookup for the shingles of one block."""

    def __init__(self, packed_counts: pa.Table) -> None:
        shared_shingles, _ = from_blobs(packed_counts["shingles"], np.uint64)
        order = np.argsort(shared_shingles)
        self._shingles = np.append(shared_shingles[order], np.uint64(2**64 - 1))
        self._counts = np.append(
            from_blobs(packed_counts["counts"], np.int64)[0][order], 1
        )

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the document frequency of each shingle hash, defaulting to 1."""
        indices = np.searchsorted(self._shingles, hashes)
        return np.where(self._shingles[indices] == hashes, self._counts[indices], 1)
