"""Sliding-window SimHash fingerprints and an index for exact Hamming radius search."""

from collections.abc import Iterator

import numpy as np

from tickwright.llm.arrays import offsets_from_sizes

_BLOCKS, _BLOCK_VALUES = 4, 2**16
# One byte per fingerprint block, where byte i has bit i set.
_BLOCK_FLAGS = np.array([1, 2, 4, 8], np.uint8).view(np.uint32)


def simhash(features: np.ndarray) -> np.uint64:
    """Compute the 64-bit SimHash (Charikar, 2002) as a bitwise majority vote of feature hashes."""
    votes = np.unpackbits(features.view(np.uint8)).reshape(-1, 64).sum(axis=0)
    return np.packbits(2 * votes > len(features)).view(np.uint64)[0]


def iter_window_simhashes(
    features: np.ndarray, max_window_size: int
) -> Iterator[np.ndarray]:
    """Yield the :func:`simhash` of every sliding window, for sizes 1 to ``max_window_size``.

    Each window has 64 counters that track how many votes each bit is short of a majority. The
    counters are bit-sliced in two's complement, one array per bit plane, so a few bitwise
    operations add a feature to all windows, and the sign plane holds the fingerprints. Buffers are
    reused, so each result overwrites the previous one.
    """
    bit_planes = [np.zeros(len(features), np.uint64)]
    inverted = ~features
    carry_buffers = np.empty((2, len(features)), np.uint64)
    for window_size in range(1, min(max_window_size, len(features)) + 1):
        num_windows = len(features) - window_size + 1
        if window_size >> len(bit_planes):
            bit_planes.append(bit_planes[-1].copy())
        *lower_planes, sign_plane = (plane[:num_windows] for plane in bit_planes)
        # At odd sizes a set bit decrements the counter. At even sizes the majority threshold
        # rises by one, so an unset bit increments it.
        carry = (features if window_size % 2 else inverted)[window_size - 1 :]
        for i, plane in enumerate(lower_planes):
            if window_size % 2:
                plane ^= carry
                carry = np.bitwise_and(plane, carry, out=carry_buffers[0, :num_windows])
            else:
                carry_in = carry
                carry = np.bitwise_and(
                    plane, carry, out=carry_buffers[i % 2, :num_windows]
                )
                plane ^= carry_in
        sign_plane ^= carry
        yield sign_plane


class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012) over four blocks of 16 bits.

    Two fingerprints within ``radius`` bits differ by at most ``radius // 4`` bits in some block.
    Each fingerprint is indexed under every block value within that distance of its own, so four
    lookups find all matches.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self._fingerprints = fingerprints
        self._radius = radius
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(_BLOCK_VALUES)) <= radius // _BLOCKS
        )
        block_values = (
            fingerprints.view(np.uint16).reshape(-1, 1, _BLOCKS) ^ flip_masks[:, None]
        )
        buckets = (block_values * _BLOCKS + np.arange(_BLOCKS)).ravel()
        self._filed = (np.argsort(buckets) // (_BLOCKS * len(flip_masks))).astype(
            np.int32
        )
        self._bounds = offsets_from_sizes(
            np.bincount(buckets, minlength=_BLOCKS * _BLOCK_VALUES)
        ).astype("i4")
        # Per block value, a bitmask of the blocks with a non-empty bucket. Fits in the CPU cache.
        self._marks = np.zeros(_BLOCK_VALUES, np.uint8)
        np.bitwise_or.at(self._marks, block_values, _BLOCK_FLAGS.view(np.uint8))

    def suspects(self, queries: np.ndarray) -> np.ndarray:
        """Return the indices of queries that hit a non-empty bucket. No other query can match."""
        return np.flatnonzero(self._occupied(queries) != 0)

    def within_radius(self, queries: np.ndarray) -> set[tuple[int, int]]:
        """Return all (query index, fingerprint index) pairs within the Hamming radius."""
        hits = np.flatnonzero(self._occupied(queries).view(np.uint8) != 0)
        buckets = (
            queries.view(np.uint16)[hits].astype(np.intp) * _BLOCKS + hits % _BLOCKS
        )
        query_idx = hits // _BLOCKS
        cursor = self._bounds[buckets]
        end = self._bounds[buckets + 1]
        pairs = set()
        while len(query_idx):
            candidate_idx = self._filed[cursor]
            is_match = (
                np.bitwise_count(queries[query_idx] ^ self._fingerprints[candidate_idx])
                <= self._radius
            )
            pairs.update(
                zip(
                    query_idx[is_match].tolist(),
                    candidate_idx[is_match].tolist(),
                    strict=True,
                )
            )
            has_next = cursor + 1 < end
            query_idx = query_idx[has_next]
            cursor = cursor[has_next] + 1
            end = end[has_next]
        return pairs

    def _occupied(self, queries: np.ndarray) -> np.ndarray:
        return self._marks.take(queries.view(np.uint16)).view(np.uint32) & _BLOCK_FLAGS
