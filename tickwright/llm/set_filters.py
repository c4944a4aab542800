"""Candidate filters for an exact Jaccard similarity join. None of them produces false negatives.

Sets of sizes n and m need an overlap of at least t (n + m) / (1 + t) tokens to reach similarity t:

- **Prefix filter.** Under a global token order, their prefixes must share a token. A set of size n
  has a prefix of n - ceil(t n) + 1 tokens.
- **Length filter.** m must be between t n and n / t.
- **Positional filter.** From the first shared token on, each set must have enough tokens left to
  reach the required overlap.
- **Bitmap filter.** The Hamming distance between bitmaps in which each token flips one bit is a
  lower bound on the size of the sets' symmetric difference.

The first three follow Xiao, Wang, Lin and Yu (2008), the last Sandes, Teodoro and Melo (2020).
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np

from tickwright.llm.arrays import MAX_SLICE_ROWS, ranges, find_run_offsets
from tickwright.llm.words import mix64

RARITY_BITS = 20
# Sort key layout, high to low bits: row number, rarity rank, then hash bits as a tiebreaker.
_TOKEN_BITS = 64 - (MAX_SLICE_ROWS - 1).bit_length()
_TIE_BITS = _TOKEN_BITS - RARITY_BITS

# A posting list entry: one prefix token of one set, plus the set metadata that the filters need.
ENTRY_FIELDS = {
    "token": np.int64,
    "position": np.int32,
    "size": np.int32,
    "low_bits": np.int64,
    "high_bits": np.int64,
    "major": np.int64,
    "minor": np.int64,
}
Entries = dict[str, np.ndarray]

_PROBES_AT_ONCE, _PARTNERS_AT_ONCE = 4096, 128


class FilterResult(NamedTuple):
    """Candidate entry pairs, sorted by probe, and a mask of the entries to retain for later."""

    probes: np.ndarray
    partners: np.ndarray
    distances: np.ndarray
    involved: np.ndarray


def get_counter_indices(tokens: np.ndarray) -> np.ndarray:
    """Map each token to one of the ``2 ** RARITY_BITS`` frequency counters."""
    return (tokens >> (64 - RARITY_BITS)).view(np.int64)


def get_rarity_ranks(token_keys: np.ndarray) -> np.ndarray:
    """Extract the rarity rank of each token's counter from the token's sort key."""
    return token_keys >> _TIE_BITS


def build_prefix_entries(
    tokens: np.ndarray,
    offsets: np.ndarray,
    ids: Entries,
    ranks: np.ndarray,
    threshold: Fraction,
) -> Entries:
    """Build entries for up to ``MAX_SLICE_ROWS`` sets. ``ranks`` orders counters, rarest first."""
    sizes = np.diff(offsets)
    sort_keys = np.repeat(np.arange(len(sizes), dtype=np.uint64) << _TOKEN_BITS, sizes)
    sort_keys |= ranks[get_counter_indices(tokens)].astype(np.uint64) << _TIE_BITS
    sort_keys |= tokens & (2**_TIE_BITS - 1)
    sort_keys.sort()

    bit_indices = tokens & 127
    set_metadata = {
        "size": sizes,
        "low_bits": np.bitwise_xor.reduceat(np.uint64(1) << bit_indices, offsets[:-1]),
        "high_bits": np.bitwise_xor.reduceat(
            np.uint64(1) << (bit_indices ^ 64), offsets[:-1]
        ),
        **ids,
    }
    prefix_lengths = sizes - _min_candidate_size(sizes, threshold) + 1
    entries = {
        "token": sort_keys[ranges(offsets[:-1], prefix_lengths)] & (2**_TOKEN_BITS - 1),
        "position": ranges(np.zeros_like(prefix_lengths), prefix_lengths),
        **{
            name: np.repeat(values, prefix_lengths)
            for name, values in set_metadata.items()
        },
    }
    return {name: entries[name].astype(dtype) for name, dtype in ENTRY_FIELDS.items()}


def screen(entries: Entries, threshold: Fraction, max_candidates: int) -> FilterResult:
    """Find the candidates for each ``probing`` entry.

    Candidates are earlier ``member`` entries with the same token and ``tile`` that pass all
    filters. A probe stops scanning at ``max_candidates``, so the cost of a near-duplicate cluster
    is roughly linear in its size. ``involved`` marks the entries that a probe left unscanned and
    both sides of every pair that passed.
    """
    members, probes, starts, ends = _apply_length_filter(entries, threshold)
    member_entries = {name: values[members] for name, values in entries.items()}
    retain_mask = np.zeros(len(entries["token"]), bool)
    pair_batches = [np.empty((3, 0), np.int64)]
    active_probes = np.flatnonzero(starts < ends)
    for batch in np.array_split(
        active_probes, len(active_probes) // _PROBES_AT_ONCE + 1
    ):
        probe_entries = {
            name: values[probes[batch]] for name, values in entries.items()
        }
        remaining = np.full(len(batch), max_candidates)
        cursor = starts[batch]
        stop = ends[batch]
        while (
            scan_lengths := (remaining > 0)
            * np.minimum(stop - cursor, _PARTNERS_AT_ONCE)
        ).any():
            probe_idx, member_idx, distances = _filter_candidate_pairs(
                probe_entries, scan_lengths, member_entries, cursor, threshold
            )
            pairs = np.stack([probes[batch[probe_idx]], members[member_idx], distances])
            retain_mask[pairs[:2]] = True
            top_k = _top_k_mask(probe_idx, distances, remaining)
            pair_batches.append(pairs[:, top_k])
            remaining -= np.bincount(probe_idx[top_k], minlength=len(batch))
            cursor += scan_lengths
        starts[batch] = cursor

    start_counts, end_counts = (
        np.bincount(bounds, minlength=len(members) + 1) for bounds in (starts, ends)
    )
    retain_mask[members[np.cumsum(start_counts - end_counts)[:-1] > 0]] = True
    pairs = np.concatenate(pair_batches, axis=1)
    return FilterResult(*pairs[:, np.argsort(pairs[0])], retain_mask)


def _min_candidate_size(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    return -(-sizes * threshold.numerator // threshold.denominator)


def _max_candidate_size(
    sizes: np.ndarray, positions: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return the largest candidate size whose required overlap fits in the remaining tokens."""
    remaining = sizes.astype(np.int64) - positions
    return (
        remaining * (threshold.numerator + threshold.denominator) // threshold.numerator
        - sizes
    )


def _apply_length_filter(
    entries: Entries, threshold: Fraction
) -> tuple[np.ndarray, ...]:
    """Return members sorted by posting list and size, probes, and each probe's member range."""
    list_keys = entries["token"].view(np.uint64) ^ mix64(
        entries["tile"].astype(np.uint64)
    )
    order = np.argsort(list_keys)
    list_lengths = np.diff(find_run_offsets(list_keys[order]))
    list_ids = np.repeat(np.arange(len(list_lengths)) << 40, list_lengths)
    order = order[np.argsort(list_ids + entries["size"][order])]
    sizes = entries["size"][order].astype(np.int64)
    is_member = entries["member"][order]
    is_probe = entries["probing"][order]
    min_keys = list_ids + _min_candidate_size(sizes, threshold)
    max_keys = list_ids + _max_candidate_size(
        sizes, entries["position"][order], threshold
    )
    member_keys = (list_ids + sizes)[is_member]
    starts = np.searchsorted(member_keys, min_keys[is_probe])
    return (
        order[is_member],
        order[is_probe],
        starts,
        np.searchsorted(member_keys, max_keys[is_probe], "right"),
    )


def _filter_candidate_pairs(
    probe_entries: Entries,
    scan_lengths: np.ndarray,
    member_entries: Entries,
    starts: np.ndarray,
    threshold: Fraction,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the pairs in the given ranges that pass the other filters, with Hamming distances."""
    probe_idx, member_idx = np.repeat(
        np.arange(len(scan_lengths)), scan_lengths
    ), ranges(starts, scan_lengths)
    distances = sum(
        np.bitwise_count(
            (probe_entries[field][probe_idx] ^ member_entries[field][member_idx]).view(
                np.uint64
            )
        )
        for field in ("low_bits", "high_bits")
    )
    numerator, denominator = threshold.as_integer_ratio()
    combined_sizes = np.add(
        probe_entries["size"][probe_idx],
        member_entries["size"][member_idx],
        dtype=np.int64,
    )
    within_bound = np.flatnonzero(
        distances
        <= combined_sizes * (denominator - numerator) // (denominator + numerator)
    )
    probe_idx, member_idx, distances = (
        probe_idx[within_bound],
        member_idx[within_bound],
        distances[within_bound],
    )

    max_sizes = _max_candidate_size(
        member_entries["size"][member_idx],
        member_entries["position"][member_idx],
        threshold,
    )
    is_earlier = np.where(
        member_entries["major"][member_idx] == probe_entries["major"][probe_idx],
        member_entries["minor"][member_idx] < probe_entries["minor"][probe_idx],
        member_entries["major"][member_idx] < probe_entries["major"][probe_idx],
    )
    is_candidate = is_earlier & (probe_entries["size"][probe_idx] <= max_sizes)
    return probe_idx[is_candidate], member_idx[is_candidate], distances[is_candidate]


def _top_k_mask(
    probes: np.ndarray, distances: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the indices of the ``limits[probe]`` nearest pairs for each probe."""
    order = np.argsort(probes << 8 | distances)
    counts = np.bincount(probes, minlength=len(limits))
    return order[ranges(np.cumsum(counts) - counts, np.minimum(counts, limits))]
