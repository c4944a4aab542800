"""Tests for the array, word and tiling helpers shared by several operators."""

from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.llm.corpus import collect_dicts, table, words_of
from tickwright.llm.arrays import (
    offsets_from_sizes,
    from_blobs,
    pack_by_key,
    slice_by_size,
    decode_strings,
    to_blobs,
)
from tickwright.llm.tiling import assign_tiles
from tickwright.llm.words import shingles, split_words, word_spans

TEXT_STRATEGY = st.text(
    st.characters(codec="utf-8") | st.sampled_from(" aAbİß\n.,"), max_size=40
)


@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=6))
def test_word_hashes_match_iff_normalized_words_match(texts):
    hashes_by_text = [hashes.tolist() for hashes in split_words(texts).per_text()]
    pairs = {
        pair
        for text, hashes in zip(texts, hashes_by_text, strict=True)
        for pair in zip(words_of(text), hashes, strict=True)
    }
    assert len(pairs) == len(dict(pairs)) == len({word_hash for _, word_hash in pairs})


def test_word_splitting_is_consistent_across_chunk_boundaries():
    text = "Één, twee " * 30_000 + "x" * 200_000 + " één"
    hashes = split_words([text]).hashes
    spans = word_spans(text)
    assert sorted(Counter(hashes.tolist()).values()) == [1, 30_000, 30_001]
    assert [text[start:end].lower() for start, end in spans] == words_of(text)


def test_shingles_depend_on_word_order_and_cover_short_texts():
    forwards, backwards, short, empty = split_words(
        ["a b c d", "d c b a", "a", ""]
    ).per_text()
    assert not set(shingles(forwards, 3)) & set(shingles(backwards, 3))
    assert [len(shingles(words, 3)) for words in (forwards, short, empty)] == [2, 1, 0]


def test_decode_strings_handles_invalid_utf8_and_nulls():
    # Synthetic input with intentionally invalid UTF-8.
    column = pa.array([b"ok", None, b"\xffno"]).view(pa.string())
    assert decode_strings(column) == ["ok", "", "\ufffdno"]


@given(
    st.lists(st.lists(st.integers(0, 2**63 - 1), max_size=4), max_size=6),
    st.integers(0, 6),
)
def test_blobs_round_trip_after_slicing(lists, slice_start):
    values = np.array([value for sublist in lists for value in sublist], np.int64)
    blobs = to_blobs(values, offsets_from_sizes([len(sublist) for sublist in lists]))
    decoded, offsets = from_blobs(blobs[slice_start:], np.int64)
    assert [
        decoded[a:b].tolist() for a, b in zip(offsets, offsets[1:], strict=False)
    ] == lists[slice_start:]


def test_pack_by_key_groups_values_by_key():
    packed = pack_by_key(np.array([7, 2, 7]), values=np.array([1, 2, 3], np.int8))
    assert {row["address"]: set(row["values"]) for row in packed.to_pylist()} == {
        2: {2},
        7: {1, 3},
    }


@given(st.lists(st.integers(0, 12), max_size=20))
def test_slice_by_size_covers_all_items_and_respects_limit(sizes):
    batches = [
        sizes[batch_slice]
        for batch_slice in slice_by_size(np.array(sizes, np.int64), 10)
    ]
    assert [size for batch in batches for size in batch] == sizes
    assert all(sum(batch) <= 10 or len(batch) == 1 for batch in batches)


def collect_tiles(spark, rows: list[tuple]) -> list[list[dict]]:
    flagged_df = table(spark, rows, "g int, n int, probing boolean, promising boolean")
    tiles = defaultdict(list)
    for row in collect_dicts(assign_tiles(flagged_df, "g", col("n"), lit(1), 20)):
        tiles[row["g"], row["tile"]].append(row)
    return list(tiles.values())


def test_tiles_cover_each_candidate_pair_once_with_bounded_size(spark):
    rows = [(0, n, n % 5 == 0, n % 3 > 0) for n in range(200)]
    rows += [(1, 200, True, True), (2, 201, False, True)]
    tiles = collect_tiles(spark, rows)
    candidate_pairs = [
        (probe["n"], member["n"])
        for tile in tiles
        for probe, member in product(tile, tile)
        if probe["probing"] and member["member"]
    ]
    assert sorted(candidate_pairs) == [
        (probe_id, member_id)
        for (probe_group, probe_id, probing, probe_promising), (
            member_group,
            member_id,
            _,
            member_promising,
        ) in product(rows, rows)
        if probing
        and probe_group == member_group
        and (probe_promising or member_promising)
    ]
    assert max(map(len, tiles)) < 60


@pytest.mark.parametrize("rare_probes", [True, False])
def test_large_group_with_few_probes_or_promising_rows_has_low_replication(
    spark, rare_probes
):
    rows = [(0, n, n < 3 or not rare_probes, n < 3 or rare_probes) for n in range(2000)]
    assert sum(map(len, collect_tiles(spark, rows))) < 2.5 * len(rows)
