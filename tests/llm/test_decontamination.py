"""Tests for sliding-window SimHash, the Hamming index and benchmark leak detection."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.comparison import get_physical_plan
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    collect_dicts,
    documents,
    apply_random_edits,
    random_words,
    make_shingles,
    stored,
    table,
    with_conflicting_columns,
    words_of,
)
from tickwright.llm import plans
from tickwright.llm.decontamination import DecontaminationConfig, find_leaks
from tickwright.llm.simhash import HammingIndex, iter_window_simhashes, simhash


def leaks(spark, texts, items, **settings) -> list[list[dict]]:
    benchmark_df = table(spark, enumerate(items), "item_id long, text string")
    result_df = find_leaks(
        documents(spark, texts), benchmark_df, DecontaminationConfig(**settings)
    )
    return [row["leaks"] for row in collect_dicts(result_df, "doc_id")]


@pytest.mark.parametrize("size", [1, 2, 3, 4, 37, 63, 64, 255])
def test_sliding_window_simhashes_match_bitwise_majority_vote(size):
    features = np.random.default_rng(size).integers(0, 2**64, 2500, dtype=np.uint64)
    features[1000:1300], features[1500:1800] = 2**64 - 1, 0
    bits = (features[:, None] >> np.arange(64, dtype=np.uint64)) & 1
    votes = np.lib.stride_tricks.sliding_window_view(bits, size, axis=0).sum(axis=2)
    expected = (
        (2 * votes > size).astype(np.uint64) << np.arange(64, dtype=np.uint64)
    ).sum(axis=1)
    *_, largest_window_hashes = iter_window_simhashes(features, size)
    assert (
        np.array_equal(largest_window_hashes, expected)
        and simhash(features[:size]) == expected[0]
    )


@pytest.mark.parametrize("radius", [0, 3, 4, 11, 14])
def test_hamming_index_radius_search_matches_brute_force(radius):
    rng = random.Random(radius)
    fingerprints = [rng.getrandbits(64) for _ in range(40)] * 2
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(radius + 3)))
        for _ in range(3000)
    )
    queries = [rng.choice(fingerprints) ^ mask for mask in flip_masks]
    matches = HammingIndex(np.array(fingerprints, np.uint64), radius).within_radius(
        np.array(queries, np.uint64)
    )
    assert matches == {
        (query_index, fingerprint_index)
        for query_index, query in enumerate(queries)
        for fingerprint_index, fingerprint in enumerate(fingerprints)
        if (query ^ fingerprint).bit_count() <= radius
    }


def test_query_flags_exactly_the_documents_containing_a_benchmark_item(spark, corpus):
    items = [
        f" {' '.join(words_of(row['text']))} " for row in stored(corpus, "benchmark")
    ]
    texts = {
        row["doc_id"]: f" {' '.join(words_of(row['text']))} "
        for row in stored(corpus, "documents")
    }
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    result_df = plans.benchmark_leaks(spark, corpus)
    assert "Exchange" not in get_physical_plan(result_df)
    assert {
        row["doc_id"]: row["contaminated"] for row in collect_dicts(result_df)
    } == expected
    assert any(expected.values())


@pytest.mark.parametrize("block_chars", [4_000_000, 3_000])
def test_finds_leaks_and_spans_regardless_of_block_size(spark, block_chars):
    rng = random.Random(7)
    items = [" ".join(random_words(rng, length)) for length in (5, 14, 37, 64, 65, 500)]
    reformatted_items = [item.upper().replace(" ", ",\n") for item in items]
    texts = [
        f"Één {' '.join(random_words(rng, 9000 * n))} {item}. End"
        for n, item in enumerate(reformatted_items)
    ]
    leaks_by_doc = leaks(
        spark, [*texts, " ".join(items), "Nothing."], items, block_chars=block_chars
    )
    for index, text in enumerate(texts):
        [leak] = leaks_by_doc[index]
        assert (leak["item_id"], leak["similarity"]) == (index, 1.0)
        assert text[leak["start"] : leak["end"]] == reformatted_items[index]
    assert [len(doc_leaks) for doc_leaks in leaks_by_doc[-2:]] == [len(items), 0]


def test_detects_lightly_edited_copies_but_not_shuffled_or_partial_copies(spark):
    rng = random.Random(8)
    items = [random_words(rng, rng.randrange(35, 200)) for _ in range(100)]
    edited_copies = [
        random_words(rng, n % 2 * 50)
        + apply_random_edits(rng, item, len(item) // 60 + 1)
        for n, item in enumerate(items)
    ]
    negatives = [rng.sample(item, len(item)) + item[: len(item) // 2] for item in items]
    partial_copies = [items[0][:20], items[0][20:40]]
    leaks_by_doc = leaks(
        spark,
        map(" ".join, edited_copies + negatives + partial_copies),
        map(" ".join, items),
    )
    assert (
        sum([leak["item_id"] for leak in leaks_by_doc[n]] == [n] for n in range(100))
        >= 95
    )
    assert not any(leaks_by_doc[100:])


def test_near_threshold_leaks_match_brute_force_window_search(spark):
    def compute_max_similarity(item: list[str], text: list[str]) -> float:
        item_shingles = Counter(make_shingles(item))
        windows = (
            Counter(make_shingles(text[start : start + len(item)]))
            for start in range(len(text))
        )
        return round(
            max((item_shingles & window).total() for window in windows)
            / item_shingles.total(),
            12,
        )

    # Generate synthetic benchmark items and truncated or edited copies of them.
    rng, texts = random.Random(21), []
    items = [
        random_words(rng, rng.randrange(15, 90)) * rng.choice([1, 1, 2])
        for _ in range(300)
    ]
    for item in items:
        shingles_to_drop = (len(item) - 4) // 5 + rng.choice([-1, 0, 0, 1])
        replaced = (
            item[:5]
            + random_words(rng, shingles_to_drop - 4)
            + item[max(shingles_to_drop + 1, 5) :]
        )
        edited_copy = rng.choice(
            [item[:-shingles_to_drop], item[shingles_to_drop:], replaced]
        )
        texts.append(
            random_words(rng, rng.choice([0, 30]))
            + edited_copy
            + random_words(rng, rng.choice([0, 30]))
        )
    similarities = list(map(compute_max_similarity, items, texts))
    assert (
        sum(0.8 <= score <= 0.85 for score in similarities) > 150
        and min(similarities) < 0.8
    )
    leaks_by_doc = leaks(spark, map(" ".join, texts), map(" ".join, items))
    assert sum(map(len, leaks_by_doc)) == sum(score >= 0.8 for score in similarities)
    assert [
        [(leak["item_id"], leak["similarity"]) for leak in doc_leaks]
        for doc_leaks in leaks_by_doc
    ] == [
        [(item_id, score)] if score >= 0.8 else []
        for item_id, score in enumerate(similarities)
    ]


def test_shared_template_alone_is_not_a_leak(spark):
    rng = random.Random(9)
    template = random_words(rng, 55)
    items = [" ".join(template + random_words(rng, 6)) for _ in range(50)]
    template_only_leaks, exact_copy_leaks = leaks(
        spark, [" ".join(template + random_words(rng, 6)), items[3]], items
    )
    assert template_only_leaks == [] and [
        leak["item_id"] for leak in exact_copy_leaks
    ] == [3]


def test_flags_13_gram_overlap_excluding_shared_template(spark):
    # The benchmark items and the texts that quote them are synthetic.
    rng = random.Random(22)
    template = random_words(rng, 20)
    source_passage = random_words(rng, 60)
    items = [
        template + (source_passage if n < 2 else []) + random_words(rng, 30)
        for n in range(20)
    ]
    quotes = [" ".join(source_passage[start : start + 13]) for start in range(48)] + [
        " ".join(source_passage[7:45])
    ]
    negatives = [source_passage[:12], source_passage[12:24], template + items[5][20:21]]
    texts = [
        *(f"Before {quote}, after." for quote in quotes),
        *map(" ".join, negatives),
    ]
    benchmark_df = table(
        spark, enumerate(map(" ".join, items)), "item_id long, text string"
    )
    rows = collect_dicts(find_leaks(documents(spark, texts), benchmark_df), "doc_id")
    assert [row["contaminated"] for row in rows] == [True] * len(quotes) + [
        False
    ] * len(negatives)
    for row, quote in zip(rows[: len(quotes)], quotes, strict=True):
        spans = {
            passage["item_id"]: row["text"][passage["start"] : passage["end"]]
            for passage in row["passages"]
        }
        assert spans == {0: quote, 1: quote} and row["leaks"] == []


def test_handles_edge_case_inputs(spark):
    item = "which of these five words leaked"
    items = [(None, item), (None, item), (2, None), (3, ""), (4, "too short")]
    benchmark_df = table(spark, items, "item_id long, text string")
    rows = [
        (1, None),
        (2, ""),
        (3, "too short"),
        (4, f"{item} " * 2),
        (4, "filler " * 300_000 + item),
        (None, item),
    ]
    edge_case_df = with_conflicting_columns(
        table(spark, rows, "doc_id long, text string"), "leaks", "item_id"
    )
    result = collect_dicts(
        find_leaks(edge_case_df, with_conflicting_columns(benchmark_df, "block")),
        "doc_id",
        "text",
    )
    assert [[leak["start"] for leak in row["leaks"]] for row in result] == [
        [],
        [],
        [],
        [2_100_000],
        [0],
        [0],
    ]
    assert_conflicting_columns_preserved(result)
    assert leaks(spark, [], [item]) == []
    assert leaks(spark, [item], []) == [[]]
