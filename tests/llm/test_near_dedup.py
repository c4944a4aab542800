"""Check near-duplicate clusters against brute-force pairwise weighted Jaccard similarity."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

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
from tickwright.llm.near_dedup import (
    NearDedupConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from tickwright.llm.weighted_minhash import WeightedSampler


def brute_force_clusters(texts: list[str]) -> list[int]:
    """Return, for each text, the index of the first text in its cluster."""
    counts = {text: Counter(make_shingles(words_of(text))) for text in texts}
    doc_freq = Counter(shingle for tf in counts.values() for shingle in tf)
    idf = {
        shingle: 1 + math.log((1 + len(counts)) / (1 + n))
        for shingle, n in doc_freq.items()
    }
    totals = {
        text: sum(n * idf[s] for s, n in tf.items()) for text, tf in counts.items()
    }
    clusters = {text: texts.index(text) for text in counts}
    for left, right in combinations(counts, 2):
        shared = counts[left].keys() & counts[right].keys()
        tfidf_overlap = sum(
            min(counts[left][s], counts[right][s]) * idf[s] for s in shared
        )
        if not tfidf_overlap:
            continue
        tfidf_jaccard = tfidf_overlap / (totals[left] + totals[right] - tfidf_overlap)
        tf_overlap = sum(min(counts[left][s], counts[right][s]) for s in shared)
        tf_jaccard = tf_overlap / (
            counts[left].total() + counts[right].total() - tf_overlap
        )
        if max(tfidf_jaccard, tf_jaccard) >= 0.8 - 1e-9:
            merged = {clusters[left], clusters[right]}
            clusters = {
                text: min(merged) if label in merged else label
                for text, label in clusters.items()
            }
    return [clusters[text] for text in texts]


@pytest.mark.parametrize("size", [3, 40, 3000])
def test_minhash_collision_rate_approximates_weighted_jaccard(size):
    rng = np.random.default_rng(size)
    sampler = WeightedSampler(bands=2000, rows=4, seed=1)
    elements = rng.integers(0, 2**64, size, dtype=np.uint64)
    weights_a, weights_b = rng.lognormal(1, 1, (2, size))
    weights_b[: size // 2] = weights_a[: size // 2]
    collision_rate = np.mean(
        sampler.sample(elements, weights_a)
        == sampler.sample(elements[::-1], weights_b[::-1])
    )
    similarity = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert collision_rate == pytest.approx(similarity, abs=0.025)


@pytest.mark.parametrize("tile_bytes", [2**21, 40_000])
def test_large_clusters_edit_chains_and_repetitive_texts_match_brute_force(
    spark, tile_bytes
):
    rng, texts = random.Random(5), []
    for copies in (250, 30, 3):
        original = random_words(rng, 150)
        texts += [
            apply_random_edits(rng, original, rng.randrange(5)) for _ in range(copies)
        ]
    texts.append(random_words(rng, 120))
    for _ in range(40):
        texts.append(apply_random_edits(rng, texts[-1], 1))
    texts += [["la", "di", "da"] * repeats for repeats in (20, 23, 60)]
    boilerplate = random_words(rng, 100)
    texts += [boilerplate + random_words(rng, 40) for _ in range(100)]
    rng.shuffle(texts)
    texts = [" ".join(words) for words in texts]

    grouped_df = group_near_duplicates(
        documents(spark, texts), NearDedupConfig(tile_bytes=tile_bytes)
    )
    rows = collect_dicts(grouped_df, "doc_id")
    expected = brute_force_clusters(texts)
    assert [row["cluster_id"] for row in rows] == expected
    assert [row["cluster_size"] for row in rows] == [
        expected.count(label) for label in expected
    ]
    assert {row["doc_id"] for row in rows if row["kept"]} == set(expected)


@pytest.mark.parametrize("copies", [2, 400])
def test_groups_near_duplicates_regardless_of_cluster_size(spark, copies):
    original = random_words(random.Random(7), 120)
    texts = []
    for i in range(copies):
        pos = i % len(original)
        texts.append(" ".join([*original[:pos], f"edit{i}", *original[pos + 1 :]]))
    rows = collect_dicts(group_near_duplicates(documents(spark, texts)), "doc_id")
    assert [row["cluster_id"] for row in rows] == [0] * copies


def test_groups_documents_differing_only_by_common_footer(spark):
    rng = random.Random(8)
    footer = random_words(rng, 40)
    articles = [random_words(rng, 100) for _ in range(100)]
    texts = [
        " ".join(words)
        for words in [*(body + footer for body in articles), articles[0]]
    ]
    rows = collect_dicts(group_near_duplicates(documents(spark, texts)), "doc_id")
    assert [row["cluster_id"] for row in rows] == [*range(100), 0]


def test_query_matches_brute_force_clusters(spark, corpus):
    texts = [
        row["text"]
        for row in sorted(stored(corpus, "documents"), key=lambda r: r["doc_id"])
    ]
    cluster_ids = [
        row["cluster_id"]
        for row in collect_dicts(plans.near_duplicate_groups(spark, corpus), "doc_id")
    ]
    assert cluster_ids == brute_force_clusters(texts)
    assert len(set(cluster_ids)) < len(set(texts))


def test_handles_edge_case_inputs(spark):
    rng = random.Random(6)
    long_text = random_words(rng, 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "Two words."),
        (4, "Two words."),
        (4, "two WORDS"),
        (5, " ".join(long_text)),
        (6, " ".join(apply_random_edits(rng, long_text, 300))),
        (None, "?!"),
        (None, "without an id"),
    ]
    input_df = with_conflicting_columns(
        table(spark, rows, "doc_id long, text string"), "cluster_id", "group"
    )
    grouped = collect_dicts(group_near_duplicates(input_df), "doc_id", "text")
    assert [row["cluster_id"] for row in grouped] == [1, 1, 3, 4, 4, 4, 5, 5, 3, None]
    deduplicated = collect_dicts(drop_near_duplicates(input_df), "doc_id")
    assert [row["doc_id"] for row in deduplicated] == [1, 3, 4, 5, None]
    assert list(deduplicated[0]) == input_df.columns
    assert_conflicting_columns_preserved(grouped + deduplicated)


def test_empty_input_produces_no_clusters(spark):
    assert collect_dicts(group_near_duplicates(documents(spark, []))) == []


def test_keeps_unrelated_documents(spark):
    assert (
        len(
            collect_dicts(
                drop_near_duplicates(documents(spark, ["one text", "another"]))
            )
        )
        == 2
    )
