"""Tests for line deduplication, checked against a brute-force pairwise comparison."""

import random
from fractions import Fraction

import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_rows, collect_sorted_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    collect_dicts,
    documents,
    apply_random_edits,
    random_words,
    run_sql,
    table,
    with_conflicting_columns,
    words_of,
)
from tickwright.llm import plans, plans_sql
from tickwright.llm.line_dedup import remove_repeated_lines
from tickwright.sources.dataset import table_path


def brute_force_dedup(texts: list[str], threshold: float) -> list[str]:
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    seen, results = [], []
    for text in texts:
        retained_lines = []
        for line in text.split("\n"):
            words = set(words_of(line))
            if not words or all(
                len(words & seen_words) * denominator
                < len(words | seen_words) * numerator
                for seen_words in seen
            ):
                retained_lines.append(line)
            seen.append(words)
        results.append("\n".join(retained_lines))
    return results


def make_near_duplicate_texts(seed: int) -> list[str]:
    """Generate small-vocabulary lines and short and long near duplicates around the threshold."""
    rng = random.Random(seed)
    lines = [random_words(rng, rng.randrange(12), vocabulary=14) for _ in range(400)]
    for length, num_copies in [(12, 150), (30, 500), (600, 60)]:
        original = random_words(rng, length)
        lines += [
            apply_random_edits(rng, original, rng.randrange(length // 4))
            for _ in range(num_copies)
        ]
    rng.shuffle(lines)
    return [
        "\n".join(map(" ".join, lines[start : start + 7]))
        for start in range(0, len(lines), 7)
    ]


@pytest.mark.parametrize(
    ("threshold", "list_limit"), [(0.8, 32_768), (0.8, 40), (0.5, 100), (1, 40)]
)
def test_matches_brute_force_with_and_without_list_splitting(
    spark, threshold, list_limit
):
    texts = make_near_duplicate_texts(seed=list_limit)
    result = collect_dicts(
        remove_repeated_lines(documents(spark, texts), threshold, list_limit), "doc_id"
    )
    assert [row["text"] for row in result] == brute_force_dedup(texts, threshold)


def test_query_matches_reference_sql(spark, corpus):
    documents_table = pq.read_table(table_path(corpus, "documents"))
    expected = run_sql(plans_sql.DEDUPLICATED_LINES, documents_table)
    assert_rows(plans.deduplicated_lines(spark, corpus), collect_sorted_rows(expected))


def test_threshold_is_inclusive_and_removed_lines_still_match_later_lines(spark):
    texts = ["a b c d\n\n---\nA, b; C d e!\n---", "a b c d e f\na b c\nd c b a"]
    result = collect_dicts(remove_repeated_lines(documents(spark, texts)), "doc_id")
    assert [(row["text"], row["n_lines"], row["removed_lines"]) for row in result] == [
        ("a b c d\n\n---\n---", 2, [3]),
        ("a b c", 3, [0, 2]),
    ]


def test_handles_edge_case_inputs(spark):
    rng = random.Random(4)
    long_line = random_words(rng, 150_000, vocabulary=10**9)
    rows = [
        (-5, "same words"),
        (-5, "same words"),
        (1, None),
        (2, ""),
        (3, " ".join(long_line)),
        (4, " ".join(apply_random_edits(rng, long_line, 500))),
        (5, "again\n" * 50_000),
        (None, "same words\nnew words here"),
    ]
    edge_case_df = with_conflicting_columns(
        table(spark, rows, "doc_id long, text string"), "n_lines", "pos"
    )
    result = collect_dicts(remove_repeated_lines(edge_case_df), "doc_id")
    expected = [
        "same words",
        "same words",
        None,
        "",
        rows[4][1],
        "",
        "again\n",
        "new words here",
    ]
    assert [row["text"] for row in result] == expected
    assert_conflicting_columns_preserved(result)


def test_deduplicates_lines_across_distinct_rows_with_same_id(spark):
    docs_df = table(
        spark,
        [(1, "shared line\none"), (1, "shared line\ntwo")],
        "doc_id long, text string",
    )
    lines = [
        line
        for row in collect_dicts(remove_repeated_lines(docs_df))
        for line in row["text"].split("\n")
    ]
    assert sorted(lines) == ["one", "shared line", "two"]


@pytest.mark.parametrize("texts", [[], [None, "..."]])
def test_input_without_words_is_unchanged(spark, texts):
    result = collect_dicts(remove_repeated_lines(documents(spark, texts)), "doc_id")
    assert [row["text"] for row in result] == texts
