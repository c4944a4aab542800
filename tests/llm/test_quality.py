"""Tests for quality metrics, filtering policies and rule ablations."""

import random
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_rows, get_physical_plan, collect_sorted_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    assert_no_python_udfs,
    collect_dicts,
    documents,
    run_sql,
    stored,
    table,
    with_conflicting_columns,
)
from tickwright.llm import plans, plans_sql, quality

# Synthetic texts covering edge cases in the metric definitions.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "a",
    "a a a",
    "a a a a",
    "x a b c y a b c",
    "no\u00a0break\u2003here",
    "ab c d a bc d",
    "line\n\n \nline\nline \n \nline",
    "😀 <b>#1</b> 😀 \ufffd\x00",
    "Done.\r\nNot done\u2028",
]


def test_metrics_match_sql_on_corpus_and_edge_case_texts(spark, corpus, tmp_path):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices("ab A#\n.", k=rng.randrange(200))) for _ in range(100)
    ]
    texts = (
        [row["text"] for row in stored(corpus, "documents")]
        + EDGE_CASE_TEXTS
        + random_texts
    )
    arrow_table = documents(spark, texts).toArrow()
    pq.write_table(arrow_table, tmp_path / "documents.parquet")
    result_df = plans.quality_ledger(spark, str(tmp_path))
    expected = run_sql(plans_sql.QUALITY_LEDGER, arrow_table)
    assert_no_python_udfs(result_df)
    assert result_df.columns == expected.schema.names
    assert_rows(result_df, collect_sorted_rows(expected))


def test_repeated_phrases_count_every_covered_word_once(spark):
    metrics = collect_dicts(
        quality.compute_quality_metrics(documents(spark, EDGE_CASE_TEXTS[:9])), "doc_id"
    )
    assert [row["n_repeat_words"] for row in metrics] == [0, 0, 0, 0, 0, 4, 6, 0, 0]
    assert [row["failure_bits"] for row in metrics[:3]] == [
        quality.mask(["too_few_words"])
    ] * 3


def test_standard_policy_matches_labels(spark, corpus):
    expected = {row["doc_id"]: row["quality"] == 1 for row in stored(corpus, "labels")}
    rows = collect_dicts(plans.quality_ledger(spark, corpus).filter("n_words >= 50"))
    assert all(
        row["kept"] == expected[row["doc_id"]]
        for row in rows
        if row["doc_id"] in expected
    )


def test_filtering_on_kept_does_not_recompute_metrics(spark):
    long_text = " ".join(f"word{chr(97 + n % 26)}{n}" for n in range(200_000))
    result_df = quality.apply_policy(
        quality.compute_quality_metrics(documents(spark, [long_text])),
        quality.BASE_POLICY,
    )
    assert get_physical_plan(result_df.filter("kept")).count("sort_array(") == 1
    assert collect_sorted_rows(
        result_df.filter("kept"), "n_words", "n_repeat_words"
    ) == [(200_000, 0)]


def test_ablations_match_policy_with_each_rule_removed(spark):
    rng = random.Random(2)
    policy = quality.STANDARD_POLICY
    failures = [
        set(rng.sample(list(quality.RULES), rng.randrange(4))) for _ in range(300)
    ]
    metrics_df = table(
        spark,
        [(quality.mask(f), 10) for f in failures],
        "failure_bits long, n_words long",
    )

    def passes_policy(failed: set[str]) -> bool:
        return (
            not failed & set(policy.fatal)
            and len(failed & set(policy.minor)) <= policy.tolerated
        )

    def build_expected_row(rule: str) -> tuple:
        n_recovered = sum(
            passes_policy(failed - {rule}) and not passes_policy(failed)
            for failed in failures
        )
        return (
            rule,
            sum(rule in failed for failed in failures),
            n_recovered,
            10 * n_recovered,
            [],
        )

    assert_rows(
        quality.compute_ablations(metrics_df), map(build_expected_row, quality.RULES)
    )
    stricter_policy = replace(policy, version=3, tolerated=0)
    n_dropped = sum(passes_policy(failed) and bool(failed) for failed in failures)
    assert (True, False, n_dropped, 10 * n_dropped) in collect_sorted_rows(
        quality.compare_policies(metrics_df, policy, stricter_policy)
    )


def test_unknown_rule_raises_value_error():
    with pytest.raises(ValueError):
        quality.mask(["no such rule"])


def test_handles_edge_case_inputs(spark):
    input_df = table(
        spark, [(None, None), (1, "x"), (1, "x")], "doc_id long, text string"
    )
    rows = collect_dicts(
        quality.apply_policy(
            quality.compute_quality_metrics(with_conflicting_columns(input_df, "kept"))
        )
    )
    assert [row["kept"] for row in rows] == [False] * 3
    assert_conflicting_columns_preserved(rows)
    assert (
        collect_dicts(
            quality.compute_ablations(
                quality.compute_quality_metrics(documents(spark, []))
            )
        )
        == []
    )
