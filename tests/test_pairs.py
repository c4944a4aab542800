"""Tests comparing the tiled searches for related symbols with brute-force pairwise results."""

import random
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from tests.builders import make_alert, at, make_df
from tests.comparison import assert_rows, collect_sorted_rows
from tickwright import schemas
from tickwright.operators.alerts import PRICE_JUMP
from tickwright.operators.co_jumps import (
    LinkRule,
    assign_tile_pairs,
    collect_jump_minutes,
    find_linked_groups,
    find_linked_pairs,
)
from tickwright.operators.components import connected_components
from tickwright.operators.peers import find_correlated_peers
from tickwright.session import overridden


def make_jumps_df(spark, jump_minutes: dict[str, set[int]]):
    alerts = [
        make_alert(symbol, minute, PRICE_JUMP)
        for symbol, minutes in jump_minutes.items()
        for minute in minutes
    ]
    return collect_jump_minutes(make_df(spark, schemas.ALERT, alerts))


@pytest.mark.parametrize("rule", [LinkRule(), LinkRule(min_shared=1, one_in=4)])
def test_linked_pairs_are_exact_with_skewed_minutes(spark, rule):
    rng = random.Random(2)
    jump_minutes = {
        f"S{i}": {
            *rng.sample(range(4, 900), rng.choice([1, 2, 5, 15, 40])),
            *(crash_minute for crash_minute in range(4) if rng.random() < 0.6),
        }
        for i in range(300)
    }
    expected = []
    for a, b in combinations(sorted(jump_minutes), 2):
        shared_count = len(jump_minutes[a] & jump_minutes[b])
        union_count = len(jump_minutes[a] | jump_minutes[b])
        if (
            shared_count >= rule.min_shared
            and shared_count * rule.one_in >= union_count
        ):
            expected.append(
                (a, b, shared_count, union_count, shared_count / union_count)
            )
    assert_rows(
        find_linked_pairs(
            make_jumps_df(spark, jump_minutes), rule, jumps_per_tile=1000
        ),
        expected,
    )


def test_length_and_time_pruning_reduces_candidates_without_losing_pairs(spark):
    rng = random.Random(5)
    rule = LinkRule()
    jump_minutes = {}
    for i in range(400):
        start, length = rng.randrange(8) * 30_000, rng.choice([2, 3, 19, 21, 30, 250])
        jump_minutes[f"S{i}"] = {
            start + 100 * step for step in rng.sample(range(400), length)
        }
    expected = [
        (a, b)
        for a, b in combinations(sorted(jump_minutes), 2)
        if rule.is_met(
            len(jump_minutes[a] & jump_minutes[b]),
            len(jump_minutes[a]) + len(jump_minutes[b]),
        )
    ]
    jumps_df = make_jumps_df(spark, jump_minutes)
    assert (
        collect_sorted_rows(
            find_linked_pairs(jumps_df, rule, 500), "symbol_a", "symbol_b"
        )
        == expected
    )
    num_tiles = sum(map(len, jump_minutes.values())) / 500
    assert assign_tile_pairs(jumps_df, rule, 500).count() < 0.3 * num_tiles * len(
        jump_minutes
    )


def test_linked_pairs_are_exact_when_task_needs_many_iterations(spark):
    jump_matrix = np.random.default_rng(3).random((900, 400)) < 0.08
    shared_counts = jump_matrix.astype(float) @ jump_matrix.T
    union_counts = (
        jump_matrix.sum(axis=1) + jump_matrix.sum(axis=1, keepdims=True) - shared_counts
    )
    expected = np.argwhere(
        np.triu((shared_counts >= 2) & (10 * shared_counts >= union_counts), k=1)
    )
    jump_minutes = {
        f"{i:03}": set(np.flatnonzero(row).tolist())
        for i, row in enumerate(jump_matrix)
    }
    actual = collect_sorted_rows(
        find_linked_pairs(make_jumps_df(spark, jump_minutes)), "symbol_a", "symbol_b"
    )
    assert actual == [(f"{a:03}", f"{b:03}") for a, b in expected]


def test_market_wide_crash_forms_one_group_without_enumerating_pairs(spark):
    jump_minutes = {f"S{i:05}": {0, 1} for i in range(30_000)}
    jump_minutes |= {"NEAR": {0, 1, 7, 8}, "FAR": {7, 8}, "ONCE": {0}, "ONCE_TOO": {0}}
    groups_df = (
        find_linked_groups(make_jumps_df(spark, jump_minutes))
        .groupBy("group_symbol", "group_size")
        .count()
    )
    assert_rows(
        groups_df, [("FAR", 30_002, 30_002), ("ONCE", 1, 1), ("ONCE_TOO", 1, 1)]
    )


def test_connected_components_labels_long_chains_across_partitions(spark):
    chains = [
        (f"{prefix}{i}", f"{prefix}{i + 1}") for prefix in "ab" for i in range(400)
    ]
    edges_df = make_df(spark, "one string, other string", chains).repartition(8)
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        labels = collect_sorted_rows(connected_components(edges_df))
    assert len(labels) == 802
    assert len({label for _, label in labels}) == 2
    assert all(node[0] == label[0] for node, label in labels)


def test_correlated_peers_are_exact_across_tiles_and_days(spark):
    rng = np.random.default_rng(4)
    returns = pd.DataFrame(
        rng.normal(0, 0.01, (90, 25)), index=[at(40 * i) for i in range(90)]
    )
    returns = returns.add_prefix("S").mask(rng.random(returns.shape) < 0.35)
    returns = returns.assign(
        FLAT=0.001, TWIN=returns["S0"], LATE=returns["S1"].iloc[35:]
    )
    correlations = returns.drop(columns="FLAT").corr(min_periods=30)
    expected = []
    for symbol, symbol_corr in correlations.items():
        top_peers = (
            symbol_corr.drop(symbol).dropna().sort_index().round(12).nlargest(3).index
        )
        for rank, peer in enumerate(top_peers, start=1):
            expected.append(
                (
                    symbol,
                    rank,
                    peer,
                    len(returns[[symbol, peer]].dropna()),
                    symbol_corr[peer],
                )
            )
    rows = [
        (symbol, minute, value)
        for (minute, symbol), value in returns.stack().dropna().items()
    ]
    returns_df = make_df(
        spark, "symbol string, window_start timestamp, log_return double", rows
    )
    assert_rows(find_correlated_peers(returns_df, tile_symbols=2), expected)
