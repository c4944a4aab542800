"""Tests for tokenization and sequence packing under token, segment and loss-token limits."""

import random
import zlib
from collections import Counter, defaultdict
from dataclasses import astuple
from itertools import groupby
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    collect_dicts,
    documents,
    random_words,
    stored,
    table,
    with_conflicting_columns,
)
from tickwright.llm import plans
from tickwright.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    pack_bins_by_dot_product,
    pack_examples,
)
from tickwright.llm.tokenization import TOKEN_ID_DTYPE, Encoder

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\u00a0",
    "\u2003",
    "\x1c",
    "\x85",
    "'s",
    "the",
    "12",
    "<|endoftext|>",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=12
).map("".join)


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(plans.default_tokenizer_path())


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoder_and_tokenizer(request) -> tuple[Encoder, Tokenizer]:
    tokenizer_json = (
        Path(plans.default_tokenizer_path()).with_name(request.param).read_text("utf-8")
    )
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def encode_text(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def group_pieces(
    pieces: list[dict], key_col: str, offset_col: str
) -> dict[int, list[dict]]:
    """Group pieces by ``key_col``, asserting that each group is contiguous from offset zero."""
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        assert piece[offset_col] == sum(
            previous["length"] for previous in groups[piece[key_col]]
        )
        groups[piece[key_col]].append(piece)
    return groups


@settings(max_examples=300, deadline=None)
@given(text=TEXT_STRATEGY, times=st.sampled_from([1, 1, 1, 3000]))
def test_encoder_matches_reference_tokenizer(encoder_and_tokenizer, text, times):
    encoder, tokenizer = encoder_and_tokenizer
    encoded = np.frombuffer(encoder.encode(text * times), TOKEN_ID_DTYPE)
    assert encoded.tolist() == encode_text(tokenizer, text * times)


@given(
    st.lists(
        st.tuples(st.integers(1, 16), st.just(1), st.integers(0, 8)),
        min_size=1,
        max_size=30,
    )
)
def test_bin_packing_selects_feasible_item_with_max_dot_product(items):
    demands = np.array(items)
    capacity = np.array([16, 4, 8])
    unassigned = set(range(len(items)))
    for bin_items in pack_bins_by_dot_product(demands, capacity):
        free_capacity = capacity.copy()
        for item in bin_items:
            scores = {
                i: demands[i] / capacity @ (free_capacity / capacity)
                for i in unassigned
                if all(demands[i] <= free_capacity)
            }
            assert scores[item] == max(scores.values())
            unassigned.remove(item)
            free_capacity -= demands[item]
        assert not any(all(demands[item] <= free_capacity) for item in unassigned)
    assert not unassigned


def test_query_packs_each_token_once_with_low_padding(spark, corpus, tokenizer):
    pieces = collect_dicts(plans.packed_pieces(spark, corpus))
    by_document = group_pieces(pieces, "doc_id", "start")
    for row in stored(corpus, "documents"):
        ids = np.array([*encode_text(tokenizer, row["text"]), 0], TOKEN_ID_DTYPE)
        doc_pieces = by_document.pop(row["doc_id"])
        assert (
            sum(piece["length"] for piece in doc_pieces)
            == len(ids)
            == doc_pieces[0]["doc_tokens"]
        )
        assert all(
            p["ids_crc32"] == zlib.crc32(ids[p["start"] :][: p["length"]])
            for p in doc_pieces
        )
    lengths = [
        sum(p["length"] for p in sequence)
        for sequence in group_pieces(pieces, "sequence_id", "offset").values()
    ]
    assert not by_document and max(lengths) <= 1024
    assert sum(lengths) > 0.995 * 1024 * len(lengths)


def test_instruction_packing_respects_limits_and_preserves_loss_mask(spark, tokenizer):
    rng = random.Random(10)
    limits = SequenceLimits(tokens=256, segments=5, loss_tokens=96)
    rows = [
        (
            n,
            " ".join(random_words(rng, rng.choice([1, 3, 40]))),
            " ".join(random_words(rng, rng.choice([1, 5, 45]))),
        )
        for n in range(400)
    ]
    examples_df = table(spark, rows, "doc_id long, question string, text string")
    packed_df = pack_examples(
        examples_df, plans.default_tokenizer_path(), limits, "question", pool_pieces=300
    )
    sequences = collect_dicts(assemble_sequences(packed_df))
    usage = np.array(
        [
            (len(s["loss_mask"]), len(s["segment_lengths"]), sum(s["loss_mask"]))
            for s in sequences
        ]
    )
    peak_utilization = usage.max(axis=0) / [256, 5, 96]
    assert all(0.95 < ratio <= 1 for ratio in peak_utilization)
    assert len(sequences) < 1.1 * (usage.sum(axis=0) / [256, 5, 96]).max()

    ids = np.concatenate(
        [np.frombuffer(sequence["token_ids"], TOKEN_ID_DTYPE) for sequence in sequences]
    )
    mask = np.concatenate([sequence["loss_mask"] for sequence in sequences])
    prompt_ids = [
        token for _, question, _ in rows for token in encode_text(tokenizer, question)
    ]
    answer_ids = [
        token for *_, answer in rows for token in [*encode_text(tokenizer, answer), 0]
    ]
    assert sorted(ids[~mask]) == sorted(prompt_ids) and sorted(ids[mask]) == sorted(
        answer_ids
    )
    repacked_df = pack_examples(
        examples_df.repartition(7),
        plans.default_tokenizer_path(),
        limits,
        "question",
        pool_pieces=300,
    )
    assert collect_sorted_rows(repacked_df) == collect_sorted_rows(packed_df)


def test_chat_packing_applies_loss_only_to_assistant_turns(
    spark, large_corpus, tokenizer
):
    sequences = collect_dicts(plans.chat_sequences(spark, large_corpus))
    turns = stored(large_corpus, "conversations")
    capacity = astuple(plans.CHAT_LIMITS)
    answer_ids = [
        encode_text(tokenizer, turn["text"])
        for turn in turns
        if turn["role"] == "assistant"
    ]
    eos_ids = [0] * len({turn["conv_id"] for turn in turns})
    ids = np.concatenate(
        [np.frombuffer(sequence["token_ids"], TOKEN_ID_DTYPE) for sequence in sequences]
    )
    mask = np.concatenate([sequence["loss_mask"] for sequence in sequences])
    assert np.array_equal(
        np.sort(ids[mask]), np.sort(np.concatenate([*answer_ids, eos_ids]))
    )
    usage = np.array(
        [
            (len(s["loss_mask"]), len(s["segment_lengths"]), sum(s["loss_mask"]))
            for s in sequences
        ]
    )
    assert (usage <= capacity).all()
    assert len(sequences) < 1.2 * (usage.sum(axis=0) / capacity).max()


def test_loss_mask_matches_arbitrary_character_spans(spark, tokenizer):
    rng = random.Random(11)
    limits = SequenceLimits(tokens=12, segments=1, loss_tokens=5)
    span_values = [None, *range(-3, 40)]
    rows = [
        (
            n,
            "é🙂 " + " ".join(random_words(rng, 4)),
            [rng.choices(span_values, k=2) for _ in range(n % 4)],
        )
        for n in range(100)
    ] + [(100, "no spans", None), (101, None, [(0, 5)]), (102, "a null span", [None])]
    schema = (
        "doc_id long, text string, trained array<struct<start: long, length: long>>"
    )
    packed_df = pack_examples(
        table(spark, rows, schema),
        plans.default_tokenizer_path(),
        limits,
        loss_spans="trained",
    )
    masks = {
        row["sequence_id"]: row["loss_mask"]
        for row in collect_dicts(assemble_sequences(packed_df))
    }
    assert all(len(mask) <= 12 and sum(mask) <= 5 for mask in masks.values())
    by_example = group_pieces(collect_dicts(packed_df), "doc_id", "start")
    for doc_id, text, spans in rows:
        non_null_spans = [span for span in spans or [] if span and None not in span]
        covered = {
            pos
            for start, length in non_null_spans
            for pos in range(start, start + length)
        }
        expected = [
            (token, has_loss)
            for has_loss, run in groupby(range(len(text or "")), covered.__contains__)
            for token in encode_text(tokenizer, "".join(text[pos] for pos in run))
        ]
        ids = np.frombuffer(
            b"".join(piece["token_ids"] for piece in by_example[doc_id]), TOKEN_ID_DTYPE
        )
        mask = [
            has_loss
            for piece in by_example[doc_id]
            for has_loss in masks[piece["sequence_id"]]
        ]
        assert list(zip(ids, mask, strict=True)) == [*expected, (0, True)]


def test_duplicate_rows_do_not_skew_pools(spark):
    rows = [(None, "same")] * 3001 + [(n, f"own {n}") for n in range(6000)]
    examples_df = table(spark, rows, "doc_id long, text string")
    packed_df, repacked_df = (
        pack_examples(df, plans.default_tokenizer_path(), pool_pieces=400)
        for df in (examples_df, examples_df.repartition(7))
    )
    pieces = collect_dicts(packed_df)
    assert Counter(piece["doc_id"] for piece in pieces) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert (
        max(map(len, group_pieces(pieces, "sequence_id", "offset").values()))
        == SequenceLimits().segments
    )
    assert (
        max(Counter(piece["sequence_id"] >> 32 for piece in pieces).values()) < 2 * 400
    )
    assert collect_sorted_rows(repacked_df) == collect_sorted_rows(packed_df)


def test_handles_edge_case_inputs(spark, tokenizer):
    rows = [
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, "long " * 200_000),
        (None, "no id"),
    ]
    input_df = with_conflicting_columns(
        table(spark, rows, "doc_id long, text string"), "prompt", "pool", "start"
    )
    pieces = collect_dicts(pack_examples(input_df, plans.default_tokenizer_path()))
    for doc_id in (1, 2, 3, 4, None):
        expected = sum(
            len(encode_text(tokenizer, text)) + 1
            for row_id, text in rows
            if row_id == doc_id
        )
        assert (
            sum(piece["length"] for piece in pieces if piece["doc_id"] == doc_id)
            == expected
        )
    assert len(group_pieces(pieces, "sequence_id", "offset")) == 196
    assert (
        collect_dicts(
            pack_examples(documents(spark, []), plans.default_tokenizer_path())
        )
        == []
    )
    with pytest.raises(ValueError):
        SequenceLimits(loss_tokens=0)
