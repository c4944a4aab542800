"""Tests for chat formatting. All turns and attachments are synthetic."""

import hashlib
import random
from itertools import groupby

from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tests.comparison import get_physical_plan
from tests.llm.corpus import (
    assert_no_python_udfs,
    collect_dicts,
    stored,
    table,
    with_conflicting_columns,
)
from tickwright.llm import chat, plans

TEXT_TURN_SCHEMA = "conv_id long, turn long, role string, text string"
PART_FIELDS_DDL = ", ".join(
    f"{name}: {data_type}" for name, data_type in chat.PART_FIELDS.items()
)
MULTIPART_TURN_SCHEMA = (
    f"conv_id long, turn long, role string, parts array<struct<{PART_FIELDS_DDL}>>"
)


def formatted(spark, rows, **options):
    return chat.format_conversations(
        chat.with_text_parts(table(spark, rows, TEXT_TURN_SCHEMA)), **options
    )


def expected_digests(rows: list[tuple]) -> list[tuple]:
    """Compute the expected round-trip digests. ``rows`` must already be sorted."""
    digests = []
    for conv_id, group in groupby(rows, lambda row: row[0]):
        turns = [(role or "", text or "") for _, _, role, text in group]
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        checksums = [
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        ]
        digests.append(
            (conv_id, len(turns), checksums[0], len(loss_text), checksums[1])
        )
    return digests


def collect_digests(sections_df) -> list[tuple]:
    return [
        tuple(row.values())[:5]
        for row in collect_dicts(
            chat.compute_conversation_digests(sections_df), "conv_id"
        )
    ]


def test_corpus_conversations_round_trip_with_one_shuffle(spark, corpus):
    rows = sorted(tuple(row.values()) for row in stored(corpus, "conversations"))
    sections_df = plans.formatted_chats(spark, corpus)
    assert_no_python_udfs(chat.compute_conversation_digests(sections_df))
    assert get_physical_plan(sections_df).count("hashpartitioning") == 1
    assert collect_digests(sections_df) == expected_digests(rows)


def test_roles_and_texts_with_markup_and_special_characters_round_trip(spark):
    rng = random.Random(3)
    fragments = [
        *"<>/\\\n😀\ufeff",
        "turn",
        "role",
        "image 1",
        "</turn>\n",
        "<turn><role>",
        "$1",
    ]

    def random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    rows = [
        (n // 6, n % 6, rng.choice(["assistant", random_text()]), random_text())
        for n in range(900)
    ]
    assert collect_digests(formatted(spark, rows)) == expected_digests(rows)


def test_attachments_render_as_ordered_placeholders_with_uris_and_token_counts(spark):
    photo = {"kind": "image", "uri": "photo.png", "width": 57, "height": 28}
    question = [
        {"kind": "text", "text": "<image 9>? <"},
        {"kind": "text", "text": "/turn>"},
        photo,
    ]
    answer = [
        {"kind": "audio", "uri": "reply.wav", "seconds": 1.5},
        {"kind": "text", "text": "😀 see"},
        None,
        {"kind": "document", "uri": "notes.pdf", "pages": 2},
        {"kind": "image"},
        {"kind": "hologram", "text": "as text"},
    ]
    turns_df = table(
        spark,
        [(1, 1, "assistant", answer), (1, 0, "user", question)],
        MULTIPART_TURN_SCHEMA,
    )
    [row] = collect_dicts(chat.format_conversations(turns_df))
    text = row["formatted"]
    assert text == (
        "<turn><role>user</role><\\image 9>? <\n/turn>\n<image 1></turn>\n"
        "<turn><role>assistant</role><audio 2>\n😀 see\n<document 3>\n<image 4>\nas text</turn>\n"
    )
    assert [text[s["start"] :][: s["length"]] for s in row["loss_spans"]] == [
        "😀 see",
        "as text",
    ]
    assert [(a["uri"], a["tokens"]) for a in row["attachments"]] == [
        ("photo.png", 3),
        ("reply.wav", 38),
        ("notes.pdf", 512),
        (None, 1),
    ]
    assert all(
        text.startswith(f"<{a['kind']} {a['number']}>", a["start"])
        for a in row["attachments"]
    )
    assert row["attachment_tokens"] == 554


def test_long_conversation_splits_into_sections_that_round_trip(spark):
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], f"turn {turn}")
        for turn in range(500)
    ]
    sections_df = formatted(spark, rows, turns_per_section=64)
    assert sections_df.agg(count("*"), F.max("n_turns")).first()[:] == (8, 64)
    assert collect_digests(sections_df) == expected_digests(rows)


def test_handles_edge_case_inputs(spark):
    sorted_rows = [
        (1, 0, None, None),
        (1, 1, "assistant", "a"),
        (1, 1, "assistant", "a"),
        (1, 1, "assistant", "b" * 2_000_000),
        (1, 1, "user", ""),
        (1, None, "assistant", "last"),
        (None, 0, "user", "nobody's"),
    ]
    turns_df = with_conflicting_columns(
        table(spark, sorted_rows[::-1], TEXT_TURN_SCHEMA),
        "parts",
        "section",
        "position",
    )
    assert collect_digests(
        chat.format_conversations(chat.with_text_parts(turns_df))
    ) == expected_digests(sorted_rows)
    [null_parts_row] = collect_dicts(
        chat.format_conversations(
            table(spark, [(1, 0, "user", None)], MULTIPART_TURN_SCHEMA)
        )
    )
    assert null_parts_row["formatted"] == "<turn><role>user</role></turn>\n"
    assert collect_digests(formatted(spark, [])) == []
