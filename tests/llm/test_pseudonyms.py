"""Tests for format-preserving pseudonymization. All keys, numbers and addresses are synthetic."""

import re
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import array, col

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    assert_no_python_udfs,
    collect_dicts,
    documents,
    stored,
    table,
    with_conflicting_columns,
)
from tickwright.llm import plans
from tickwright.llm.feistel import FeistelCipher, cell
from tickwright.llm.pseudonyms import pseudonymize, restore

TEST_KEY = "a key made up for the tests"
VALID_PII = {
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "+1 (212) 555-0142": "phone",
    "+1 (012) 555-0142": "phone",
    "+44 20 7946 0958": "phone",
    "078-05-1120": "ssn",
    "192.0.2.17": "ip",
    "2020-02-29": "date",
    "Jo.Doe7@mail.example.com": "email",
}
PII_NEAR_MISSES = [
    "4111111111111112",
    "x4111111111111111",
    "DE88 3704 0044 0532 0130 00",
    "(212) 555-014",
    "1700000000004",
    "666-05-1120",
    "078-00-1120",
    "192.0.2.256",
    "1.2.3.4.5",
    "2021-02-29",
    "1899-12-31",
    "2100-01-01",
    "13/13/2020",
    "2020/02-29",
    "30 February 2020",
    "June 31st, 2020",
    "in May 2020, on 5 May",
    "version 2.0, 1,000 or 12345",
]


def pseudonyms(spark, texts, key=TEST_KEY) -> list[str]:
    return [
        row["text"]
        for row in collect_dicts(pseudonymize(documents(spark, texts), key), "doc_id")
    ]


def shape(text: str) -> str:
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "0", text)))


def passes_luhn(number: str) -> bool:
    digits = [int(digit) for digit in reversed(re.findall(r"\d", number))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    compact = iban.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def test_cipher_is_bijective_in_range_and_null_out_of_range(spark):
    id_col = col("id")
    cells = array(
        cell(id_col % 7 + 3, 3, 9), cell(id_col % 11, 0, 10), cell(id_col % 4, 0, 2)
    )
    rows = collect_dicts(
        spark.range(7 * 11 * 4).select(
            cells["value"].alias("old"),
            FeistelCipher(TEST_KEY).permute(cells, "t").alias("new"),
        )
    )
    in_range = [row for row in rows if row["old"][2] <= 2]
    assert sorted(row["new"] for row in in_range) == sorted(
        row["old"] for row in in_range
    )
    assert sum(row["new"] == row["old"] for row in in_range) < 8
    assert all(row["new"] is None for row in rows if row not in in_range)


def test_replaces_pii_preserving_format_and_validity(spark):
    rows = collect_dicts(
        pseudonymize(
            documents(spark, [f"at {value}." for value in VALID_PII]), TEST_KEY
        ),
        "doc_id",
    )
    assert [row["pseudonym_kinds"] for row in rows] == [
        [kind] for kind in VALID_PII.values()
    ]
    masked = [row["text"][3:-1] for row in rows]
    assert all(
        a != b and shape(a) == shape(b) for a, b in zip(VALID_PII, masked, strict=True)
    )
    assert all(map(passes_luhn, masked[:2])) and all(map(passes_mod_97, masked[2:4]))
    assert max(map(int, masked[8].split("."))) <= 255
    assert masked[10].endswith("@mail.example.com")


def test_pii_near_misses_are_unchanged(spark):
    assert pseudonyms(spark, PII_NEAR_MISSES) == PII_NEAR_MISSES


def test_pseudonyms_are_consistent_across_formats_but_differ_by_key(spark):
    variants = [
        "4111-1111-1111-1111",
        "4111111111111111",
        "+1 (212) 555-0142",
        "212.555.0142",
    ]
    texts = [
        *variants,
        "1984-03-07",
        "07.03.1984",
        "03/07/1984",
        "JO@a.example",
        "jo@a.example",
    ]
    masked = pseudonyms(spark, texts)
    digits = ["".join(re.findall(r"\d", text)) for text in masked]
    assert digits[0] == digits[1] and digits[2] == "1" + digits[3]
    day = date.fromisoformat(masked[4])
    assert masked[5:7] == [f"{day:%d.%m.%Y}", f"{day:%m/%d/%Y}"]
    assert masked[7].lower() == masked[8]
    assert not set(masked) & set(pseudonyms(spark, texts, "another made-up key"))


def test_textual_dates_match_numeric_dates_and_round_trip(spark):
    ordinal_suffixes = {
        1: "st",
        2: "nd",
        3: "rd",
        21: "st",
        22: "nd",
        23: "rd",
        31: "st",
    }

    def format_date_variants(day: date) -> str:
        ordinal = f"{day.day}{ordinal_suffixes.get(day.day, 'th')}"
        return f"{day:%F, %Y/%m/%d, {day.day} %B %Y, %B {ordinal}, %Y or the {ordinal} of %B %Y.}"

    texts = [
        format_date_variants(date(1900, 1, 1) + timedelta(days=n))
        for n in range(0, 73_049, 367)
    ]
    masked = pseudonyms(spark, texts)
    assert (
        masked
        == [format_date_variants(date.fromisoformat(text[:10])) for text in masked]
        != texts
    )
    assert [
        row["text"]
        for row in collect_dicts(restore(documents(spark, masked), TEST_KEY), "doc_id")
    ] == texts
    assert len(set(pseudonyms(spark, ["07 May 1984", "7 May 1984"]))) == 1


def test_distinct_dates_map_to_distinct_valid_dates(spark):
    dates = [
        str(date(1900, 1, 1) + timedelta(days=n))
        for n in [*range(0, 73_049, 37), 73_048]
    ]
    masked = [date.fromisoformat(text) for text in pseudonyms(spark, dates)]
    assert len(set(masked)) == len(dates) and all(
        1900 <= day.year <= 2099 for day in masked
    )


def test_corpus_pii_is_pseudonymized_and_restorable_with_key(spark, corpus):
    pii_pattern = re.compile(
        r"\b\d{16}\b|\(\d{3}\) 555-\d{4}\b|\b(?:\d+\.){3}\d+\b|\S+@mail\d"
    )
    original_texts = {row["doc_id"]: row["text"] for row in stored(corpus, "documents")}
    result_df = plans.pseudonymized_documents(spark, corpus)
    assert_no_python_udfs(result_df)
    for row in collect_dicts(result_df):
        matches = pii_pattern.findall(original_texts[row["doc_id"]])
        invalid_cards = [
            value for value in matches if value.isdigit() and not passes_luhn(value)
        ]
        assert [value for value in matches if value in row["text"]] == invalid_cards
        assert matches or row["text"] == original_texts[row["doc_id"]]
    restored = collect_dicts(restore(result_df, plans.DEMO_PSEUDONYM_KEY))
    assert {row["doc_id"]: row["text"] for row in restored} == original_texts


def test_handles_edge_case_inputs(spark):
    long_text = (
        "a" * 5_000 + " " + " and ".join([*VALID_PII, *PII_NEAR_MISSES]) + "\n"
    ) * 200
    input_df = table(
        spark,
        [(None, None), (1, ""), (2, long_text), (2, long_text)],
        "doc_id long, text string",
    )
    masked_df = pseudonymize(
        with_conflicting_columns(input_df, "n_pseudonyms"), TEST_KEY
    )
    restored = collect_dicts(restore(masked_df, TEST_KEY), "doc_id")
    assert [row["text"] for row in restored] == ["", long_text, long_text, None]
    assert [row["n_pseudonyms"] for row in restored] == [0, 2200, 2200, 0]
    assert_conflicting_columns_preserved(restored)
    assert pseudonyms(spark, []) == []
    with pytest.raises(ValueError):
        pseudonymize(input_df, "")
