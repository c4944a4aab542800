"""Tests for the abuse grammar and model training. All insults and threats are synthetic."""

import random
import re
import zlib
from functools import reduce
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparison import get_physical_plan, collect_sorted_rows, get_shuffle_columns
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    collect_dicts,
    documents,
    random_words,
    stored,
    table,
    with_conflicting_columns,
)
from tickwright.llm import abuse_grammar, plans, toxicity
from tickwright.llm.abuse_grammar import CASCADE, AbuseGrammar
from tickwright.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from tickwright.llm.transducers import Automaton, Transducer
from tickwright.sources.scratch import Workbench

LABEL_SCHEMA = "doc_id long, toxic int"
TOXIC_TEXTS = [
    "You are an idiot.",
    "What a complete moron!",
    "I will kill you.",
    "Du bist ein Dummkopf.",
    "I'm not angry, but you are stupid.",
    "She said hello. You idiot.",
]
NON_TOXIC_TEXTS = [
    "You are not an idiot.",
    "They called you an idiot.",
    'The note read "Go away. You idiot" and nothing else.',
    "I would never hurt you.",
    "This will kill the process.",
    "A fine day.",
]


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def enumerate_outputs(
    transducer: Transducer, symbols: tuple[str, ...]
) -> list[tuple[tuple, float]]:
    """Return the output and weight of every path through the transducer for ``symbols``."""
    paths = [((), 1.0, transducer.start)]
    for symbol in symbols:
        paths = [
            ((*prefix, output), weight * arc_weight, next_state)
            for prefix, weight, state in paths
            for output, arc_weight, next_state in transducer.arcs(state, symbol)
        ]
    return [
        (output, weight * transducer.final(state)) for output, weight, state in paths
    ]


def test_composition_matches_applying_transducers_sequentially():
    alphabet = [
        abuse_grammar.OTHER,
        abuse_grammar.INSULT,
        *abuse_grammar.WORDS_BY_CATEGORY,
    ]
    automaton = Automaton(reduce(Transducer.compose, CASCADE), alphabet)
    rng = random.Random(12)
    for clause in [
        *product(alphabet, repeat=3),
        *(rng.choices(alphabet, k=9) for _ in range(300)),
    ]:
        outputs = [(tuple(clause), 1.0)]
        for transducer in CASCADE:
            outputs = [
                (out, w * v)
                for symbols, w in outputs
                for out, v in enumerate_outputs(transducer, symbols)
            ]
        expected = max(weight for _, weight in outputs)
        assert automaton.best_weight(
            [[(symbol, 1.0)] for symbol in clause]
        ) == pytest.approx(expected)


def test_clause_weights_reflect_target_negation_and_reported_speech():
    grammar = AbuseGrammar({"idiot": 1.0})
    clauses = [
        "you utter idiot",
        "idiot that you are",
        "an idiot",
        "he said you idiot",
        "you are no idiot",
    ]
    weights = [grammar.scan(clause)[1][0].weight for clause in clauses]
    assert weights == sorted(set(weights), reverse=True) and weights[0] == 1


def test_untrained_model_distinguishes_abuse_from_benign_mentions(spark):
    scored = collect_dicts(
        score_toxicity(
            documents(spark, TOXIC_TEXTS + NON_TOXIC_TEXTS), ToxicityModel()
        ),
        "doc_id",
    )
    assert [row["text"] for row in scored if row["score"] >= 0.5] == TOXIC_TEXTS
    assert scored[5]["worst_clause"] == "you idiot"


def test_training_learns_insults_but_not_cooccurring_words(spark):
    rng = random.Random(13)
    insults = ["blorp", "snerk", "glumph"]
    cooccurring_words = [f"bystander{letter}" for letter in "abcdefgh"]
    toxic = [random_words(rng, 20, 300) + [rng.choice(insults)] for _ in range(60)]
    toxic += [[*cooccurring_words, "blorp", f"copy{n}"] for n in range(15)]
    texts = [
        " ".join(words)
        for words in toxic + [random_words(rng, 20, 300) for _ in range(400)]
    ]
    labels_df = table(
        spark, [(n, int(n < len(toxic))) for n in range(len(texts))], LABEL_SCHEMA
    )
    model = train_toxicity(documents(spark, texts), labels_df)
    assert model.insults.keys() - ToxicityModel().insults.keys() == set(insults)


def test_learned_stem_generalizes_to_unseen_word_forms(spark):
    rng = random.Random(14)
    forms = [f"blorp{suffix}" for suffix in ("e", "en", "s", "ig", "isch", "o")]
    toxic = [random_words(rng, 20, 300) + [form] for form in forms * 3]
    non_toxic = [
        random_words(rng, 20, 300) + [rng.choice(["blorten", "blase"])]
        for _ in range(200)
    ]
    texts = [" ".join(words) for words in toxic + non_toxic]
    labels_df = table(
        spark, [(n, int(n < len(toxic))) for n in range(len(texts))], LABEL_SCHEMA
    )
    model = train_toxicity(documents(spark, texts), labels_df)
    assert model.insults.keys() - ToxicityModel().insults.keys() == {"blorp-"}
    unseen_df = documents(
        spark, ["du Blorpin", "keine Blorpin", "du Blorten", "du Blorpographie"]
    )
    scored = collect_dicts(score_toxicity(unseen_df, model), "doc_id")
    assert [row["score"] >= 0.5 for row in scored] == [True, False, False, False]


def test_training_does_not_shuffle_text_column(spark, monkeypatch):
    shuffles, original_store = [], Workbench.store

    def record_shuffles_and_store(workbench, df, label):
        shuffles.extend(get_shuffle_columns(df))
        return original_store(workbench, df, label)

    monkeypatch.setattr(Workbench, "store", record_shuffles_and_store)
    labels_df = table(
        spark,
        enumerate([1] * len(TOXIC_TEXTS) + [0] * len(NON_TOXIC_TEXTS)),
        LABEL_SCHEMA,
    )
    train_toxicity(documents(spark, TOXIC_TEXTS + NON_TOXIC_TEXTS), labels_df)
    assert shuffles and not any("text" in columns for columns in shuffles)


def test_whole_words_are_filtered_before_stem_shuffle(spark):
    toxic = ["snerk blorpe the", "snerk blorpen the", "blorps once", "", None]
    non_toxic = ["the blorpo idiot", "the end", None]
    rows = [*product(toxic, [True]), *product(non_toxic, [False])]
    candidates_df = toxicity._find_candidate_terms(
        table(spark, rows, "text string, toxic boolean")
    )
    operators = re.findall(r"(?m)^\(\d+\) (\w+)", get_physical_plan(candidates_df))
    assert collect_sorted_rows(candidates_df, "entry", "toxic", "harmless") == [
        ("blorp-", 3, 1),
        ("idiot", 0, 1),
        ("snerk", 2, 0),
    ]
    assert operators[operators.index("Generate") + 1] == "Filter"


def test_training_deduplicates_texts_and_prefers_toxic_label(spark):
    texts = ["you blorp", "a blorp", "blorp again", "fine", "", None]
    labels = list(enumerate([1, 1, 1, 0, 0, 0]))
    baseline = train_toxicity(
        documents(spark, texts), table(spark, labels, LABEL_SCHEMA)
    )
    # ID 0 has two texts, ID 1 has two labels, and every text has a duplicate labelled non-toxic.
    rows = [
        *zip([0, 1, 0, 3, 4, 5], texts),
        *enumerate(texts, 10),
        (None, "blorp alone"),
    ] * 2
    labels += [(1, 0), (None, 0), *((doc_id, 0) for doc_id in range(10, 16))]
    for ordered_rows in (rows, rows[::-1]):
        duplicated_df = table(spark, ordered_rows, "doc_id long, text string")
        assert (
            train_toxicity(duplicated_df, table(spark, labels, LABEL_SCHEMA))
            == baseline
        )
    assert baseline.insults["blorp"] == round(3 / 11, 6)
    assert (
        train_toxicity(documents(spark, texts[:-1]), table(spark, labels, LABEL_SCHEMA))
        != baseline
    )


def test_obfuscated_and_plain_spellings_have_equal_weight():
    grammar = AbuseGrammar({"idiot": 1.0, "fool": 1.0, "sot": 1.0})
    words = ["idiot", "1D10T", "idiooooot", "iiiiidiot", "foooool", "f00l"]
    assert len({grammar.scan(f"you {word}")[1][0].weight for word in words}) == 1
    assert grammar.scan("you owe 507 for the soot")[1] == []


def test_held_out_precision_and_recall_exceed_thresholds(spark, large_corpus):
    labels = {row["doc_id"]: row["toxic"] for row in stored(large_corpus, "labels")}
    scored = collect_dicts(plans.toxicity_scores(spark, large_corpus))
    assert all(row["held_out"] == is_held_out(row["doc_id"]) for row in scored)
    pairs = [
        (row["predicted"], labels.get(row["doc_id"]))
        for row in scored
        if row["held_out"]
    ]
    tp, fp, fn = (pairs.count(pair) for pair in [(1, 1), (1, 0), (0, 1)])
    assert tp / (tp + fp) > 0.95 and tp / (tp + fn) > 0.85


def test_held_out_labels_do_not_leak_into_training(spark, corpus, tmp_path):
    labels = [
        row | {"toxic": 1 - row["toxic"]} if is_held_out(row["doc_id"]) else row
        for row in stored(corpus, "labels")
    ]
    for name, rows in {
        "labels": labels,
        "documents": stored(corpus, "documents")[::-1],
    }.items():
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{name}.parquet")
    flipped_df, original_df = (
        plans.toxicity_scores(spark, path) for path in (str(tmp_path), corpus)
    )
    assert collect_sorted_rows(flipped_df) == collect_sorted_rows(original_df)


def test_handles_edge_case_inputs(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "you idiot"),
        (3, "you idiot"),
        (4, "fine " * 300_000 + "you idiot"),
        (None, "fine"),
    ]
    input_df = with_conflicting_columns(
        table(spark, rows, "doc_id long, text string"), "score", "toxic"
    )
    labels_df = table(
        spark, [(1, 0), (2, None), (3, 1), (3, 0), (None, 1), (99, 1)], LABEL_SCHEMA
    )
    model = train_toxicity(input_df, with_conflicting_columns(labels_df, "text"))
    scored = collect_dicts(score_toxicity(input_df, model), "doc_id")
    assert [row["n_matches"] for row in scored] == [0, 0, 1, 1, 1, 0]
    assert [row["score"] > 0.5 for row in scored[:4]] == [False, False, True, True]
    assert_conflicting_columns_preserved(scored)
    empty_df = documents(spark, [])
    assert train_toxicity(empty_df, labels_df) == ToxicityModel()
    assert train_toxicity(input_df, table(spark, [], LABEL_SCHEMA)) == ToxicityModel()
    assert collect_dicts(score_toxicity(empty_df, ToxicityModel())) == []
