"""Integration tests for the five-stage corpus pipeline."""

import random
import string

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import collect_dicts, table, with_conflicting_columns

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def random_sentence(rng: random.Random, length: int) -> list[str]:
    return ["".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(length)]


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory) -> str:
    """Write a synthetic corpus with one target document per stage, plus edge cases and clean rows."""
    rng = random.Random(14)
    corpus_dir = tmp_path_factory.mktemp("planted")
    first, second, third, fourth, benchmark_text = (
        " ".join(random_sentence(rng, 80)) + "." for _ in range(5)
    )
    texts = {
        1: first,
        2: "Too short.",
        3: None,
        4: first,
        5: f"{second}\n{first}",
        6: first[:279] + "\n" + first[280:],
        7: f"{third} {benchmark_text}",
        None: fourth,
    }
    rows = [
        (doc_id, text, None, "web", text and len(text))
        for doc_id, text in texts.items()
    ]
    docs_df = with_conflicting_columns(
        table(spark, rows + rows[:1], DOCUMENT_SCHEMA), "kept", "n_lines", "start"
    )
    pq.write_table(docs_df.toArrow(), corpus_dir / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}),
        corpus_dir / "benchmark.parquet",
    )
    return str(corpus_dir)


def test_each_stage_removes_only_its_target_documents(spark, planted, tmp_path):
    docs_df, ids_by_stage = spark.read.parquet(f"{planted}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, planted).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        assert docs_df.dtypes == table(spark, [], DOCUMENT_SCHEMA).dtypes
        assert all(row["n_chars"] == len(row["text"]) for row in collect_dicts(docs_df))
        ids_by_stage.append([row["doc_id"] for row in collect_dicts(docs_df, "doc_id")])
    assert ids_by_stage == [
        [1, 1, 4, 5, 6, 7, None],
        [1, 1, 5, 6, 7, None],
        [1, 5, 7, None],
        [1, 5, None],
    ]


def test_full_pipeline_packs_retained_documents(spark, planted):
    pieces = collect_dicts(corpus_pipeline.run(spark, planted), "doc_id")
    assert [piece["doc_id"] for piece in pieces] == [1, 5, None]
    assert all(len(piece["token_ids"]) == 4 * piece["doc_tokens"] for piece in pieces)


def test_line_dedup_does_not_hide_benchmark_contamination(spark, tmp_path):
    # The benchmark item and documents are synthetic.
    rng = random.Random(23)
    benchmark_text = "\n".join(
        " ".join(random_sentence(rng, length)) + "." for length in (20, 25, 6)
    )
    first, second, third, fourth, clean = (
        " ".join(random_sentence(rng, 80)) + "." for _ in range(5)
    )
    texts = [
        f"{first} {benchmark_text} {second}",
        f"{third} {benchmark_text} {fourth}",
        clean,
    ]
    rows = [(doc_id, text, None, "web", len(text)) for doc_id, text in enumerate(texts)]
    pq.write_table(
        table(spark, rows, DOCUMENT_SCHEMA).toArrow(), tmp_path / "documents.parquet"
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}),
        tmp_path / "benchmark.parquet",
    )
    assert {
        piece["doc_id"]
        for piece in collect_dicts(corpus_pipeline.run(spark, str(tmp_path)))
    } == {2}


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_empty_input_produces_empty_output(spark, planted, stage):
    assert collect_dicts(stage(spark, table(spark, [], DOCUMENT_SCHEMA), planted)) == []
