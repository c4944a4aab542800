"""Tests for the corpus query CLI."""

import pyarrow.parquet as pq

from tests.llm.corpus import stored
from tickwright.llm.__main__ import main


def test_previews_query_or_writes_full_output(spark, corpus, tmp_path, capsys):
    main(["formatted_chats", corpus])
    assert "<turn><role>" in capsys.readouterr().out
    main(["main_texts", corpus, "--output", str(tmp_path / "texts")])
    assert pq.read_table(tmp_path / "texts").num_rows == len(stored(corpus, "pages"))


def test_ablation_report_counts_failed_documents_per_rule(spark, corpus, tmp_path):
    main(["rule_ablations", corpus, "--output", str(tmp_path / "rules")])
    failures_by_rule = {
        row["rule"]: row["failed"]
        for row in pq.read_table(tmp_path / "rules").to_pylist()
    }
    word_counts = [
        len(row["text"].encode().split()) for row in stored(corpus, "documents")
    ]
    assert failures_by_rule["too_few_words"] == sum(count < 50 for count in word_counts)


def test_warns_when_using_default_pseudonymization_key(spark, corpus, caplog):
    main(["pseudonymized_documents", corpus])
    assert "anyone can undo" in caplog.text
