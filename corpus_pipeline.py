"""Five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_DIR OUTPUT

``DATA_DIR`` contains ``documents.parquet`` and ``benchmark.parquet``. Each stage takes
``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
return the ``documents`` schema and drop any extra columns. Null text is treated as empty, rows
with a null or duplicate id are processed normally, and empty input produces empty output.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from tickwright.llm.decontamination import find_leaks
from tickwright.llm.line_dedup import remove_repeated_lines
from tickwright.llm.near_dedup import drop_near_duplicates
from tickwright.llm.packing import pack_examples
from tickwright.llm.plans import default_tokenizer_path, read_corpus
from tickwright.llm.quality import apply_policy, compute_quality_metrics
from tickwright.session import build_session
from tickwright.sources.scratch import Workbench

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the standard quality policy; null and empty texts fail as too short."""
    return (
        apply_policy(compute_quality_metrics(docs))
        .filter("kept")
        .select(DOCUMENT_COLUMNS)
    )


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines and update ``n_chars``, dropping documents that lose all their words."""
    num_removed = size("removed_lines")
    return (
        remove_repeated_lines(docs)
        .filter((num_removed == 0) | (num_removed < col("n_lines")))
        .withColumn(
            "n_chars", when(num_removed > 0, length("text")).otherwise(col("n_chars"))
        )
        .select(DOCUMENT_COLUMNS)
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the lowest id in each cluster."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item or passage; an empty benchmark drops none."""
    flagged_df = find_leaks(docs, read_corpus(spark, sf_dir, "benchmark"))
    return flagged_df.filter(~col("contaminated")).select(DOCUMENT_COLUMNS)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence."""
    return pack_examples(docs, default_tokenizer_path())


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_corpus(spark, sf_dir, "documents")
    *cleaning_stages, (last_name, last_stage) = STAGES
    with Workbench(spark) as workbench:
        for name, stage in cleaning_stages:
            docs = workbench.store(stage(spark, docs, sf_dir), name)
        return workbench.deliver(last_stage(spark, docs, sf_dir), last_name)


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(build_session(), sys.argv[1]).write.parquet(sys.argv[2])
