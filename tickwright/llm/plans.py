"""Predefined corpus queries, each a function of ``(spark, data_dir)``.

A corpus is a directory of Parquet tables named ``<name>.parquet``:

- ``documents``: doc_id, text, lang, source, n_chars
- ``labels``: doc_id, toxic (0 or 1), for a subset of the documents
- ``benchmark``: item_id, text; the test items that must be excluded from training data
- ``pages``: page_id, url, html
- ``conversations``: conv_id, turn, role, text
"""

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, crc32, get, lit, size

from tickwright.llm import chat, quality, url_filter
from tickwright.llm.decontamination import find_leaks
from tickwright.llm.line_dedup import remove_repeated_lines
from tickwright.llm.near_dedup import group_near_duplicates
from tickwright.llm.packing import SequenceLimits, assemble_sequences, pack_examples
from tickwright.llm.page_differencing import extract_main_text
from tickwright.llm.pseudonyms import pseudonymize
from tickwright.llm.toxicity import score_toxicity, train_toxicity
from tickwright.sources.dataset import table_path

log = logging.getLogger(__name__)

URL_RULES = (
    url_filter.Rule("allow", "org"),
    url_filter.Rule("block", "example.org", "/es/"),
    url_filter.Rule("block", "example.org", "/en/1"),
    url_filter.Rule("allow", "com", "/fr/"),
    url_filter.Rule("block", "com", "/de/"),
)

CHAT_LIMITS = SequenceLimits(tokens=4096, segments=8, loss_tokens=3072)

PSEUDONYM_KEY_CONF = "spark.tickwright.pseudonyms.secret"
# For demos only: this key is public, so anyone can reverse pseudonyms generated with it.
DEMO_PSEUDONYM_KEY = "public trial key"


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one corpus table."""
    return spark.read.parquet(table_path(data_dir, table))


def default_tokenizer_path() -> str:
    """Return the path of the byte-level BPE tokenizer under ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using URL rules, falling back to a model trained on all pages."""
    pages = read_corpus(spark, data_dir, "pages")
    urls = pages.select("page_id", "url")
    segmenter = url_filter.train_segmenter(pages)
    model = url_filter.train_url_model(
        url_filter.label_by_keywords(urls, segmenter), segmenter
    )
    return url_filter.classify_urls(urls, model, URL_RULES).drop("url")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out 20% of the documents' labels for testing."""
    documents = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    model = train_toxicity(
        documents, read_corpus(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted,
        "n_matches",
        "worst_clause",
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing template boilerplate."""
    return extract_main_text(read_corpus(spark, data_dir, "pages"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing a benchmark item or a passage from one, with the matching span."""
    documents = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    matches = concat("leaks", "passages")
    best_match = get(matches, 0)
    return find_leaks(documents, read_corpus(spark, data_dir, "benchmark")).select(
        "doc_id",
        "contaminated",
        size(matches).cast("long").alias("n_items"),
        coalesce(best_match["similarity"], lit(0.0)).alias("similarity"),
        best_match["item_id"].alias("item_id"),
        best_match["start"].alias("span_start"),
        best_match["end"].alias("span_end"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines from each document."""
    documents = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    n_removed = size("removed_lines").cast("long").alias("n_removed_lines")
    return remove_repeated_lines(documents).select(
        "doc_id", "text", "n_lines", n_removed
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the retained representative."""
    documents = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    return group_near_duplicates(documents).drop("text")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk's position and checksum."""
    chunks = pack_examples(
        read_corpus(spark, data_dir, "documents"), default_tokenizer_path()
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
    )


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failed rules and whether it passes the default policy."""
    documents = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    metrics = quality.compute_quality_metrics(documents).drop("text")
    base_failed = ~quality.BASE_POLICY.keeps(col("failure_bits"))
    results = quality.apply_policy(metrics.withColumn("base_failed", base_failed))
    leading_columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    leading_columns += ["base_failed", "kept"]
    return results.select(*leading_columns, *results.drop(*leading_columns).columns)


def rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents that fail each quality rule and those that would be kept without it."""
    documents = read_corpus(spark, data_dir, "documents").select("text")
    return quality.compute_ablations(quality.compute_quality_metrics(documents))


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as training text, with the spans that contribute to the loss."""
    turns = read_corpus(spark, data_dir, "conversations")
    return chat.format_conversations(chat.with_text_parts(turns))


def chat_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack conversations into sequences of up to 4,096 tokens, with loss on assistant turns."""
    column_mapping = {"conv_id": "doc_id", "formatted": "text"}
    examples = formatted_chats(spark, data_dir).withColumnsRenamed(column_mapping)
    chunks = pack_examples(
        examples, default_tokenizer_path(), CHAT_LIMITS, loss_spans="loss_spans"
    )
    return assemble_sequences(chunks)


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize PII in the documents using the key from the Spark session config."""
    documents = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    key = spark.conf.get(PSEUDONYM_KEY_CONF, DEMO_PSEUDONYM_KEY)
    if key == DEMO_PSEUDONYM_KEY:
        log.warning(
            "%s is not set, so anyone can undo these pseudonyms", PSEUDONYM_KEY_CONF
        )
    return pseudonymize(documents, key)
