"""Document quality rules, evaluated once and stored as a bitmask so the text is never rescanned.

:func:`compute_quality_metrics` computes metrics for each document and sets one bit per failed rule.
The resulting table can be stored without the text and used to apply a policy, compare policies and
run per-rule ablations. This module uses only built-in Spark expressions.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    arrays_zip,
    bit_and,
    bit_count,
    col,
    count,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    transform,
    when,
)

from tickwright.llm.columns import derive_columns, null_to_empty, record

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"

# Failure predicate for each rule, over a document's metrics. A rule's bit is its position here, and
# persisted bitmasks depend on that order: append new rules and new thresholds at the end.
RULES: dict[str, Callable[[Column], Column]] = {
    "too_few_words": lambda m: m["n_words"] < 50,
    "mostly_repeated_phrases": lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"],
    "symbol_heavy": lambda m: 100 * m["n_symbols"] > 10 * m["n_words"],
    "mostly_duplicate_lines": lambda m: 100 * m["n_dup_lines"] > 50 * m["n_lines"],
    "shouting": lambda m: 100 * m["n_capitals"] > 50 * m["n_letters"],
    "few_letters": lambda m: 100 * m["n_letters"] < 50 * m["word_chars"],
    "garbled": lambda m: 100 * m["n_garbled"] > m["word_chars"],
    "short_words": lambda m: m["word_chars"] < 3 * m["n_words"],
    "long_words": lambda m: m["word_chars"] > 10 * m["n_words"],
    "many_repeated_phrases": lambda m: 100 * m["n_repeat_words"] > 35 * m["n_words"],
    "many_duplicate_lines": lambda m: 100 * m["n_dup_lines"] > 35 * m["n_lines"],
    "unfinished_lines": lambda m: 100 * m["n_finished_lines"] < 12 * m["n_lines"],
}


def mask(rules: Iterable[str]) -> int:
    """Return the bitmask for the given rule names."""
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


@dataclass(frozen=True)
class QualityPolicy:
    """Keeps documents that fail no ``fatal`` rules and at most ``tolerated`` ``minor`` rules."""

    version: int
    fatal: tuple[str, ...]
    minor: tuple[str, ...] = ()
    tolerated: int = 0

    def keeps(self, failure_bits: Column) -> Column:
        """Return whether a document with the given failure bitmask passes this policy."""
        minor_failures = bit_count(failure_bits.bitwiseAND(mask(self.minor)))
        return (failure_bits.bitwiseAND(mask(self.fatal)) == 0) & (
            minor_failures <= self.tolerated
        )


BASE_POLICY = QualityPolicy(1, fatal=("too_few_words", "mostly_repeated_phrases"))
STANDARD_POLICY = QualityPolicy(
    2,
    fatal=(
        *BASE_POLICY.fatal,
        *(
            "symbol_heavy",
            "mostly_duplicate_lines",
            "shouting",
            "few_letters",
            "garbled",
        ),
    ),
    minor=(
        *("short_words", "long_words", "unfinished_lines"),
        *("many_repeated_phrases", "many_duplicate_lines"),
    ),
    tolerated=1,
)


def compute_quality_metrics(documents: DataFrame) -> DataFrame:
    """Add per-document quality metrics and a ``failure_bits`` bitmask of the failed rules.

    Words are delimited by ASCII whitespace. Lines that contain no words are ignored.

    - ``n_words``: word count; ``word_chars``: code points in those words, including ``n_letters``,
      ``n_capitals``, ``n_symbols`` and ``n_garbled`` (replacement and control characters)
    - ``n_repeat_words``: words covered by a word trigram that occurs at least twice
    - ``n_lines``: line count; ``n_dup_lines``: duplicates of an earlier line;
      ``n_finished_lines``: lines that end in terminal punctuation

    Null or empty text gets zero for every metric and fails only ``too_few_words``. Each row is
    evaluated independently and in full, without a shuffle, in O(n log n) time for n words.
    Duplicate rows get identical metrics, and empty input returns no rows. Existing columns are
    preserved unless their names collide with an added column.
    """
    return derive_columns(
        documents,
        null_to_empty("text"),
        _split_words_and_lines,
        _sort_trigrams,
        _compute_text_metrics,
        _add_failure_bits,
    )


def apply_policy(
    metrics_df: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add ``kept`` and ``policy_version`` columns, reading only ``failure_bits``."""
    passes_policy = policy.keeps(col("failure_bits"))
    return metrics_df.withColumns(
        {"policy_version": lit(policy.version), "kept": passes_policy}
    )


def failed_rules(failure_bits: Column) -> Column:
    """Decode a failure bitmask into an array of rule names."""
    names = (when(failure_bits.bitwiseAND(mask([rule])) != 0, rule) for rule in RULES)
    return array_compact(array(*names))


def compute_ablations(
    metrics_df: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Compute the effect of disabling each ``rule`` that at least one document fails.

    ``failed`` counts the documents that fail the rule. ``rescued`` and ``rescued_words`` count the
    rejected documents and words that would pass without it. ``implies`` lists the other rules that
    every failing document also fails, which make this rule redundant.
    """
    rule_bits = array(
        *(record(rule=lit(rule), bit=lit(mask([rule]))) for rule in RULES)
    )
    other_failures = col("failure_bits").bitwiseXOR(col("bit"))
    is_rescued = (
        policy.keeps(other_failures) & ~policy.keeps(col("failure_bits"))
    ).cast("long")
    return (
        _failure_histogram(metrics_df)
        .select("*", inline(rule_bits))
        .filter(col("failure_bits").bitwiseAND(col("bit")) != 0)
        .groupBy("rule")
        .agg(
            F.sum("documents").alias("failed"),
            F.sum(is_rescued * col("documents")).alias("rescued"),
            F.sum(is_rescued * col("words")).alias("rescued_words"),
            failed_rules(bit_and(other_failures)).alias("implies"),
        )
    )


def compare_policies(
    metrics_df: DataFrame, old: QualityPolicy, new: QualityPolicy
) -> DataFrame:
    """Count ``documents`` and ``words``, grouped by ``kept_before`` and ``kept_after``."""
    bits = col("failure_bits")
    return (
        _failure_histogram(metrics_df)
        .groupBy(
            old.keeps(bits).alias("kept_before"), new.keeps(bits).alias("kept_after")
        )
        .agg(F.sum("documents").alias("documents"), F.sum("words").alias("words"))
    )


def _failure_histogram(metrics_df: DataFrame) -> DataFrame:
    """Aggregate document and word counts to one row per distinct failure bitmask."""
    aggregations = count("*").alias("documents"), F.sum("n_words").alias("words")
    return metrics_df.groupBy("failure_bits").agg(*aggregations)


def _split_words_and_lines(text: Column) -> Column:
    return record(
        words=regexp_extract_all(text, lit(WORD_PATTERN), 0),
        lines=F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
    )


def _sort_trigrams(split: Column) -> Column:
    """Build the word trigrams and sort them so that duplicates are adjacent."""
    words = split["words"]
    num_trigrams = greatest(size(words) - 2, lit(0))
    trigrams = arrays_zip(
        *(F.slice(words, pos, num_trigrams).alias(f"word_{pos}") for pos in (1, 2, 3)),
        F.slice(sequence(lit(0), num_trigrams), 1, num_trigrams).alias("start"),
    )
    return record(
        n_words=size(words),
        characters=array_join(words, ""),
        lines=split["lines"],
        phrases=sort_array(trigrams),
    )


def _count_repeated_trigram_words(trigrams: Column) -> Column:
    def words_match(trigram: Column, other: Column) -> Column:
        first, second, third = (
            trigram[f"word_{pos}"] == other[f"word_{pos}"] for pos in (1, 2, 3)
        )
        return third & second & first

    def is_repeated(trigram: Column, index: Column) -> Column:
        return words_match(trigram, get(trigrams, index - 1)) | words_match(
            trigram, get(trigrams, index + 1)
        )

    starts = F.filter(trigrams, is_repeated)["start"]
    word_positions = flatten(
        transform(starts, lambda start: array(start, start + 1, start + 2))
    )
    return size(array_distinct(word_positions))


def _compute_text_metrics(parts: Column) -> Column:
    characters = parts["characters"]
    lines = parts["lines"]
    punctuated_lines = F.filter(
        lines, lambda line: line.rlike(r"""[.!?…。"'”»)]\s*+\z""")
    )
    metrics = {
        "n_words": parts["n_words"],
        "word_chars": length(characters),
        "n_letters": length(regexp_replace(characters, r"[^\p{L}\p{M}]+", "")),
        "n_capitals": regexp_count(characters, lit(r"\p{Lu}")),
        "n_symbols": regexp_count(characters, lit(SYMBOL_PATTERN)),
        "n_garbled": regexp_count(characters, lit(r"[\x00-\x1F\uFFFD]")),
        "n_repeat_words": _count_repeated_trigram_words(parts["phrases"]),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_finished_lines": size(punctuated_lines),
    }
    return record(**{name: value.cast("long") for name, value in metrics.items()})


def _add_failure_bits(measured: Column) -> Column:
    bits = sum(
        predicate(measured).cast("long") * mask([rule])
        for rule, predicate in RULES.items()
    )
    return measured.withField("failure_bits", bits)
