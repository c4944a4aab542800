"""Corpus-wide removal of exact and near-duplicate lines, keeping the first occurrence."""

from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    lit,
    pmod,
    sequence,
    shiftright,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tickwright.llm.arrays import ranges, split_batches, decode_strings, to_blobs
from tickwright.llm.columns import derive_from_lookup, let, null_to_empty, record
from tickwright.llm.set_join import (
    ID_COLUMNS,
    MAX_LIST_ENTRIES,
    find_near_duplicate_ids,
)
from tickwright.llm.words import split_words
from tickwright.sources.scratch import Workbench

_WORD_CHAR_PATTERN = r"[\p{L}\p{M}\p{N}]"
_MAX_ID = 2**63 - 1


def remove_repeated_lines(
    documents: DataFrame,
    threshold: float = 0.8,
    max_list_entries: int = MAX_LIST_ENTRIES,
) -> DataFrame:
    """Remove duplicate lines from ``text``, and add ``n_lines`` and ``removed_lines``.

    Text is split on line feeds, and lines are compared as word sets, ignoring case and punctuation.
    A line is removed if its Jaccard similarity with any earlier line, removed or not, is at least
    ``threshold``. Lines are ordered by ``doc_id``, then by position in the document. The result is
    identical to an all-pairs comparison. ``removed_lines`` contains zero-based line indices.

    Lines with no words are kept but not counted in ``n_lines``. Null text stays null, and null ids
    sort last. Rows with the same id and text are treated as one document and get the same result;
    rows that share only the id are ordered by text hash. Texts and lines are never truncated. Empty
    input returns no rows. Other columns are preserved unless their names collide with an added
    column.
    """
    doc_key = record(major=coalesce("doc_id", lit(_MAX_ID)), variant=F.hash("text"))
    first_occurrences = (
        documents.select(doc_key.alias("document"), "text")
        .mapInArrow(_build_word_sets, "major long, minor long, tokens binary")
        # Group by hash first: Spark sorts these groups, and most word sets share a common prefix.
        .groupBy(xxhash64("tokens"), "tokens")
        .agg(F.min(struct(*ID_COLUMNS)).alias("id"))
        .select("id.*", "tokens")
    )
    with Workbench(documents.sparkSession) as workbench:
        word_sets = workbench.store(first_occurrences, "line-sets")
        duplicate_ids = find_near_duplicate_ids(
            workbench, word_sets, threshold, max_list_entries
        )
        line_idx = pmod("minor", lit(2**32)).cast("int")
        first_indices = collect_list(line_idx)
        duplicate_indices = collect_list(when(col("repeat"), line_idx))
        kept_lines = (
            word_sets.select(*ID_COLUMNS, lit(False).alias("repeat"))
            .union(duplicate_ids.withColumn("repeat", lit(True)))
            .withColumn("variant", shiftright("minor", 32).cast("int"))
            .repartition("major", "variant")
            .groupBy("major", "variant")
            .agg(array_except(first_indices, duplicate_indices).alias("lines"))
            .select(struct("major", "variant").alias("key"), "lines")
        )
        return derive_from_lookup(
            documents,
            doc_key,
            workbench.deliver(kept_lines, "kept-lines"),
            _split_lines,
            _rebuild_document,
        )


def _build_word_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit the id and a blob of sorted, distinct word hashes for each line that has words."""
    for batch in split_batches(batches, "text"):
        doc_lines = [text.split("\n") for text in decode_strings(batch["text"])]
        n_lines = np.array([len(lines) for lines in doc_lines])
        major, variant = (field.to_numpy() for field in batch["document"].flatten())
        hashes, offsets = split_words(list(chain.from_iterable(doc_lines)))
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_first = np.ones(len(hashes) + 1, bool)
        is_first[1:-1], is_first[offsets] = hashes[1:] != hashes[:-1], True
        first_indices = np.flatnonzero(is_first)
        word_sets = {
            "major": np.repeat(major, n_lines),
            "minor": ranges(variant.astype(np.int64) << 32, n_lines),
            "tokens": to_blobs(
                hashes[first_indices[:-1]], np.searchsorted(first_indices, offsets)
            ),
        }
        yield pa.record_batch(word_sets).filter(np.diff(offsets) > 0)


def _split_lines(survivors: Column) -> Column:
    lines = split(null_to_empty("text"), "\n")
    return record(lines=lines, kept=coalesce(survivors["lines"], array()))


def _rebuild_document(document: Column) -> Column:
    lines = document["lines"]
    kept_indices = document["kept"]
    all_indices = sequence(lit(0), size(lines) - 1)

    def drop_lines(removed_indices: Column) -> Column:
        remaining = transform(
            array_except(all_indices, removed_indices), lambda i: lines[i]
        )
        return record(
            text=when(size(removed_indices) > 0, array_join(remaining, "\n")).otherwise(
                col("text")
            ),
            n_lines=(size(kept_indices) + size(removed_indices)).cast("long"),
            removed_lines=removed_indices,
        )

    removal_candidates = array_except(all_indices, kept_indices)
    return let(
        F.filter(removal_candidates, lambda i: lines[i].rlike(_WORD_CHAR_PATTERN)),
        drop_lines,
    )
