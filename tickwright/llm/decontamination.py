"""Detect verbatim or lightly edited benchmark items anywhere in training documents.

A window that meets the similarity threshold must contain one of the item's rarest shingles. These
are looked up at every word position, and all item-sized windows around a hit are verified using
weighted shingles, so no match is missed. Verbatim passages are looked up the same way, by their
word n-grams. The benchmark is broadcast, so the documents are never shuffled.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrow_udf,
    col,
    collect_set,
    concat,
    explode,
    lit,
    pmod,
    size,
    sort_array,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from tickwright.llm.arrays import find_run_offsets, iter_column_slices, decode_strings
from tickwright.llm.columns import (
    derive_columns,
    unique_column_name,
    null_to_empty,
    record,
)
from tickwright.llm.shingle_counts import count_shingles
from tickwright.llm.words import HashedWords, shingles, split_words, word_spans
from tickwright.sources.scratch import Workbench

_LEAKS_TYPE = pa.list_(
    pa.struct(
        {
            "similarity": pa.float64(),
            "item_id": pa.int64(),
            "start": pa.int64(),
            "end": pa.int64(),
        }
    )
)
# Index overhead per item, expressed as an equivalent number of text characters.
_ITEM_CHARS = 200
# Up to this many items can share a passage without it counting as template text, even if they make
# up the whole benchmark.
_FEW_ITEMS = 10


@dataclass(frozen=True)
class DecontaminationConfig:
    """Settings for leak detection.

    A leak is a window with at least ``threshold`` of an item's shingle weight, or ``passage_words``
    consecutive words from it. A benchmark larger than ``block_chars`` is searched block by block.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    passage_words: int = 13
    block_chars: int = 4_000_000

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("need 0 < threshold <= 1")
        if not 2 <= self.shingle_words <= self.passage_words:
            raise ValueError("need 2 <= shingle_words <= passage_words")


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Add ``contaminated``, and ``leaks`` with the best window per matched item, most similar first.

    ``benchmark`` has ``item_id`` and ``text``. Each leak has the ``item_id``, the window's ``start``
    and ``end`` in code points, and its ``similarity``: the fraction of the item's shingle weight
    that the window contains. A shingle in ``n`` of ``N`` items has the IDF weight
    ``1 + ln((1 + N) / (1 + n))``, so text shared by many items contributes little. Matching ignores
    case and punctuation.

    Also adds ``passages``, with the same schema, holding the longest verbatim passage from each
    remaining item. A passage contaminates a document however little of the item it covers. Only
    template text, shared by most items and by more than ten, is excluded from passages.

    Items shorter than one shingle, including nulls, never match, and items are deduplicated.
    Documents are evaluated independently and need no ID. Text is searched in full regardless of
    length, ties go to the earliest window, and null or empty text has no leaks. An empty input
    produces no rows, and input columns are preserved unless they share a name with an output column.
    """
    items_df = benchmark.select(
        col("item_id").cast("long"), null_to_empty("text").alias("text")
    )
    items_df = items_df.distinct()
    n_items, total_chars = items_df.agg(
        F.count("*"), F.sum(F.length("text") + _ITEM_CHARS)
    ).first()
    n_blocks = (total_chars or 0) // settings.block_chars + 1
    items_df = items_df.withColumn(
        "block", pmod(xxhash64("item_id", "text"), lit(n_blocks))
    )
    common_shingles_df = _find_common_shingles(items_df, settings.shingle_words)

    matches_col = unique_column_name(documents, "found")
    df = documents.withColumn(matches_col, array().cast(from_arrow_type(_LEAKS_TYPE)))

    def add_block_matches(df: DataFrame, block: int) -> DataFrame:
        block_items = items_df.where(col("block") == block).toArrow()
        block_shingles = (
            common_shingles_df.where(array_contains("blocks", block))
            .drop("blocks")
            .toArrow()
        )
        leaks = _search_benchmark_block(
            df, block_items, block_shingles, n_items, settings
        )
        return df.withColumn(matches_col, concat(matches_col, leaks))

    with Workbench(documents.sparkSession) as workbench:
        for block in range(1, n_blocks):
            materialize = (
                workbench.deliver if block == n_blocks - 1 else workbench.store
            )
            df = materialize(add_block_matches(df, block), "searched")
    return derive_columns(
        add_block_matches(df, 0), col(matches_col), partial(_summarize_leaks, settings)
    ).drop(matches_col)


def _summarize_leaks(settings: DecontaminationConfig, found: Column) -> Column:
    sorted_matches = sort_array(found, asc=False)
    return record(
        contaminated=size(found) > 0,
        leaks=F.filter(
            sorted_matches, lambda match: match["similarity"] >= settings.threshold
        ),
        passages=F.filter(
            sorted_matches, lambda match: match["similarity"] < settings.threshold
        ),
    )


def _find_common_shingles(items_df: DataFrame, width: int) -> DataFrame:
    """Return each ``shingle`` shared by multiple items, with the ``items`` count and their ``blocks``."""

    @arrow_udf("array<long>")
    def distinct_shingles(texts: pa.Array) -> pa.Array:
        shingle_lists = [
            hashes.view(np.int64) for hashes, _ in count_shingles(texts, width)
        ]
        return pa.array(shingle_lists, pa.list_(pa.int64()))

    return (
        items_df.select("block", explode(distinct_shingles("text")).alias("shingle"))
        .groupBy("shingle")
        .agg(F.count("*").alias("items"), collect_set("block").alias("blocks"))
        .where(col("items") > 1)
    )


def _search_benchmark_block(
    df: DataFrame,
    items: pa.Table,
    common_shingles: pa.Table,
    n_items: int,
    settings: DecontaminationConfig,
) -> Column:
    block_broadcast = df.sparkSession.sparkContext.broadcast((items, common_shingles))

    @arrow_udf(from_arrow_type(_LEAKS_TYPE))
    def detect_leaks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = _LeakFinder(*block_broadcast.value, n_items, settings)
        for texts in batches:
            for row_slice in iter_column_slices(texts):
                yield pa.array(
                    finder.leaks(decode_strings(texts[row_slice])), _LEAKS_TYPE
                )

    return detect_leaks("text")


class _ShingleIndex:
    """Inverted index from shingles of ``width`` words to benchmark items."""

    def __init__(self, shingles_by_item: dict[int, list[int]], width: int) -> None:
        keys = np.array(
            [key for item_keys in shingles_by_item.values() for key in item_keys],
            np.uint64,
        )
        items = np.array(
            [item for item, item_keys in shingles_by_item.items() for _ in item_keys],
            np.int32,
        )
        order = np.argsort(keys)
        self._width = width
        self._items = items[order]
        self._bounds = find_run_offsets(keys[order])
        self._keys = keys[order][self._bounds[:-1]]
        # A bitmap of leading hash bits rejects nearly all unindexed shingles without a binary search.
        prefix_bits = len(self._keys).bit_length() + 5
        self._marks = np.zeros(2**prefix_bits, bool)
        self._shift = 64 - prefix_bits
        self._marks[self._keys >> self._shift] = True

    def hits(self, words: HashedWords) -> dict[tuple[int, int], list[int]]:
        """Map each (text, item) pair to the sorted word positions where an indexed shingle starts."""
        positions_by_pair = defaultdict(list)
        hashes = shingles(words.hashes, self._width)
        starts = np.flatnonzero(self._marks[hashes >> self._shift])
        slots = np.searchsorted(self._keys, hashes[starts], "right") - 1
        text_indices = np.searchsorted(words.bounds, starts, "right") - 1
        in_bounds = starts + self._width <= words.bounds[text_indices + 1]
        candidates = np.column_stack(
            [text_indices, starts - words.bounds[text_indices], slots]
        )
        for text_index, start, slot in candidates[
            in_bounds & (self._keys[slots] == hashes[starts])
        ].tolist():
            for item in self._items[
                self._bounds[slot] : self._bounds[slot + 1]
            ].tolist():
                positions_by_pair[text_index, item].append(start)
        return positions_by_pair


class _LeakFinder:
    """Searches texts for the items in one benchmark block, using shingle indexes."""

    def __init__(
        self,
        items: pa.Table,
        common_shingles: pa.Table,
        n_items: int,
        settings: DecontaminationConfig,
    ) -> None:
        self._settings, self._n_items = settings, n_items
        self._ids = items["item_id"].to_pylist()
        self._words = split_words(decode_strings(items["text"])).per_text()
        common_hashes = common_shingles["shingle"].to_numpy().view(np.uint64).tolist()
        self._holders = dict(
            zip(common_hashes, common_shingles["items"].to_pylist(), strict=True)
        )
        self._rarest = self._index(self._rarest_shingles, settings.shingle_words)
        self._passages = self._index(self._passage_shingles, settings.passage_words)

    def leaks(self, texts: list[str]) -> list[list[dict]]:
        """Return each text's best matching window per item, falling back to the longest passage."""
        words = split_words(texts)
        words_by_text = words.per_text()
        best_matches = [{} for _ in texts]
        for (text_index, item), hits in self._rarest.hits(words).items():
            window = self._best_window(item, words_by_text[text_index], hits)
            similarity = self._similarity(item, words_by_text[text_index][window])
            if similarity >= self._settings.threshold:
                best_matches[text_index][item] = similarity, window
        for (text_index, item), hits in self._passages.hits(words).items():
            if item not in best_matches[text_index]:
                window = self._longest_passage(item, hits)
                best_matches[text_index][item] = (
                    self._similarity(item, words_by_text[text_index][window]),
                    window,
                )
        return [
            self._described(text, matches)
            for text, matches in zip(texts, best_matches, strict=True)
        ]

    def _index(
        self, extract_keys: Callable[[np.ndarray], list[int]], width: int
    ) -> _ShingleIndex:
        shingles_by_item = {
            item: extract_keys(words)
            for item, words in enumerate(self._words)
            if len(words) >= width
        }
        return _ShingleIndex(shingles_by_item, width)

    def _rarest_shingles(self, words: np.ndarray) -> list[int]:
        """Select an item's rarest shingles until the rest cannot reach the threshold (prefix filtering)."""
        shingle_counts = Counter(self._shingles(words))
        rarest = []
        remaining_weight = total_weight = self._total(shingle_counts)
        for shingle in sorted(
            shingle_counts, key=lambda shingle: self._holders.get(shingle, 1)
        ):
            if (
                _rounded_ratio(remaining_weight, total_weight)
                < self._settings.threshold
            ):
                break
            rarest.append(shingle)
            remaining_weight -= shingle_counts[shingle] * self._weight(shingle)
        return rarest

    def _passage_shingles(self, words: np.ndarray) -> list[int]:
        """Return an item's distinct ``passage_words``-word shingles that are not mostly template text."""
        max_frequency = max(self._n_items / 2, _FEW_ITEMS)
        is_template = [
            self._holders.get(shingle, 1) > max_frequency
            for shingle in self._shingles(words)
        ]
        window_size = self._settings.passage_words - self._settings.shingle_words + 1
        is_content = (
            2 * np.convolve(is_template, np.ones(window_size), "valid") <= window_size
        )
        return np.unique(
            shingles(words, self._settings.passage_words)[is_content]
        ).tolist()

    def _longest_passage(self, item: int, hits: list[int]) -> range:
        """Return the word range of the first longest run of hits, capped at the item's length."""
        longest_run = max(_split_on_gaps(hits, 1), key=len)
        length = min(
            len(longest_run) + self._settings.passage_words - 1, len(self._words[item])
        )
        return range(longest_run[0], longest_run[0] + length)

    def _best_window(self, item: int, words: np.ndarray, hits: list[int]) -> range:
        """Return the earliest item-sized window around the hits with the highest matched weight."""
        width = self._settings.shingle_words
        item_counts = Counter(self._shingles(self._words[item]))
        window_size = item_counts.total()
        best_weight = 0
        best_end = 0
        for cluster in _split_on_gaps(hits, 2 * window_size):
            start = max(cluster[0] - window_size + 1, 0)
            unmatched_counts = dict(item_counts)
            window_weight = 0
            region_shingles = self._shingles(
                words[start : cluster[-1] + window_size + width - 1]
            )
            for i, incoming in enumerate(region_shingles):
                if (
                    i >= window_size
                    and (outgoing := region_shingles[i - window_size])
                    in unmatched_counts
                ):
                    unmatched_counts[outgoing] += 1
                    window_weight -= (
                        self._weight(outgoing) if unmatched_counts[outgoing] > 0 else 0
                    )
                if incoming in unmatched_counts:
                    window_weight += (
                        self._weight(incoming) if unmatched_counts[incoming] > 0 else 0
                    )
                    unmatched_counts[incoming] -= 1
                if window_weight > best_weight:
                    best_weight, best_end = window_weight, start + i
        return range(max(best_end - window_size + 1, 0), best_end + width)

    def _similarity(self, item: int, window: np.ndarray) -> float:
        item_counts, window_counts = (
            Counter(self._shingles(words)) for words in (self._words[item], window)
        )
        return _rounded_ratio(
            self._total(item_counts & window_counts), self._total(item_counts)
        )

    def _shingles(self, words: np.ndarray) -> list[int]:
        return shingles(words, self._settings.shingle_words).tolist()

    def _total(self, counts: Counter) -> int:
        return sum(count * self._weight(shingle) for shingle, count in counts.items())

    def _weight(self, shingle: int) -> int:
        """Return a shingle's IDF weight as a fixed-point integer, so running sums stay exact."""
        idf = math.log((1 + self._n_items) / (1 + self._holders.get(shingle, 1)))
        return int((1 + idf) * 2**52)

    def _described(
        self, text: str, found: dict[int, tuple[float, range]]
    ) -> list[dict]:
        spans = word_spans(text) if found else None
        return [
            {
                "similarity": similarity,
                "item_id": self._ids[item],
                "start": spans[window[0], 0],
                "end": spans[window[-1], 1],
            }
            for item, (similarity, window) in found.items()
        ]


def _rounded_ratio(numerator: int, denominator: int) -> float:
    return round(numerator / denominator, 12)


def _split_on_gaps(positions: list[int], max_gap: int) -> list[np.ndarray]:
    """Split ascending positions wherever consecutive values differ by more than ``max_gap``."""
    return np.split(positions, np.flatnonzero(np.diff(positions) > max_gap) + 1)
