"""Main text extraction for web pages by diffing each against its nearest neighbour on the same host.

Pages with similar paths share a template. Sorting by host and path makes them adjacent, and the
longest common subsequence (LCS) of two such pages' lines is that template.

Adverts and comments vary between pages but are still boilerplate. They are removed if template
lines separate them from the article, or if the markup labels them as boilerplate.

Pages are compared as sketches, which store line hashes instead of lines and are deduplicated by
digest. The line text is shuffled only once, to combine it with the indices of the lines to keep.
"""

from bisect import bisect_left, bisect_right
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from hashlib import blake2b
from itertools import accumulate, chain, compress, groupby, islice
from operator import itemgetter
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    first,
    lit,
    monotonically_increasing_id,
    sha2,
    sort_array,
    spark_partition_id,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tickwright.llm.arrays import split_batches, decode_strings
from tickwright.llm.columns import let
from tickwright.llm.html_lines import FURNITURE, PROSE, parse_page
from tickwright.llm.urls import extract_host, extract_path
from tickwright.sources.scratch import Workbench

# Number of distinct pages on each side, in URL order, covered by the initial neighbour search.
_NEIGHBOUR_RADIUS = 3
_BATCH_ROWS = 256

_SKETCH_FIELDS = {
    "key": pa.string(),
    "host": pa.string(),
    "digest": pa.binary(),
    "page_id": pa.int64(),
    "title": pa.int64(),
    "longest": pa.int64(),
    "lines": pa.binary(),
    "lengths": pa.binary(),
    "labels": pa.binary(),
    "closeness": pa.binary(),
}
_PARTITIONED_FIELDS = {**_SKETCH_FIELDS, "stretch": pa.int32()}
_SWEEP_FIELDS = {**_PARTITIONED_FIELDS, "lonely": pa.bool_(), "direction": pa.int32()}
_DIFF_FIELDS = {
    "kept": pa.list_(pa.int32()),
    "neighbour_id": pa.int64(),
    "n_shared_lines": pa.int64(),
    "n_other_lines": pa.int64(),
}


def extract_main_text(pages: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Extract the main text from ``html``, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    ``neighbour_id`` identifies the nearby page on the same host with the longest common path
    prefix. Any number of empty pages and duplicates of the page are skipped, and identical pages
    on a host get the same text. ``n_shared_lines`` counts lines removed as shared with the
    neighbour; ``n_other_lines`` counts those separated from the article or labelled as boilerplate.
    Paragraphs inside ``<article>`` are always kept, since two articles may quote the same passage.

    A page with no neighbour or no host is filtered by its markup alone. Null HTML yields
    empty text. Duplicate rows each get a result, and other columns are ignored. Pages are never
    truncated, and empty input returns no rows.

    The sorted pages are split into ``num_partitions`` equal ranges (default: the shuffle partition
    count), so a large host is spread over many tasks. The partition count does not affect the result.
    """
    spark = pages.sparkSession
    num_partitions = num_partitions or int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    sort_key = concat_ws(
        "\0", extract_host("url"), extract_path("url"), col("page_id").cast("string")
    )
    row_hash = (
        unhex(sha2(concat_ws("\0", sort_key, "html"), 256)).substr(1, 16).alias("row")
    )
    keyed_pages = pages.select(
        row_hash, col("page_id").cast("long"), "url", sort_key.alias("key"), "html"
    )
    with Workbench(spark) as workbench:
        pages_with_host = keyed_pages.withColumn("host", extract_host("url"))
        sketches = workbench.store(
            _parse_pages(pages_with_host, _build_sketch, _SKETCH_FIELDS), "sketches"
        )
        distinct_sketches = (
            sketches.where(F.length("lines") > 0)
            .groupBy("digest")
            .agg(F.min(struct(*_SKETCH_FIELDS)).alias("first"))
            .select("first.*")
        )
        paired_pages = workbench.store(
            _diff_with_neighbours(
                workbench.store(distinct_sketches, "distinct"), num_partitions
            ),
            "paired",
        )
        diffs = paired_pages.where(~col("lonely")).select("digest", *_DIFF_FIELDS)
        if not paired_pages.where("lonely").isEmpty():
            diffs = diffs.unionByName(
                _diff_unmatched_pages(paired_pages, num_partitions)
            )
        diff_struct = struct(*_DIFF_FIELDS).alias("verdict")
        diffs_by_row = sketches.join(diffs, "digest").select("row", diff_struct)
        return _apply_page_diffs(
            keyed_pages.drop("key"), workbench.deliver(diffs_by_row, "verdicts")
        )


def longest_common_subsequence(left: Sequence[str], right: Sequence[str]) -> list[int]:
    """Return the indices in ``left`` of an LCS with ``right``, in linear space (Hirschberg)."""
    codes = {line: code for code, line in enumerate(set(left).intersection(right))}
    positions = [i for i, line in enumerate(left) if line in codes]
    left_codes = np.array([codes[left[i]] for i in positions])
    right_codes = np.array([codes[line] for line in right if line in codes])
    return [positions[i] for i in _align(left_codes, right_codes, 0)]


def _align(left: np.ndarray, right: np.ndarray, offset: int) -> Iterator[int]:
    if np.array_equal(left, right) or (len(left) == 1 and left[0] in right):
        yield from range(offset, offset + len(left))
    elif len(left) > 1 and len(right):
        mid = len(left) // 2
        forward = _lcs_lengths(left[:mid], right)
        backward = _lcs_lengths(left[mid:][::-1], right[::-1])
        split = np.argmax(forward + backward[::-1])
        yield from _align(left[:mid], right[:split], offset)
        yield from _align(left[mid:], right[split:], offset + mid)


def _lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length of ``left`` with each prefix of ``right``."""
    lengths = np.zeros(len(right) + 1, np.int32)
    for line in left:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (right == line))
        )
    return lengths


def _parse_pages(
    pages: DataFrame, parse_row: Callable[[dict, str], dict], fields: dict
) -> DataFrame:
    """Apply ``parse_row`` to each page's columns and HTML, returning ``row`` and ``fields``."""
    schema = pa.schema({"row": pa.binary(), **fields})

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "html"):
            rows = map(
                parse_row,
                batch.drop_columns("html").to_pylist(),
                decode_strings(batch["html"]),
            )
            yield pa.RecordBatch.from_pylist(list(rows), schema)

    return pages.mapInArrow(parse_batches, from_arrow_schema(schema))


def _map_sketch_partitions(
    sketches: DataFrame, transform: Callable[..., Iterator[dict]], fields: dict
) -> DataFrame:
    """Apply ``transform`` to each partition's sketches in order, with output schema ``fields``."""
    schema = pa.schema(fields)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages = (
            page
            for batch in split_batches(batches, "lines")
            for page in batch.to_pylist()
        )
        results = transform(pages)
        while rows := list(islice(results, _BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(rows, schema)

    return sketches.mapInArrow(map_batches, from_arrow_schema(schema))


def _build_sketch(row: dict, source: str) -> dict:
    """Build a page's hash sketch. ``longest`` is the hash of its longest content line, if any."""
    page = parse_page(source)
    content_lines = compress(page.lines, (label != FURNITURE for label in page.labels))
    return row | {
        "digest": blake2b(repr((row["host"], *page)).encode(), digest_size=16).digest(),
        "title": _hash_text(page.title),
        "longest": _hash_text(
            max(content_lines, key=lambda line: (len(line), line), default="")
        ),
        "lines": np.array(list(map(_hash_text, page.lines)), np.int64).tobytes(),
        "lengths": np.array(list(map(len, page.lines)), np.int32).tobytes(),
        "labels": page.labels,
        "closeness": page.closeness,
    }


def _hash_text(text: str) -> int | None:
    digest = blake2b(text.encode(), digest_size=8).digest()
    return int.from_bytes(digest, signed=True) if text else None


def _get_line_hashes(page: dict) -> list[int]:
    return np.frombuffer(page.get("lines", b""), np.int64).tolist()


def _get_content_lengths(page: dict) -> dict[int, int]:
    """Map line hashes to line lengths, excluding boilerplate (``FURNITURE``) lines."""
    lengths = np.frombuffer(page["lengths"], np.int32).tolist()
    lines = zip(_get_line_hashes(page), lengths, page["labels"], strict=True)
    return {
        line_hash: length for line_hash, length, label in lines if label != FURNITURE
    }


def _diff_with_neighbours(sketches: DataFrame, num_partitions: int) -> DataFrame:
    """Diff each sketch against its neighbour, setting ``lonely`` if only near duplicates are nearby."""
    boundaries = sketches.sparkSession.sparkContext.broadcast(
        _find_partition_boundaries(sketches.select("key"), num_partitions)
    )
    assigned_pages = _map_sketch_partitions(
        sketches,
        partial(_assign_partitions, boundaries),
        {**_PARTITIONED_FIELDS, "home": pa.bool_()},
    )
    sorted_pages = assigned_pages.repartitionById(
        num_partitions, "stretch"
    ).sortWithinPartitions("key", "digest")
    return _map_sketch_partitions(
        sorted_pages,
        _diff_partition,
        {**_PARTITIONED_FIELDS, **_DIFF_FIELDS, "lonely": pa.bool_()},
    )


def _find_partition_boundaries(keys: DataFrame, num_partitions: int) -> list[list[str]]:
    """Return a window of consecutive keys per partition boundary, centred on the split point."""
    position = monotonically_increasing_id() % 2**33
    boundary_keys = (
        keys.repartitionByRange(num_partitions, "key")
        .sortWithinPartitions("key")
        .select("key", spark_partition_id().alias("range"), position.alias("position"))
        .where((col("range") > 0) & (col("position") < 2 * _NEIGHBOUR_RADIUS))
        .groupBy("range")
        .agg(sort_array(collect_list("key")).alias("seam"))
    )
    return sorted(
        row.seam
        for row in boundary_keys.collect()
        if len(row.seam) == 2 * _NEIGHBOUR_RADIUS
    )


def _assign_partitions(seams: Broadcast, pages: Iterator[dict]) -> Iterator[dict]:
    """Assign each page to its ``home`` partition, replicating boundary pages to the adjacent one."""
    start_keys, split_keys, end_keys = (
        [boundary[i] for boundary in seams.value] for i in (0, _NEIGHBOUR_RADIUS, -1)
    )
    for page in pages:
        key = page["key"]
        for partition_id in range(
            bisect_left(end_keys, key), bisect_right(start_keys, key) + 1
        ):
            yield page | {
                "stretch": partition_id,
                "home": partition_id == bisect_right(split_keys, key),
            }


def _diff_partition(pages: Iterator[dict]) -> Iterator[dict]:
    for page, nearby in _iter_with_nearby_pages(pages):
        if page["home"]:
            neighbour = _find_neighbour(page, nearby)
            is_unmatched = (
                not neighbour
                and len(nearby) >= _NEIGHBOUR_RADIUS
                and page["longest"] is not None
            )
            yield page | _diff_page(page, neighbour) | {"lonely": is_unmatched}


def _iter_with_nearby_pages(pages: Iterator[dict]) -> Iterator[tuple[dict, list[dict]]]:
    """Yield each page with the same-host pages in its sliding window, nearest first."""
    window = deque([None] * (2 * _NEIGHBOUR_RADIUS), 2 * _NEIGHBOUR_RADIUS + 1)
    indices_by_distance = sorted(
        range(2 * _NEIGHBOUR_RADIUS + 1), key=lambda i: abs(i - _NEIGHBOUR_RADIUS)
    )
    for next_page in chain(pages, [None] * _NEIGHBOUR_RADIUS):
        window.append(next_page)
        page, *others = (window[i] for i in indices_by_distance)
        if page:
            nearby = [
                other
                for other in others
                if other and other["host"] == page["host"] != ""
            ]
            yield page, nearby


def _diff_unmatched_pages(paired_pages: DataFrame, num_partitions: int) -> DataFrame:
    """Diff unmatched (``lonely``) pages, using the nearest non-duplicate on each side as candidates.

    Their hosts are scanned in both directions. Each partition first carries its few candidates over
    to later partitions, so the search covers the whole host without any task reading all of it.
    """

    def scan_partitions(
        pages: DataFrame, transform: Callable[..., Iterator[dict]], fields: dict
    ) -> DataFrame:
        sort_key = struct("key", "digest")
        sorted_pages = pages.repartitionById(
            num_partitions, "stretch"
        ).sortWithinPartitions(
            "direction", "host", when(col("direction") > 0, sort_key), sort_key.desc()
        )
        return _map_sketch_partitions(sorted_pages, transform, fields)

    unmatched_pages = paired_pages.where("lonely")
    pages = (
        paired_pages.join(unmatched_pages.select("host").distinct(), "host", "semi")
        .withColumn("direction", explode(lit([1, -1])))
        .select(*_SWEEP_FIELDS)
    )
    carryover = (
        scan_partitions(pages, _get_carryover_candidates, _SWEEP_FIELDS)
        .join(
            unmatched_pages.select("host", col("stretch").alias("later")).distinct(),
            "host",
        )
        .where((col("later") - col("stretch")) * col("direction") > 0)
        .withColumns({"stretch": col("later"), "lonely": lit(False)})
        .drop("later")
    )
    candidates = (
        scan_partitions(
            pages.unionByName(carryover),
            _find_preceding_non_duplicates,
            {**_SKETCH_FIELDS, "seeker": pa.binary()},
        )
        .groupBy("seeker")
        .agg(sort_array(collect_list(struct(*_SKETCH_FIELDS))).alias("others"))
        .withColumnRenamed("seeker", "digest")
    )
    pages_with_candidates = unmatched_pages.select(*_SKETCH_FIELDS).join(
        candidates, "digest", "left"
    )
    return _map_sketch_partitions(
        pages_with_candidates,
        _diff_with_candidates,
        {"digest": pa.binary(), **_DIFF_FIELDS},
    )


def _get_carryover_candidates(pages: Iterator[dict]) -> Iterator[dict]:
    """Yield the candidates to carry over to later partitions, per scan direction and host."""
    for _, group in groupby(pages, itemgetter("direction", "host")):
        candidates = []
        for page in group:
            candidates = _prune_candidates([page, *candidates])
        yield from candidates


def _find_preceding_non_duplicates(pages: Iterator[dict]) -> Iterator[dict]:
    """Yield the nearest preceding non-duplicate, in scan order, of each unmatched page (``seeker``)."""
    for _, group in groupby(pages, itemgetter("direction", "host")):
        candidates = []
        for page in group:
            if page["lonely"]:
                non_duplicates = (
                    other for other in candidates if _find_neighbour(page, [other])
                )
                yield from (
                    other | {"seeker": page["digest"]}
                    for other in islice(non_duplicates, 1)
                )
            candidates = _prune_candidates([page, *candidates])


def _prune_candidates(pages: list[dict]) -> list[dict]:
    """Keep only the pages that could be the list's first non-duplicate of some other page.

    Such a page lacks a line common to all earlier pages, or to all except those with one title. Each
    candidate thus eliminates a line, so their count is bounded by page length, not list length.
    """
    # Maps each title to the lines common to all pages without it; None until such a page is seen.
    common_by_title, candidates = {None: None}, []
    for page in pages:
        lines = set(_get_line_hashes(page))
        updates = {
            title: lines if common is None else lines & common
            for title, common in common_by_title.items()
            if (title is None or title != page["title"])
            and (common is None or common - lines)
        }
        if updates:
            common_by_title = (
                {page["title"]: common_by_title[None]} | common_by_title | updates
            )
            candidates.append(page)
    return candidates


def _diff_with_candidates(pages: Iterator[dict]) -> Iterator[dict]:
    return (
        page | _diff_page(page, _find_neighbour(page, page["others"] or []))
        for page in pages
    )


def _diff_page(page: dict, neighbour: dict) -> dict:
    labels = page["labels"]
    lcs_indices = longest_common_subsequence(
        _get_line_hashes(page), _get_line_hashes(neighbour)
    )
    shared_indices = {i for i in lcs_indices if labels[i] != PROSE}
    content_indices = [
        i
        for i, label in enumerate(labels)
        if i not in shared_indices and label != FURNITURE
    ]
    kept_indices = _filter_article_adjacent_lines(page, content_indices)
    return {
        "kept": kept_indices,
        "neighbour_id": neighbour.get("page_id"),
        "n_shared_lines": len(shared_indices),
        "n_other_lines": len(labels) - len(shared_indices) - len(kept_indices),
    }


def _filter_article_adjacent_lines(page: dict, content_indices: list[int]) -> list[int]:
    """Return the indices of content lines not separated from the article by a removed line.

    The article comprises the ``PROSE`` lines and the smallest element enclosing the headline that
    contains another line and at least half of the text in ``content_indices``.
    """
    if len(content_indices) < 2:
        return content_indices
    closeness = page["closeness"]
    labels = page["labels"]
    lengths = np.frombuffer(page["lengths"], np.int32).tolist()
    ranked_indices = sorted(content_indices, key=lambda i: -closeness[i])
    cumulative_chars = list(accumulate(lengths[i] for i in ranked_indices))
    min_closeness = closeness[
        ranked_indices[max(1, bisect_left(cumulative_chars, cumulative_chars[-1] / 2))]
    ]
    run_ids = {i: i - rank for rank, i in enumerate(content_indices)}
    article_runs = {
        run_ids[i]
        for i in content_indices
        if closeness[i] >= min_closeness or labels[i] == PROSE
    }
    return [i for i in content_indices if run_ids[i] in article_runs]


def _find_neighbour(page: dict, candidates: list[dict]) -> dict:
    """Return the non-duplicate candidate with the longest common path prefix, or an empty dict.

    A candidate counts as a duplicate if diffing against it leaves no content, or at most half of
    what another candidate leaves, or if it shares both the page's title and its longest line.
    """
    content_lengths = _get_content_lengths(page)
    candidates = sorted(
        candidates, key=lambda other: -len(commonprefix([page["key"], other["key"]]))
    )
    remaining_lines = [
        content_lengths.keys() - _get_line_hashes(other) for other in candidates
    ]
    remaining_chars = [
        sum(map(content_lengths.get, lines)) for lines in remaining_lines
    ]
    for other, lines, n_chars in zip(
        candidates, remaining_lines, remaining_chars, strict=True
    ):
        same_title = page["title"] is not None and page["title"] == other["title"]
        if 2 * n_chars > max(remaining_chars) and not (
            same_title and page["longest"] not in lines
        ):
            return other
    return {}


def _apply_page_diffs(pages: DataFrame, diffs: DataFrame) -> DataFrame:
    """Filter each page to the lines kept by its diff, matching pages to diffs on ``row``."""

    def with_lines(row: dict, source: str) -> dict:
        return row | {"lines": "\n".join(parse_page(source).lines)}

    fields = {"page_id": pa.int64(), "url": pa.string(), "lines": pa.string()}
    kept_lines = let(
        F.split("lines", "\n"),
        lambda lines: F.transform("verdict.kept", lambda i: lines[i]),
    )
    count_columns = ("n_shared_lines", "n_other_lines")
    return (
        _parse_pages(pages, with_lines, fields)
        .unionByName(diffs, allowMissingColumns=True)
        .withColumn("verdict", first("verdict", True).over(Window.partitionBy("row")))
        .where(col("lines").isNotNull())
        .withColumn("text", concat_ws("\n", kept_lines))
        .select(
            "page_id",
            "url",
            "text",
            F.length("text").cast("long").alias("n_chars"),
            "verdict.neighbour_id",
            *(
                coalesce(col("verdict")[name], lit(0)).alias(name)
                for name in count_columns
            ),
        )
    )
