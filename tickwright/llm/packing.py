"""Pack examples into training sequences under three simultaneous constraints.

Each sequence has a limit on tokens, on segments (for the attention kernel), and on loss tokens
(whose logits dominate memory use). This is a vector bin packing problem, solved with the
dot-product heuristic (Panigrahy et al., 2011).
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tickwright.llm.arrays import split_batches, decode_strings
from tickwright.llm.columns import null_to_empty
from tickwright.llm.tokenization import TOKEN_ID_DTYPE, Encoder

_PIECE_SCHEMA = pa.schema(
    {
        **dict.fromkeys(
            ["doc_id", "start", "length", "loss_tokens", "doc_tokens"], pa.int64()
        ),
        "token_ids": pa.binary(),
        "loss_runs": pa.list_(pa.int32()),
    }
)
_PACKED_PIECE_SCHEMA = _PIECE_SCHEMA.append(pa.field("sequence_id", pa.int64())).append(
    pa.field("offset", pa.int64())
)
_SPANS_TYPE = "array<array<long>>"
# Identical pieces are shuffled in chunks, sized so that this many chunks fill a pool.
_CHUNKS_PER_POOL = 8


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError("every limit must be at least 1")


def pack_examples(
    examples: DataFrame,
    tokenizer_path: str,
    limits: SequenceLimits = SequenceLimits(),
    prompt: str | None = None,
    end_id: int = 0,
    pool_pieces: int = 8192,
    loss_spans: str | None = None,
) -> DataFrame:
    """Tokenize rows of ``doc_id`` and ``text`` into pieces, and assign each piece to a sequence.

    An example consists of the tokens of the column named by ``prompt`` (masked from the loss), the
    tokens of ``text``, and ``end_id``. If ``loss_spans`` names a column of ``start`` and ``length``
    spans, as in formatted chats, only those spans of ``text`` contribute to the loss. Tokens never
    cross a span boundary.

    An example is split only if it exceeds a limit on its own. Each piece has its ``start`` and
    ``length`` within the example's ``doc_tokens`` tokens, its ``token_ids`` (see
    :mod:`tokenization`), and its assigned ``sequence_id`` and ``offset``. ``loss_runs`` is the
    run-length encoded loss mask, alternating masked and loss runs; ``loss_tokens`` is the sum of
    the loss runs. ``tokenizer_path`` only needs to exist on the driver.

    Pieces are hash-partitioned into pools of at most about ``pool_pieces``, which are packed in
    parallel. The result is independent of input order and partitioning, so task retries are
    deterministic. A null or empty text yields only ``end_id``. Every row is packed, even if its id
    is null or duplicated, and large groups of identical rows are spread across pools. Spans may
    overlap or extend beyond the text, and null spans cover nothing. Other columns are ignored.
    Texts are never truncated, and empty input returns no rows.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_broadcast = examples.sparkSession.sparkContext.broadcast(file.read())
    texts = examples.select(
        col("doc_id").cast("long"),
        (null_to_empty(prompt) if prompt else lit("")).alias("prompt"),
        null_to_empty("text").alias("text"),
        (_sorted_span_bounds(loss_spans) if loss_spans else lit(None))
        .cast(_SPANS_TYPE)
        .alias("spans"),
    )
    # Each token covers at least one byte, which bounds the piece count without tokenizing.
    text_bytes = octet_length("prompt") + octet_length("text")
    min_split_length = min(limits.tokens, limits.loss_tokens)
    max_pieces, max_copies = (
        texts.groupBy("doc_id")
        .agg(F.sum(text_bytes).alias("bytes"), count("*").alias("rows"))
        .agg(F.sum("rows") + F.sum("bytes") / min_split_length, F.max("rows"))
        .first()
    )
    n_pools = int(max_pieces or 0) // pool_pieces + 1
    chunk_size = pool_pieces // _CHUNKS_PER_POOL + 1

    def pack_group(key: tuple[pa.Scalar, ...], pool: pa.Table) -> pa.Table:
        return _pack_pool(pool, key[0].as_py(), limits)

    tokenize = partial(_tokenize_into_pieces, tokenizer_broadcast, limits, end_id)
    pieces = texts.mapInArrow(tokenize, from_arrow_schema(_PIECE_SCHEMA))
    return (
        _assign_chunks(pieces, chunk_size, max_copies or 0)
        .withColumn("hash", xxhash64(*_PIECE_SCHEMA.names, "lot"))
        .withColumn("pool", pmod("hash", lit(n_pools)))
        .groupBy("pool")
        .applyInArrow(pack_group, from_arrow_schema(_PACKED_PIECE_SCHEMA))
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Build one unpadded row per sequence: ``token_ids``, ``segment_lengths`` and ``loss_mask``."""

    def decode_loss_mask(runs: Column) -> Column:
        return flatten(
            transform(runs, lambda length, i: array_repeat(i % 2 == 1, length))
        )

    piece = struct("offset", "length", "loss_runs", "token_ids")
    token_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sort_array(collect_list(piece)).alias("pieces"))
        .select(
            "sequence_id",
            token_ids.alias("token_ids"),
            col("pieces.length").alias("segment_lengths"),
            flatten(transform("pieces.loss_runs", decode_loss_mask)).alias("loss_mask"),
        )
    )


def pack_bins_by_dot_product(
    demands: np.ndarray, capacity: np.ndarray
) -> Iterator[list[int]]:
    """Yield the item indices of each bin. Each demand row must be positive and fit an empty bin.

    Each bin is filled greedily with the item that fits and maximizes the dot product of its demand
    and the remaining capacity, both normalized by total capacity. Identical demands are scored once.
    """
    unique_demands, item_types = np.unique(demands, axis=0, return_inverse=True)
    pending_by_type = [[] for _ in unique_demands]
    for item in reversed(range(len(demands))):
        pending_by_type[item_types[item]].append(item)
    demands_by_dim = unique_demands.T.copy()
    scaled_demands = unique_demands / capacity**2.0
    has_pending = np.ones(len(unique_demands), bool)

    while has_pending.any():
        items = []
        remaining = capacity.copy()
        is_feasible = has_pending
        while is_feasible.any():
            best_type = np.argmax(scaled_demands @ remaining * is_feasible)
            items.append(pending_by_type[best_type].pop())
            has_pending[best_type] = bool(pending_by_type[best_type])
            remaining -= unique_demands[best_type]
            is_feasible = has_pending & (demands_by_dim <= remaining[:, None]).all(
                axis=0
            )
        yield items


def _sorted_span_bounds(spans_col: str) -> Column:
    """Return the ``[start, end]`` bounds of each non-empty span, sorted by start."""

    def to_bounds(span: Column) -> Column:
        return array(greatest(span["start"], lit(0)), span["start"] + span["length"])

    non_empty_bounds = F.filter(
        transform(spans_col, to_bounds), lambda pair: pair[0] < pair[1]
    )
    return coalesce(sort_array(non_empty_bounds), array())


def _tokenize_into_pieces(
    definition: Broadcast,
    limits: SequenceLimits,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(definition.value)
    bytes_per_id = TOKEN_ID_DTYPE.itemsize
    eos_bytes = np.array(end_id, TOKEN_ID_DTYPE).tobytes()
    for batch in split_batches(batches, "text"):
        pieces = []
        doc_ids = batch["doc_id"].to_pylist()
        all_spans = batch["spans"].to_pylist()
        prompts = decode_strings(batch["prompt"])
        texts = decode_strings(batch["text"])
        for doc_id, prompt, text, spans in zip(
            doc_ids, prompts, texts, all_spans, strict=True
        ):
            encoded_runs = list(map(encoder.encode, _split_by_loss_spans(text, spans)))
            encoded_runs[0] = encoder.encode(prompt) + encoded_runs[0]
            encoded_runs[-1] += eos_bytes
            ids, start = b"".join(encoded_runs), 0
            for runs in _split_token_runs(
                [len(run) // bytes_per_id for run in encoded_runs], limits
            ):
                length, loss_tokens = sum(runs), sum(runs[1::2])
                piece_token_ids = ids[
                    start * bytes_per_id : (start + length) * bytes_per_id
                ]
                pieces.append(
                    (
                        doc_id,
                        start,
                        length,
                        loss_tokens,
                        len(ids) // bytes_per_id,
                        piece_token_ids,
                        runs,
                    )
                )
                start += length
        yield pa.record_batch(list(zip(*pieces, strict=True)), schema=_PIECE_SCHEMA)


def _split_by_loss_spans(text: str, spans: list[list[int]] | None) -> list[str]:
    """Split text into a flat list of (masked, loss) substring pairs; either may be empty."""
    if spans is None:
        return ["", text]
    boundaries = []
    for start, end in spans:
        if boundaries and start <= boundaries[-1]:
            boundaries[-1] = max(boundaries[-1], end)
        else:
            boundaries += [start, end]
    return [
        *(text[start:end] for start, end in pairwise([0, *boundaries, len(text)])),
        "",
    ]


def _split_token_runs(runs: list[int], limits: SequenceLimits) -> Iterator[list[int]]:
    """Split alternating masked and loss run lengths into the longest pieces within the limits."""
    piece = []
    token_budget = limits.tokens
    loss_budget = limits.loss_tokens
    for i, remaining in enumerate(runs):
        is_loss_run = i % 2
        while remaining > (
            max_length := (
                min(token_budget, loss_budget) if is_loss_run else token_budget
            )
        ):
            yield [*piece, max_length]
            piece = [0] * is_loss_run
            token_budget = limits.tokens
            loss_budget = limits.loss_tokens
            remaining -= max_length
        piece.append(remaining)
        token_budget = token_budget - remaining
        loss_budget = loss_budget - is_loss_run * remaining
    yield piece


def _assign_chunks(pieces: DataFrame, chunk_size: int, max_copies: int) -> DataFrame:
    """Group identical pieces into chunks, adding the chunk index (``lot``) and size (``copies``).

    Counting duplicates requires a shuffle, so it is skipped if no piece can exceed one chunk.
    """
    if max_copies <= chunk_size:
        return pieces.withColumns({"lot": lit(0).cast("long"), "copies": lit(1)})
    chunk_indices = sequence(lit(0), floor((col("count") - 1) / chunk_size))
    return (
        pieces.groupBy(*_PIECE_SCHEMA.names)
        .count()
        .withColumn("lot", explode(chunk_indices))
        .withColumn(
            "copies", least(col("count") - col("lot") * chunk_size, lit(chunk_size))
        )
    )


def _pack_pool(chunks: pa.Table, pool_id: int, limits: SequenceLimits) -> pa.Table:
    order = np.argsort(chunks["hash"].to_numpy())
    pool = chunks.select(_PIECE_SCHEMA.names).take(
        np.repeat(order, chunks["copies"].to_numpy()[order])
    )
    lengths = pool["length"].to_numpy()
    demands = np.stack(
        [lengths, np.ones_like(lengths), pool["loss_tokens"].to_numpy()], axis=1
    )
    sequence_ids = np.empty_like(lengths)
    offsets = np.empty_like(lengths)
    for bin_idx, items in enumerate(
        pack_bins_by_dot_product(demands, np.array(astuple(limits)))
    ):
        offset = 0
        for item in items:
            sequence_ids[item], offsets[item] = pool_id << 32 | bin_idx, offset
            offset += lengths[item]
    return pa.table([*pool.columns, sequence_ids, offsets], schema=_PACKED_PIECE_SCHEMA)
