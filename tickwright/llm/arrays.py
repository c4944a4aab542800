"""Conversions between Arrow batches and flat NumPy arrays within a task.

A list of numbers is serialized for Spark as one binary value, a *blob*. Multiple lists are stored
as one flat array plus *offsets*: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SLICE_BYTES = 4 * 2**20
# Every row counts as at least this many bytes, which also caps the number of rows per slice.
_ROW_BYTES = 256
MAX_SLICE_ROWS = _SLICE_BYTES // _ROW_BYTES


def decode_strings(column: pa.Array | pa.ChunkedArray) -> list[str]:
    """Decode a column, mapping nulls to empty strings and invalid UTF-8 to replacement characters."""
    encoded = column.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return [value.decode(errors="replace") if value else "" for value in encoded]


def offsets_from_sizes(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the offsets of consecutive lists with the given sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = offsets_from_sizes(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``limit``, or a single oversized item."""
    offsets, start = offsets_from_sizes(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def iter_column_slices(column: pa.Array | pa.ChunkedArray) -> Iterator[slice]:
    """Yield slices of a string or binary column that cover a few megabytes each."""
    sizes = pc.binary_length(column).fill_null(0).to_numpy()
    return slice_by_size(np.maximum(sizes, _ROW_BYTES), _SLICE_BYTES)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each contains a few megabytes of ``column``."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_column_slices(batch[column])
    )


def to_blobs(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize each list as one blob."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def from_blobs(
    blobs: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize a column of blobs into flat values and offsets."""
    binary_array = blobs.cast(pa.large_binary())
    if isinstance(binary_array, pa.ChunkedArray):
        binary_array = binary_array.combine_chunks()
    _, offsets_buffer, data_buffer = binary_array.buffers()
    byte_offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary_array) + 1, binary_array.offset * 8
    )
    values = np.frombuffer(data_buffer[byte_offsets[0] : byte_offsets[-1]], dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def pack_by_key(address: np.ndarray, **fields: np.ndarray) -> pa.RecordBatch:
    """Return one row per distinct ``address`` key, with each field's values packed into a blob.

    Packing lets Spark shuffle millions of small records as just a few rows.
    """
    order = np.argsort(address)
    offsets = find_run_offsets(address[order])
    blobs = {name: to_blobs(values[order], offsets) for name, values in fields.items()}
    return pa.record_batch(
        {"address": address[order[offsets[:-1]]].astype(np.int64), **blobs}
    )
