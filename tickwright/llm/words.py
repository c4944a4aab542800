"""Vectorized 64-bit hashing of words and word shingles for batches of texts.

A word is a run of Unicode letters, marks and digits. Case, punctuation and spacing are ignored.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from tickwright.llm.arrays import offsets_from_sizes

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
# Hash text in chunks that fit in the CPU cache, regardless of document length.
_CHUNK_CHARS = 2**16


class HashedWords(NamedTuple):
    """Word hashes for a batch of texts. Text ``i`` spans ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    def per_text(self) -> list[np.ndarray]:
        """Return one array of word hashes per text."""
        return np.split(self.hashes, self.bounds[1:-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix uint64 values bijectively, so that each output bit depends on every input bit."""
    values = (values ^ (values >> 32)) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> 32)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> 32)


def split_words(texts: Sequence[str]) -> HashedWords:
    """Tokenize one or more texts and hash their words."""
    chunks = [(hashes, spans[:, 0]) for hashes, spans in _scan(" ".join(texts))]
    hashes, starts = map(np.concatenate, zip(*chunks, strict=True))
    return HashedWords(
        hashes,
        np.searchsorted(starts, offsets_from_sizes([len(text) + 1 for text in texts])),
    )


def word_spans(text: str) -> np.ndarray:
    """Return one row per word with its start and end offsets, in code points."""
    return np.concatenate([spans for _, spans in _scan(text)])


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Hash every n-gram of ``width`` words. Shorter non-empty input produces a single shingle."""
    width = min(width, len(words))
    count = len(words) - width + 1
    combined = words[:count].copy()
    for offset in range(1, width):
        combined *= np.uint64(_BASE)
        combined += words[offset : offset + count]
    return mix64(combined)


def _scan(text: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word hashes and spans for each chunk of text. Chunks begin and end with a space.

    Each word gets a polynomial hash of its code points, computed from prefix sums over the chunk.
    """
    padded, start = f" {text} ", 0
    powers = inverse_powers = np.empty(0, np.uint64)
    while start < len(padded) - 1:
        end = padded.find(" ", min(start + _CHUNK_CHARS, len(padded) - 1))
        codes = _normalize_code_points(padded[start : end + 1])
        if len(powers) < len(codes):
            powers, inverse_powers = (
                np.full(len(codes) + 256, base, np.uint64).cumprod()
                for base in (_BASE, _BASE_INVERSE)
            )
        boundaries = np.flatnonzero(np.diff(codes != 0)).reshape(-1, 2)
        left, right = boundaries.T
        prefix_sums = np.cumsum(codes * powers[: len(codes)])
        yield mix64(
            (prefix_sums[right] - prefix_sums[left]) * inverse_powers[left]
        ), boundaries + start
        start = end


def _normalize_code_points(text: str) -> np.ndarray:
    """Return the text's lowercased code points, with non-word characters mapped to zero."""
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.intp)
    counts = np.bincount(codes)
    lookup = np.zeros(len(counts), np.uint64)
    for code in np.flatnonzero(counts).tolist():
        if unicodedata.category(chr(code))[0] in "LMN":
            lookup[code] = ord(chr(code).lower()[0])
    return lookup.take(codes)
