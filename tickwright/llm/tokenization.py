"""Encode text with a ``tokenizers`` definition into blobs of little-endian uint32 token IDs."""

import json
import re
from collections.abc import Iterator

import numpy as np
from tiktoken import Encoding
from tokenizers import Tokenizer

TOKEN_ID_DTYPE = np.dtype("<u4")

# Byte-level BPE pre-tokenization: splits text into words that are encoded independently.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# A space followed by non-whitespace always starts a word, so it is a safe chunk boundary.
_WORD_START = re.compile(r" (?=\S)")
_CHUNK_CHARS = 8192


class Encoder:
    """Encodes whole texts as the ``tokenizers`` library does, without adding special tokens.

    Plain byte-level BPE vocabularies use ``tiktoken``, which produces the same IDs five times as
    fast. Other tokenizers, and chunks that contain a very long word, fall back to ``tokenizers``.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json
        self._general = None
        self._fast = _to_tiktoken_encoding(json.loads(tokenizer_json))

    def encode(self, text: str) -> bytes:
        """Return the token IDs of ``text`` as packed bytes."""
        return b"".join(
            map(self._encode, _iter_text_chunks(text) if self._fast else [text])
        )

    def _encode(self, text: str) -> bytes:
        if self._fast and len(text) <= 2 * _CHUNK_CHARS:
            ids = self._fast.encode_to_numpy(text, allowed_special="all")
            return ids.astype(TOKEN_ID_DTYPE).tobytes()
        if self._general is None:
            self._general = Tokenizer.from_str(self._definition)
            self._general.no_truncation()
            self._general.no_padding()
        ids = self._general.encode(text, add_special_tokens=False).ids
        return np.array(ids, TOKEN_ID_DTYPE).tobytes()


def _iter_text_chunks(text: str) -> Iterator[str]:
    start = 0
    while start < len(text):
        boundary = _WORD_START.search(text, start + _CHUNK_CHARS)
        end = boundary.start() if boundary else len(text)
        yield text[start:end]
        start = end


def _to_tiktoken_encoding(config: dict) -> Encoding | None:
    """Convert plain byte-level BPE with IDs in merge order to ``tiktoken``, or return ``None``."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    is_plain_bpe = (
        (model["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (
            pre_tokenizer["add_prefix_space"]
            or config["normalizer"]
            or model["dropout"]
        )
        and not (model["continuing_subword_prefix"] or model["end_of_word_suffix"])
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
    )
    if not is_plain_bpe:
        return None
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    special_tokens = {token["content"]: token["id"] for token in added_tokens}
    regular_tokens = {
        token: token_id
        for token, token_id in model["vocab"].items()
        if token not in special_tokens
    }
    if merge_ids != sorted(merge_ids) or len(regular_tokens) != 256 + len(merge_ids):
        return None

    # Byte-level vocabularies map non-printable bytes and the space to code points starting at 256.
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    byte_decoder = dict(enumerate(remapped_bytes, start=256))
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): token_id
        for token, token_id in regular_tokens.items()
    }
    return Encoding(
        "byte-level",
        pat_str=_PRETOKENIZE_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )
