"""URL parsing and word segmentation for hosts and paths."""

import math
import re
from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase
from urllib.parse import unquote

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, translate

from tickwright.llm.columns import null_to_empty

MAX_WORD_LETTERS = 24

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_LETTERS = re.compile(r"[^\W\d_]+")
# Each letter makes an out-of-vocabulary word ten times less likely.
_UNKNOWN_LETTER_COST = math.log(10)


def extract_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z."""
    host = regexp_extract(null_to_empty(url), _HOST_AND_PATH, 1)
    return translate(host, ascii_uppercase, ascii_lowercase)


def extract_path(url: Column | str) -> Column:
    """Extract the path, up to ``?`` or ``#``. Host and path are empty if there is no ``://``."""
    return regexp_extract(null_to_empty(url), _HOST_AND_PATH, 2)


class Segmenter:
    """Splits strings like ``cheappillsonline`` into the most likely words under a unigram model."""

    def __init__(self, counts: Mapping[str, float]) -> None:
        self.counts = counts
        self._unseen = math.log(sum(counts.values()) + 2)
        self._costs = {
            word: self._unseen - math.log(count) for word, count in counts.items()
        }

    def cost(self, word: str) -> float:
        """Return the negative log probability of a word."""
        return self._costs.get(word, self._unseen + _UNKNOWN_LETTER_COST * len(word))

    def split(self, letters: str) -> list[str]:
        """Return the minimum-cost segmentation of ``letters``, using the Viterbi algorithm."""
        best = [(0.0, 0)]
        for end in range(1, len(letters) + 1):
            starts = range(max(0, end - MAX_WORD_LETTERS), end)
            best.append(
                min((best[i][0] + self.cost(letters[i:end]), i) for i in starts)
            )
        words, end = [], len(letters)
        while end:
            words.append(letters[best[end][1] : end])
            end = best[end][1]
        return words[::-1]

    def tokens(self, text: str) -> list[str]:
        """Tokenize a host or path into lowercase words; digits and punctuation are delimiters."""
        return [
            word
            for run in _LETTERS.findall(unquote(text).lower())
            for word in self.split(run)
        ]
