"""Words of a text and 64-bit hashes of runs of words.

A word is a run of anything but space, tab, line feed, vertical tab, form feed and
carriage return. Texts are handled as UTF-8, where ``bytes.split`` and
``bytes.lower`` follow exactly this rule and touch only the letters A-Z.
"""

from __future__ import annotations

import numpy as np
import xxhash

WHITE_SPACE = " \t\n\v\f\r"
REMEMBERED_WORDS = 400_000


class WordHashes(dict):
    """Word -> 64-bit hash; forgets everything once it holds REMEMBERED_WORDS words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """One 64-bit hash for each run of ``size`` neighbouring words."""
    count = max(0, len(hashes) - size + 1)
    out = np.full(count, size, np.uint64)
    for k in range(size):
        out ^= hashes[k : k + count]
        out *= np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(32)
    return out
