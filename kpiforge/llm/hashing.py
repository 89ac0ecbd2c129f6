"""Words, their hashes and those of runs of words, for code that works on whole texts in a task."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import xxhash

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

#: Words whose hash a worker remembers at most.
CACHED_WORDS = 200_000


#: A-Z as a-z; all other ASCII characters but digits and letters as a space.
WORD_BYTES = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """A text's runs of digits, letters and characters beyond ASCII, with A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


class WordHashes(dict):
    """64-bit hash by word, worked out at a word's first use."""

    def __missing__(self, word: str | bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word if isinstance(word, bytes) else word.encode("utf-8", "surrogatepass"))
        return value

    def of(self, words: Iterable[str | bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), dtype=np.uint64)


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` neighbouring words; empty if there are fewer."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    total = hashes[:count].copy()
    for k in range(1, length):
        total *= MULTIPLIER
        total += hashes[k : k + count]
    total ^= total >> np.uint64(29)
    return total * MULTIPLIER


def covered(starts: np.ndarray, lengths: np.ndarray | int, size: int) -> int:
    """How many of ``size`` places lie in one of the spans."""
    steps = np.zeros(size + 1, dtype=np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + lengths, -1)
    return int((np.cumsum(steps[:-1]) > 0).sum())
