"""64-bit hashes of words and of groups of consecutive words."""

from __future__ import annotations

import numpy as np
import xxhash

# Distinct words whose hashes a task remembers at a time.
REMEMBERED_WORDS = 250_000


class WordHashes:
    """64-bit hashes of words, each distinct word hashed once."""

    def __init__(self) -> None:
        self.known: dict[bytes, int] = {}

    def __call__(self, words: list[bytes]) -> np.ndarray:
        known = self.known
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        for word in set(words).difference(known):
            known[word] = xxhash.xxh3_64_intdigest(word)
        return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mixed(left[:len(right)] * np.uint64(0x9E3779B97F4A7C15) + right)


def group_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive word hashes, in order, put together from groups of 1, 2, 4 and more words."""
    if len(words) < size:
        return np.empty(0, np.uint64)
    out, have, power, width = None, 0, words, 1
    while size:
        if size & 1:
            out = power if out is None else _joined(out, power[have:])
            have += width
        size >>= 1
        if size:
            power, width = _joined(power, power[width:]), 2 * width
    return out
