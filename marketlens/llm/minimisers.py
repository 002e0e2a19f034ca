"""Super-k-mers of word sequences: runs of windows that share a minimiser.

A window of ``WINDOW`` words holds ``WINDOW - GRAM + 1`` runs of ``GRAM`` words.
The smallest hash of these runs is the window's minimiser. Neighbouring windows
mostly share it, so they travel together, and equal windows always have the same.
"""

from __future__ import annotations

import numpy as np
import xxhash

WINDOW = 50
GRAM = 19  # leaves 32 runs in a window, a power of two
CACHED = 200_000  # words whose hashes a worker remembers

_ODD = 0x9E3779B97F4A7C15


class WordHashes(dict):
    """64-bit hashes of words, computed when first asked for."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED:
            self.clear()
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found


_hashes = WordHashes()
_powers = np.ones(1, np.uint64)
_inverse = np.ones(1, np.uint64)


def _grow(n: int) -> None:
    """Powers of an odd number and of its inverse modulo 2 ** 64, for ``n`` places at least."""
    global _powers, _inverse
    if len(_powers) < n:
        size = max(n, 2 * len(_powers), 65536)
        steps = np.full(size, _ODD, np.uint64)
        back = np.full(size, pow(_ODD, -1, 2**64), np.uint64)
        steps[0] = back[0] = 1
        _powers, _inverse = np.cumprod(steps), np.cumprod(back)


def rolling(hashes: np.ndarray, length: int) -> np.ndarray:
    """Mixed hash of every run of ``length`` consecutive values."""
    n = len(hashes)
    _grow(n)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * _powers[:n], dtype=np.uint64)))
    runs = (sums[length:] - sums[:-length]) * _inverse[: n - length + 1]
    runs ^= runs >> np.uint64(32)
    runs *= np.uint64(0xD6E8FEB86659FD93)
    return runs ^ (runs >> np.uint64(32))


def word_hashes(words: list[bytes]) -> np.ndarray:
    """64-bit hash of every word."""
    return np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))


def super_kmers(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimiser, first window and number of windows of each super-k-mer of ``words``."""
    if len(words) < WINDOW:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    least = rolling(word_hashes(words), GRAM)
    span = 1
    while span < WINDOW - GRAM + 1:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    starts = np.concatenate(([0], np.flatnonzero(least[1:] != least[:-1]) + 1))
    return least[starts], starts, np.diff(np.concatenate((starts, [len(least)])))
