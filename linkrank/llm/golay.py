"""The binary Golay code of 23 bits: every 23-bit word lies within three bits of
exactly one of 4,096 codewords."""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

BITS = 23
#: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
GENERATOR = 0b110001110101


def remainder(words: np.ndarray) -> np.ndarray:
    """Remainder by the generator: 0 for codewords, else it tells the errors."""
    left = words.copy()
    for bit in range(BITS - 1, 10, -1):
        left ^= np.where(left >> bit & 1, GENERATOR << (bit - 11), 0)
    return left


@cache
def _errors() -> tuple[np.ndarray, np.ndarray]:
    """For each remainder the error patterns that lead to codewords at most four
    bits away, the nearest first, and their number: one or six."""
    patterns = np.zeros((2048, 6), np.int64)
    count = np.zeros(2048, np.int64)
    for weight in range(5):
        words = np.array([sum(1 << i for i in c) for c in combinations(range(BITS), weight)], np.int64)
        for rest, word in zip(remainder(words).tolist(), words.tolist()):
            patterns[rest, count[rest]] = word
            count[rest] += 1
    return patterns, count


def nearest(words: np.ndarray) -> np.ndarray:
    """Index (12 bits) of the codeword within three bits."""
    return (words ^ _errors()[0][remainder(words), 0]) >> 11


def nearby(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of all codewords within four bits, one or six per word: the
    position of the word, and the index. If two words differ in one bit, the
    nearest codeword of either is among the nearby ones of the other."""
    patterns, count = _errors()
    rest = remainder(words)
    owner = np.repeat(np.arange(len(words)), count[rest])
    which = np.arange(len(owner)) - np.repeat(np.cumsum(count[rest]) - count[rest], count[rest])
    return owner, (words[owner] ^ patterns[rest[owner], which]) >> 11
