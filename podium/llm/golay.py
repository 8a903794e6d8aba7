"""Fuzzy keys from the binary Golay code: words that differ in one bit always share a key.

The code has 4096 codewords of 23 bits, any two of them 7 or more bits apart, and every word of 23
bits lies within 3 bits of exactly one. The keys of a word name that nearest codeword and, for a
word 3 bits away from it, the five codewords at 4 bits. Of two words that differ in at most one
bit, either one's nearest codeword is then among the keys of the other.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np

BITS = 23
#: The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Remainders of the 12 high and the 11 low bits, and by remainder the errors that lead to codewords, 0 where there are fewer."""
    bit = []
    for i in range(BITS):
        rest = 1 << i
        for shift in range(i - 11, -1, -1):
            if rest >> (shift + 11) & 1:
                rest ^= GENERATOR << shift
        bit.append(rest)
    high, low = np.zeros(1 << 12, np.int64), np.zeros(1 << 11, np.int64)
    for i in range(12):
        high[(np.arange(1 << 12) >> i & 1) == 1] ^= bit[11 + i]
    for i in range(11):
        low[(np.arange(1 << 11) >> i & 1) == 1] ^= bit[i]
    errors: dict[int, list[int]] = {}
    for weight in range(5):
        for places in combinations(range(BITS), weight):
            rest = 0
            for i in places:
                rest ^= bit[i]
            errors.setdefault(rest, []).append(sum(1 << i for i in places))
    table, count = np.zeros((1 << 11, 6), np.int64), np.ones(1 << 11, np.int64)
    for rest, found in errors.items():
        table[rest, : len(found)] = found
        count[rest] = len(found)
    return np.stack([high, np.resize(low, 1 << 12)]), table, count


def keys(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Up to 6 keys of 12 bits for each word, the nearest codeword's first, and how many there are."""
    remainders, errors, count = _tables()
    rest = remainders[0][words >> 11] ^ remainders[1][words & 0x7FF]
    return (words[:, None] ^ errors[rest]) >> 11, count[rest]
