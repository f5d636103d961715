"""Fuzzy matching keys based on the perfect binary Golay code (4,096 codewords of 23 bits).

Every word is within Hamming distance 3 of exactly one codeword. A word at distance 3 from its
nearest codeword is also at distance 4 from five others. So if two words differ in at most one bit,
each word's nearest codeword is among the other's nearby codewords (Berkovich and El-Qawasmeh,
"Reversing the error-correction scheme for a fault-tolerant indexing", 2000).

A codeword's index is its upper 12 bits.
"""

import itertools
from functools import cache

import numpy as np

WORD_BITS = 23
INDEX_BITS = 12
NEARBY_CODEWORDS = 6

_CHECK_BITS = WORD_BITS - INDEX_BITS

# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR = 0b1100_0111_0101


def compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is 0 for codewords."""
    remainders = words.astype(np.int64)
    for bit in reversed(range(_CHECK_BITS, WORD_BITS)):
        remainders ^= (remainders >> bit & 1) * (_GENERATOR << (bit - _CHECK_BITS))
    return remainders


def nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return six indices of codewords within Hamming distance 4 of each word, nearest first.

    If only one codeword is within that distance, its index is repeated six times.
    """
    return (
        words.astype(np.int64)[:, None]
        ^ _build_error_patterns()[compute_syndromes(words)]
    ) >> _CHECK_BITS


@cache
def _build_error_patterns() -> np.ndarray:
    """Group the error patterns of up to four bits by syndrome, ordered by Hamming weight."""
    patterns = [
        sum(1 << bit for bit in bits)
        for weight in range(5)
        for bits in itertools.combinations(range(WORD_BITS), weight)
    ]
    by_syndrome = [[] for _ in range(1 << _CHECK_BITS)]
    for pattern, syndrome in zip(patterns, compute_syndromes(np.array(patterns))):
        by_syndrome[syndrome].append(pattern)
    return np.array([np.resize(group, NEARBY_CODEWORDS) for group in by_syndrome])
