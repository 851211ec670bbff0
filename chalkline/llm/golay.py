"""Fuzzy hashing with the perfect (23, 12) Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one of the 4,096 codewords. Decoding a
word and its one-bit neighbours yields one or six codewords, and two words that differ in at most
one bit always share one of them.
"""

from itertools import combinations

import numpy as np

WORD_BITS, INDEX_BITS = 23, 12

_CHECK_BITS = WORD_BITS - INDEX_BITS
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101


def compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial (zero for a codeword)."""
    remainders = words.astype(np.int64)
    for shift in reversed(range(INDEX_BITS)):
        remainders ^= (remainders >> (shift + _CHECK_BITS)) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return remainders


def find_nearby_codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return positions in `words` and codeword indices for all pairs within Hamming distance 4."""
    error_patterns = _SYNDROME_TABLE[compute_syndromes(words)]
    positions, slots = np.nonzero(error_patterns >= 0)
    return (
        positions,
        (words[positions] ^ error_patterns[positions, slots]) >> _CHECK_BITS,
    )


def _build_syndrome_table() -> np.ndarray:
    """Map each syndrome to its error patterns of up to four bits, padded with -1."""
    error_bits = (
        bits for weight in range(5) for bits in combinations(range(WORD_BITS), weight)
    )
    patterns = np.array([sum(1 << bit for bit in bits) for bits in error_bits])
    patterns = patterns[np.argsort(compute_syndromes(patterns), kind="stable")]
    syndromes = compute_syndromes(patterns)
    table = np.full((2**_CHECK_BITS, 6), -1, np.int32)
    table[
        syndromes, np.arange(len(syndromes)) - np.searchsorted(syndromes, syndromes)
    ] = patterns
    return table


_SYNDROME_TABLE = _build_syndrome_table()
