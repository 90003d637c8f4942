"""Fuzzy hashing with the binary Golay code, which partitions all 23-bit words into 4,096 Hamming spheres of radius 3.

Decoding maps a word to the 12-bit index of its sphere. A word on a sphere's surface also maps to the five neighbouring
spheres reachable by a single bit flip. Two words within Hamming distance 2 therefore always share an index: that of a
word halfway between them (Berkovich and El-Qawasmeh, 2000).
"""

from itertools import combinations

import numpy as np

WORD_BITS = 23
CHECK_BITS = 11
INDEX_BITS = WORD_BITS - CHECK_BITS
MAX_NEARBY_CODEWORDS = 6

# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR_POLYNOMIAL = 0b110001110101


def compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is zero for codewords."""
    for bit in reversed(range(CHECK_BITS, WORD_BITS)):
        words = words ^ (words >> bit & 1) * (GENERATOR_POLYNOMIAL << bit - CHECK_BITS)
    return words


def _build_correction_table() -> np.ndarray:
    """Map each syndrome to the index bits of its error patterns of weight up to 4, padding rows with -1."""
    error_positions = (
        bits for weight in range(5) for bits in combinations(range(WORD_BITS), weight)
    )
    errors = np.array([sum(1 << bit for bit in bits) for bits in error_positions])
    table = np.full((1 << CHECK_BITS, MAX_NEARBY_CODEWORDS), -1, np.int16)
    entry_counts = [0] * (1 << CHECK_BITS)
    for error, syndrome in zip(errors, compute_syndromes(errors)):
        table[syndrome, entry_counts[syndrome]] = error >> CHECK_BITS
        entry_counts[syndrome] += 1
    return table


CORRECTION_TABLE = _build_correction_table()


def find_nearby_codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return (positions in `words`, codeword indices) for codewords within Hamming distance 4: one or six per word."""
    corrections = CORRECTION_TABLE[compute_syndromes(words)]
    row_indices, col_indices = np.nonzero(corrections >= 0)
    return (
        row_indices,
        words[row_indices] >> CHECK_BITS ^ corrections[row_indices, col_indices],
    )
