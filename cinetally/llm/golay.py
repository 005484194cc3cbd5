"""Bucket keys guaranteed to collide for 64-bit fingerprints within a small Hamming distance.

The binary Golay code is perfect: every 23-bit word is within three bits of exactly one of its 4,096
codewords. Decoding a word and its 23 neighbours gives one or six codeword indices. Two words at
most two bits apart have a neighbour in common, and so share an index (Berkovich and El-Qawasmeh,
"Reversing the Error-Correction Scheme for a Fault-Tolerant Indexing", 2000).
"""

from functools import cache
from itertools import combinations
from typing import NamedTuple

import numpy as np

LENGTH, CHECK_BITS, INDEX_BITS = 23, 11, 12
GENERATOR = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
MAX_INDICES = 6


class Segment(NamedTuple):
    """A bit range of a fingerprint that must match exactly, or within two bits if ``fuzzy``."""

    start: int
    bits: int
    fuzzy: bool = False


A = Segment(0, 23)
B = Segment(23, 23)
C = Segment(46, 18)
NEAR_A, NEAR_B, NEAR_C = (segment._replace(fuzzy=True) for segment in (A, B, C))
THIRDS_OF_C = [Segment(start, 6) for start in (46, 52, 58)]

# Hash tables by maximum Hamming distance. Combining segments in a key keeps buckets small.
HASH_TABLES = {
    # If C matches exactly, A or B differs by at most two bits. Otherwise A and B differ by at most
    # three bits in total: either one matches exactly, or each differs by one or two bits, leaving
    # at most two for C, so at least one third of C matches exactly.
    4: [
        (NEAR_A, C),
        (NEAR_B, C),
        (A,),
        (B,),
        *[(NEAR_A, NEAR_B, c) for c in THIRDS_OF_C],
    ],
    # By the pigeonhole principle, one of the three segments has at most two of the eight bit errors.
    8: [(NEAR_A,), (NEAR_B,), (NEAR_C,)],
}


def select_hash_tables(max_distance: int) -> list[tuple[Segment, ...]]:
    if not 0 <= max_distance <= max(HASH_TABLES):
        raise ValueError(f"The distance must be from 0 to {max(HASH_TABLES)} bits.")
    return HASH_TABLES[
        min(distance for distance in HASH_TABLES if distance >= max_distance)
    ]


def fuzzy_keys(fingerprints: np.ndarray, tables: list) -> tuple[np.ndarray, np.ndarray]:
    """Return each fingerprint's distinct bucket keys as parallel (keys, fingerprints) arrays."""
    keys_by_table = []
    for table_index, segments in enumerate(tables):
        keys = np.zeros((len(fingerprints), 1), np.int64)
        for start, bits, fuzzy in segments:
            words = fingerprints >> start & (1 << bits) - 1
            key_parts, bits = (
                (nearby_indices(words), INDEX_BITS) if fuzzy else (words[:, None], bits)
            )
            keys = (keys[:, :, None] << bits | key_parts[:, None, :]).reshape(
                len(keys), -1
            )
        keys_by_table.append(keys * len(tables) + table_index)
    keys = np.sort(np.hstack(keys_by_table), axis=1)
    distinct_mask = np.diff(keys, axis=1, prepend=-1) != 0
    return keys[distinct_mask], np.repeat(fingerprints, distinct_mask.sum(axis=1))


def nearby_indices(words: np.ndarray) -> np.ndarray:
    """Return six codeword indices for each 23-bit word, either all distinct or all equal."""
    return (
        words[:, None] ^ _build_correction_table()[_compute_syndromes(words)]
    ) >> CHECK_BITS


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return the remainder of each word modulo the generator polynomial over GF(2)."""
    for bit in range(LENGTH - 1, CHECK_BITS - 1, -1):
        words = words ^ (words >> bit & 1) * (GENERATOR << bit - CHECK_BITS)
    return words


@cache
def _build_correction_table() -> np.ndarray:
    """Build the XOR masks that map a word to its neighbours' codewords, indexed by syndrome."""
    bit_masks = 1 << np.arange(LENGTH)
    errors = np.array(
        [sum(bits) for weight in range(4) for bits in combinations(bit_masks, weight)]
    )
    error_by_syndrome = errors[np.argsort(_compute_syndromes(errors))]
    corrections = (
        bit_masks
        ^ error_by_syndrome[
            np.arange(len(errors))[:, None] ^ _compute_syndromes(bit_masks)
        ]
    )
    return np.array([np.resize(np.unique(row), MAX_INDICES) for row in corrections])
