"""Fuzzy hashing of 64-bit fingerprints with the binary Golay code (after Berkovich and El-Qawasmeh 2000).

The Golay code is a perfect code: every 23-bit word is within Hamming distance 3 of exactly one of its 4,096 codewords.
Words that differ in one bit therefore decode to the same codeword, or each is one bit flip away from decoding to the
other's.

A fingerprint is split into three segments. By the pigeonhole principle, three differing bits either leave one segment
equal and another within one bit, or fall one into each segment. There is a hash table for each case, so any two
fingerprints within Hamming distance 3 share a key, while unrelated ones collide about once in thirty million pairs.
"""

from __future__ import annotations

from itertools import combinations, permutations

import numpy as np

MAX_DISTANCE = 3

_LENGTH, _INDEX_BITS = 23, 12
_CHECK_BITS = _LENGTH - _INDEX_BITS
# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
_GENERATOR_POLYNOMIAL = 0b1100_0111_0101

# Segments are (bit offset, width); hash table layouts are (exact-match segment, fuzzy-match segments).
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
_HASH_TABLE_LAYOUTS = (
    *((exact, (fuzzy,)) for exact, fuzzy in permutations(range(3), 2)),
    (None, (0, 1, 2)),
)


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder after division by the generator polynomial."""
    for bit in range(_LENGTH - 1, _CHECK_BITS - 1, -1):
        words = words ^ (words >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << bit - _CHECK_BITS
        )
    return words


_ERROR_PATTERNS = np.array(
    [
        sum(1 << bit for bit in bits)
        for n in range(4)
        for bits in combinations(range(_LENGTH), n)
    ]
)
_SYNDROME_TO_ERROR = _ERROR_PATTERNS[np.argsort(_compute_syndromes(_ERROR_PATTERNS))]
_BIT_FLIP_MASKS = _ERROR_PATTERNS[: 1 + _LENGTH]


def find_nearby_codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Find one to six codeword indices per word, such that words one bit apart share an index.

    These are the word's own codeword and any with a smaller index that is reached by one bit flip. Returns the number
    of indices per word, and the flattened indices in word order.
    """
    syndromes = _compute_syndromes(words)[:, None] ^ _compute_syndromes(_BIT_FLIP_MASKS)
    indices = (
        words[:, None] ^ _BIT_FLIP_MASKS ^ _SYNDROME_TO_ERROR[syndromes]
    ) >> _CHECK_BITS
    indices = np.sort(np.minimum(indices, indices[:, :1]), axis=1)
    is_distinct = np.diff(indices, axis=1, prepend=-1) > 0
    return is_distinct.sum(axis=1), indices[is_distinct]


def generate_lsh_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return about fifty LSH keys per fingerprint, and a parallel array with each key's row in ``fingerprints``."""
    segments = [
        fingerprints >> offset & (1 << width) - 1 for offset, width in _SEGMENTS
    ]
    codewords = [find_nearby_codewords(segment) for segment in segments]
    all_keys, all_row_ids = [], []
    for table_id, (exact, fuzzy) in enumerate(_HASH_TABLE_LAYOUTS):
        row_ids = np.arange(len(fingerprints))
        keys = np.zeros_like(fingerprints) if exact is None else segments[exact]
        for segment in fuzzy:
            keys, row_ids = _extend_keys(keys, row_ids, *codewords[segment])
        all_keys.append(keys * len(_HASH_TABLE_LAYOUTS) + table_id)
        all_row_ids.append(row_ids)
    return np.concatenate(all_keys), np.concatenate(all_row_ids)


def _extend_keys(
    keys: np.ndarray, row_ids: np.ndarray, counts: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Repeat each key once per codeword of its fingerprint, appending the codeword index to it."""
    repeats = counts[row_ids]
    offsets = np.cumsum(counts)[row_ids] - np.cumsum(repeats)
    suffixes = indices[np.arange(repeats.sum()) + np.repeat(offsets, repeats)]
    return np.repeat(keys, repeats) << _INDEX_BITS | suffixes, np.repeat(
        row_ids, repeats
    )
