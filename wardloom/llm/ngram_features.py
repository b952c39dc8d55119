"""Convert batches of texts to sparse vectors of hashed word n-grams, vectorized with NumPy.

Each n-gram is hashed twice: by its spelling and by its word shapes. Shape features let a model generalize to unseen
vocabulary, since capitalization, symbols and repeated words indicate low-quality text regardless of the words used.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wardloom.llm.texts import get_utf8_buffers

# The base is odd, so it is invertible modulo 2**64. The multipliers come from the SplitMix64 finalizer.
_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,;:!?",
    string.punctuation,
)
_OTHER_CLASS = len(_CHARACTER_CLASSES)


def _class_bit(character: str) -> int:
    class_index = next(
        (i for i, members in enumerate(_CHARACTER_CLASSES) if character in members),
        _OTHER_CLASS,
    )
    return 0 if character in string.whitespace else 1 << class_index


_CLASS_BITS = bytes(_class_bit(chr(byte)) for byte in range(256))
_NORMALIZATION_TABLE = bytes(
    byte if _CLASS_BITS[byte] else 0 for byte in range(256)
).lower()


class SparseRows(NamedTuple):
    """A CSR matrix. Row ``i`` is the slice ``bounds[i]:bounds[i + 1]`` of ``buckets`` (unique per row) and ``values``."""

    bounds: np.ndarray
    buckets: np.ndarray
    values: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.add.reduceat(weights[self.buckets] * self.values, self.bounds[:-1])


@dataclass(frozen=True)
class NgramHasher:
    """Hashes all n-grams of up to ``longest`` words, split on ASCII whitespace, into ``2 ** bits`` buckets."""

    longest: int = 2
    bits: int = 18

    @property
    def n_buckets(self) -> int:
        return 1 << self.bits

    def vectors(self, texts: pa.Array) -> SparseRows:
        """Return one sparse feature vector per text.

        Each value is the square root of the bucket's relative n-gram frequency, so text length has little effect.
        Bucket 0 is the intercept: it is always 1 and is the only feature of a text with no words.
        """
        text_indices, word_hashes, shape_hashes = _hash_words(texts)
        keys = [np.arange(len(texts)) << self.bits]
        for unigrams in (word_hashes, shape_hashes):
            ngrams = unigrams
            for n in range(1, self.longest + 1):
                ngram_rows = text_indices[: len(ngrams)]
                buckets = np.maximum(ngrams >> (64 - self.bits), 1).view(np.int64)
                keys.append(
                    (ngram_rows << self.bits | buckets)[
                        ngram_rows == text_indices[n - 1 :]
                    ]
                )
                ngrams = _mix_hashes(ngrams[:-1] * np.uint64(_HASH_BASE) + unigrams[n:])
        unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        rows, buckets = np.divmod(unique_keys, self.n_buckets)
        frequencies = counts / np.maximum(np.bincount(rows, counts) - 1, 1)[rows]
        values = np.where(buckets == 0, 1.0, np.sqrt(frequencies))
        return SparseRows(
            np.searchsorted(rows, np.arange(len(texts) + 1)), buckets, values
        )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's text index, the hash of its ASCII-lowercased spelling, and the hash of its shape.

    A shape encodes the character classes in the word, the classes of its last two bytes, its log-scale length, and
    whether it repeats the previous word.
    """
    data, offsets = get_utf8_buffers(texts)
    padded = np.insert(data, offsets, ord(" ")).tobytes()
    classes, normalized = (
        np.frombuffer(padded.translate(table), np.uint8)
        for table in (_CLASS_BITS, _NORMALIZATION_TABLE)
    )
    starts, ends = (np.flatnonzero(np.diff(classes > 0)) + 1).reshape(-1, 2).T
    text_indices = np.searchsorted(offsets + np.arange(len(offsets)), starts) - 1

    # Polynomial hash over buffer positions; multiplying by the inverse power makes it independent of the word's offset.
    powers, inverses = (
        np.full(len(padded), pow(_HASH_BASE, sign, 1 << 64), np.uint64).cumprod()
        for sign in (1, -1)
    )
    word_hashes = _mix_hashes(
        np.add.reduceat(powers * normalized, starts) * inverses[starts]
    )

    is_repeat = np.zeros(len(starts), bool)
    is_repeat[1:] = (word_hashes[1:] == word_hashes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    _, length_bins = np.frexp(ends - starts)
    shapes = np.ones(len(starts), np.int64)
    for feature in (
        np.bitwise_or.reduceat(classes, starts),
        classes[ends - 2],
        classes[ends - 1],
        length_bins,
        is_repeat,
    ):
        shapes = shapes << 8 | feature
    return text_indices, word_hashes, _mix_hashes(shapes.view(np.uint64))


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS, strict=True):
        hashes = (hashes ^ hashes >> shift) * np.uint64(multiplier)
    return hashes ^ hashes >> 31
