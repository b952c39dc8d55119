"""Text statistics for quality filtering, vectorized over batches of texts with Arrow and NumPy."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from wardloom.llm.texts import map_slices, get_utf8_buffers

REPEAT_WINDOW_WORDS = 8
MAX_SHORT_WORD_LENGTH = 3

_CONTINUATION_BYTES = range(0x80, 0xC0)
_BYTE_VALUES_BY_STATISTIC = {
    "word_chars": [
        b
        for b in range(256)
        if chr(b) not in string.whitespace and b not in _CONTINUATION_BYTES
    ],
    "n_symbols": list(b"#*$%&|<>"),
    "n_capitals": list(string.ascii_uppercase.encode()),
    "n_digits": list(string.digits.encode()),
    "n_punctuation": list(string.punctuation.encode()),
}
_WORD_COUNT_FIELDS = ("n_words", "n_short_words", "n_doubled_words", "n_repeat_words")
_LINE_COUNT_FIELDS = ("n_lines", "n_dup_lines")
_STATISTICS_TYPE = pa.struct(
    [
        (name, pa.int64())
        for name in (
            *_WORD_COUNT_FIELDS,
            *_BYTE_VALUES_BY_STATISTIC,
            *_LINE_COUNT_FIELDS,
        )
    ]
)


def text_statistics(text: Column) -> Column:
    """Return a struct of exact counts. Words are split on ASCII whitespace, and lines on line feeds.

    - ``n_words``, ``n_short_words`` (up to three characters), ``n_doubled_words`` (equal to the previous word), and
      ``n_repeat_words`` (covered by a word 8-gram that occurs more than once in the text);
    - ``word_chars`` (code points in words), ``n_symbols`` (any of ``#*$%&|<>``), and the ASCII-only ``n_capitals``,
      ``n_digits`` and ``n_punctuation``;
    - ``n_lines`` (non-blank lines) and ``n_dup_lines`` (non-blank lines that duplicate an earlier one).
    """
    return map_slices(_compute_statistics, text, _STATISTICS_TYPE)


def _compute_statistics(texts: pa.Array) -> pa.StructArray:
    counts = _count_words(texts) | _count_bytes(texts) | _count_lines(texts)
    return pa.StructArray.from_arrays(
        [counts[field.name] for field in _STATISTICS_TYPE],
        fields=list(_STATISTICS_TYPE),
    )


def _count_bytes(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = get_utf8_buffers(texts)
    histograms = np.array(
        [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])]
    )
    return {
        name: histograms[:, values].sum(axis=1)
        for name, values in _BYTE_VALUES_BY_STATISTIC.items()
    }


def _count_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    lines, text_indices = _flatten_non_blank(pc.split_pattern(texts, "\n"))
    is_duplicate = ~_is_first_occurrence(_factorize_per_text(lines, text_indices))
    return {
        "n_lines": np.bincount(text_indices, minlength=len(texts)),
        "n_dup_lines": np.bincount(text_indices[is_duplicate], minlength=len(texts)),
    }


def _count_words(texts: pa.Array) -> dict[str, np.ndarray]:
    words, text_indices = _flatten_non_blank(pc.ascii_split_whitespace(texts))
    word_ids = _factorize_per_text(words, text_indices)
    indices_by_statistic = {
        "n_words": text_indices,
        "n_short_words": text_indices[
            pc.utf8_length(words).to_numpy() <= MAX_SHORT_WORD_LENGTH
        ],
        "n_doubled_words": text_indices[1:][word_ids[1:] == word_ids[:-1]],
        "n_repeat_words": text_indices[_repeated_window_mask(word_ids)],
    }
    return {
        name: np.bincount(indices, minlength=len(texts))
        for name, indices in indices_by_statistic.items()
    }


def _repeated_window_mask(word_ids: np.ndarray) -> np.ndarray:
    """Flag the words covered by a repeated window, assigning window ids by prefix doubling.

    Word ids are never shared between texts, so a window that crosses a text boundary is always unique.
    """
    window_ids, width = word_ids, 1
    while width < REPEAT_WINDOW_WORDS:
        window_ids = _factorize(
            window_ids[:-width] * len(word_ids) + window_ids[width:]
        )
        width *= 2
    starts = np.flatnonzero(np.bincount(window_ids)[window_ids] > 1)
    mask = np.zeros(len(word_ids), bool)
    for shift in range(REPEAT_WINDOW_WORDS):
        mask[starts + shift] = True
    return mask


def _flatten_non_blank(split_texts: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the non-blank parts and the index of each part's source text."""
    parts = split_texts.flatten()
    is_non_blank = pc.greater(pc.binary_length(pc.ascii_ltrim_whitespace(parts)), 0)
    return (
        parts.filter(is_non_blank),
        pc.list_parent_indices(split_texts).filter(is_non_blank).to_numpy(),
    )


def _factorize(values: pa.Array | np.ndarray) -> np.ndarray:
    """Dictionary-encode values as zero-based integer codes, assigned in order of first appearance."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def _factorize_per_text(parts: pa.Array, text_indices: np.ndarray) -> np.ndarray:
    return _factorize(text_indices * len(parts) + _factorize(parts))


def _is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
