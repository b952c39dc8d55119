"""Byte-level BPE encoding and decoding with the ``tokenizers`` library, over Arrow batches and without a shuffle.

The library merges characters, so each byte is mapped to one printable character, and decoding reverses the mapping.
A token may end in the middle of a UTF-8 character, so token bytes are concatenated before being decoded as text.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from tokenizers import Tokenizer, models, pre_tokenizers

from wardloom.llm.texts import (
    map_slices,
    get_utf8_buffers,
    text_or_empty,
    with_struct_fields,
)

# Printable Latin-1 bytes map to themselves; the rest map to consecutive code points starting at 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
BYTE_TO_UNICODE = {byte: byte for byte in _PRINTABLE_BYTES} | {
    byte: 256 + i for i, byte in enumerate(_NON_PRINTABLE_BYTES)
}
UNICODE_TO_BYTE = {character: byte for byte, character in BYTE_TO_UNICODE.items()}

# Whether a byte can end a UTF-8 whitespace character. The highest one is U+3000 (ideographic space).
_IS_WHITESPACE_END_BYTE = np.isin(
    np.arange(256), [chr(c).encode()[-1] for c in range(0x3001) if chr(c).isspace()]
)

_SLICE_BYTES = 2 << 20
_BYTES_PER_CALL = 4096
_REMEMBERED_BYTES = 2 << 20

_TOKEN_IDS_TYPE = pa.list_(pa.int32())


class ByteBpe:
    """A byte-level BPE vocabulary in which a token's id is its merge rank: lower ranks are merged first.

    The library's byte-level pattern pre-tokenizes text into contractions, letters, digits, symbols and whitespace.
    Merges never cross pre-token boundaries. There are no special tokens.
    """

    def __init__(self, tokens: Sequence[bytes]):
        if not {bytes([byte]) for byte in range(256)} <= set(tokens):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        self.spellings = [
            token.decode("latin-1").translate(BYTE_TO_UNICODE) for token in tokens
        ]

    @classmethod
    def from_rank_file(cls, path: str | Path) -> ByteBpe:
        """Load a file with one Base64 token and its rank per line. The file is only needed on the driver."""
        lines = map(bytes.split, Path(path).read_bytes().strip().splitlines())
        by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
        if sorted(by_rank) != list(range(len(by_rank))):
            raise ValueError(f"The ranks in {path} do not count up from zero.")
        return cls([by_rank[rank] for rank in range(len(by_rank))])

    def __getstate__(self) -> dict:
        return {"spellings": self.spellings}

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """Build the underlying tokenizer.

        Any two tokens that concatenate to a third merge at the third's rank. A pre-token that is already in the
        vocabulary is emitted as a single token.
        """
        # A Spark task gets one core, but by default the library starts one thread per core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        ids = {token: rank for rank, token in enumerate(self.spellings)}
        pairs = (
            (token[:i], token[i:])
            for token in self.spellings
            for i in range(1, len(token))
        )
        merges = [
            (left, right) for left, right in pairs if left in ids and right in ids
        ]
        tokenizer = Tokenizer(
            models.BPE(ids, merges, ignore_merges=True, cache_capacity=0)
        )
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=True
        )
        return tokenizer

    @cached_property
    def token_bytes(self) -> pa.Array:
        return pa.array(
            [
                token.translate(UNICODE_TO_BYTE).encode("latin-1")
                for token in self.spellings
            ]
        )

    @cached_property
    def _remembered(self) -> tuple[pa.Array, pa.ListArray]:
        return pa.array([], pa.large_string()), pa.array([], _TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts as token ids. Words are cached, so each distinct word is tokenized about once per task."""
        data, text_offsets = get_utf8_buffers(texts)
        is_boundary = _split_boundary_mask(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        cached_words, cached_ids = self._remembered
        words = pa.concat_arrays(
            [cached_words, _split_at_offsets(data, word_offsets)]
        ).dictionary_encode()
        ids = pa.concat_arrays(
            [cached_ids, self._encode_words(words.dictionary[len(cached_words) :])]
        )
        n_cached = np.searchsorted(
            get_utf8_buffers(words.dictionary)[1][1:], _REMEMBERED_BYTES
        )
        self._remembered = words.dictionary[:n_cached], ids[:n_cached]
        by_word = ids.take(words.indices[len(cached_words) :])
        return pa.ListArray.from_arrays(
            by_word.offsets.take(np.searchsorted(word_offsets, text_offsets)),
            by_word.values,
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, or to null if the list is null or contains a null or unknown id."""
        flat_ids = ids.flatten()
        valid_ids = pc.if_else(
            pc.and_(
                pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self.spellings))
            ),
            flat_ids,
            None,
        )
        tokens = pa.ListArray.from_arrays(
            _list_offsets(ids), self.token_bytes.take(valid_ids), mask=ids.is_null()
        )
        return pc.binary_join(tokens, b"")

    def offsets(self, ids: pa.ListArray) -> tuple[pa.ListArray, pa.ListArray]:
        """Return each token's start and end offsets in code points. Tokens that share a character all span it."""
        data, token_offsets = get_utf8_buffers(self.token_bytes)
        is_char_start = (data & 0xC0) != 0x80
        char_counts = np.add.reduceat(is_char_start, token_offsets[:-1], dtype=np.int32)
        starts_mid_char = ~is_char_start[token_offsets[:-1]]
        flat_ids = ids.flatten().to_numpy()
        list_offsets = _list_offsets(ids)
        cumulative_chars = np.cumulative_sum(
            char_counts[flat_ids], include_initial=True
        )
        ends = cumulative_chars[1:] - np.repeat(
            cumulative_chars[list_offsets[:-1]], np.diff(list_offsets)
        )
        starts = ends - char_counts[flat_ids] - starts_mid_char[flat_ids]
        return tuple(
            pa.ListArray.from_arrays(list_offsets, positions.astype(np.int32))
            for positions in (starts, ends)
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in chunks for speed, concatenating them only where the pre-tokenizer will split them again."""
        data, word_offsets = get_utf8_buffers(words)
        can_concat = _split_boundary_mask(data)[word_offsets] & (
            np.diff(word_offsets // _BYTES_PER_CALL, prepend=0) == 0
        )
        chunks = _split_at_offsets(data, word_offsets[~can_concat]).to_pylist()
        chunk_ids = [
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in chunks
        ]
        ids = pa.array(chunk_ids, _TOKEN_IDS_TYPE).flatten()
        byte_offsets = np.cumulative_sum(
            pc.binary_length(self.token_bytes).take(ids).to_numpy(),
            include_initial=True,
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(byte_offsets, word_offsets), ids
        )


def encode_texts(
    docs: DataFrame,
    vocabulary: ByteBpe,
    offsets: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Add a ``token_ids`` column, encoding each row independently. Null or empty text yields an empty array.

    ``offsets`` adds ``token_starts`` and ``token_ends`` in code points. ``round_trip`` decodes the ids in the same
    pass and adds ``decoded_bytes``, for validating an encoded corpus against its source.
    """
    fields = [pa.field("token_ids", _TOKEN_IDS_TYPE)]
    if offsets:
        fields += [
            pa.field("token_starts", _TOKEN_IDS_TYPE),
            pa.field("token_ends", _TOKEN_IDS_TYPE),
        ]
    if round_trip:
        fields += [pa.field("decoded_bytes", pa.binary())]

    def encode(texts: pa.Array) -> pa.StructArray:
        columns = [ids := vocabulary.encode(texts)]
        if offsets:
            columns += vocabulary.offsets(ids)
        if round_trip:
            columns += [vocabulary.decode(ids)]
        # Arrow's memory pool would otherwise retain this memory, even when the worker is reused for other stages.
        pa.default_memory_pool().release_unused()
        return pa.StructArray.from_arrays(columns, fields=fields)

    return with_struct_fields(
        docs, map_slices(encode, text_or_empty(), pa.struct(fields), _SLICE_BYTES)
    )


def decode_tokens(df: DataFrame, vocabulary: ByteBpe) -> DataFrame:
    """Decode ``token_ids``, adding the exact ``decoded_bytes`` and their string form, ``decoded_text``.

    A character truncated at either end of a list becomes U+FFFD in the text. Both columns are null if the list
    is null or contains a null or unknown id.
    """

    def decode(ids: pa.Array) -> pa.Array:
        return vocabulary.decode(ids)

    decoded = df.withColumn("decoded_bytes", arrow_udf(decode, "binary")("token_ids"))
    return decoded.withColumn(
        "decoded_text", make_valid_utf8(col("decoded_bytes").cast("string"))
    )


def _split_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask over offsets ``0 .. len(data)``. A space after non-whitespace always starts a new pre-token."""
    mask = np.zeros(len(data) + 1, bool)
    mask[1:-1] = (data[1:] == ord(" ")) & ~_IS_WHITESPACE_END_BYTE[data[:-1]]
    return mask


def _split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def _list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return the start offset of each list in the flattened values, followed by the end offset of the last list."""
    return np.cumulative_sum(
        lists.value_lengths().fill_null(0).to_numpy(),
        dtype=np.int32,
        include_initial=True,
    )
