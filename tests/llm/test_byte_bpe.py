import random
import sys

import pyarrow as pa
import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    is_single_python_pass,
    generate_text,
    with_clashing_columns,
)
from wardloom.llm.byte_bpe import ByteBpe, decode_tokens, encode_texts
from wardloom.operators.small import create_local_dataframe

TEXT_FRAGMENTS = [
    *"ab1. \n\t\xa0\u3000\x85\x1cé漢😀'",
    "'s",
    "'LL",
    "  ",
    " the",
    "<|endoftext|>",
    "à",
    "…",
]
RANDOM_TEXTS = [
    "".join(random.Random(seed).choices(TEXT_FRAGMENTS, k=seed % 60))
    for seed in range(3000)
]


@pytest.fixture(scope="module")
def vocabulary():
    return ByteBpe.from_rank_file(brute_force.rank_file_path())


def expected_token_ids(texts: list[str | None]) -> list[list[int]]:
    return [
        brute_force.rank_encoder(brute_force.rank_file_path()).encode_ordinary(
            text or ""
        )
        for text in texts
    ]


def test_token_ids_match_tiktoken(vocabulary):
    texts = [*RANDOM_TEXTS, *(char * n for char in "a -.=0漢" for n in range(1, 70))]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == expected_token_ids(texts)


def test_pretokenization_matches_tiktoken_across_unicode(vocabulary):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x34000),
        *range(0xE0000, 0xE0200),
        sys.maxunicode,
    ]
    texts = [
        "".join(f"{chr(c)}'s" for c in code_points[i : i + 512])
        for i in range(0, len(code_points), 512)
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == expected_token_ids(texts)


def test_token_ids_are_independent_of_cache_state(monkeypatch):
    monkeypatch.setattr("wardloom.llm.byte_bpe._REMEMBERED_BYTES", 500)
    small_cache_bpe = ByteBpe.from_rank_file(brute_force.rank_file_path())
    for texts in (
        RANDOM_TEXTS[:10],
        RANDOM_TEXTS[:10],
        RANDOM_TEXTS[:200],
        RANDOM_TEXTS[100:300],
    ):
        assert small_cache_bpe.encode(
            pa.array(texts)
        ).to_pylist() == expected_token_ids(texts)


def test_offsets_match_underlying_tokenizer(vocabulary):
    starts, ends = vocabulary.offsets(vocabulary.encode(pa.array(RANDOM_TEXTS)[5:500]))
    offsets = [
        list(zip(*pair, strict=True))
        for pair in zip(starts.to_pylist(), ends.to_pylist(), strict=True)
    ]
    assert offsets == [
        vocabulary.tokenizer.encode(text).offsets for text in RANDOM_TEXTS[5:500]
    ]


def test_encode_decode_round_trip_in_spark(spark, vocabulary):
    texts = [
        *EDGE_CASE_TEXTS,
        *RANDOM_TEXTS[:100],
        "twice",
        "twice",
        generate_text(0, 200_000),
    ]
    docs = with_clashing_columns(
        make_documents(spark, [(None, text) for text in texts])
    )
    encoded = encode_texts(docs, vocabulary, offsets=True, round_trip=True)
    rows = encoded.collect()
    assert [row.token_ids for row in rows] == expected_token_ids(texts)
    assert [row.decoded_bytes for row in rows] == [
        (text or "").encode() for text in texts
    ]
    assert all(row.token_ends[-1] == len(row.text) for row in rows if row.text)
    assert is_single_python_pass(encoded)


def test_decode_handles_truncated_characters_and_invalid_ids(spark, vocabulary):
    (ids,) = expected_token_ids(["a\U00020bb7"])
    id_lists = [ids, ids[:-1], [], None, [None], [-1], [10**6]]
    decoded = decode_tokens(
        create_local_dataframe(spark, zip(id_lists), "token_ids array<int>"), vocabulary
    ).collect()
    assert [row.decoded_text for row in decoded] == [
        "a\U00020bb7",
        "a\ufffd",
        "",
        None,
        None,
        None,
        None,
    ]
    assert "a\U00020bb7".encode().startswith(decoded[1].decoded_bytes)


def test_encode_handles_empty_input_and_null_text(spark, vocabulary):
    assert encode_texts(make_documents(spark, []), vocabulary).collect() == []
    assert encode_texts(
        make_documents(spark, [(1, None)]), vocabulary, True, True
    ).first()[2:] == ([], [], [], b"")


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="256 bytes"):
        ByteBpe([b"a", b"b", b"ab"])
