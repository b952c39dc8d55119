import os
import random
from collections import Counter
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
    with_clashing_columns,
)
from wardloom.llm.loser_tree import merge_runs
from wardloom.llm.suffix_dedup import remove_repeats


def with_prefix_lengths(keys: list[bytes]) -> list[tuple[int, bytes]]:
    return [
        (len(os.path.commonprefix([prev_key, key])), key)
        for prev_key, key in pairwise([b"", *sorted(keys)])
    ]


def assert_matches_brute_force(
    spark, texts: dict, min_bytes: int = 100, **options
) -> None:
    rows = random.Random(0).sample(list(texts.items()), len(texts))
    rows_by_id = collect_by_id(
        remove_repeats(
            with_clashing_columns(make_documents(spark, rows)), min_bytes, **options
        )
    )
    expected = brute_force.find_repeated_spans(texts, min_bytes)
    assert {
        doc_id: [tuple(span) for span in row.removed]
        for doc_id, row in rows_by_id.items()
    } == expected
    assert all(
        rows_by_id[doc_id].kept_bytes
        == brute_force.remove_spans(texts[doc_id], expected[doc_id])
        for doc_id in texts
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.lists(st.sampled_from([0, 1, 255]), min_size=4, max_size=4).map(bytes)
        ),
        max_size=9,
    )
)
def test_loser_tree_returns_sorted_keys_with_lcp_lengths(runs):
    merged = list(merge_runs([iter(with_prefix_lengths(run)) for run in runs], width=4))
    assert [(lcp, key) for _, lcp, key in merged] == with_prefix_lengths(
        [key for run in runs for key in run]
    )
    assert all(
        [key for run_index, _, key in merged if run_index == i] == sorted(run)
        for i, run in enumerate(runs)
    )


def test_repeated_span_boundaries_match_brute_force(spark):
    passage = generate_text(0, 100)
    texts = [
        *EDGE_CASE_TEXTS,
        passage,
        f"<{passage[10:109]}>",
        f"<{passage[200:300]}>",
        *(passage[300:360], passage[360:420]),
        *("a" * 100, "b" * 101, "\x00" * 150, "é" * 60, "ab" * 100_000),
        f"è{passage[:99]}",
        f"Ĩ{passage[:99]}",
        generate_text(1, 40_000) + passage,
    ]
    assert_matches_brute_force(spark, dict(enumerate(texts, -3)))


@pytest.mark.parametrize("min_bytes", [2, 12, 31])
def test_small_alphabet_texts_match_brute_force(spark, min_bytes):
    rng = random.Random(min_bytes)
    texts = [
        "".join(rng.choices("a\x00é", [12, 3, 1], k=rng.randint(0, 400)))
        for _ in range(150)
    ]
    assert_matches_brute_force(spark, dict(enumerate(texts)), min_bytes)


def test_multiple_levels_and_skewed_seeds_match_brute_force(spark):
    line = generate_text("line", 15)
    passage = generate_text("passage", 200)

    def make_text(i: int) -> str:
        return f"{generate_text(i % 400, 6)} {line} {generate_text(i % 7, 3)} {generate_text(i, 40)} {passage[i % 500 : i % 500 + i % 200]}"

    assert_matches_brute_force(
        spark, {i: make_text(i) for i in range(1500)}, run_size=300, max_fan_out=4
    )


def test_merges_windows_from_different_batches_into_one_span(spark):
    passage = generate_text("passage", 2000)
    texts = {1: passage, 2: f"<{passage}>", 3: "z" * 300, 4: None}
    assert_matches_brute_force(spark, texts, run_size=100, max_fan_out=2)


def test_handles_duplicate_rows_and_null_ids(spark):
    text = generate_text(0, 50)
    rows = [
        (None, text),
        (0, text),
        (0, "short"),
        (1, text),
        (1, text),
        (2, text),
        (2, text),
        (3, text),
        (3, "short"),
    ]
    actual = Counter(
        (row.doc_id, row.kept_bytes.decode())
        for row in remove_repeats(make_documents(spark, rows)).collect()
    )
    assert actual == Counter(
        (doc_id, "" if doc_id == 2 else text) for doc_id, text in rows
    )


def test_handles_empty_input(spark):
    assert remove_repeats(make_documents(spark, [])).isEmpty()
