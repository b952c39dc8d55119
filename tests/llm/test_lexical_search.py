from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_clashing_columns,
)
from wardloom.llm import lexical_search
from wardloom.llm.lexical_search import search
from wardloom.llm.term_scanner import build_scanner, extract_terms
from wardloom.operators.small import create_local_dataframe

ITEMS_SCHEMA = "item_id long, text string"


def assert_ranking_matches_brute_force(
    spark, docs: list[tuple], items: list[tuple], top_k: int = 5, **options
) -> None:
    corpus_df = make_documents(spark, docs).repartition(4)
    items_df = create_local_dataframe(spark, items, ITEMS_SCHEMA)
    result_df = search(
        with_clashing_columns(corpus_df),
        with_clashing_columns(items_df),
        top_k,
        **options,
    )
    assert Counter(map(tuple, result_df.collect())) == Counter(
        brute_force.rank_documents(docs, list(set(items)), top_k)
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.text("aAb1é\n _\x00", max_size=20).map(str.encode), min_size=1, max_size=5
    )
)
def test_scanner_counts_whole_terms_only(texts):
    vocabulary = [b"a", b"aa", b"ab", b"b", b"1", "é".encode(), "aé".encode()]
    counts = build_scanner(vocabulary).count(texts)
    occurrences = (
        (i, term) for i, text in enumerate(texts) for term in extract_terms(text)
    )
    expected = Counter(
        (i, vocabulary.index(term)) for i, term in occurrences if term in vocabulary
    )
    assert (
        dict(
            zip(
                zip(counts.texts, counts.terms, strict=True),
                counts.frequencies,
                strict=True,
            )
        )
        == expected
    )
    assert counts.lengths.tolist() == [len(extract_terms(text)) for text in texts]


def test_score_matches_hand_computed_example(spark):
    docs = make_documents(spark, [(1, "Cat, cat; dog"), (2, "concatenate"), (3, "...")])
    # N = 2 and L = 4, so the IDF of "cat" is floor(1000 ln 2) = 693 and document 1 has length norm 75 + 25 * 3 * 2 // 4 = 112.
    expected = 2 * 693 * (2 * 10**9 // (2000 + 12 * 112))
    assert search(
        docs, create_local_dataframe(spark, [(7, "cat CAT bird")], ITEMS_SCHEMA)
    ).collect() == [(7, 1, 1, expected)]


@pytest.mark.parametrize("max_block_bytes", [400, 1 << 20])
def test_edge_case_ranking_matches_brute_force_regardless_of_block_size(
    spark, monkeypatch, max_block_bytes
):
    monkeypatch.setattr(lexical_search, "_CELLS_AT_ONCE", 100)
    docs = [
        *((i, generate_text(i, 5 + i % 40)) for i in range(200)),
        *enumerate(EDGE_CASE_TEXTS, 300),
        (-(2**62), "X_x É"),
    ]
    docs += [(None, "one two"), (5, generate_text(5, 10))]
    items = [
        *((i, generate_text(-i, 8)) for i in range(6)),
        *enumerate(EDGE_CASE_TEXTS, 10),
        (None, "two x é"),
        (1, "ba ba de"),
    ]
    assert_ranking_matches_brute_force(
        spark, docs, items + items[:2], max_block_bytes=max_block_bytes
    )


def test_breaks_ties_among_many_duplicates_by_smallest_id(spark, spark_settings):
    spark_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 50})
    duplicates = [(doc_id, "the same text") for doc_id in (None, *range(3000, 0, -1))]
    assert_ranking_matches_brute_force(
        spark, [*duplicates, *((-i, "other") for i in range(100))], [(1, "same")]
    )


def test_very_long_texts_and_terms(spark):
    long_term = "z" * 300_000
    docs = [
        (1, f"{generate_text(1, 250_000)} needle"),
        (2, f"{long_term}z needle needle"),
        (3, f"{long_term} {long_term.upper()}"),
        (4, "ba"),
    ]
    assert_ranking_matches_brute_force(
        spark, docs, [(1, "needle"), (2, long_term), (3, generate_text(2, 50_000))]
    )


@pytest.mark.parametrize(
    "docs, items", [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, None)])]
)
def test_empty_or_null_input_returns_no_results(spark, docs, items):
    result_df = search(
        make_documents(spark, docs), create_local_dataframe(spark, items, ITEMS_SCHEMA)
    )
    assert result_df.isEmpty() and result_df.columns == [
        "item_id",
        "rank",
        "doc_id",
        "score",
    ]
