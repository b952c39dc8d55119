"""The toxic terms in this file are nonsense words used as test data."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    is_single_python_pass,
    generate_text,
    with_clashing_columns,
)
from wardloom.llm.segments import find_maximal_segments
from wardloom.llm.toxicity import train_toxicity_model, score_toxicity
from wardloom.operators.small import create_local_dataframe

TOXIC_WORDS = ["zlorp", "quaxx", "blerg", "snarf"]
LABELS_SCHEMA = "doc_id long, toxic int"
DUPLICATED_TEXT = "an unusual but harmless sentence about zlorp and quaxx that goes on for a good while longer than that"


def make_text(doc_id: int) -> str:
    rng = random.Random(doc_id)
    words = generate_text(doc_id, 60).split()
    for position in rng.sample(range(60), 3 if doc_id % 5 == 0 else 0):
        words[position] = rng.choice(TOXIC_WORDS)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    near_duplicates = [(1000 + 5 * i, f"{DUPLICATED_TEXT} {i}") for i in range(100)]
    rows = [
        *((i, make_text(i)) for i in range(400)),
        *near_duplicates,
        (401, None),
        (1, make_text(1)),
    ]
    labels = [
        *((doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows),
        (None, 1),
        (402, None),
    ]
    return train_toxicity_model(
        with_clashing_columns(make_documents(spark, rows)),
        create_local_dataframe(spark, labels, LABELS_SCHEMA),
    )


def brute_force_segments(scores: list[int], start: int, end: int) -> list[tuple]:
    candidates = [
        (sum(scores[i:j]), i - j, i, j)
        for i in range(start, end)
        for j in range(i + 1, end + 1)
    ]
    total, _, i, j = max(candidates, default=(0, 0, 0, 0))
    if total <= 0:
        return []
    return [
        *brute_force_segments(scores, start, i),
        (i, j, total),
        *brute_force_segments(scores, j, end),
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(-5, 5), max_size=30))
def test_maximal_segments_match_brute_force(scores):
    assert find_maximal_segments(np.array(scores, float)) == brute_force_segments(
        scores, 0, len(scores)
    )


def test_log_odds_calibration_and_scores_match_python_reference(spark):
    texts = {i: make_text(i) + " blerg" * (i % 41 == 1) for i in range(200)}
    is_toxic = {i: i % 5 == 0 or i == 7 for i in texts}
    docs_df = make_documents(spark, texts.items())
    fitted_model = train_toxicity_model(
        docs_df,
        create_local_dataframe(
            spark, [(i, int(label)) for i, label in is_toxic.items()], LABELS_SCHEMA
        ),
    )

    def stem(word: str) -> str:
        return word[:5] + "*" * (len(word) >= 5)

    doc_freq = Counter(
        (is_toxic[i], f)
        for i, text in texts.items()
        for f in {*text.split(), *map(stem, text.split())}
    )
    class_totals = Counter(label for label, _ in doc_freq.elements())
    class_priors = {
        label: total / class_totals.total() for label, total in class_totals.items()
    }
    expected_lexicon = {}
    for _, token in doc_freq:
        counts = {label: doc_freq[label, token] for label in class_priors}
        log_likelihood_ratio = sum(
            n * math.log(n / class_priors[label] / sum(counts.values()))
            for label, n in counts.items()
            if n
        )
        log_odds = math.log(
            (counts[True] / class_priors[True] + 2)
            / (counts[False] / class_priors[False] + 2)
        )
        if log_odds >= 1 and 2 * log_likelihood_ratio >= 10.83:
            expected_lexicon[token] = log_odds
    excess_toxic_count = sum(
        doc_freq[True, token] * (1 - math.exp(-log_odds))
        for token, log_odds in expected_lexicon.items()
    )
    background = math.log(1 - excess_toxic_count / (class_totals[True] + 2))
    assert (fitted_model.lexicon.log_odds, fitted_model.lexicon.background) == (
        pytest.approx(expected_lexicon),
        pytest.approx(background),
    )

    log_odds = {
        i: [
            expected_lexicon.get(w, expected_lexicon.get(stem(w), background))
            for w in text.split()
        ]
        for i, text in texts.items()
    }
    segment_scores = {
        i: [
            total
            for *_, total in brute_force_segments(word_scores, 0, len(word_scores))
        ]
        for i, word_scores in log_odds.items()
    }
    non_toxic_ids = [i for i in texts if not is_toxic[i]]
    exceedance_counts = {
        threshold: sum(
            total >= threshold for i in non_toxic_ids for total in segment_scores[i]
        )
        for threshold in range(1, 6)
    }
    rate = max(
        (n + 1) * math.exp(threshold) for threshold, n in exceedance_counts.items()
    ) / (sum(len(log_odds[i]) for i in non_toxic_ids) + 1)
    assert fitted_model.segment_rate == pytest.approx(rate)

    raw_scores = {
        i: sum(
            math.log1p(math.exp(total) / rate / len(log_odds[i]))
            for total in segment_scores[i]
        )
        for i in texts
    }
    features = {i: math.asinh(raw_scores[i] / 4) for i in texts}
    scores = {
        i: 1
        / (1 + math.exp(-fitted_model.slope * features[i] - fitted_model.intercept))
        for i in texts
    }
    assert {
        i: row.score
        for i, row in collect_by_id(score_toxicity(docs_df, fitted_model)).items()
    } == pytest.approx(scores)
    # The logistic fit is optimal when the log-likelihood gradient equals the L2 penalty gradient.
    assert sum(is_toxic[i] - scores[i] for i in texts) == pytest.approx(
        0.05 * fitted_model.intercept
    )
    assert sum((is_toxic[i] - scores[i]) * features[i] for i in texts) == pytest.approx(
        0.05 * fitted_model.slope
    )


def test_duplicated_toxic_text_does_not_add_benign_words_to_lexicon(model):
    assert sorted(
        token for token in model.lexicon.log_odds if not token.endswith("*")
    ) == sorted(TOXIC_WORDS)
    assert [
        word for word in DUPLICATED_TEXT.split() if model.lexicon.scan(word)[1]
    ] == ["zlorp", "quaxx"]
    assert model.lexicon.background < 0


def test_unseen_inflection_falls_back_to_stem(model):
    _, passages = model.lexicon.scan("ba zlorpish de zlo")
    assert [passage[:2] for passage in passages] == [(3, 11)]


def test_classifies_unseen_documents(spark, model):
    scored_df = score_toxicity(
        make_documents(spark, [(i, make_text(i)) for i in range(500, 700)]), model
    )
    assert all(
        (row.score >= 0.7) == (row.doc_id % 5 == 0) for row in scored_df.collect()
    )
    assert is_single_python_pass(scored_df)


def test_finds_all_passages_including_at_end_of_long_text(spark, model):
    first = "Zlorp, QUAXX ba blerg snarf zlorp"
    last = "snarf snarf de blerg quaxx zlorp"
    text = f"İ😀 {generate_text(1, 2000)} {first} {generate_text(2, 100_000)} snarf {generate_text(3, 100_000)} {last}"
    (row,) = score_toxicity(make_documents(spark, [(1, text)]), model).collect()
    assert [text[passage.start : passage.end] for passage in row.passages] == [
        first,
        last,
    ]
    assert row.score >= 0.7


def test_single_toxic_word_scores_lower_in_longer_text(spark, model):
    rows_by_id = collect_by_id(
        score_toxicity(
            make_documents(
                spark, [(n, f"{generate_text(1, n)} zlorp") for n in (5, 50_000)]
            ),
            model,
        )
    )
    assert rows_by_id[50_000].score < 0.1 < rows_by_id[5].score


def test_edge_case_rows_score_low(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "x"), (None, "x")]
    scored_rows = score_toxicity(
        with_clashing_columns(make_documents(spark, rows)), model
    ).collect()
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score < 0.1 and row.passages == [] for row in scored_rows
    )


def test_model_trained_without_labels_returns_neutral_score(spark):
    untrained_model = train_toxicity_model(
        make_documents(spark, []), create_local_dataframe(spark, [], LABELS_SCHEMA)
    )
    assert (
        score_toxicity(make_documents(spark, [(1, "zlorp")]), untrained_model)
        .first()
        .score
        == 0.5
    )
    assert score_toxicity(make_documents(spark, []), untrained_model).isEmpty()
