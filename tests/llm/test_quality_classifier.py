import math
import random
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    is_single_python_pass,
    generate_text,
    with_clashing_columns,
)
from wardloom.llm.ngram_features import NgramHasher
from wardloom.llm.quality_classifier import (
    FtrlOptimizer,
    train_quality_model,
    score_quality,
)
from wardloom.operators.small import create_local_dataframe

LABELS_SCHEMA = "doc_id long, quality int"
# Synthetic per-word corruptions used to generate low-quality text.
NOISE_FUNCTIONS = [
    lambda word: f"{word}###",
    lambda word: f"{word.upper()}!!",
    lambda word: f"{word} {word} {word}",
]


def make_text(doc_id: int, *syllables: list[str]) -> str:
    words = generate_text(doc_id, 20 + doc_id % 60, *syllables).split()
    return " ".join(words if doc_id % 4 else map(NOISE_FUNCTIONS[doc_id % 3], words))


def vectorize_texts(*texts: str) -> list[dict[int, float]]:
    vectors = NgramHasher().vectors(pa.array(texts))
    return [
        dict(
            zip(
                vectors.buckets[start:end].tolist(),
                vectors.values[start:end],
                strict=True,
            )
        )
        for start, end in pairwise(vectors.bounds)
    ]


def make_training_set(spark, n_docs: int = 400):
    rows = [
        *((i, make_text(i)) for i in range(n_docs)),
        (1000, None),
        (None, "x"),
        (1, make_text(1)),
    ]
    label_rows = [
        *((i, int(i % 4 > 0)) for i in range(n_docs)),
        (1000, 0),
        (None, 1),
        (2, None),
    ]
    return with_clashing_columns(make_documents(spark, rows)), create_local_dataframe(
        spark, label_rows, LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_quality_model(*make_training_set(spark), docs_per_shard=150)


def test_feature_values_are_square_roots_of_relative_ngram_frequencies():
    # Word n-grams: "ab" twice, "cd", "ab cd", "cd ab". Word-shape n-grams: one unigram three times and one bigram twice.
    (vector,) = vectorize_texts("ab cd\n\tab")
    assert vector.pop(0) == 1 and sorted(
        round(10 * value**2) for value in vector.values()
    ) == [1, 1, 1, 2, 2, 3]


def test_feature_vector_is_independent_of_other_texts_in_batch():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "ab",
        "ab",
        "ba ab",
        "AB",
        generate_text(0, 500),
    ]
    batch_vectors = vectorize_texts(*texts)
    assert batch_vectors == [vectorize_texts(text)[0] for text in texts]
    assert (
        batch_vectors[:3] == [{0: 1}] * 3
        and len(batch_vectors[-2].keys() & batch_vectors[-4].keys()) == 2
    )


def test_updates_match_published_ftrl_algorithm():
    def reference_weight(bucket: int) -> float:
        if abs(z[bucket]) <= optimizer.l1:
            return 0.0
        denominator = (
            optimizer.beta + math.sqrt(n[bucket])
        ) / optimizer.alpha + optimizer.l2
        return -(z[bucket] - math.copysign(optimizer.l1, z[bucket])) / denominator

    optimizer = FtrlOptimizer(l1=0.5)
    rng = random.Random(0)
    state = np.zeros((2, 30))
    z, n = defaultdict(float), defaultdict(float)
    for _ in range(200):
        features, label = {
            bucket: rng.random() for bucket in rng.sample(range(30), 5)
        }, rng.random() < 0.5
        weights = {bucket: reference_weight(bucket) for bucket in features}
        error = (
            1
            / (
                1
                + math.exp(
                    -sum(weights[bucket] * value for bucket, value in features.items())
                )
            )
            - label
        )
        for bucket, value in features.items():
            sigma = (
                math.sqrt(n[bucket] + (error * value) ** 2) - math.sqrt(n[bucket])
            ) / optimizer.alpha
            z[bucket] += error * value - sigma * weights[bucket]
            n[bucket] += (error * value) ** 2
        optimizer.update(
            state, np.array(list(features)), np.array(list(features.values())), label
        )
    assert optimizer.weights(state).tolist() == pytest.approx(
        [reference_weight(bucket) for bucket in range(30)]
    )
    assert 0 < np.count_nonzero(optimizer.weights(state)) < 30


def test_generalizes_to_unseen_documents_and_vocabulary(spark, model):
    rows = [(i, make_text(i)) for i in range(500, 600)] + [
        (i, make_text(i, "zy xo qa jv yx".split())) for i in range(60)
    ]
    scored_df = score_quality(make_documents(spark, rows), model)
    assert all(
        (row.score >= 0.7) == (row.doc_id % 4 > 0) for row in scored_df.collect()
    )
    assert is_single_python_pass(scored_df) and len(model.weights) < 1000


def test_edge_case_scores_match_sigmoid_of_full_text_dot_product(spark, model):
    text_with_noisy_suffix = f"{generate_text(1, 5000)} {' '.join(map(NOISE_FUNCTIONS[0], generate_text(2, 250_000).split()))}"
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, text_with_noisy_suffix]),
        (None, "x"),
        (None, "x"),
    ]
    scored_rows = score_quality(
        with_clashing_columns(make_documents(spark, rows)), model
    ).collect()
    weights = dict(zip(model.buckets.tolist(), model.weights, strict=True))
    for row, (_, text) in zip(scored_rows, rows, strict=True):
        log_odds = sum(
            weights.get(bucket, 0) * value
            for bucket, value in vectorize_texts(text or "")[0].items()
        )
        assert row.score == pytest.approx(1 / (1 + math.exp(-log_odds)), abs=1e-6)
    assert scored_rows[len(EDGE_CASE_TEXTS)].score < 0.3


def test_training_is_invariant_to_row_order_partitioning_and_duplicates(spark, model):
    docs, labels = make_training_set(spark)
    retrained_model = train_quality_model(
        docs.union(docs).repartition(5), labels.repartition(2), docs_per_shard=150
    )
    assert np.array_equal(retrained_model.buckets, model.buckets) and np.array_equal(
        retrained_model.weights, model.weights
    )


def test_untrained_model_scores_one_half(spark):
    untrained_model = train_quality_model(
        make_documents(spark, []),
        create_local_dataframe(spark, [], LABELS_SCHEMA),
        epochs=1,
    )
    assert (
        collect_by_id(
            score_quality(make_documents(spark, [(1, "word")]), untrained_model)
        )[1].score
        == 0.5
    )
    assert score_quality(make_documents(spark, []), untrained_model).isEmpty()
