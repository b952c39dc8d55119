"""Tests for the distributed statistics, using NumPy and exact counts as references."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.comparison import assert_rows_equal, to_tuples
from wardloom.operators.absorption import absorption_probabilities
from wardloom.operators.clipping import sigma_clip
from wardloom.operators.frequent import find_heavy_hitters
from wardloom.operators.histograms import equal_width_bins, format_histogram
from wardloom.operators.quantiles import cumulative_distribution, exact_quantiles
from wardloom.operators.small import create_local_dataframe

_rng = np.random.default_rng(0)
GROUPS = {
    "single": [7.0],
    "pair": [1.0, 2.0],
    "constant": [0.1] * 40,
    "few": _rng.normal(size=11).tolist(),
    "lumpy": _rng.choice([-5.0, 0.0, 0.0, 3.0, 1e6], size=3000).tolist(),
    "heavy tails": _rng.standard_cauchy(size=4000).tolist(),
    "far from zero": [*(1e9 + _rng.normal(size=500)).tolist(), 1e9 + 30, 1e17],
    None: [4.0, 1.0, 9.0],
}


@pytest.fixture
def values(spark):
    rows = [
        (name, value) for name, group in GROUPS.items() for value in [*group, None]
    ] + [("all null", None)]
    random.Random(0).shuffle(rows)
    return create_local_dataframe(spark, rows, "name string, value double")


@pytest.mark.parametrize("accuracy", [3, 100, 10_000])
def test_quantiles_are_exact_regardless_of_sketch_accuracy(values, accuracy):
    probabilities = [0.0, 0.005, 0.25, 0.5, 0.995, 1.0]
    quantiles_df = exact_quantiles(
        values,
        ["name"],
        "value",
        {f"q{n}": q for n, q in enumerate(probabilities)},
        accuracy,
    )
    expected = {
        name: pytest.approx(np.quantile(group, probabilities).tolist(), rel=1e-14)
        for name, group in GROUPS.items()
    }
    assert {name: quantiles for name, *quantiles in to_tuples(quantiles_df)} == expected


def test_cumulative_distribution_matches_numpy(values):
    expected = [
        (
            name,
            value,
            np.searchsorted(sorted_values, value, side="right") / len(sorted_values),
        )
        for name, sorted_values in (
            (name, np.sort(group)) for name, group in GROUPS.items()
        )
        for value in set(sorted_values.tolist())
    ]
    actual = {
        (name, value): cdf
        for name, value, cdf in to_tuples(
            cumulative_distribution(values, ["name"], "value")
        )
    }
    assert actual == {(name, value): cdf for name, value, cdf in expected}


@pytest.mark.parametrize("max_local_keys", [0, 100])
def test_sigma_clip_matches_numpy_reference(values, max_local_keys):
    def reference_sigma_clip(group):
        inliers, passes = np.array(group), 0
        while (
            passes < 4
            and inliers.min() < inliers.max()
            and (is_outlier := abs(inliers - inliers.mean()) > 3 * inliers.std()).any()
        ):
            inliers, passes = inliers[~is_outlier], passes + 1
        return [
            len(group),
            len(inliers),
            passes,
            inliers.min(),
            inliers.max(),
            inliers.mean(),
            inliers.std(),
        ]

    limits_df = sigma_clip(
        values,
        "name",
        "value",
        deviations=3,
        max_passes=4,
        max_local_keys=max_local_keys,
    )
    actual = {name: statistics for name, *statistics in to_tuples(limits_df)}
    assert actual == {
        name: pytest.approx(reference_sigma_clip(group), rel=1e-9)
        for name, group in GROUPS.items()
    }
    assert (actual["heavy tails"][2], actual["far from zero"][2]) == (4, 2)


def test_equal_width_bins_include_maximum_and_optionally_keep_empty_bins(spark):
    rows = [
        ("a", 0.0),
        ("a", 0.9),
        ("a", 1.0),
        ("a", 4.0),
        ("a", 4.0),
        (None, 5.0),
        ("b", None),
    ]
    df = create_local_dataframe(spark, rows, "name string, value double")
    non_empty_bins = [
        ("a", 1, 0.0, 4.0, 2),
        ("a", 2, 0.0, 4.0, 1),
        ("a", 4, 0.0, 4.0, 2),
        (None, 1, 5.0, 5.0, 1),
    ]
    empty_bins = [
        ("a", 3, 0.0, 4.0, 0),
        *[(None, bin_number, 5.0, 5.0, 0) for bin_number in (2, 3, 4)],
    ]
    assert_rows_equal(equal_width_bins(df, ["name"], "value", 4), non_empty_bins)
    assert_rows_equal(
        equal_width_bins(df, ["name"], "value", 4, keep_empty=True),
        non_empty_bins + empty_bins,
    )


def test_text_histograms_are_ordered_by_count_and_code_point(spark):
    rows = [
        (1, "b", 2),
        (1, "é", 2),
        (1, "Z", 2),
        (1, "", 10),
        (1, None, 99),
        (2, None, 1),
    ]
    counts_df = create_local_dataframe(spark, rows, "item int, text string, n bigint")
    assert_rows_equal(
        counts_df.groupBy("item").agg(format_histogram("text", "n")),
        [(1, ": 10, Z: 2, b: 2, é: 2"), (2, None)],
    )


@pytest.mark.parametrize("shards", [1, 32])
def test_heavy_hitters_meet_error_bounds_on_long_tailed_data(spark, shards):
    texts = [f"rare {n}" for n in range(40_000)] + [
        f"common {n}" for n in range(1, 25) for _ in range(45 * n)
    ]
    random.Random(0).shuffle(texts)
    exact_counts = Counter(texts)
    threshold = 0.01 * len(texts)
    df = create_local_dataframe(
        spark, [(text,) for text in [*texts, None]], "text string"
    )
    heavy_hitters = to_tuples(
        find_heavy_hitters(df, "text", support=0.01, shards=shards)
    )
    assert {text for text, count in exact_counts.items() if count >= threshold} <= {
        text for text, _, _ in heavy_hitters
    }
    for text, estimate, total in heavy_hitters:
        assert (
            exact_counts[text] >= threshold / 2
            and abs(estimate - exact_counts[text]) <= threshold / 4
            and total == len(texts)
        )


TRANSITION_COUNTS = [
    ("ward", "icu", 1, 0),
    ("ward", None, 19, 1),
    ("icu", "icu", 1, 0),
    ("icu", "ward", 1, 0),
    ("icu", None, 18, 9),
    ("lounge", None, 4, 0),
    ("clinic", "lounge", 2, 0),
]
TRANSITION_COUNTS_SCHEMA = "state string, next_state string, moves bigint, hits bigint"


def test_absorption_probabilities(spark):
    result_df = absorption_probabilities(
        create_local_dataframe(spark, TRANSITION_COUNTS, TRANSITION_COUNTS_SCHEMA)
    )
    assert_rows_equal(
        result_df,
        [("ward", 28 / 379), ("icu", 181 / 379), ("lounge", 0.0), ("clinic", 0.0)],
    )


def test_absorption_probabilities_with_high_probability_self_loops_and_cycles(spark):
    self_loop_rows = [("hospice", "hospice", 10**12, 0), ("hospice", None, 4, 3)]
    cycle_rows = [
        ("east", "west", 999, 0),
        ("east", None, 1, 1),
        ("west", "east", 999, 0),
        ("west", None, 1, 0),
    ]
    result_df = absorption_probabilities(
        create_local_dataframe(
            spark, self_loop_rows + cycle_rows, TRANSITION_COUNTS_SCHEMA
        )
    )
    assert_rows_equal(
        result_df, [("hospice", 0.75), ("east", 1000 / 1999), ("west", 999 / 1999)]
    )
