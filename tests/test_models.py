"""Tests for model quality on holdout data and model behaviour on degenerate training data."""

import json
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from tests.comparison import assert_rows_equal, to_tuples
from wardloom.analysis.cohort import VITAL_FEATURES, icu_first_day_features
from wardloom.models.clusters import cluster_stays, rank_features
from wardloom.models.devices import (
    holdout_accuracy,
    impute_device_category,
    predict_devices,
)
from wardloom.models.mortality import FEATURES, holdout_quality, score_mortality
from wardloom.operators.small import create_local_dataframe
from wardloom.scratch import checkpoint
from wardloom.sources.reader import Sources
from wardloom.tables.respiratory import respiratory_support_table


@pytest.fixture(scope="module")
def cohort(spark, sample_dir):
    return checkpoint(icu_first_day_features(spark, sample_dir))


@pytest.fixture(scope="module")
def large_cohort(spark, large_sample_dir):
    return checkpoint(icu_first_day_features(spark, large_sample_dir))


@pytest.fixture(scope="module")
def snapshots(spark, sample_dir):
    return checkpoint(respiratory_support_table(Sources(spark, sample_dir)))


def make_cohort(spark, rows):
    """Build a cohort DataFrame from ``(subject_id, died, value)`` tuples, using ``value`` for every feature."""
    stays = [
        (stay_id, subject_id, died, *[value] * len(FEATURES))
        for stay_id, (subject_id, died, value) in enumerate(rows)
    ]
    feature_ddl = ", ".join(f"{name} double" for name in FEATURES)
    return create_local_dataframe(
        spark, stays, f"stay_id bigint, subject_id bigint, died boolean, {feature_ddl}"
    )


def test_mortality_risk_discriminates_and_is_calibrated(large_cohort):
    scored_df = score_mortality(large_cohort)
    auc_by_split = {}
    for split, stays in scored_df.toArrow().to_pandas().groupby("split"):
        died_risks = stays.risk[stays.died].to_numpy()
        survived_risks = stays.risk[~stays.died].to_numpy()
        auc_by_split[split] = (
            np.sign(died_risks[:, None] - survived_risks).mean() + 1
        ) / 2
        assert auc_by_split[split] >= 0.75
        assert (
            stays.risk.between(0, 1).all()
            and abs(stays.risk.mean() - stays.died.mean()) < 0.05
        )
    assert holdout_quality(scored_df)["auc"] == pytest.approx(auc_by_split["test"])


def test_holdout_metrics_are_stored_with_predictions(spark, awkward_dir, tmp_path):
    predictions_df = impute_device_category(spark, awkward_dir, str(tmp_path))
    metadata = json.loads(
        (tmp_path / "predicted_devices.parquet/_record.json").read_text()
    )
    assert metadata == {
        "holdout_quality": {"accuracy": holdout_accuracy(predictions_df)}
    }


def test_holdout_labels_do_not_leak_into_risk_scores(cohort):
    flipped_df = cohort.withColumn(
        "died", expr("if(subject_id % 5 = 0, NOT died, died)")
    ).repartition(3)
    assert_rows_equal(
        score_mortality(flipped_df).drop("died"),
        to_tuples(score_mortality(cohort).drop("died")),
    )


@pytest.mark.parametrize(
    "train",
    [
        [],
        [(1, False, 1.0), (2, False, 2.0)],
        [(1, True, None), (2, False, None)],
        [(1, True, 3.0), (2, False, 3.0)],
        [(1, True, 9.0), (2, False, 1.0), (3, None, 5.0)],
    ],
    ids=["no rows", "one outcome", "no values", "constant values", "separable"],
)
def test_labelled_stays_are_scored_despite_degenerate_training_data(spark, train):
    test = [(5, True, None), (10, False, 1e300), (15, True, 1e300)]
    scored_df = score_mortality(make_cohort(spark, test + train))
    risks = [risk for _, risk in sorted(to_tuples(scored_df.select("stay_id", "risk")))]
    assert len(risks) == len(test) + min(len(train), 2)
    assert all(0 <= risk <= 1 for risk in risks) and risks[1] == risks[2]


def test_device_model_beats_majority_class_baseline_without_label_leakage(snapshots):
    predictions_df = predict_devices(snapshots)
    predictions_pdf = predictions_df.toArrow().to_pandas()
    train = predictions_pdf[predictions_pdf.split == "train"]
    test = predictions_pdf[predictions_pdf.split == "test"]
    accuracy = (test.predicted_category == test.device_category).mean()
    assert (
        accuracy
        >= (test.device_category == train.device_category.mode()[0]).mean() + 0.2
    )
    assert holdout_accuracy(predictions_df) == pytest.approx(accuracy)
    assert set(predictions_pdf.predicted_category) <= set(train.device_category)
    assert (predictions_pdf.split == "unlabelled").equals(
        predictions_pdf.device_category.isna()
    )

    is_test = "bigint(hospitalization_id) % 5 = 0 AND device_category IS NOT NULL"
    relabelled_df = snapshots.withColumn(
        "device_category", expr(f"if({is_test}, 'Decoy', device_category)")
    )
    rerun_df = predict_devices(relabelled_df.repartition(3))
    assert_rows_equal(
        rerun_df.drop("device_category"),
        to_tuples(predictions_df.drop("device_category")),
    )


@pytest.mark.parametrize("only_label", [None, "IMV"])
def test_device_model_handles_fewer_than_two_classes(snapshots, only_label):
    predictions_df = predict_devices(
        snapshots.withColumn("device_category", lit(only_label).cast("string"))
    )
    assert_rows_equal(
        predictions_df.select("predicted_category").distinct(), [(only_label,)]
    )


@pytest.mark.parametrize("which", ["cohort", "large_cohort"])
def test_clusters_are_compact_and_converged(request, which):
    stays_df = request.getfixturevalue(which)
    medians = (
        stays_df.toArrow()
        .to_pandas()
        .set_index("stay_id")[list(VITAL_FEATURES)]
        .dropna()
    )
    points = medians.rank(method="max", pct=True)
    assert_rows_equal(
        rank_features(stays_df, VITAL_FEATURES), points.itertuples(name=None)
    )

    assignments = (
        cluster_stays(stays_df)
        .toArrow()
        .to_pandas()
        .set_index("stay_id")
        .loc[points.index]
    )
    centroids = points.groupby(assignments.cluster).mean().loc[[0, 1, 2, 3]].to_numpy()
    sq_distances = ((points.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), assignments.cluster]
    assert (
        assigned_sq_distances.sum()
        <= 0.5 * ((points - points.mean()) ** 2).to_numpy().sum()
    )
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.97
    assert assignments.cluster_size.equals(
        assignments.cluster.map(Counter(assignments.cluster))
    )


@pytest.mark.parametrize(
    "values", [[], [1.0], [2.0] * 5, [1.0] * 300 + [2.0, 3.0, 1e9, None]]
)
def test_few_distinct_points_each_get_their_own_cluster(spark, values):
    clusters_df = cluster_stays(
        make_cohort(spark, [(1, False, value) for value in values])
    )
    expected_sizes = Counter(value for value in values if value is not None).values()
    assert_rows_equal(
        clusters_df.dropDuplicates(["cluster"]).select("cluster_size"),
        [(size,) for size in expected_sizes],
    )
