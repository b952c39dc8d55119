"""Cluster ICU stays into physiological profiles by their first-day vital signs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, count

from wardloom.analysis.cohort import VITAL_FEATURES, build_first_day_cohort
from wardloom.concurrency import run_concurrently
from wardloom.operators.joins import join_group_aggregates
from wardloom.operators.quantiles import cumulative_distribution
from wardloom.operators.reshape import unpivot_long, pivot_wide
from wardloom.scratch import checkpoint
from wardloom.sources.reader import Sources


def rank_features(cohort: DataFrame, features: Sequence[str]) -> DataFrame:
    """Drop stays with missing features, then replace each value with its percentile rank (empirical CDF)."""
    long_df = checkpoint(
        unpivot_long(
            cohort.dropna(subset=features), ["stay_id"], features, "feature", "value"
        )
    )
    ranks = join_group_aggregates(
        long_df,
        cumulative_distribution(long_df, ["feature"], "value"),
        ["feature", "value"],
        "left",
    )
    return pivot_wide(
        ranks, ["stay_id"], "feature", {name: (name, "share") for name in features}
    )


def cluster_stays(
    cohort: DataFrame,
    features: Sequence[str] = VITAL_FEATURES,
    num_clusters: int = 4,
    restarts: int = 3,
) -> DataFrame:
    """Return each stay's ``cluster`` and ``cluster_size``, using k-means on ranks for robustness to outliers.

    K-means can converge to a poor local optimum, so it is run with several seeds and the lowest-cost model is used.
    """
    ranks = checkpoint(rank_features(cohort, features))
    if ranks.isEmpty():
        return ranks.selectExpr("stay_id", "0 AS cluster", "0L AS cluster_size")
    features_df = ranks.select(
        "stay_id", array_to_vector(array(*features)).alias("features")
    )

    def fit(seed: int) -> KMeansModel:
        # The block solver fails when there are fewer distinct points than clusters.
        kmeans = KMeans(
            k=num_clusters,
            seed=seed,
            initSteps=3,
            maxIter=50,
            tol=2e-3,
            solver="row",
            predictionCol="cluster",
        )
        return kmeans.fit(features_df)

    models = run_concurrently(cohort.sparkSession, fit, range(restarts), restarts)
    assignments = (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )
    # Safe to broadcast: one row per cluster.
    cluster_sizes = broadcast(
        assignments.groupBy("cluster").agg(count("*").alias("cluster_size"))
    )
    return assignments.join(cluster_sizes, "cluster").select(
        "stay_id", "cluster", "cluster_size"
    )


def cluster_icu_stays(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Cluster ICU stays into four profiles by their median first-day vital signs."""
    return cluster_stays(build_first_day_cohort(Sources.of(spark, source)))
