"""Predict in-hospital mortality from the first day of an ICU stay."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, exp, expr, greatest, least, lit

from wardloom.analysis.cohort import (
    LAB_FEATURES,
    VITAL_FEATURES,
    build_first_day_cohort,
)
from wardloom.models.features import compute_feature_quantiles, holdout_split
from wardloom.models.results import write_predictions
from wardloom.scratch import checkpoint
from wardloom.sources.reader import Sources

FEATURES = ("age", *VITAL_FEATURES, *LAB_FEATURES)


def score_mortality(cohort: DataFrame, regularization: float = 0.01) -> DataFrame:
    """Fit a logistic regression on the training patients and predict ``risk`` for each stay with a known outcome.

    Features are clipped to the training set's 2nd and 98th percentiles, so that a gross data entry error has no
    more influence than a very sick patient. Missing values are imputed with the training median. If the training
    set does not contain both outcomes, every stay is assigned the training mortality rate.
    """
    stays = checkpoint(
        cohort.filter("died IS NOT NULL").withColumn(
            "split", holdout_split(col("subject_id"))
        )
    )
    train_df = stays.filter("split = 'train'")
    death_rate = train_df.agg(expr("coalesce(avg(int(died)), 0.5D)")).first()[0]
    quantiles = compute_feature_quantiles(train_df, FEATURES, [0.02, 0.5, 0.98])
    if death_rate in (0, 1) or not quantiles:
        return stays.select("stay_id", "split", "died", lit(death_rate).alias("risk"))

    feature_cols = [
        _impute_and_clip(name, *quantiles[name])
        for name in FEATURES
        if name in quantiles
    ]
    examples = train_df.select(
        array_to_vector(array(*feature_cols)).alias("features"),
        expr("double(died) AS label"),
    )
    model = LogisticRegression(regParam=regularization).fit(examples)
    # Round so that refits give identical risks: the last digits depend on the order in which partial sums are merged.
    intercept, *weights = (
        float(f"{coef:.7g}")
        for coef in (model.intercept, *model.coefficients.toArray())
    )
    log_odds = sum(
        (
            feature * weight
            for feature, weight in zip(feature_cols, weights, strict=True)
        ),
        lit(intercept),
    )
    return stays.select(
        "stay_id", "split", "died", (1 / (1 + exp(-log_odds))).alias("risk")
    )


def holdout_quality(predictions: DataFrame) -> dict[str, float | None]:
    """Return the stay count, mortality rate, mean risk and ROC AUC on the test split."""
    test_df = predictions.filter("split = 'test'").selectExpr(
        "risk", "double(died) AS label"
    )
    summary = test_df.selectExpr(
        "count(*) AS stays", "avg(label) AS death_rate", "avg(risk) AS mean_risk"
    ).first()
    has_both_outcomes = summary.death_rate not in (None, 0, 1)
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(test_df)
        if has_both_outcomes
        else None
    )
    return {**summary.asDict(), "auc": auc}


def predict_hospital_mortality(
    spark: SparkSession, source: str | Sources, output_dir: str | None = None
) -> DataFrame:
    """Predict in-hospital mortality risk per ICU stay, and write the predictions with their holdout metrics."""
    predictions = score_mortality(build_first_day_cohort(Sources.of(spark, source)))
    return write_predictions(
        predictions, holdout_quality(predictions), "mortality_risks", output_dir
    )


def _impute_and_clip(feature: str, low: float, median: float, high: float) -> Column:
    return least(
        greatest(coalesce(col(feature).cast("double"), lit(median)), lit(low)),
        lit(high),
    )
