"""Impute the oxygen device for snapshots that have settings but no recorded device."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    expr,
    get,
    isnull,
    lit,
    when,
)

from wardloom.models.features import compute_feature_quantiles, holdout_split
from wardloom.models.results import write_predictions
from wardloom.scratch import checkpoint
from wardloom.sources.reader import Sources
from wardloom.tables.respiratory import respiratory_support_table
from wardloom.tables.schemas import RESPIRATORY_SETTING_COLUMNS

_NON_FEATURE_COLUMNS = (
    "hospitalization_id",
    "recorded_dttm",
    "device_category",
    "split",
)


def predict_devices(respiratory_support: DataFrame, max_depth: int = 6) -> DataFrame:
    """Fit a decision tree on the training hospitalizations and predict a device for each snapshot with a setting.

    Which settings are charted is the strongest predictor of the device, so each setting is encoded as a category:
    missing, or its quartile in the training set. Binning is also robust to outliers and avoids sampling for split
    candidates, so the same training rows always produce the same tree.
    """
    hospitalization_split = holdout_split(expr("bigint(hospitalization_id)"))
    snapshots = checkpoint(
        respiratory_support.dropna(how="all", subset=RESPIRATORY_SETTING_COLUMNS)
        .withColumn(
            "split",
            when(isnull("device_category"), "unlabelled").otherwise(
                hospitalization_split
            ),
        )
        .select(*_NON_FEATURE_COLUMNS, *RESPIRATORY_SETTING_COLUMNS)
    )
    is_train = "split = 'train'"
    # Safe to collect: categories come from the devices sheet, so there are only a few.
    categories = sorted(
        row[0]
        for row in snapshots.filter(is_train)
        .select("device_category")
        .distinct()
        .collect()
    )
    if len(categories) < 2:
        constant_prediction = lit(categories[0] if categories else None).cast("string")
        return snapshots.select(
            *_NON_FEATURE_COLUMNS, constant_prediction.alias("predicted_category")
        )

    quartiles = compute_feature_quantiles(
        snapshots.filter(is_train), RESPIRATORY_SETTING_COLUMNS, [0.25, 0.5, 0.75]
    )
    examples = snapshots.select(*_NON_FEATURE_COLUMNS, _categorical_features(quartiles))
    label = (array_position(lit(categories), col("device_category")) - 1).cast("double")
    train_df = examples.filter(is_train).select(
        "features", label.alias("label", metadata=_nominal_metadata(categories))
    )
    model = DecisionTreeClassifier(
        maxDepth=max_depth, rawPredictionCol="", probabilityCol=""
    ).fit(train_df)
    predicted = get(lit(categories), col("prediction").cast("int"))
    return model.transform(examples).select(
        *_NON_FEATURE_COLUMNS, predicted.alias("predicted_category")
    )


def holdout_accuracy(predictions: DataFrame) -> float | None:
    """Return the accuracy on the test split, or ``None`` if it is empty."""
    test_df = predictions.filter("split = 'test'")
    return test_df.agg(
        expr("avg(int(predicted_category <=> device_category))")
    ).first()[0]


def impute_device_category(
    spark: SparkSession, source: str | Sources, output_dir: str | None = None
) -> DataFrame:
    """Predict a device for every snapshot with a setting, and write the predictions with their holdout accuracy."""
    predictions = predict_devices(respiratory_support_table(Sources.of(spark, source)))
    return write_predictions(
        predictions,
        {"accuracy": holdout_accuracy(predictions)},
        "predicted_devices",
        output_dir,
    )


def _categorical_features(bin_edges: dict[str, list[float]]) -> Column:
    """Build a vector of 1-based bin indices, with 0 for a missing setting, marked as categorical for Spark ML."""
    names = sorted(bin_edges)
    bin_exprs = [
        " + ".join(f"int({name} > double('{edge!r}'))" for edge in bin_edges[name])
        for name in names
    ]
    vector = array_to_vector(
        array(*[expr(f"double(coalesce(1 + {bin_expr}, 0))") for bin_expr in bin_exprs])
    )
    attributes = [
        {"idx": index, "name": name, "num_vals": len(bin_edges[name]) + 2}
        for index, name in enumerate(names)
    ]
    return vector.alias(
        "features",
        metadata={
            "ml_attr": {"attrs": {"nominal": attributes}, "num_attrs": len(names)}
        },
    )


def _nominal_metadata(values: Sequence[str]) -> dict:
    return {"ml_attr": {"type": "nominal", "vals": list(values)}}
