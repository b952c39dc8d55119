"""Feature preparation that makes a fit depend only on the training rows, regardless of partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import when

from wardloom.operators.quantiles import exact_quantiles
from wardloom.operators.reshape import unpivot_long

# Ids divisible by this value are held out for testing.
HOLDOUT_MODULUS = 5


def holdout_split(entity_id: Column) -> Column:
    """Assign 'test' or 'train' by id, so that a patient's or hospitalization's rows never leak across splits."""
    return when(entity_id % HOLDOUT_MODULUS == 0, "test").otherwise("train")


def compute_feature_quantiles(
    df: DataFrame, features: Sequence[str], quantiles: Sequence[float]
) -> dict[str, list[float]]:
    """Compute exact quantiles per feature, omitting all-null features. Collects at most one row per feature."""
    numeric_df = df.selectExpr(*[f"double({name}) AS {name}" for name in features])
    long_df = unpivot_long(numeric_df, [], features, "feature", "value")
    quantiles_df = exact_quantiles(
        long_df,
        ["feature"],
        "value",
        {f"q{index}": q for index, q in enumerate(quantiles)},
    )
    return {feature: values for feature, *values in quantiles_df.collect()}
