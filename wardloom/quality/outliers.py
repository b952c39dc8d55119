"""Outlier detection for separating plausible values from data entry and unit errors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from wardloom.operators.clipping import sigma_clip
from wardloom.operators.quantiles import exact_quantiles
from wardloom.operators.reshape import unpivot_long
from wardloom.scratch import checkpoint
from wardloom.sources.reader import Sources
from wardloom.tables.respiratory import respiratory_support_table
from wardloom.tables.schemas import RESPIRATORY_SETTING_COLUMNS

# Just above four, so that rounding cannot discard a value at exactly four standard deviations.
EXTREME_DEVIATIONS = 4.000001


def trim_to_quantiles(
    table: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    lower: float = 0.005,
    upper: float = 0.995,
) -> DataFrame:
    """Unpivot ``columns`` to long format and keep the values within each column's exact quantile bounds."""
    values = unpivot_long(
        checkpoint(table.select(*keys, *columns)), keys, columns, "variable", "value"
    )
    bounds = exact_quantiles(
        values, ["variable"], "value", {"lower_bound": lower, "upper_bound": upper}
    )
    # Safe to broadcast: there is one row of bounds per column, regardless of table size.
    with_bounds = values.join(broadcast(bounds), "variable").select(
        *values.columns, "lower_bound", "upper_bound"
    )
    return with_bounds.filter("value >= lower_bound AND value <= upper_bound")


def trim_respiratory_outliers(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Return the respiratory settings that lie between their 0.5% and 99.5% quantiles."""
    table = respiratory_support_table(Sources.of(spark, source))
    return trim_to_quantiles(
        table, ["hospitalization_id", "recorded_dttm"], RESPIRATORY_SETTING_COLUMNS
    )


def iterative_plausibility_limits(
    spark: SparkSession, source: str | Sources, max_passes: int = 10
) -> DataFrame:
    """Estimate each chart item's plausible range by iterative sigma clipping."""
    events = Sources.of(spark, source)["chartevents"]
    return sigma_clip(events, "itemid", "valuenum", EXTREME_DEVIATIONS, max_passes)
