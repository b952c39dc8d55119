"""Sigma clipping: remove outliers iteratively, so that large errors cannot mask smaller ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wardloom.operators.joins import join_group_aggregates
from wardloom.operators.small import collect_if_small, create_local_dataframe
from wardloom.scratch import checkpoint

# Per-key state, initialized from the input and then recomputed from the counts of the retained values.
_INITIAL_STATISTICS = (
    "count(*) AS value_count",
    "count(*) AS kept_count",
    "0 AS rounds",
    "min(_value) AS low",
    "max(_value) AS high",
    "avg(_value) AS mean_value",
    "stddev_pop(_value) AS std_value",
    "percentile_approx(_value, 0.5, 100) AS _centre",
)

# Moments are computed about the median, which is robust to outliers, to avoid catastrophic cancellation.
_MEAN_OFFSET = "sum(count * (_value - _centre)) / sum(count)"
_MEAN_SQUARED_DEVIATION = "sum(count * pow(_value - _centre, 2)) / sum(count)"
_NEXT_STATISTICS = (
    "max(value_count) AS value_count",
    "sum(count) AS kept_count",
    "max(rounds) + 1 AS rounds",
    "min(_value) AS low",
    "max(_value) AS high",
    f"max(_centre) + {_MEAN_OFFSET} AS mean_value",
    f"sqrt(greatest({_MEAN_SQUARED_DEVIATION} - pow({_MEAN_OFFSET}, 2), 0)) AS std_value",
    "max(_centre) AS _centre",
)


def sigma_clip(
    df: DataFrame,
    key: str,
    value_col: str,
    deviations: float,
    max_passes: int,
    max_local_keys: int = 50_000,
) -> DataFrame:
    """Compute per-key statistics after iteratively removing outliers.

    Each pass removes values more than ``deviations`` population standard deviations from the mean of the
    retained values. Iteration stops for a key when a pass would remove nothing, or after ``max_passes``.
    The result has ``value_count``, ``kept_count``, the number of ``rounds`` that removed values, and
    the ``low``, ``high``, ``mean_value`` and ``std_value`` of the retained values.

    The retained values always form a contiguous range, so the state is one row per key, and each pass
    scans pre-aggregated value counts instead of the input.
    """
    if deviations <= 1:
        raise ValueError(
            "deviations must be above 1, or a pass could discard every value"
        )
    values = df.selectExpr(key, f"`{value_col}` AS _value").filter("_value IS NOT NULL")
    counts = checkpoint(values.groupBy(key, "_value").count())
    state = values.groupBy(key).agg(*map(expr, _INITIAL_STATISTICS))

    threshold = f"{deviations!r}D * std_value"
    has_outliers = (
        f"(low < high AND greatest(mean_value - low, high - mean_value) > {threshold})"
    )
    is_inlier = (
        f"_value >= low AND _value <= high AND abs(_value - mean_value) <= {threshold}"
    )
    converged_dfs = []
    for _ in range(max_passes):
        state = _truncate_lineage(state, max_local_keys)
        active = state.filter(has_outliers)
        if active.isEmpty():
            break
        converged_dfs.append(state.filter(f"NOT {has_outliers}"))
        state = (
            join_group_aggregates(counts, active, [key])
            .filter(is_inlier)
            .groupBy(key)
            .agg(*map(expr, _NEXT_STATISTICS))
        )
    for converged_df in converged_dfs:
        state = state.unionByName(converged_df)
    return state.drop("_centre")


def _truncate_lineage(state: DataFrame, max_local_keys: int) -> DataFrame:
    """Truncate lineage between passes, using a local DataFrame if the state is small and a checkpoint otherwise."""
    local_rows = collect_if_small(state, max_local_keys)
    return (
        checkpoint(state)
        if local_rows is None
        else create_local_dataframe(state.sparkSession, local_rows, state.schema)
    )
