"""Exact order statistics for groups that are too large for one task.

Spark's ``percentile`` and ``median`` keep every distinct value of a group in one buffer, and
``cume_dist`` sorts the group in one task. These operators return the same results without either bottleneck.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    isnotnull,
    log1p,
    percentile_approx,
    signum,
)

from wardloom.operators.joins import join_group_aggregates
from wardloom.operators.timeline import Timeline, running_sum, scan


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute linearly interpolated quantiles of the non-null values per key, with one column per named quantile.

    The first pass uses a sketch with bounded rank error to find a narrow bracket around each quantile. The
    second counts each distinct value inside the brackets, and groups the rest into one bucket per gap
    between brackets. At most ``6 / accuracy`` of a group is left to sort per quantile.
    """
    values_df = df.selectExpr(*keys, f"`{value_col}` AS _value").filter(
        "_value IS NOT NULL"
    )
    margin = 2 / accuracy
    bracket_quantiles = [
        min(max(q + sign * margin, 0.0), 1.0)
        for q in quantiles.values()
        for sign in (-1, 1)
    ]
    brackets_df = values_df.groupBy(*keys).agg(
        percentile_approx("_value", bracket_quantiles, accuracy).alias("_edges")
    )

    lower_indices = range(0, len(bracket_quantiles), 2)
    in_bracket_expr = " OR ".join(
        f"(_value >= _edges[{i}] AND _value <= _edges[{i + 1}])" for i in lower_indices
    )
    gap_index_expr = " + ".join(f"int(_value > _edges[{i + 1}])" for i in lower_indices)
    buckets_df = (
        join_group_aggregates(values_df, brackets_df, keys, "left")
        .groupBy(
            *keys,
            expr(f"{gap_index_expr} AS _stretch"),
            expr(f"if({in_bracket_expr}, _value, NULL) AS _single"),
        )
        .agg(
            expr("count(*) AS _size"),
            expr("min(_value) AS _low"),
            expr("max(_value) AS _high"),
        )
    )

    running_window = Window.partitionBy(*keys).orderBy("_low")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_df = buckets_df.withColumns(
        {
            "_through": F.sum("_size").over(running_window),
            "_count": F.sum("_size").over(group_window),
        }
    )
    return ranked_df.groupBy(*keys).agg(
        *[
            expr(f"{_interpolation_expr(q)} AS `{name}`")
            for name, q in quantiles.items()
        ]
    )


def _interpolation_expr(quantile: float) -> str:
    position = f"{quantile!r}D * (_count - 1)"
    lower = _value_at_rank_expr(f"floor({position})")
    upper = _value_at_rank_expr(f"ceil({position})")
    return f"if({lower} = {upper}, {lower}, {lower} + ({upper} - {lower}) * max({position} - floor({position})))"


def _value_at_rank_expr(rank: str) -> str:
    """Build SQL for the value at ``rank``, which is in or next to a bracket and thus its bucket's min or max."""
    return f"max(CASE WHEN {rank} = _through - _size THEN _low WHEN {rank} > _through - _size THEN _high END)"


def cumulative_distribution(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the empirical CDF per key: the ``share`` of values at or below each distinct non-null value."""
    values_df = df.filter(isnotnull(value_col))
    counts_df = values_df.groupBy(*keys, value_col).count()
    cumulative_df = scan(
        counts_df, _log_scale_timeline(keys, value_col), _at_most=running_sum("count")
    )
    totals_df = values_df.groupBy(*keys).agg(count("*").alias("_total"))
    return join_group_aggregates(cumulative_df, totals_df, keys).selectExpr(
        *keys, value_col, "_at_most / _total AS share"
    )


def medians_from_counts(
    counts_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the exact ``median`` per key from distinct non-null values in ``value_col`` and their ``count``.

    Totals per narrow value bucket identify the buckets that contain the median, and only those are sorted.
    ``counts_df`` is read twice, so it should be checkpointed.
    """
    bucketed_df = counts_df.withColumn(
        "_cell", _log_scale_timeline(keys, value_col).slice_number()
    )
    running_window = Window.partitionBy(*keys).orderBy("_cell")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    median_buckets_df = (
        bucketed_df.groupBy(*keys, "_cell")
        .agg(F.sum("count").alias("_size"))
        .withColumns(
            {
                "_before": F.sum("_size").over(running_window) - col("_size"),
                "_total": F.sum("_size").over(group_window),
            }
        )
        .filter("_total BETWEEN 2 * _before AND 2 * (_before + _size)")
    )
    bucket_window = Window.partitionBy(*keys, "_cell").orderBy(value_col)
    return (
        bucketed_df.join(median_buckets_df, [*keys, "_cell"])
        .withColumn("_through", col("_before") + F.sum("count").over(bucket_window))
        .filter("_total BETWEEN 2 * (_through - count) AND 2 * _through")
        .groupBy(*keys)
        .agg(avg(value_col).alias("median"))
    )


def _log_scale_timeline(keys: Sequence[str], value_col: str) -> Timeline:
    """Build a timeline on a signed log scale, so small and large magnitudes are sliced at the same resolution."""
    return Timeline(
        keys, signum(value_col) * log1p(F.abs(value_col)), [value_col], slice_width=1e-3
    )
