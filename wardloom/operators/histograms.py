"""Histograms of numeric and string columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull

from wardloom.operators.joins import join_group_aggregates
from wardloom.scratch import checkpoint


def equal_width_bins(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    num_bins: int,
    keep_empty: bool = False,
) -> DataFrame:
    """Return the ``value_count`` of each equal-width ``bin`` between each key's ``low`` and ``high``.

    Bins are numbered from 1, and the last includes ``high``. If all values are equal they fall in the first bin.
    The input is scanned once to count each distinct value; ranges and bins are derived from those counts.
    """
    counts_df = checkpoint(
        df.filter(isnotnull(value_col)).groupBy(*keys, value_col).count()
    )
    ranges_df = counts_df.groupBy(*keys).agg(
        F.min(value_col).alias("low"), F.max(value_col).alias("high")
    )
    bin_expr = f"if(low = high, 1, least(floor({num_bins} * (`{value_col}` - low) / (high - low)) + 1, {num_bins}))"
    binned_df = join_group_aggregates(counts_df, ranges_df, keys).selectExpr(
        *keys, f"int({bin_expr}) AS bin", "low", "high", "count"
    )
    if keep_empty:
        all_bins_df = ranges_df.selectExpr(
            "*", f"explode(sequence(1, {num_bins})) AS bin", "0L AS count"
        )
        binned_df = binned_df.unionByName(all_bins_df)
    return binned_df.groupBy(*keys, "bin", "low", "high").agg(
        F.sum("count").alias("value_count")
    )


def format_histogram(text_expr: str, count_expr: str) -> Column:
    """Return an aggregate that formats pre-counted rows as ``'text: count, ...'``, most frequent first.

    Both arguments are SQL expressions. Null values are skipped, and a group with only nulls returns null.
    """
    entries_expr = f"sort_array(collect_list(if(({text_expr}) IS NULL, NULL, named_struct('rank', -{count_expr}, 'text', {text_expr}))))"
    return expr(
        f"nullif(array_join(transform({entries_expr}, e -> concat(e.text, ': ', string(-e.rank))), ', '), '')"
    )
