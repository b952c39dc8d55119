"""Equi-joins with guarantees that a plain ``join`` does not provide."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import assert_true, count, expr, first, format_string, isnull

from wardloom.operators.reshape import repeat_rows


def join_group_aggregates(
    df: DataFrame, aggregates_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a table with one row per key, using null-safe equality.

    This replaces a window partitioned by the key, which would sort a skewed key in a single task. AQE splits
    a skewed join key, but only if both sides are shuffled for the join itself. An aggregate joined with ``=``
    is already partitioned by the key and skips that shuffle; joining with ``<=>`` forces it.
    """
    aliases = {key: f"_summary_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return df.join(aggregates_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def full_outer_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join with a ``presence`` column: both, left_only or right_only.

    AQE cannot split a skewed key in a full join, so duplicates are collapsed to counts and expanded afterwards.
    """

    def count_duplicates(df: DataFrame, count_col: str) -> DataFrame:
        return df.groupBy(*df.columns).agg(count("*").alias(count_col))

    joined_df = count_duplicates(left_df, "_left").join(
        count_duplicates(right_df, "_right"), list(keys), "full"
    )
    presence_expr = "CASE WHEN _right IS NULL THEN 'left_only' WHEN _left IS NULL THEN 'right_only' ELSE 'both' END"
    num_copies = expr("coalesce(_left, 1) * coalesce(_right, 1)")
    return repeat_rows(
        joined_df.withColumn("presence", expr(presence_expr)), num_copies
    ).drop("_left", "_right")


def require_unique(df: DataFrame, key: str) -> DataFrame:
    """Return ``df`` with a lazy assertion that fails on duplicate keys. A join on the key reuses its shuffle."""
    non_key_cols = [column for column in df.columns if column != key]
    grouped_df = df.groupBy(key).agg(
        count("*").alias("_rows"), *[first(name).alias(name) for name in non_key_cols]
    )
    error_message = format_string(f"{key} %s occurs %d times", key, "_rows")
    return grouped_df.filter(
        isnull(assert_true(expr("_rows = 1"), error_message))
    ).select(*df.columns)
