"""Find and deduplicate rows that share a key.

All key comparisons are null-safe, and all orderings are ascending with nulls last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    isnotnull,
    lead,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from wardloom.functions.columns import ColumnOrName, as_column, sort_key
from wardloom.operators.joins import join_group_aggregates
from wardloom.operators.small import broadcast_if_small
from wardloom.scratch import checkpoint


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key. Ties in ``order_by`` are broken deterministically by the remaining columns.

    Partial aggregation reduces each key to one row per input partition before the shuffle, however many
    duplicates it has. Using an aggregate also makes this work on streaming DataFrames.
    """
    key_and_order_cols = {
        *keys,
        *(column for column in order_by if isinstance(column, str)),
    }
    tiebreakers = [column for column in df.columns if column not in key_and_order_cols]
    first_df = df.groupBy(*keys).agg(
        F.min(sort_key(*order_by, *tiebreakers)).alias("_first")
    )
    return first_df.select(
        *[column if column in keys else f"_first.{column}" for column in df.columns]
    )


def first_non_null(value: ColumnOrName, order_by: Sequence[ColumnOrName]) -> Column:
    """Aggregate a group to its first non-null value, breaking ties in ``order_by`` by the smallest value."""
    candidate = struct(sort_key(*order_by), as_column(value).alias("value"))
    return F.min(when(isnotnull(value), candidate)).getField("value")


def find_duplicate_rows(df: DataFrame, keys: Sequence[str], compare: str) -> DataFrame:
    """Return all rows whose key occurs more than once.

    Adds ``group_size`` and ``conflicting``, which is true if ``compare`` varies within the group, counting null as a
    value. Duplicates are rare, so they are detected from the keys alone and only their values are compared.
    """
    duplicate_keys = checkpoint(
        df.groupBy(*keys).agg(count("*").alias("group_size")).filter("group_size > 1")
    )
    duplicates = checkpoint(
        join_group_aggregates(df, broadcast_if_small(duplicate_keys), keys)
    )
    has_conflict = f"count({compare}) > 0 AND (count({compare}) < count(*) OR min({compare}) < max({compare}))"
    return join_group_aggregates(
        duplicates,
        duplicates.groupBy(*keys).agg(expr(has_conflict).alias("conflicting")),
        keys,
        "left",
    )


def find_conflicting_rows(
    df: DataFrame, keys: Sequence[str], column: str, count_as: str
) -> DataFrame:
    """Return all rows whose key has multiple distinct non-null values in ``column``, with the count in ``count_as``."""
    distinct_counts = df.groupBy(*keys).agg(count_distinct(column).alias(count_as))
    return join_group_aggregates(df, distinct_counts.filter(col(count_as) > 1), keys)


# The operators below use a window over all rows of a key. They are intended for conflicts that remain after
# exact duplicates are removed, on fine-grained keys such as one drug at one timestamp.


def drop_duplicates_where(
    df: DataFrame, keys: Sequence[str], condition: Column
) -> DataFrame:
    """Drop rows that have a duplicate key and match ``condition``, even if that removes every row of the key."""
    counted_df = df.withColumn("_rows", count("*").over(Window.partitionBy(*keys)))
    return counted_df.filter(expr("_rows = 1") | ~coalesce(condition, lit(False))).drop(
        "_rows"
    )


def deduplicate_close_pairs(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    tolerance: float,
    order_by: Sequence[ColumnOrName],
) -> DataFrame:
    """For keys with exactly two rows, keep only the first if their values are within a relative tolerance.

    Values match when their difference divided by the greater one is at most ``tolerance``. They never match if the
    greater one is zero.
    """
    window = _unbounded_window(keys, order_by)
    low = F.min(value_col).over(window)
    high = F.max(value_col).over(window)
    is_close_pair = (count("*").over(window) == 2) & (
        try_divide(high - low, high) <= tolerance
    )
    is_redundant = is_close_pair & (
        row_number().over(_ordered_window(keys, order_by)) == 2
    )
    return (
        df.withColumn("_redundant", is_redundant)
        .filter("_redundant IS NOT TRUE")
        .drop("_redundant")
    )


def keep_first_with_second_values(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    **second_row_cols: str,
) -> DataFrame:
    """Return the first row per key with its ``group_size`` and selected values from the second row.

    Each ``new_column="column"`` keyword argument adds the second row's ``column`` as ``new_column``. This implements
    the keep-first conflict policy; filtering on ``group_size = 1`` gives the drop-all policy.
    """
    window = _ordered_window(keys, order_by)
    new_columns = {
        "_place": row_number().over(window),
        "group_size": count("*").over(_unbounded_window(keys, order_by)),
        **{name: lead(column).over(window) for name, column in second_row_cols.items()},
    }
    return df.withColumns(new_columns).filter("_place = 1").drop("_place")


def _ordered_window(keys: Sequence[str], order_by: Sequence[ColumnOrName]):
    return Window.partitionBy(*keys).orderBy(
        *[asc_nulls_last(column) for column in order_by]
    )


def _unbounded_window(keys: Sequence[str], order_by: Sequence[ColumnOrName]):
    return _ordered_window(keys, order_by).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
