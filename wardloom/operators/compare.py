"""Diff two versions of a table. All comparisons are null-safe."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import equal_null, expr, isnull, lit, struct, when

from wardloom.operators.spreading import (
    estimate_partition_count_by_memory,
    repartition_by_keys,
)


def row_hash(columns: Collection[str]) -> Column:
    """Return a 64-bit row hash. Spark's hash functions skip nulls, so a null flag is hashed with each column."""
    return expr(
        f"xxhash64({', '.join(f'`{name}`, isnull(`{name}`)' for name in columns)})"
    )


def diff_rows(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return each distinct row whose ``old_count`` and ``new_count`` differ, with ``change`` set to added or removed.

    Intended for tables without a key. Both versions go through a single aggregation, with a partition count based on
    their in-memory size. Estimating that size costs one extra scan.
    """
    combined = old_df.withColumn("_new", lit(False)).unionByName(
        new_df.withColumn("_new", lit(True))
    )
    return (
        repartition_by_keys(
            combined, old_df.columns, count=estimate_partition_count_by_memory(combined)
        )
        .groupBy(*old_df.columns)
        .agg(
            expr("count_if(NOT _new) AS old_count"), expr("count_if(_new) AS new_count")
        )
        .filter("old_count <> new_count")
        .selectExpr("*", "if(new_count > old_count, 'added', 'removed') AS change")
    )


def classify_changes(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Label each row of ``new_df`` with its ``change`` relative to ``old_df``: inserted, updated or unchanged."""
    before_df = old_df.select(key, struct(*new_df.columns).alias("_before"))
    is_unchanged = equal_null("_before", struct(*new_df.columns))
    change = (
        when(isnull("_before"), "inserted")
        .when(is_unchanged, "unchanged")
        .otherwise("updated")
    )
    return new_df.join(before_df, key, "left").select(
        *new_df.columns, change.alias("change")
    )
