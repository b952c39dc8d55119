"""Reshape tables between long and wide format, always with an output schema known in advance."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, inline, isnotnull, lit, named_struct

from wardloom.functions.columns import ColumnOrName, sql_literal


def pivot_wide(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    column_specs: Mapping[str, tuple[str, str]],
    *aggregates: Column,
) -> DataFrame:
    """Pivot to one row per key. Input rows must be unique per key and ``pivot_col``.

    ``column_specs`` maps each output column to ``(pivot value, source column)``. Unlike ``pivot``, this uses
    a single aggregation, allows output columns of different types, and can compute additional ``aggregates``.
    """
    pivot_exprs = [
        expr(
            f"max(if(`{pivot_col}` = {sql_literal(pivot_value)}, `{source_col}`, NULL)) AS `{output_col}`"
        )
        for output_col, (pivot_value, source_col) in column_specs.items()
    ]
    return df.groupBy(*keys).agg(*pivot_exprs, *aggregates)


def unpivot_long(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    name_col: str,
    value_col: str,
    keep_nulls: bool = False,
) -> DataFrame:
    """Unpivot to one row per input row and listed column, containing the column's name and value."""
    long_df = df.unpivot(list(keys), list(columns), name_col, value_col)
    return long_df if keep_nulls else long_df.filter(isnotnull(value_col))


def fan_out(
    df: DataFrame,
    keep: Sequence[str],
    names: Sequence[str],
    variants: Sequence[Sequence[ColumnOrName]],
) -> DataFrame:
    """Explode each row into one row per variant. A variant has one value for each new column in ``names``."""
    field_names = [lit(name) for name in names]
    structs = [
        named_struct(
            *[arg for pair in zip(field_names, variant, strict=True) for arg in pair]
        )
        for variant in variants
    ]
    return df.select(*keep, inline(array(*structs)))


def repeat_rows(
    df: DataFrame, num_copies: Column, batch: int = 10_000, number_as: str | None = None
) -> DataFrame:
    """Repeat each row ``num_copies`` times, numbering the copies from 1 in the ``number_as`` column if given.

    ``num_copies`` must be positive. Copies are spread across partitions in batches before being exploded.
    """
    batches_df = df.withColumn("_times", num_copies).selectExpr(
        "*", f"explode(sequence(0, _times - 1, {batch})) AS _done"
    )
    # An explicit partition count stops AQE from coalescing partitions that look small before the explode.
    repartitioned_df = batches_df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        *batches_df.columns,
    )
    copy_number = expr(f"explode(sequence(_done + 1, least(_done + {batch}, _times)))")
    return repartitioned_df.withColumn(number_as or "_copy", copy_number).drop(
        "_times", "_done", "_copy"
    )
