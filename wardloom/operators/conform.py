"""Conform a DataFrame to a declared output schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructField, StructType

from wardloom.functions.clock import US_EASTERN, LocalClock


def conform_to_schema(
    df: DataFrame,
    schema: StructType,
    source_columns: Mapping[str, str],
    clock: LocalClock = US_EASTERN,
) -> DataFrame:
    """Select the columns of ``schema`` in order and cast them to its types.

    A field mapped in ``source_columns`` is read from that column, which must exist. Any other field is read from
    the column of the same name, or is null if there is none. ``clock`` converts ``timestamp_ntz`` values to UTC for
    ``timestamp`` fields. Values that cannot be cast become null.
    """
    dtypes = dict(df.dtypes)

    def cast_field(field: StructField) -> Column:
        source_col = source_columns.get(field.name, field.name)
        target_type = field.dataType.simpleString()
        if (dtypes.get(source_col), target_type) == ("timestamp_ntz", "timestamp"):
            return clock.to_utc(source_col).alias(field.name)
        source_expr = (
            f"`{source_col}`"
            if source_col in dtypes or field.name in source_columns
            else "NULL"
        )
        return expr(f"try_cast({source_expr} AS {target_type}) AS `{field.name}`")

    return df.select(*map(cast_field, schema))
