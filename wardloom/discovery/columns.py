"""Column-level profiling for undocumented tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit
from pyspark.sql.types import NumericType, StructField, TimestampNTZType

from wardloom.operators.reshape import fan_out
from wardloom.operators.small import create_local_dataframe

_COLUMN_KEYS = ("table_name", "column_name")
_VALUE_COLUMNS = ("text", "number", "time")


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's type and its row, null and exact distinct counts.

    Numeric and ``timestamp_ntz`` columns also get their min and max. Each table is scanned once and aggregated
    into counts per column and value.
    """

    def build_unpivot_row(table: str, field: StructField) -> list:
        value = col(f"`{field.name}`")
        number = value if isinstance(field.dataType, NumericType) else lit(None)
        time = value if isinstance(field.dataType, TimestampNTZType) else lit(None)
        # Adding zero normalizes -0.0 to 0.0, so they count as one distinct value.
        text = coalesce((number + 0).cast("string"), value.cast("string"))
        return [
            lit(table),
            lit(field.name),
            text,
            number.cast("double"),
            time.cast("timestamp_ntz"),
        ]

    unpivoted_dfs = [
        fan_out(
            df,
            [],
            [*_COLUMN_KEYS, *_VALUE_COLUMNS],
            [build_unpivot_row(table, field) for field in df.schema],
        )
        for table, df in tables.items()
    ]
    statistics = (
        reduce(DataFrame.union, unpivoted_dfs)
        .groupBy(*_COLUMN_KEYS, *_VALUE_COLUMNS)
        .count()
        .groupBy(*_COLUMN_KEYS)
        .agg(
            F.sum("count").alias("row_count"),
            expr("sum(count) FILTER (WHERE text IS NULL) AS null_count"),
            count("text").alias("distinct_count"),
            F.min("number").alias("min_number"),
            F.max("number").alias("max_number"),
            F.min("time").alias("earliest"),
            F.max("time").alias("latest"),
        )
    )
    type_rows = [
        (table, *name_and_type)
        for table, df in tables.items()
        for name_and_type in df.dtypes
    ]
    types_df = create_local_dataframe(
        statistics.sparkSession,
        type_rows,
        "table_name string, column_name string, staged_type string",
    )
    return types_df.join(statistics, list(_COLUMN_KEYS), "left").fillna(
        0, ["row_count", "null_count", "distinct_count"]
    )
