"""Helpers for comparing query results, ignoring row order."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from wardloom.sources.catalog import COLUMNS


def run_sql(sql: str, source_dir: str) -> pa.Table:
    """Run DuckDB SQL over the source tables in a directory, treating NaN as null."""
    with duckdb.connect() as connection:
        for path in Path(source_dir).glob("*.parquet"):
            columns = COLUMNS.get(path.stem, {"*": None})
            exprs = [
                f"if(isnan({c}), NULL, {c}) AS {c}" if dtype == "double" else c
                for c, dtype in columns.items()
            ]
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT {', '.join(exprs)} FROM '{files}'"
            )
        return pa.table(connection.sql(sql))


def to_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as tuples, with timestamps as naive UTC regardless of the session time zone."""
    table = _normalize_types(result)
    return list(zip(*[column.to_pylist() for column in table.columns], strict=True))


def assert_rows_equal(
    result: DataFrame | pa.Table, expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, counting duplicates. Doubles are compared with a tolerance."""
    actual = sorted(to_tuples(result), key=_row_sort_key)
    expected = sorted(map(tuple, expected), key=_row_sort_key)
    for got, want in zip(actual, expected, strict=False):
        assert got == want or all(
            _is_close(a, b) for a, b in zip(got, want, strict=True)
        ), f"{got} is not {want}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame, sql: str, source_dir: str) -> None:
    """Assert that the result has the same column names, types and rows as the reference SQL query."""
    actual = _normalize_types(result)
    expected = _normalize_types(run_sql(sql, source_dir))
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_rows_equal(actual, to_tuples(expected))


def _normalize_types(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result

    def normalize_type(dtype: pa.DataType) -> pa.DataType:
        if pa.types.is_timestamp(dtype):
            return pa.timestamp("us")
        return (
            pa.string()
            if pa.types.is_large_string(dtype) or pa.types.is_string_view(dtype)
            else dtype
        )

    return table.cast(
        pa.schema([(field.name, normalize_type(field.type)) for field in table.schema])
    )


def _row_sort_key(row: tuple) -> tuple:
    exact_key = [
        repr(value)
        for value in row
        if not isinstance(value, (int, float)) or abs(value) > 1e9
    ]
    return exact_key, [
        float(f"{value:.9e}") if isinstance(value, (int, float)) else -math.inf
        for value in row
    ]


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
