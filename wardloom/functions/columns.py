"""Helpers for building column expressions."""

from __future__ import annotations

import json
import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, col, from_json, isnull, lit, struct, transform

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def sql_literal(value: str | int) -> str:
    """Format a string or integer as a SQL literal. Escapes ``$`` to prevent Spark's ``${...}`` variable substitution."""
    if isinstance(value, int):
        return str(value)
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def sql_in_list(values: Iterable[str | int]) -> str:
    """Format values as the parenthesized list of a SQL ``IN`` clause."""
    return f"({', '.join(map(sql_literal, values))})"


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal from a single JSON string, avoiding the JVM call that ``lit`` makes per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would re-evaluate it at each use inside a lambda."""
    return transform(array(value), lambda x: body(x))[0]


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def sort_key(*columns: ColumnOrName) -> Column:
    """Build a struct that sorts by ``columns``, each ascending with nulls last. Named columns keep their names."""
    return struct(*[field for column in columns for field in (isnull(column), column)])
