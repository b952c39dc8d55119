"""Recoding and searching charted text."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    contains,
    create_map,
    equal_null,
    lit,
    lower,
    try_element_at,
    when,
)

from wardloom.functions.columns import ColumnOrName, as_column


def recode(column: ColumnOrName, mapping: Mapping[object, object]) -> Column:
    """Map values by exact match; null if the value is not in ``mapping``."""
    return try_element_at(
        create_map(*[lit(x) for pair in mapping.items() for x in pair]), column
    )


def recode_by_word(text: ColumnOrName, mapping: Mapping[str, object]) -> Column:
    """Return the code for the first key, in ``mapping`` order, that is a substring of the text."""
    return coalesce(
        *[when(contains(text, lit(keyword)), code) for keyword, code in mapping.items()]
    )


def is_distinct_from(column: ColumnOrName, value: object) -> Column:
    """Null-safe ``!=``, so that filtering on it keeps rows where the column is null."""
    return ~equal_null(column, lit(value))


def matches_keyword(
    text: ColumnOrName, keyword: str, case_sensitive: bool = False, regex: bool = False
) -> Column:
    """Check whether the text contains ``keyword``, treated as a regular expression if ``regex`` is set."""
    if regex:
        return as_column(text).rlike(keyword if case_sensitive else f"(?iu){keyword}")
    if case_sensitive:
        return contains(text, lit(keyword))
    return contains(lower(text), lower(lit(keyword)))
