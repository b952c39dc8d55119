"""Infer the data types of string columns by scanning all their values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_and, when

# Candidate types in order of preference, with the pattern their values must match. Spark's built-in inference would
# also parse padded and zero-padded codes as numbers, which would alter them.
_TYPE_PATTERNS = {
    "bigint": r"[+-]?(?!0[0-9])[0-9]+",
    "double": r"[+-]?(?!0[0-9])(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?",
    "timestamp_ntz": r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6}0*)?",
}


def with_inferred_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast ``columns`` to the types returned by :func:`infer_types`, which requires an extra scan."""
    types = infer_types(df, columns)
    return df.withColumns(
        {name: df[f"`{name}`"].cast(dtype) for name, dtype in types.items()}
    )


def infer_types(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Find, in one pass, the first type that matches all non-null values of each column, defaulting to ``string``."""
    if not columns:
        return {}
    bitmasks = df.agg(
        *(bit_and(_matching_types_bitmask(df[f"`{name}`"])) for name in columns)
    ).first()
    return {
        name: next(
            (
                dtype
                for bit, dtype in enumerate(_TYPE_PATTERNS)
                if (bitmask or 0) >> bit & 1
            ),
            "string",
        )
        for name, bitmask in zip(columns, bitmasks, strict=True)
    }


def _matching_types_bitmask(text: Column) -> Column:
    """Return a bitmask with one bit set for each type that ``text`` matches, or null for null input."""

    def matches_type(dtype: str) -> Column:
        value = text.try_cast(dtype)
        is_in_range = (
            F.abs(value) < float("inf") if dtype == "double" else value.isNotNull()
        )
        return text.rlike(rf"\A(?:{_TYPE_PATTERNS[dtype]})\z") & is_in_range

    return when(
        text.isNotNull(),
        sum(
            when(matches_type(dtype), 1 << bit).otherwise(0)
            for bit, dtype in enumerate(_TYPE_PATTERNS)
        ),
    )
