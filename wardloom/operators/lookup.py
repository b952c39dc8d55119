"""Map codes through a lookup table with unique keys.

A lookup never adds rows and returns null for a missing key. A small lookup is inlined into the
query plan, so its keys are pushed down to the file scan as a filter and no join is needed. A large
one is joined, and Spark decides from its size whether to broadcast it; ranges that cover its keys
are still pushed down to the scan.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Collection, Iterable
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, expr, isnotnull, map_from_arrays, try_element_at
from pyspark.sql.types import StructType

from wardloom.functions.columns import (
    ColumnOrName,
    as_column,
    constant_array,
    sql_in_list,
)
from wardloom.operators.key_ranges import MAX_KEY_RANGES, KeyRanges
from wardloom.operators.small import broadcast_if_small, collect_if_small

# Spark searches a literal map linearly; above this size a hash join is cheaper.
MAX_INLINE_ROWS = 256


class Lookup(ABC):
    @abstractmethod
    def may_contain(self, key: object) -> bool:
        """Return False only if the key is known to be absent."""

    @abstractmethod
    def restrict(self, df: DataFrame, on: str) -> DataFrame:
        """Filter to the rows whose ``on`` value is a lookup key."""

    @abstractmethod
    def flag(self, df: DataFrame, on: str, flag_col: str) -> DataFrame:
        """Add a non-null boolean column indicating whether the ``on`` value is a lookup key."""

    @abstractmethod
    def attach(self, df: DataFrame, on: ColumnOrName, **columns: str) -> DataFrame:
        """Add columns from the lookup entry matching ``on``, specified as ``new_column="lookup_column"``."""


class InlineLookup(Lookup):
    """A small lookup, inlined into the query plan as literals."""

    def __init__(self, entries: Iterable[Row], schema: StructType, key: str):
        self._entries = {
            entry[key]: entry for entry in entries if entry[key] is not None
        }
        self._schema = schema
        self._key = key

    def may_contain(self, key: object) -> bool:
        return key in self._entries

    def restrict(self, df: DataFrame, on: str) -> DataFrame:
        return df.filter(self._is_key(on))

    def flag(self, df: DataFrame, on: str, flag_col: str) -> DataFrame:
        return df.withColumn(flag_col, isnotnull(on) & self._is_key(on))

    def attach(self, df: DataFrame, on: ColumnOrName, **columns: str) -> DataFrame:
        keys = self._array(self._key)
        lookup_maps = {
            name: map_from_arrays(keys, self._array(column))
            for name, column in columns.items()
        }
        return df.select(
            "*",
            *[
                try_element_at(lookup_map, on).alias(name)
                for name, lookup_map in lookup_maps.items()
            ],
        )

    def _is_key(self, on: str) -> Column:
        return _is_in_keys(on, self._entries)

    def _array(self, column: str) -> Column:
        values = (entry[column] for entry in self._entries.values())
        return constant_array(values, self._schema[column].dataType.simpleString())


class JoinLookup(Lookup):
    """A lookup of any size, backed by a table with a unique ``key``.

    A scan is always filtered by ranges that cover the keys, and then by the exact keys: with an IN list for up to
    ``max_pushed_keys`` keys, or with a semi join above that, where the list would bloat every task.
    """

    def __init__(
        self, table: DataFrame, key: str, max_pushed_keys: int = MAX_KEY_RANGES
    ):
        self._table = table
        self._max_pushed_keys = max_pushed_keys
        self._key = col(key).alias("_lookup_key")

    def may_contain(self, key: object) -> bool:
        return True

    def restrict(self, df: DataFrame, on: str) -> DataFrame:
        range_filter = self._cover.scan_filter(on)
        if self._cover.is_exact:
            return df.filter(
                _is_in_keys(on, [key for key, _ in self._cover.ranges]) & range_filter
            )
        return df.filter(range_filter).join(
            self._keys, col(on) == col("_lookup_key"), "left_semi"
        )

    def flag(self, df: DataFrame, on: str, flag_col: str) -> DataFrame:
        joined_df = df.join(self._keys, col(on) == col("_lookup_key"), "left")
        return joined_df.withColumn(flag_col, isnotnull("_lookup_key")).drop(
            "_lookup_key"
        )

    def attach(self, df: DataFrame, on: ColumnOrName, **columns: str) -> DataFrame:
        lookup_df = self._table.select(
            self._key, *[col(column).alias(name) for name, column in columns.items()]
        )
        return df.join(lookup_df, as_column(on) == col("_lookup_key"), "left").drop(
            "_lookup_key"
        )

    @cached_property
    def _keys(self) -> DataFrame:
        return broadcast_if_small(self._table.select(self._key))

    @cached_property
    def _cover(self) -> KeyRanges:
        return KeyRanges.covering(
            self._table.select(self._key).dropna(), "_lookup_key", self._max_pushed_keys
        )


def _is_in_keys(column: str, keys: Collection) -> Column:
    return expr(f"`{column}` IN {sql_in_list(sorted(keys))}" if keys else "false")


def build_lookup(
    table: DataFrame, key: str, inline_limit: int = MAX_INLINE_ROWS
) -> Lookup:
    """Build an inline or join lookup, depending on size, from a table of strings and numbers with a unique key."""
    entries = collect_if_small(table, inline_limit)
    return (
        JoinLookup(table, key)
        if entries is None
        else InlineLookup(entries, table.schema, key)
    )
