"""Summarize any number of keys as a bounded number of ranges for data skipping.

Files and row groups only have min/max statistics for a key, so pruning them takes range predicates. An IN list is
not enough: Parquet compares a row group's statistics only with the minimum and maximum of the list.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import pairwise
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lag, spark_partition_id
from pyspark.sql.types import IntegralType, StringType

from wardloom.functions.columns import sql_literal
from wardloom.operators.small import collect_if_small
from wardloom.scratch import checkpoint

Key = int | str
Range = tuple[Key, Key]

# Maximum number of ranges held on the driver.
MAX_KEY_RANGES = 20_000

# Maximum number of ranges in a scan filter. Codegen puts the filter in one method with the scan and downstream
# operators, and the JVM never JIT-compiles a method over 8,000 bytes: all of it would run ten times slower.
MAX_SCAN_RANGES = 16

# Number of leading bytes read as an integer to measure the gap between strings. Only affects where ranges are split.
_STRING_PREFIX_BYTES = 8


@dataclass(frozen=True)
class KeyRanges:
    """Ascending, inclusive ranges that cover a set of keys. If ``is_exact``, each range is a single key."""

    ranges: Sequence[Range]
    has_null: bool = False
    is_exact: bool = False

    @classmethod
    def of(cls, keys: Iterable[Key | None]) -> KeyRanges:
        distinct_keys = set(keys)
        return cls(
            [(key, key) for key in sorted(distinct_keys - {None})],
            None in distinct_keys,
            is_exact=True,
        )

    @classmethod
    def covering(
        cls, df: DataFrame, column: str, max_ranges: int = MAX_KEY_RANGES
    ) -> KeyRanges:
        """Compute the tightest ranges covering an integer or string column by excluding the widest gaps between keys."""
        if not supports_range_pruning(df, column):
            raise TypeError(f"Column {column!r} holds neither whole numbers nor texts.")
        keys_df = df.select(col(column).alias("key"))
        key_rows = collect_if_small(keys_df, max_ranges)
        return (
            _compute_ranges_distributed(keys_df.distinct(), max_ranges)
            if key_rows is None
            else cls.of(key for (key,) in key_rows)
        )

    def coarsened(self, max_ranges: int) -> KeyRanges:
        """Return at most ``max_ranges`` ranges by merging across the narrowest gaps."""
        if len(self.ranges) <= max_ranges:
            return self
        gaps = (
            (gap_start, gap_end)
            for (_, gap_start), (gap_end, _) in pairwise(self.ranges)
        )
        widest_gaps = heapq.nlargest(
            max_ranges - 1,
            gaps,
            key=lambda gap: _key_to_int(gap[1]) - _key_to_int(gap[0]),
        )
        return KeyRanges(
            _ranges_from_gaps(widest_gaps, self.ranges[0][0], self.ranges[-1][1]),
            self.has_null,
        )

    def overlaps(
        self, min_key: Key | None, max_key: Key | None, has_null: bool
    ) -> bool:
        """Return whether data with these statistics may contain a key. The bounds are ``None`` for all-null data."""
        if has_null and self.has_null:
            return True
        index = (
            len(self.ranges)
            if min_key is None
            else bisect_left(self.ranges, min_key, key=itemgetter(1))
        )
        return index < len(self.ranges) and self.ranges[index][0] <= max_key

    def scan_filter(self, column: str, max_ranges: int = MAX_SCAN_RANGES) -> Column:
        """Build a pushdown predicate that matches every key and lets Parquet skip row groups and pages in the gaps."""
        key = f"`{column}`"
        ranges = [
            tuple(map(sql_literal, bounds))
            for bounds in self.coarsened(max_ranges).ranges
        ]
        bounds_predicate = (
            f"{key} >= {ranges[0][0]} AND {key} <= {ranges[-1][1]}"
            if ranges
            else "false"
        )
        # Excluding each gap generates far less code than testing each range, since null is then checked only once.
        gap_predicates = (
            f"({key} <= {gap_start} OR {key} >= {gap_end})"
            for (_, gap_start), (gap_end, _) in pairwise(ranges)
        )
        return expr(
            " AND ".join([bounds_predicate, *gap_predicates])
            + (f" OR {key} IS NULL" if self.has_null else "")
        )


def supports_range_pruning(df: DataFrame, column: str) -> bool:
    """Return whether the column's type has the same sort order in Spark, Parquet and Python."""
    data_type = df.schema[column].dataType
    return isinstance(data_type, IntegralType) or data_type == StringType()


def _compute_ranges_distributed(keys_df: DataFrame, max_ranges: int) -> KeyRanges:
    """Range-partition the keys, then build ranges from the widest gaps within and between partitions."""
    is_string = keys_df.schema["key"].dataType == StringType()
    # Partition boundaries are chosen by sampling, so checkpoint before anything relies on them.
    partitioned_df = checkpoint(
        keys_df.repartitionByRange("key").withColumn("part", spark_partition_id())
    )
    previous_key = lag("key").over(Window.partitionBy("part").orderBy("key"))
    inner_gaps_df = partitioned_df.select(
        previous_key.alias("below"), col("key").alias("above")
    )
    partition_bounds_df = (
        partitioned_df.groupBy("part")
        .agg(F.min("key").alias("above"), F.max("key").alias("last"))
        .dropna()
    )
    boundary_gaps_df = partition_bounds_df.select(
        lag("last").over(Window.orderBy("part")).alias("below"), "above"
    )

    def to_decimal(column: str) -> Column:
        prefix_expr = (
            f"conv(hex(rpad(binary({column}), {_STRING_PREFIX_BYTES}, X'00')), 16, 10)"
        )
        return expr(prefix_expr if is_string else column).cast("decimal(20,0)")

    gaps_df = (
        inner_gaps_df.union(boundary_gaps_df)
        .dropna()
        .orderBy(desc(to_decimal("above") - to_decimal("below")), "below")
    )
    widest_gaps = gaps_df.take(max_ranges - 1)
    min_key, max_key, num_keys, num_rows = partitioned_df.agg(
        F.min("key"), F.max("key"), count("key"), count("*")
    ).first()
    return KeyRanges(
        _ranges_from_gaps(widest_gaps, min_key, max_key) if num_keys else [],
        num_keys < num_rows,
        is_exact=num_keys <= max_ranges,
    )


def _key_to_int(key: Key) -> int:
    return (
        key
        if isinstance(key, int)
        else int.from_bytes(
            key.encode()[:_STRING_PREFIX_BYTES].ljust(_STRING_PREFIX_BYTES, b"\0")
        )
    )


def _ranges_from_gaps(gaps: Iterable[Range], min_key: Key, max_key: Key) -> list[Range]:
    bounds = [min_key, *(bound for gap in sorted(gaps) for bound in gap), max_key]
    return list(zip(bounds[::2], bounds[1::2], strict=True))
