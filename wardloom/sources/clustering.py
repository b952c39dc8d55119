"""Cluster Parquet files by key range so that selective reads can skip most files."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from wardloom.operators.key_ranges import KeyRanges, supports_range_pruning
from wardloom.operators.spreading import estimate_memory_bytes

TARGET_FILE_BYTES = 128 << 20

# Memory budget for the rows of one file, since a single task sorts them.
SORT_BYTES = 192 << 20

_FILE_POSITION_COL = "_place_in_file"


@dataclass(frozen=True)
class FileBounds:
    """Data-skipping statistics for ``column``: the min, max and a has-null flag, keyed by file name.

    Files are immutable, so entries cannot go stale. A file without an entry may contain any key.
    """

    column: str | None = None
    bounds: Mapping[str, Sequence] = field(default_factory=dict)

    @classmethod
    def measure(cls, df: DataFrame, column: str) -> FileBounds:
        """Compute per-file statistics for ``column``.

        Collecting one row per file is safe, since the driver already holds as much for any table's file listing.
        """
        if not supports_range_pruning(df, column):
            return cls()
        # Spark uses a sort-based aggregate for min/max on strings, so pre-aggregate to one row per file and key.
        key_counts_df = df.groupBy(
            "_metadata.file_name", col(column).alias("key")
        ).count()
        has_null = expr("sum(if(key IS NULL, count, 0)) > 0")
        file_stats_df = key_counts_df.groupBy("file_name").agg(
            F.min("key"), F.max("key"), has_null
        )
        return cls(column, {name: bounds for name, *bounds in file_stats_df.collect()})

    @classmethod
    def from_json(cls, text: str | None) -> FileBounds:
        return cls(**json.loads(text or "{}"))

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    def may_hold(self, name: str, column: str, key_ranges: KeyRanges) -> bool:
        return (
            column != self.column
            or name not in self.bounds
            or key_ranges.overlaps(*self.bounds[name])
        )

    def inheriting(self, previous: FileBounds, names: Iterable[str]) -> FileBounds:
        """Return these bounds merged with the ``previous`` bounds of the files in ``names``."""
        reusable = previous.bounds if previous.column == self.column else {}
        return FileBounds(
            self.column,
            {
                **{name: reusable[name] for name in names if name in reusable},
                **self.bounds,
            },
        )


def with_file_positions(df: DataFrame) -> DataFrame:
    """Add the file row index needed by :func:`range_partition_by_keys`. ``df`` must be read directly from Parquet."""
    return df.select("*", col("_metadata.row_index").alias(_FILE_POSITION_COL))


def estimate_file_count(df: DataFrame, input_bytes: int, file_bytes: int) -> int:
    """Estimate the number of output files needed to keep each within ``file_bytes`` and :data:`SORT_BYTES`.

    ``input_bytes`` is the on-disk size of ``df``.
    """
    return max(
        math.ceil(input_bytes / file_bytes),
        math.ceil(estimate_memory_bytes(df) / SORT_BYTES),
        1,
    )


def range_partition_by_keys(
    df: DataFrame, keys: Sequence[str], num_files: int
) -> DataFrame:
    """Range-partition and sort ``df`` by key into ``num_files`` partitions of roughly equal size.

    A key too large for one file spans consecutive files. Its rows are split by their source file row index, which
    distinguishes even duplicate rows and is deterministic across task retries.
    """
    return (
        df.repartitionByRange(num_files, *keys, _FILE_POSITION_COL)
        .sortWithinPartitions(*keys, _FILE_POSITION_COL)
        .drop(_FILE_POSITION_COL)
    )
