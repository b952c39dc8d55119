"""Scale the partition count with the input size, so that memory per task stays bounded.

Spark sizes scan partitions by compressed bytes, and uses a fixed per-session count for shuffles. Rows are about twenty
times larger in memory than in Parquet, so either can be far too coarse for a stage that buffers most of its input.
"""

from __future__ import annotations

import math
import posixpath
from collections import defaultdict
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardloom.sources import files

# Target on-disk input size per task.
TASK_INPUT_BYTES = 16 << 20

# Target in-memory size per task, used when memory usage is estimated.
TASK_MEMORY_BYTES = 96 << 20

# Per-row sort overhead on top of the field data: header, position and pointers.
_ROW_OVERHEAD_BYTES = 48

# Approximate row count at which a key is too large for one task, and the expected count of such a key in the sample.
CROWDED_KEY_ROWS = 1_000_000
_SKEW_SAMPLE_THRESHOLD = 100


def estimate_partition_count(df: DataFrame) -> int:
    """Estimate a partition count from the input file sizes, with at least one per core. Does not run a Spark job."""
    spark = df.sparkSession
    paths_by_dir = defaultdict(list)
    for path in map(unquote, df.inputFiles()):
        paths_by_dir[posixpath.dirname(path)].append(path)
    # One directory listing is cheaper than many per-file requests, and can only overestimate the partition count.
    paths_to_measure = (
        path
        for directory, paths in paths_by_dir.items()
        for path in (paths if len(paths) <= 8 else [directory])
    )
    input_bytes = sum(files.size_of(spark, path) for path in paths_to_measure)
    return max(
        math.ceil(input_bytes / TASK_INPUT_BYTES), spark.sparkContext.defaultParallelism
    )


def estimate_memory_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size. Scans string and binary columns, as their Parquet compression ratio is unknown."""
    length_exprs = [
        f"coalesce(octet_length(`{name}`), 0)"
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    row_bytes_expr = " + ".join(
        [f"{_ROW_OVERHEAD_BYTES + 8 * len(df.columns)}L", *length_exprs]
    )
    return df.selectExpr(f"sum({row_bytes_expr})").first()[0] or 0


def estimate_partition_count_by_memory(df: DataFrame) -> int:
    """Like :func:`estimate_partition_count`, but also uses :func:`estimate_memory_bytes`, for fully buffered input."""
    return max(
        estimate_partition_count(df),
        math.ceil(estimate_memory_bytes(df) / TASK_MEMORY_BYTES),
    )


def repartition_for_window(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` for a window. A large input gets :func:`estimate_partition_count` partitions."""
    num_partitions = estimate_partition_count(df)
    is_large = num_partitions > df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_partitions, *keys) if is_large else df.repartition(*keys)


def repartition_by_keys(
    df: DataFrame,
    keys: Sequence[str],
    keys_from: DataFrame | None = None,
    count: int | None = None,
) -> DataFrame:
    """Repartition by ``keys`` into ``count`` partitions, defaulting to :func:`estimate_partition_count`.

    A later ``groupBy`` on the keys reuses the shuffle. Use this when most groups have only a row or two, where map-side
    aggregation saves little and makes each scan task buffer all its input. Small inputs are returned unchanged. So are
    skewed inputs, which must be aggregated before the shuffle; detecting skew requires a scan of the keys. If that scan
    must not evaluate ``df``, because its rows are counted as a side effect, pass its source DataFrame as ``keys_from``.
    """
    count = count or estimate_partition_count(df)
    skew_check_df = df if keys_from is None else keys_from
    if count <= df.sparkSession.sparkContext.defaultParallelism or has_skewed_key(
        skew_check_df, keys
    ):
        return df
    return df.repartition(count, *keys)


def has_skewed_key(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether a sample indicates a key with roughly :data:`CROWDED_KEY_ROWS` rows or more."""
    sample_df = df.select(*keys).sample(
        _SKEW_SAMPLE_THRESHOLD / CROWDED_KEY_ROWS, seed=0
    )
    return (
        not sample_df.groupBy(*keys)
        .agg(F.count("*").alias("_rows"))
        .filter(f"_rows >= {_SKEW_SAMPLE_THRESHOLD}")
        .isEmpty()
    )
