"""Approximate the most frequent values of a string column in a single pass with bounded memory."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, pmod, xxhash64


def find_heavy_hitters(
    df: DataFrame, text_col: str, support: float, shards: int = 32
) -> DataFrame:
    """Return non-null values with relative frequency >= ``support``, with ``count_estimate`` and ``total_rows``.

    Every value that reaches ``support`` is returned, none below ``support / 2`` is, and the frequency error is
    at most ``support / 4``. Values are hash-partitioned across ``shards`` frequent-items sketches, so that
    merging the sketches of a very large table is spread over several tasks.
    """
    # A sketch of capacity m has a count error of at most 3.5 / m of the rows it has processed.
    capacity = math.ceil(4 * 3.5 / support)
    sketches_df = (
        df.filter(isnotnull(text_col))
        .groupBy(pmod(xxhash64(text_col), shards))
        .agg(
            count("*").alias("_rows"),
            expr(f"approx_top_k(`{text_col}`, {capacity}, {capacity}) AS _top"),
        )
    )
    # An unpartitioned window is safe here: there is only one row per shard.
    global_window = Window.partitionBy()
    return (
        sketches_df.withColumn("total_rows", F.sum("_rows").over(global_window))
        .selectExpr(f"inline(_top) AS (`{text_col}`, count_estimate)", "total_rows")
        .filter(col("count_estimate") >= col("total_rows") * (0.75 * support))
    )
