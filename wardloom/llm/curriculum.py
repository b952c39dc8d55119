"""Mix data sources according to target weights that may change over the course of training.

A source's schedule is a piecewise linear function given by its weights at evenly spaced knots from the start to the end
of training. Its integral sets the source's share of the words, and its cumulative integral is the demand for that
source up to each point. Each source's documents are shuffled and concatenated for as many epochs as its share requires.
Inverting the demand at a document's midpoint gives its training position, and sorting by position produces the mix.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    element_at,
    explode,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from wardloom.functions.columns import let
from wardloom.llm.groups import with_duplicate_index, row_tiebreaker, row_struct
from wardloom.llm.texts import count_words, text_or_empty
from wardloom.operators.small import broadcast_if_small
from wardloom.scratch import checkpoint

# ``monotonically_increasing_id`` stores the row index within a partition in its low-order bits.
_ROW_BITS = 33


@dataclass(frozen=True)
class Budget:
    """Word budget for a mix: ``share`` times the corpus word count, with at most ``max_epochs`` epochs per source."""

    share: float = 1.0
    max_epochs: int = 3


def assign_schedules(docs: DataFrame, cycle: Sequence[Sequence[float]]) -> DataFrame:
    """Assign each ``source`` its ``weights`` from ``cycle``, round-robin in code point order with nulls last."""
    sources = docs.select("source").distinct().orderBy(asc_nulls_last("source"))
    indexed = checkpoint(
        sources.withColumn("id", monotonically_increasing_id())
    ).select(
        "source",
        shiftright("id", _ROW_BITS).alias("part"),
        (col("id") % (1 << _ROW_BITS)).alias("place"),
    )
    offset = F.sum("count").over(Window.orderBy("part")) - col("count")
    partition_offsets = (
        indexed.groupBy("part").count().select("part", offset.alias("earlier"))
    )
    schedules = array(
        *(array(*(lit(float(weight)) for weight in weights)) for weights in cycle)
    )
    schedule_index = (col("earlier") + col("place")) % len(cycle)
    return indexed.join(partition_offsets, "part").select(
        "source", schedules[schedule_index].alias("weights")
    )


def plan_mix(
    docs: DataFrame, schedules: DataFrame, budget: Budget = Budget(), seed: int = 0
) -> DataFrame:
    """Return the sampling plan for each row of ``docs``, ordered by first use with unused rows last.

    The columns are ``doc_id``, ``source``, the document's ``size`` in words, ``source_size``, the source's ``target``,
    the words ``taken`` including repeats, and the ``positions`` of each use, from 0 to 1 over the training run.

    ``schedules`` has one row per ``source`` with non-negative ``weights``; a single weight is a constant schedule.
    Null is treated as a regular source, and sources without a schedule are not sampled. Any shortfall caused by
    ``budget.max_epochs`` is redistributed to the other sources by weight. Documents are never split, so a source misses
    its target by at most half a document. Texts with no words are skipped. Duplicate rows and rows with a null id are
    separate documents and are shuffled like any others. The result depends on ``seed`` and the data, not on row order
    or partitioning.
    """
    positioned = _assign_positions(
        checkpoint(
            _with_size_and_shuffle_key(
                docs, struct("doc_id", "source").alias("row"), seed
            )
        ),
        schedules,
        budget,
    )
    sampled_words = (col("size") * size("positions")).alias("taken")
    plan = checkpoint(
        positioned.select(
            "row.*", "size", "source_size", "target", sampled_words, "positions", "tie"
        )
    )
    return plan.orderBy(get("positions", 0).asc_nulls_last(), "tie").drop("tie")


def build_mix(
    docs: DataFrame,
    schedules: DataFrame,
    budget: Budget = Budget(),
    seed: int = 0,
    position_column: str | None = None,
) -> DataFrame:
    """Return the rows of ``docs`` unchanged, once per use in :func:`plan_mix`, globally sorted into training order.

    Ties on position are broken by a hash of the row's columns. ``position_column`` adds the position as a column, so
    the order can be restored regardless of how the rows are stored and read.
    """
    positioned = _assign_positions(
        _with_size_and_shuffle_key(docs, row_struct(docs), seed), schedules, budget
    )
    exploded = positioned.select("row", "tie", explode("positions").alias("position"))
    row = (
        col("row").withField(f"`{position_column}`", col("position"))
        if position_column
        else col("row")
    )
    return exploded.orderBy("position", "tie").select(row.alias("row")).select("row.*")


def has_file_order(mix_df: DataFrame) -> bool:
    """Return whether the rows are read directly from Parquet. Views, checkpoints and unions hide the file metadata."""
    try:
        return bool(mix_df.select(mix_df.metadataColumn("_metadata").row_index).columns)
    except AnalysisException:
        return False


def with_training_order(mix_df: DataFrame) -> DataFrame:
    """Add a zero-based ``training_order`` index to the output of :func:`build_mix` read back from files.

    A written mix is ordered by file name, but Spark reads files in arbitrary order. Rows are therefore numbered by file
    and row index, which avoids shuffling the text. Raises ``ValueError`` unless :func:`has_file_order` is true.
    """
    if not has_file_order(mix_df):
        raise ValueError(
            "The order of this mix is unknown. Read it from its files, or mix with a position_column."
        )
    metadata = mix_df.metadataColumn("_metadata")
    file_key = struct(length(metadata.file_path), metadata.file_path).alias("file")
    indexed = mix_df.select(
        row_struct(mix_df), file_key, metadata.row_index.alias("place")
    )
    offset = F.sum("count").over(Window.orderBy("file")) - col("count")
    file_offsets = checkpoint(
        indexed.groupBy("file").count().select("file", offset.alias("earlier"))
    )
    numbered_row = col("row").withField("training_order", col("earlier") + col("place"))
    return (
        indexed.join(broadcast_if_small(file_offsets), "file")
        .select(numbered_row.alias("row"))
        .select("row.*")
    )


def _with_size_and_shuffle_key(docs: DataFrame, row: Column, seed: int) -> DataFrame:
    """Select ``row`` with its word count, its shuffle key (``lot``) and that key's range bucket (``stretch``).

    Each source has up to about sqrt(n_rows) buckets, keeping both the bucket count and bucket size small. If ids are
    not unique, each duplicate gets its own shuffle key, so duplicates do not skew a bucket or cluster at one position.
    """
    n_rows, n_ids = docs.agg(count("*"), count_distinct("doc_id")).first()
    keyed = docs.select(
        row,
        struct("source").alias("origin"),
        xxhash64(lit(seed), "doc_id", text_or_empty()).alias("lot"),
        row_tiebreaker(docs).alias("tie"),
        count_words(text_or_empty()).alias("size"),
    )
    if n_ids < n_rows:
        keyed = with_duplicate_index(keyed, "tie").withColumn(
            "lot", xxhash64("lot", "tie", "repeat")
        )
    bucket = struct(
        "origin", floor(col("lot") / 2.0**64 * (math.isqrt(n_rows) + 1)).alias("number")
    )
    return keyed.select("row", bucket.alias("stretch"), "lot", "tie", "size")


def _assign_positions(
    keyed_docs: DataFrame, schedules: DataFrame, budget: Budget
) -> DataFrame:
    """Add each row's training positions, and its source's size and target.

    To avoid a window over all rows of a source, a document's offset is its bucket's offset plus the number of words
    preceding it in that bucket.
    """
    totals = keyed_docs.groupBy("stretch").agg(F.sum("size").alias("words"))
    buckets = checkpoint(totals.withColumn("origin", col("stretch.origin")))
    sources = _compute_source_targets(
        buckets.groupBy("origin").agg(F.sum("words").alias("source_size")),
        schedules,
        budget,
    )
    bucket_offsets = buckets.withColumn(
        "start", _exclusive_cumsum("words", "origin", "stretch.number")
    ).join(sources, "origin")
    midpoint = (
        col("start")
        + _exclusive_cumsum("size", "stretch", "lot", "tie")
        + col("size") / 2
    )
    return (
        keyed_docs.join(bucket_offsets, "stretch")
        .withColumn("middle", midpoint)
        .withColumn("positions", _epoch_positions(budget))
    )


def _exclusive_cumsum(value: str, partition_by: str, *order_by: str) -> Column:
    window = (
        Window.partitionBy(partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(value).over(window) - col(value)


def _compute_source_targets(
    sizes: DataFrame, schedules: DataFrame, budget: Budget
) -> DataFrame:
    """Return each source's size, schedule, cumulative ``demand`` at each knot, and ``target`` word count."""
    source_weights = schedules.groupBy(struct("source").alias("origin")).agg(
        F.max("weights").alias("weights")
    )
    weights = when(size("weights") > 0, col("weights").cast("array<double>")).otherwise(
        array(lit(0.0))
    )
    sources = checkpoint(
        sizes.join(source_weights, "origin", "left")
        .withColumn(
            "weights",
            when(size(weights) > 1, weights).otherwise(concat(weights, weights)),
        )
        .withColumn("demand", _cumulative_trapezoid(col("weights")))
    )
    weight = element_at("demand", -1)
    capacity = col("source_size") * budget.max_epochs
    level = _solve_water_filling(sources, weight, capacity, budget.share)
    return sources.withColumn("target", least(weight * level, capacity.cast("double")))


def _cumulative_trapezoid(weights: Column) -> Column:
    """Integrate up to each knot with the trapezoid rule, which is exact for piecewise linear schedules."""

    def integrate_to_knot(weight: Column, index: Column) -> Column:
        total = aggregate(
            F.slice(weights, 1, index + 1), lit(0.0), lambda acc, x: acc + x
        )
        return (total - (weights[0] + weight) / 2) / (size(weights) - 1)

    return transform(weights, integrate_to_knot)


def _solve_water_filling(
    sources: DataFrame, weight: Column, capacity: Column, share: float
) -> float:
    """Solve for the words per unit of weight that fill the budget, with each source capped at its capacity."""
    level, n_exhausted = 0.0, None
    while True:
        is_exhausted = weight * level > capacity
        stats = sources.agg(
            count_if(is_exhausted).alias("exhausted"),
            (
                F.sum("source_size") * share
                - F.sum(when(is_exhausted, capacity).otherwise(0))
            ).alias("words"),
            F.sum(when(~is_exhausted, weight.cast("decimal(28,15)")))
            .cast("double")
            .alias("weight"),
        ).first()
        if stats.exhausted == n_exhausted or not stats.weight:
            return level
        level = max(level, stats.words / stats.weight)
        n_exhausted = stats.exhausted


def _epoch_positions(budget: Budget) -> Column:
    """Return a training position for each epoch in which the document's midpoint is within its source's target."""
    epochs = sequence(lit(0), lit(budget.max_epochs - 1))
    offsets = transform(
        epochs, lambda epoch: epoch * col("source_size") + col("middle")
    )
    sampled_offsets = F.filter(
        offsets, lambda offset: (col("size") > 0) & (offset < col("target"))
    )
    return transform(
        sampled_offsets,
        lambda offset: let(
            offset / col("target") * element_at("demand", -1), _invert_schedule_integral
        ),
    )


def _invert_schedule_integral(demanded: Column) -> Column:
    """Return the position where the schedule's integral reaches ``demanded`` (> 0), by solving a quadratic."""
    weights = col("weights")
    demand = col("demand")

    def solve_in_segment(segment: Column) -> Column:
        n_segments = size(weights) - 1
        remaining = (demanded - demand[segment]) * n_segments
        start_weight = weights[segment]
        slope = weights[segment + 1] - weights[segment]
        weight_at_root = sqrt(
            greatest(start_weight * start_weight + 2 * slope * remaining, lit(0.0))
        )
        return (
            segment
            + coalesce(
                try_divide(2 * remaining, start_weight + weight_at_root), lit(0.0)
            )
        ) / n_segments

    return let(
        size(F.filter(demand, lambda knot_demand: knot_demand < demanded)) - 1,
        solve_in_segment,
    )
