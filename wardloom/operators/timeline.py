"""Skew-resistant running aggregates over each entity's history.

A window partitioned by hospitalization sorts a two-year stay in a single task. These operators split
each history into time slices, process the slices in parallel, and pass each slice only the state it
needs from earlier ones. The results equal those of the plain window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    expr,
    floor,
    isnotnull,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from wardloom.functions.clock import DAY
from wardloom.functions.columns import ColumnOrName, as_column, sort_key
from wardloom.operators.joins import join_group_aggregates
from wardloom.operators.small import broadcast_if_small
from wardloom.operators.spreading import repartition_for_window
from wardloom.scratch import checkpoint

SLICE_COL = "_slice"
_POSITION_COL = "_position"
_MAX_SUBSLICES = 1 << 20


@dataclass(frozen=True)
class Timeline:
    """Window definition: partition by ``keys``, order by a non-null numeric ``position``, break ties by ``ties``.

    ``slice_width`` is in the unit of ``position``. It affects only the partitioning, never the result.
    """

    keys: Sequence[str]
    position: Column
    ties: Sequence[str] = ()
    slice_width: float = DAY

    def slice_number(self) -> Column:
        return floor(self.position / self.slice_width)

    def within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, SLICE_COL).orderBy(
            _POSITION_COL, *map(asc_nulls_last, self.ties)
        )


@dataclass(frozen=True)
class RunningAggregate:
    """An associative aggregate over all rows up to the current row, which is left out if ``exclusive`` is set."""

    value: Column
    accumulate: Callable[[str], Column]
    summarize: Callable[[str, Column], Column]
    exclusive: bool = False


def running_sum(value: ColumnOrName, exclusive: bool = False) -> RunningAggregate:
    return RunningAggregate(
        as_column(value), F.sum, lambda name, order: F.sum(name), exclusive
    )


def running_max(value: ColumnOrName, exclusive: bool = False) -> RunningAggregate:
    """Return a cumulative maximum. For a boolean column, it stays true from the first true row onward."""
    return RunningAggregate(
        as_column(value), F.max, lambda name, order: F.max(name), exclusive
    )


def forward_fill(value: ColumnOrName, exclusive: bool = False) -> RunningAggregate:
    """Return an aggregate that carries the most recent non-null value forward."""
    return RunningAggregate(
        as_column(value),
        lambda name: last(name, ignorenulls=True),
        lambda name, order: max_by(name, when(isnotnull(name), order)),
        exclusive,
    )


def previous_row(*columns: ColumnOrName) -> RunningAggregate:
    """Lag ``columns`` by one row, as a struct that is null for the first row."""
    return forward_fill(struct(*columns), exclusive=True)


def scan(
    df: DataFrame,
    timeline: Timeline,
    keep_slice: bool = False,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add a column for each running aggregate, with unbounded lookback.

    Each slice is first reduced to one partial aggregate row. Accumulating those rows gives each slice
    a seed row that summarizes all earlier slices and sorts first within the slice.

    ``df`` is read twice; checkpoint it first if it is expensive to compute. If very many rows can share a
    position, pass it through :func:`split_skewed_slices`. With ``keep_slice`` the result retains
    ``SLICE_COL``, and grouping by the keys and that column needs no further shuffle.
    """
    keys = timeline.keys
    new_cols = {
        _POSITION_COL: timeline.position,
        **{name: agg.value for name, agg in aggregates.items()},
    }
    sliced = df.withColumns(
        new_cols
        if SLICE_COL in df.columns
        else {**new_cols, SLICE_COL: timeline.slice_number()}
    )

    order = (
        sort_key(_POSITION_COL, *timeline.ties) if timeline.ties else col(_POSITION_COL)
    )
    partials = sliced.groupBy(*keys, SLICE_COL).agg(
        *[agg.summarize(name, order).alias(name) for name, agg in aggregates.items()]
    )
    earlier_slices = _cumulative_frame(
        Window.partitionBy(*keys).orderBy(SLICE_COL), exclusive=True
    )
    seeds = partials.withColumns(
        {
            name: agg.accumulate(name).over(earlier_slices)
            for name, agg in aggregates.items()
        }
    )

    window = timeline.within_slice()
    scanned = repartition_for_window(
        sliced.unionByName(seeds, allowMissingColumns=True), [*keys, SLICE_COL]
    ).withColumns(
        {
            name: agg.accumulate(name).over(_cumulative_frame(window, agg.exclusive))
            for name, agg in aggregates.items()
        }
    )
    temp_cols = [_POSITION_COL] if keep_slice else [_POSITION_COL, SLICE_COL]
    return scanned.filter(isnotnull(_POSITION_COL)).drop(*temp_cols)


def split_skewed_slices(
    df: DataFrame, timeline: Timeline, max_rows: int = 1_000_000
) -> DataFrame:
    """Assign ``SLICE_COL`` for :func:`scan`, limiting each slice to roughly ``max_rows`` rows.

    Partitioning by time alone cannot distribute rows that share a timestamp, such as duplicates from a
    faulty feed. Oversized slices are therefore range-partitioned further on the full sort order.
    """
    sliced = df.withColumn(SLICE_COL, timeline.slice_number() * _MAX_SUBSLICES)
    if df.count() <= max_rows:
        return sliced
    slice_key = [*timeline.keys, SLICE_COL]
    skewed_slices = checkpoint(
        sliced.groupBy(*slice_key).count().filter(col("count") > max_rows)
    )
    skewed_row_count = skewed_slices.agg(F.sum("count")).first()[0]
    if not skewed_row_count:
        return sliced

    skewed_slices = broadcast_if_small(skewed_slices)
    # Row IDs and range boundaries are nondeterministic, so checkpoint each before it is used downstream.
    skewed_df = checkpoint(
        join_group_aggregates(sliced, skewed_slices, slice_key, "left_semi").withColumn(
            "_copy", monotonically_increasing_id()
        )
    )
    order = [
        *slice_key,
        timeline.position,
        *map(asc_nulls_last, timeline.ties),
        "_copy",
    ]
    repartitioned = skewed_df.repartitionByRange(
        min(2 * skewed_row_count // max_rows, _MAX_SUBSLICES), *order
    )
    subsliced = checkpoint(
        repartitioned.withColumn(SLICE_COL, col(SLICE_COL) + spark_partition_id()).drop(
            "_copy"
        )
    )
    return join_group_aggregates(
        sliced, skewed_slices, slice_key, "left_anti"
    ).unionByName(subsliced)


def with_last_value_within(
    df: DataFrame, timeline: Timeline, name: str, value: Column, within: int
) -> DataFrame:
    """Add column ``name`` with the latest non-null ``value`` from preceding rows, looking back at most ``within``.

    The lookback is bounded, so one pass is enough: rows near the end of a slice are replicated into the next.
    """
    width = max(int(timeline.slice_width), 4 * within)
    with_position = df.withColumns({_POSITION_COL: timeline.position, name: value})
    slice_start = f"({_POSITION_COL} - pmod({_POSITION_COL}, {width}))"
    overlaps_next = (
        f"{name} IS NOT NULL AND pmod({_POSITION_COL}, {width}) >= {width - within}"
    )
    slices = f"if({overlaps_next}, array({slice_start}, {slice_start} + {width}), array({slice_start}))"
    exploded = with_position.selectExpr(
        "*", f"posexplode({slices}) AS (_lent, {SLICE_COL})"
    )

    candidate = when(isnotnull(name), struct(_POSITION_COL, name))
    last_value = last(candidate, ignorenulls=True).over(
        _cumulative_frame(timeline.within_slice(), exclusive=True)
    )
    return (
        repartition_for_window(exploded, [*timeline.keys, SLICE_COL])
        .withColumn("_found", last_value)
        .filter("_lent = 0")
        .withColumn(
            name,
            expr(
                f"if({_POSITION_COL} - _found.{_POSITION_COL} <= {within}, _found.{name}, NULL)"
            ),
        )
        .drop(_POSITION_COL, SLICE_COL, "_lent", "_found")
    )


def join_as_of(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: Column,
    right_time: Column,
    within: int,
) -> DataFrame:
    """Left as-of join: match each row to the latest right row at or before it, looking back at most ``within``.

    Times must not be null, and ``right`` must be unique per join key and time. The two sides are unioned
    and sorted, which avoids generating candidate pairs.
    """
    payload = struct(*[column for column in right.columns if column not in keys])
    tagged_right = right.select(
        *keys,
        right_time.alias("_at"),
        lit(False).alias("_asks"),
        payload.alias("_offer"),
    )
    merged = left.withColumns({"_at": left_time, "_asks": lit(True)}).unionByName(
        tagged_right, allowMissingColumns=True
    )
    matched = with_last_value_within(
        merged, Timeline(keys, col("_at"), ["_asks"]), "_offer", col("_offer"), within
    )
    return matched.filter("_asks").select(*left.columns, "_offer.*")


def _cumulative_frame(window: WindowSpec, exclusive: bool) -> WindowSpec:
    return window.rowsBetween(
        Window.unboundedPreceding, -1 if exclusive else Window.currentRow
    )
