"""Binned range joins between points in time and the intervals that contain them.

Joining on the entity key alone would compare all of an entity's intervals with all of its points in one task.
Instead, time is divided into bins of width ``cell``. A point falls in one bin and an interval is exploded to
every bin it overlaps, so the join key is entity and bin, and each match is produced exactly once.

An interval that spans very many bins (e.g. because of a mistyped year) is first exploded to coarse bins sized
to its length. These are joined to the IDs of the non-empty bins they contain, not to the points, and the
interval is assigned only to those bins. Points are never replicated, and batch and streaming use the same logic.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    desc,
    explode,
    expr,
    inline,
    lit,
    spark_partition_id,
    struct,
)

from wardloom.functions.clock import HOUR

DEFAULT_BIN_WIDTH = 6 * HOUR

# Bins are 512 times wider at each level. An interval uses the finest level where it spans at most 512 bin widths.
_BIN_LEVEL_BITS = 9


@dataclass(frozen=True)
class Points:
    """A DataFrame of points, each at the numeric position ``at``."""

    rows: DataFrame
    at: Column

    def in_cells(self, cell: int, salts: int = 1) -> DataFrame:
        """Assign each point to a bin. Salting is by partition ID, so only bins that span partitions are split."""
        binned_df = (
            _prevent_filter_folding(self.rows)
            .withColumn("_at", self.at)
            .selectExpr("*", f"floor(_at / {cell}) AS _cell")
        )
        return (
            binned_df.withColumn("_salt", spark_partition_id() % salts)
            if salts > 1
            else binned_df
        )


@dataclass(frozen=True)
class Intervals:
    """A DataFrame of closed intervals from ``start`` to ``end``. Reversed or null bounds make an interval empty."""

    rows: DataFrame
    start: Column
    end: Column

    def first_cells(self, cell: int) -> DataFrame:
        return self._bounded(cell).withColumnRenamed("_first", "_cell")

    def in_cells(
        self, cell: int, keys: Sequence[str], other_df: DataFrame, salts: int = 1
    ) -> DataFrame:
        """Explode to one row per interval, bin and salt. An empty interval gets a single null bin.

        A long interval gets only its first bin and the bins where ``other_df`` has rows with the same key.
        """
        # Each level is expressed as a right shift of the bin ID. The coarsest level fits any interval.
        shifts = range(0, (2**64 // cell).bit_length(), _BIN_LEVEL_BITS)
        fits_template = f"shiftright(_last, {{0}}) - {1 << _BIN_LEVEL_BITS} <= shiftright(_first, {{0}})"
        when_clauses = " ".join(
            f"WHEN {fits_template.format(shift)} THEN {shift}" for shift in shifts
        )
        bounded_df = self._bounded(cell).selectExpr(
            "*", f"CASE {when_clauses} ELSE 0 END AS _shift"
        )

        bins_expr = "CASE WHEN _shift > 0 THEN array(_first) WHEN _start <= _end THEN sequence(_first, _last) END"
        binned_df = bounded_df.selectExpr("*", f"explode_outer({bins_expr}) AS _cell")
        if salts > 1:
            binned_df = binned_df.selectExpr(
                "*", f"explode(sequence(0, {salts - 1})) AS _salt"
            )

        coarse_bins_expr = (
            "sequence(shiftright(_first, _shift), shiftright(_last, _shift))"
        )
        long_intervals_df = bounded_df.filter("_shift > 0").selectExpr(
            "*", f"explode({coarse_bins_expr}) AS _wide"
        )
        non_empty_bins_df = (
            other_df.select(*keys, *_bin_join_keys(salts))
            .distinct()
            .withColumn("_shift", explode(lit(list(shifts[1:])).cast("array<int>")))
            .selectExpr("*", "shiftright(_cell, _shift) AS _wide")
        )
        long_binned_df = long_intervals_df.join(
            non_empty_bins_df, [*keys, "_shift", "_wide"]
        ).filter("_cell > _first AND _cell <= _last")
        return binned_df.unionByName(long_binned_df.drop("_wide")).drop(
            "_first", "_last", "_shift"
        )

    def _bounded(self, cell: int) -> DataFrame:
        bounds_df = _prevent_filter_folding(self.rows).withColumns(
            {"_start": self.start, "_end": self.end}
        )
        return bounds_df.selectExpr(
            "*", f"floor(_start / {cell}) AS _first", f"floor(_end / {cell}) AS _last"
        )


def _prevent_filter_folding(df: DataFrame) -> DataFrame:
    """Add an optimizer barrier that stops Spark from folding away the filters on a stream with no new files.

    Folding would change column nullability, and a restarted join would reject its own state as incompatible.
    """
    return df.select(inline(array(struct("*")))) if df.isStreaming else df


def _bin_join_keys(salts: int) -> list[str]:
    return ["_cell", "_salt"] if salts > 1 else ["_cell"]


def join_points_to_intervals(
    points: Points,
    intervals: Intervals,
    keys: Sequence[str],
    how: str = "inner",
    cell: int = DEFAULT_BIN_WIDTH,
    salts: int = 1,
) -> DataFrame:
    """Join each point to every interval with the same key that contains it. Each side is read twice.

    ``how`` is inner, left, left_semi or left_anti, with the points on the left. AQE splits skewed bins in batch
    queries. Streams have no AQE, so use ``salts`` to spread each bin's points over that many tasks.
    Salted points must be read directly from files, so that each gets the same salt on every read.
    """
    points_df = points.in_cells(cell, salts)
    bin_keys = _bin_join_keys(salts)
    intervals_df = intervals.in_cells(cell, keys, points_df, salts)
    aliases = {key: f"_interval_{key}" for key in [*keys, *bin_keys]}
    conditions = [
        *(f"`{key}` = `{alias}`" for key, alias in aliases.items()),
        "_start <= _at",
        "_at <= _end",
    ]
    joined_df = points_df.join(
        intervals_df.withColumnsRenamed(aliases), expr(" AND ".join(conditions)), how
    )
    return joined_df.drop("_at", "_start", "_end", *bin_keys, *aliases.values())


def count_matches(
    points: Points,
    intervals: Intervals,
    keys: Sequence[str],
    cell: int = DEFAULT_BIN_WIDTH,
) -> DataFrame:
    """Return one row per point and per interval, with its number of ``matches`` on the other side.

    A row's non-key columns are in the ``point`` or ``span`` struct, and the other struct is null. A single
    sweep-line pass per bin counts intervals as they open and close, so the cost does not grow with the number
    of matching pairs. Rows on both sides must be distinct: aggregate duplicates into counts first.
    """

    def pack_non_key_columns(df: DataFrame) -> Column:
        return struct(*[column for column in df.columns if column not in keys])

    points_df = points.in_cells(cell)
    point_events_df = points_df.select(
        *keys,
        "_cell",
        "_at",
        lit(0).alias("_step"),
        pack_non_key_columns(points.rows).alias("point"),
    )
    endpoint_events_df = intervals.in_cells(cell, keys, points_df).select(
        *keys,
        "_cell",
        expr("stack(2, _start, 1, _end, -1) AS (_at, _step)"),
        pack_non_key_columns(intervals.rows).alias("span"),
    )
    sweep_window = (
        Window.partitionBy(*keys, "_cell")
        .orderBy("_at", desc("_step"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_counts_df = point_events_df.unionByName(
        endpoint_events_df, allowMissingColumns=True
    ).withColumns(
        {
            "_open": F.sum("_step").over(sweep_window),
            "_seen": expr("count_if(_step = 0)").over(sweep_window),
        }
    )
    # A point matches the intervals open at its position; an interval matches the points between its endpoints.
    match_count_expr = "sum(CASE WHEN _cell IS NULL THEN 0 WHEN _step = 0 THEN _open ELSE -_step * _seen END)"
    return running_counts_df.groupBy(*keys, "point", "span").agg(
        expr(match_count_expr).alias("matches")
    )


def join_overlapping_intervals(
    left: Intervals,
    right: Intervals,
    keys: Sequence[str],
    cell: int = DEFAULT_BIN_WIDTH,
) -> DataFrame:
    """Return every pair of overlapping left and right intervals with the same key.

    A pair may share many bins. To avoid duplicates, it is emitted only in the bin where the later interval starts.
    """
    aliases = {name: f"_right_{name}" for name in [*keys, "_cell", "_start", "_end"]}
    conditions = [
        *(f"`{key}` = `{aliases[key]}`" for key in [*keys, "_cell"]),
        "_start <= _right__end AND _right__start <= _end",
        f"_cell = floor(greatest(_start, _right__start) / {cell})",
    ]
    left_df = left.in_cells(cell, keys, right.first_cells(cell))
    right_df = right.in_cells(cell, keys, left.first_cells(cell))
    joined_df = left_df.join(
        right_df.withColumnsRenamed(aliases), expr(" AND ".join(conditions))
    )
    return joined_df.drop("_start", "_end", "_cell", *aliases.values())
