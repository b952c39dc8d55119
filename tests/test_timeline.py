"""Compare the time-sliced operators with plain Python reference implementations over each entity's full history."""

import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql.functions import col, lit

from tests.comparison import assert_rows_equal, to_tuples
from wardloom.operators.small import create_local_dataframe
from wardloom.operators.timeline import (
    SLICE_COL,
    Timeline,
    join_as_of,
    forward_fill,
    with_last_value_within,
    running_max,
    running_sum,
    scan,
    split_skewed_slices,
)

SCHEMA = "entity string, time bigint, tie int, value bigint"


def random_rows(seed: int, count: int = 400) -> list[tuple]:
    """Generate rows with null keys, null tiebreakers, negative times and long runs of null values."""
    rng = random.Random(seed)
    sort_keys = {
        (rng.choice([*"aab", None]), rng.randrange(-60, 60), rng.choice([1, 2, None]))
        for _ in range(count)
    }
    return [
        (*sort_key, rng.choice([None, None, None, rng.randrange(100)]))
        for sort_key in sorted(sort_keys, key=repr)
    ]


def group_by_entity(rows: list[tuple]) -> list[list[tuple]]:
    sorted_rows = sorted(
        rows, key=lambda row: (repr(row[0]), row[1], row[2] is None, row[2])
    )
    return [
        list(history) for _, history in groupby(sorted_rows, key=lambda row: row[0])
    ]


def non_null_values(rows: list[tuple]) -> list[int]:
    return [row[3] for row in rows if row[3] is not None]


@pytest.mark.parametrize("slice_width", [1, 7, 10_000])
def test_scan_matches_sequential_reference(spark, slice_width):
    rows = random_rows(seed=slice_width)
    result_df = scan(
        create_local_dataframe(spark, rows, SCHEMA),
        Timeline(["entity"], col("time"), ["tie"], slice_width),
        total=running_sum("value"),
        record=running_max("value", exclusive=True),
        filled=forward_fill("value"),
        before=forward_fill("value", exclusive=True),
    )
    expected = []
    for history in group_by_entity(rows):
        for index, row in enumerate(history):
            inclusive_values = non_null_values(history[: index + 1])
            prior_values = non_null_values(history[:index])
            total = sum(inclusive_values) if inclusive_values else None
            expected.append(
                (
                    *row,
                    total,
                    max(prior_values, default=None),
                    [None, *inclusive_values][-1],
                    [None, *prior_values][-1],
                )
            )
    assert_rows_equal(result_df, expected)


def test_skewed_timestamp_is_split_without_changing_the_result(spark):
    rows = (
        random_rows(seed=0)
        + [("a", 5, 3, 1)] * 900
        + [(None, 5, tie, 1) for tie in range(3, 400)]
    )
    timeline = Timeline(["entity"], col("time"), ["tie"], slice_width=10)
    sliced_df = split_skewed_slices(
        create_local_dataframe(spark, rows, SCHEMA), timeline, max_rows=100
    )
    assert (
        max(Counter(to_tuples(sliced_df.select("entity", SLICE_COL))).values()) <= 100
    )
    numbered_df = scan(sliced_df, timeline, place=running_sum(lit(1)))
    assert_rows_equal(
        numbered_df,
        [
            (*row, row_number)
            for history in group_by_entity(rows)
            for row_number, row in enumerate(history, 1)
        ],
    )


def test_slices_under_row_limit_are_not_split(spark):
    df = create_local_dataframe(spark, random_rows(seed=0), SCHEMA)
    sliced_df = split_skewed_slices(
        df, Timeline(["entity"], col("time"), slice_width=10), max_rows=100
    )
    assert sliced_df.select(SLICE_COL).distinct().count() == 12


@pytest.mark.parametrize(
    ("slice_width", "within"), [(1, 0), (1, 3), (20, 5), (10_000, 9)]
)
def test_last_value_respects_lookback_window(spark, slice_width, within):
    rows = random_rows(seed=within)
    timeline = Timeline(["entity"], col("time"), ["tie"], slice_width)
    expected = [
        (
            *row,
            [
                None,
                *non_null_values(
                    [
                        prior_row
                        for prior_row in history[:index]
                        if row[1] - prior_row[1] <= within
                    ]
                ),
            ][-1],
        )
        for history in group_by_entity(rows)
        for index, row in enumerate(history)
    ]
    assert_rows_equal(
        with_last_value_within(
            create_local_dataframe(spark, rows, SCHEMA),
            timeline,
            "found",
            col("value"),
            within,
        ),
        expected,
    )


def test_as_of_join_matches_latest_right_row_within_tolerance(spark):
    hour_micros = 3_600_000_000
    rng = random.Random(0)
    left_rows = [
        (rng.choice("abc"), rng.randrange(100) * hour_micros) for _ in range(300)
    ]
    right_rows = sorted(
        {(rng.choice("ab"), rng.randrange(100) * hour_micros) for _ in range(40)}
    )
    joined_df = join_as_of(
        create_local_dataframe(spark, left_rows, "entity string, asked bigint"),
        create_local_dataframe(spark, right_rows, "entity string, offered bigint"),
        ["entity"],
        col("asked"),
        col("offered"),
        within=4 * hour_micros,
    )
    expected = [
        (
            entity,
            left_time,
            max(
                (
                    t
                    for e, t in right_rows
                    if e == entity and left_time - 4 * hour_micros <= t <= left_time
                ),
                default=None,
            ),
        )
        for entity, left_time in left_rows
    ]
    assert_rows_equal(joined_df, expected)
