"""Helpers for text spans, represented as arrays of ``(kind, start, end)`` with end-exclusive code point offsets.

All helpers use only built-in Spark expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    coalesce,
    concat_ws,
    floor,
    get,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from wardloom.functions.columns import let


def locate_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of ``pattern``, which must not match the empty string.

    Each match is a struct of ``value``, ``start``, ``end``, and the text ``before`` and ``after`` it up to the adjacent
    match. Spark does not report match offsets, so they are computed as prefix sums of the match and gap lengths.
    """

    def build_match_structs(matches: Column, gaps: Column) -> Column:
        lengths = transform(matches, lambda match, i: length(gaps[i]) + length(match))
        return transform(
            _prefix_sums(lengths, size(matches)),
            lambda end, i: struct(
                matches[i].alias("value"),
                (end - length(matches[i])).alias("start"),
                end.alias("end"),
                gaps[i].alias("before"),
                gaps[i + 1].alias("after"),
            ),
        )

    def with_offsets(matches: Column) -> Column:
        return when(
            size(matches) > 0,
            let(split(text, pattern), lambda gaps: build_match_structs(matches, gaps)),
        )

    return coalesce(
        let(regexp_extract_all(text, lit(pattern), 0), with_offsets), array()
    )


def sort_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Sort spans by start, then by the order of ``kinds`` (unlisted kinds last), then by end."""
    reversed_kinds = array(*map(lit, reversed(kinds)))
    with_sort_keys = transform(
        spans,
        lambda span: struct(
            span.start,
            -array_position(reversed_kinds, span.kind),
            span.end,
            span.alias("span"),
        ),
    )
    return sort_array(with_sort_keys)["span"]


def filter_by_kind(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda span: span.kind.isin(*kinds))


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end``."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def _prefix_sums(values: Column, count: Column) -> Column:
    """Compute inclusive prefix sums by stride doubling, since appending one sum at a time would take quadratic time."""

    def add_shifted(sums: Column, stride: Column) -> Column:
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - stride), lit(0)))

    strides = transform(
        sequence(lit(0), floor(log2(count))), lambda power: F.pow(2, power).cast("int")
    )
    return aggregate(strides, values.cast("array<int>"), add_shifted)
