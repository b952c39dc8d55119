"""DuckDB equivalents of the column functions, used by each package's ``sql`` module.

Those modules reimplement the jobs as plain single-node SQL over the source tables, using whole-group windows,
self-joins and exact aggregates. They serve as executable documentation and as the reference results in tests.
"""

import re


def in_skipped_hour(local_ts: str) -> str:
    """Build a predicate for the DST gap: the hour from 02:00 on the second Sunday of March."""
    return f"(month({local_ts}) = 3 AND day({local_ts}) BETWEEN 8 AND 14 AND isodow({local_ts}) = 7 AND hour({local_ts}) = 2)"


def in_repeated_hour(local_ts: str) -> str:
    """Build a predicate for the DST overlap: the hour from 01:00 on the first Sunday of November."""
    return f"(month({local_ts}) = 11 AND day({local_ts}) <= 7 AND isodow({local_ts}) = 7 AND hour({local_ts}) = 1)"


def clock_case(local_ts: str) -> str:
    return f"""CASE
        WHEN year({local_ts}) > 2037 THEN 'flat'
        WHEN {in_repeated_hour(local_ts)} THEN 'ambiguous'
        WHEN {in_skipped_hour(local_ts)} THEN 'skipped'
        WHEN {local_ts} IS NOT NULL THEN 'plain'
    END"""


def to_utc(local_ts: str) -> str:
    """Build SQL that converts US Eastern time to UTC, using the DST rules in effect since 2007."""

    def get_dst_transition(month: int, earliest_day: int) -> str:
        earliest_date = f"make_date(year({local_ts}), {month}, {earliest_day})"
        return f"({earliest_date} + CAST(7 - isodow({earliest_date}) AS INTEGER) + INTERVAL 2 HOUR)"

    return f"""CASE
        WHEN year({local_ts}) > 2037 THEN {local_ts} + INTERVAL 5 HOUR
        WHEN {in_repeated_hour(local_ts)} THEN NULL
        WHEN {in_skipped_hour(local_ts)} THEN CAST({local_ts} AS DATE) + INTERVAL 7 HOUR
        WHEN {local_ts} >= {get_dst_transition(3, 8)} AND {local_ts} < {get_dst_transition(11, 1)} THEN {local_ts} + INTERVAL 4 HOUR
        ELSE {local_ts} + INTERVAL 5 HOUR
    END"""


def resolving_repeated_hour(query: str) -> str:
    """Rewrite a query so that every :func:`to_utc` expression treats the DST overlap as daylight time."""
    return re.sub(r"WHEN \(month\(.*\) = 11 AND .* THEN NULL", "", query)


def parse_number(text: str) -> str:
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"CASE WHEN regexp_full_match(trim({text}, ' '), '{pattern}') THEN TRY_CAST({text} AS DOUBLE) END"


def round_to_tenths(number: str) -> str:
    return f"CAST(printf('%.1f', {number}) AS DOUBLE)"


def round_to_hundredths(number: str) -> str:
    return f"(round_even(({number}) * 100, 0) / 100)"


def hours_between(start_ts: str, end_ts: str) -> str:
    return f"((epoch_us({end_ts}) - epoch_us({start_ts})) / 3600e6)"
