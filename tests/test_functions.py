import random
from datetime import date, datetime

import pandas as pd
import pytest
from pyspark.sql.functions import expr, lit

from tests.comparison import to_tuples
from wardloom.functions import clock, comments, numbers, text, units
from wardloom.functions.clock import US_EASTERN, LocalClock
from wardloom.functions.columns import sql_literal
from wardloom.operators.small import create_local_dataframe


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates an expression on a list of values, exposed as column ``x``."""

    def evaluate_expression(expression, values, data_type):
        df = create_local_dataframe(
            spark, [(value,) for value in values], f"x {data_type}"
        )
        return [result for (result,) in to_tuples(df.select(expression))]

    return evaluate_expression


@pytest.fixture
def check(evaluate):
    """Return a helper that asserts an expression maps each key of ``cases`` to its value."""

    def assert_cases(expression, data_type, cases):
        assert (
            dict(zip(cases, evaluate(expression, cases, data_type), strict=True))
            == cases
        )

    return assert_cases


def test_eastern_to_utc_around_dst_transitions(check):
    cases = {
        "2024-01-15 12:00": ("2024-01-15 17:00", "plain"),
        "2024-07-01 12:00:00.000001": ("2024-07-01 16:00:00.000001", "plain"),
        "2024-03-10 01:59:59.999999": ("2024-03-10 06:59:59.999999", "plain"),
        "2024-03-10 02:00": ("2024-03-10 07:00", "skipped"),
        "2024-03-10 02:59:59.5": ("2024-03-10 07:00", "skipped"),
        "2024-11-03 00:59:59": ("2024-11-03 04:59:59", "plain"),
        "2024-11-03 01:00": (None, "ambiguous"),
        "2024-11-03 01:59:59.999999": (None, "ambiguous"),
        "2024-11-03 02:00": ("2024-11-03 07:00", "plain"),
        "2037-07-01 12:00": ("2037-07-01 16:00", "plain"),
        "2038-07-01 12:00": ("2038-07-01 17:00", "flat"),
        "2038-11-07 01:30": ("2038-11-07 06:30", "flat"),
        "2150-07-01 12:00": ("2150-07-01 17:00", "flat"),
        None: (None, None),
    }

    def parse(timestamp):
        return timestamp and datetime.fromisoformat(timestamp)

    check(
        US_EASTERN.to_utc("x"),
        "timestamp_ntz",
        {parse(local): parse(utc) for local, (utc, _) in cases.items()},
    )
    check(
        US_EASTERN.conversion_case("x"),
        "timestamp_ntz",
        {parse(local): case for local, (_, case) in cases.items()},
    )


@pytest.mark.parametrize(
    "zone",
    ["America/New_York", "Europe/Berlin", "Australia/Adelaide", "America/Santiago"],
)
def test_to_utc_matches_pandas_over_full_year(evaluate, zone):
    local_times = pd.date_range("2023-01-01", "2024-01-01", freq="25min")
    expected = local_times.tz_localize(
        zone, ambiguous="NaT", nonexistent="shift_forward"
    ).tz_convert(None)
    actual = evaluate(
        LocalClock(zone).to_utc("x"), local_times.to_pydatetime(), "timestamp_ntz"
    )
    assert actual == [
        None if timestamp is pd.NaT else timestamp for timestamp in expected
    ]


def test_wall_clock_arithmetic_ignores_session_time_zone_dst_gap(check):
    time_in_dst_gap = datetime(2031, 3, 9, 2, 30, 0, 7)
    check(
        clock.local_hour("x"),
        "timestamp_ntz",
        {time_in_dst_gap: datetime(2031, 3, 9, 2), None: None},
    )
    check(
        clock.wall_micros("x") % clock.DAY,
        "timestamp_ntz",
        {time_in_dst_gap: 150 * clock.MINUTE + 7},
    )


def test_timestamps_are_truncated_in_utc(check):
    timestamp = datetime(2031, 1, 1, 0, 45)
    check(clock.utc_hour("x"), "timestamp", {timestamp: datetime(2031, 1, 1)})
    check(
        clock.utc_date("x"),
        "timestamp",
        {timestamp: date(2031, 1, 1), datetime(1969, 12, 31, 1): date(1969, 12, 31)},
    )


def test_parse_number_accepts_only_decimal_literals(check):
    valid = {"80": 80.0, " +80. ": 80.0, "-.5": -0.5, "1e3": 1000.0, "2.5E-1": 0.25}
    invalid = [
        "",
        " ",
        ".",
        "12,5",
        ">200",
        "NaN",
        "Infinity",
        "12d",
        "0x10",
        "8 0",
        "80\n",
        "\t80",
        "٨٠",
        "1e",
        None,
    ]
    check(numbers.parse_number("x"), "string", valid | dict.fromkeys(invalid))


def test_unit_conversions_match_python_rounding(evaluate):
    readings = [hundredths / 100 for hundredths in range(-500, 12_000)] + [
        98_650.0,
        1e12,
    ]
    celsius = evaluate(units.fahrenheit_to_celsius("x"), readings, "double")
    assert celsius == [round((degrees - 32) * 5 / 9, 1) for degrees in readings]
    kilograms = evaluate(units.pounds_to_kilograms("x"), readings, "double")
    assert kilograms == [round(pounds / 2.205, 1) for pounds in readings]


def test_format_double_matches_python_repr(evaluate):
    rng = random.Random(0)
    values = [
        round(rng.uniform(-99, 99), rng.randrange(5)) * 10.0 ** rng.randrange(-9, 14)
        for _ in range(20_000)
    ]
    values += [0.0, 5.0, 0.001, 0.0001, 1e7, 1e16, 2.5e17, 0.1 + 0.2]
    assert evaluate(numbers.format_double("x"), [*values, None], "double") == [
        *map(repr, values),
        None,
    ]


def test_normalize_fio2_accepts_fractions_and_percentages(check):
    cases = {
        0.2: None,
        0.21: 0.21,
        1.0: 1.0,
        1.5: None,
        20.0: 0.2,
        100.0: 1.0,
        101.0: None,
        None: None,
    }
    check(units.normalize_fio2("x"), "double", cases)


def test_minutes_to_hours_leaves_other_units_unchanged(check):
    check(
        units.minutes_to_hours(lit(7.5), "x"),
        "string",
        {"min": 0.12, "day": 7.5, None: 7.5},
    )


def test_parses_numeric_results_from_lab_comments(check):
    # Synthetic comments that mimic the style of real lab comments.
    cases = {
        "ABOVE 450.  USUAL RANGE 1.5-3.5.": (450.0, "parsed"),
        "<0.02.  VALUES OVER 0.3 NEED A CALL.": (0.02, "parsed"),
        "<7.": (7.0, "parsed"),
        "-3.5": (3.5, "parsed"),
        "1,200": (1.0, "parsed"),
        ".5": (5.0, "parsed"),
        "Not Done, count <=0.4.": (None, "suppressed"),
        "UNABLE TO RUN 2 TUBES": (None, "suppressed"),
        "not done, unable to time.\nPTT > 140": (140.0, "parsed"),
        "PTT not done at 9": (None, "suppressed"),
        "see note ٣": (None, "no_number"),
        "": (None, "no_number"),
        None: (None, "no_comment"),
        "filler " * 5000 + "12": (12.0, "parsed"),
    }
    check(
        comments.parse_comment_number("x"),
        "string",
        {comment: number for comment, (number, _) in cases.items()},
    )
    check(
        comments.comment_parse_status("x"),
        "string",
        {comment: status for comment, (_, status) in cases.items()},
    )


def test_recoding_and_null_safe_comparison(check):
    check(
        text.recode("x", {"M": "Male"}),
        "string",
        {"M": "Male", "m": None, "M ": None, None: None},
    )
    word_codes = {"Tense": 1, "Very": 2}
    check(
        text.recode_by_word("x", word_codes),
        "string",
        {"Very Tense": 1, "Very rigid": 2, "tense": None, None: None},
    )
    check(
        text.is_distinct_from("x", "a"), "string", {"a": False, "b": True, None: True}
    )


def test_keywords_match_literally_unless_regex_is_enabled(check):
    check(
        text.matches_keyword("x", "5%."),
        "string",
        {"Fluid 5%.": True, "Fluid 5%x": False, "5 and.": False},
    )
    check(text.matches_keyword("x", "É"), "string", {"thé": True})
    check(
        text.matches_keyword("x", "Ca", case_sensitive=True),
        "string",
        {"Calcium": True, "calcium": False},
    )
    check(
        text.matches_keyword("x", "^ca|É$", regex=True),
        "string",
        {"CA": True, "thé": True, "orca": False},
    )


@pytest.mark.parametrize("value", ["plain", "it's", "back\\slash'", 7])
def test_sql_literals_round_trip(evaluate, value):
    assert evaluate(expr(sql_literal(value)), [0], "int") == [value]
