"""Tests for lookups, joins, deduplication, reshaping, diffing, fuzzy matching and validation rules."""

import random
from datetime import datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, spark_partition_id
from pyspark.sql.types import StructType

from tests.comparison import assert_rows_equal
from wardloom.operators import duplicates, rules
from wardloom.operators.compare import classify_changes, diff_rows
from wardloom.operators.conform import conform_to_schema
from wardloom.operators.joins import (
    full_outer_join,
    join_group_aggregates,
    require_unique,
)
from wardloom.operators.lookup import InlineLookup, JoinLookup, build_lookup
from wardloom.operators.reshape import unpivot_long, repeat_rows, pivot_wide
from wardloom.operators.similarity import find_best_matches
from wardloom.operators.small import collect_if_small, create_local_dataframe


@pytest.fixture
def pairs(spark):
    return lambda *rows, value="value string": create_local_dataframe(
        spark, rows, f"key string, {value}"
    )


@pytest.mark.parametrize(("inline_limit", "kind"), [(3, InlineLookup), (2, JoinLookup)])
def test_inline_and_join_lookups_return_same_results(spark, pairs, inline_limit, kind):
    lookup = build_lookup(
        pairs(("a", "Ä"), ('it\'s "b"\\\n', "B"), ("c", None)), "key", inline_limit
    )
    assert isinstance(lookup, kind)
    codes_df = create_local_dataframe(
        spark,
        [("a",), ("a",), ('it\'s "b"\\\n',), ("c",), ("A",), (None,)],
        "code string",
    )
    mapped_df = lookup.flag(
        lookup.attach(codes_df, "code", name="value"), "code", "listed"
    ).drop("code")
    assert_rows_equal(
        mapped_df,
        [
            ("Ä", True),
            ("Ä", True),
            ("B", True),
            (None, True),
            (None, False),
            (None, False),
        ],
    )
    assert lookup.restrict(codes_df, "code").count() == 4


def test_empty_lookup_matches_nothing(pairs):
    lookup = build_lookup(pairs(), "key")
    df = pairs(("a", "x"))
    assert lookup.restrict(df, "key").isEmpty()
    assert_rows_equal(lookup.attach(df, "key", name="value"), [("a", "x", None)])


def test_collect_if_small_returns_none_above_row_limit(spark):
    assert len(collect_if_small(spark.range(3), 3)) == 3
    assert collect_if_small(spark.range(4), 3) is None


def test_conform_to_schema_renames_casts_converts_to_utc_and_adds_missing_columns(
    spark,
):
    df = create_local_dataframe(
        spark,
        [(7, "n/a", datetime(2031, 1, 1), 1)],
        "id int, size string, t timestamp_ntz, extra int",
    )
    schema = StructType.fromDDL(
        "at timestamp, name string, size double, absent boolean"
    )
    conformed_df = conform_to_schema(df, schema, {"at": "t", "name": "id"})
    assert conformed_df.schema.simpleString() == schema.simpleString()
    assert_rows_equal(conformed_df, [(datetime(2031, 1, 1, 5), "7", None, None)])


def test_join_group_aggregates_is_null_safe(pairs):
    aggregates_df = pairs((None, 2), ("a", 1), value="size int")
    joined_df = join_group_aggregates(
        pairs((None, "x"), ("a", "y"), ("b", "z")), aggregates_df, ["key"], "left"
    )
    assert_rows_equal(joined_df, [(None, "x", 2), ("a", "y", 1), ("b", "z", None)])


def test_full_outer_join_indicator_is_unaffected_by_null_values(pairs):
    left_df = pairs(("a", None), ("a", "x"), ("b", None))
    right_df = pairs(("a", None), ("c", None), value="other int")
    expected = [
        ("a", None, "both"),
        ("a", "x", "both"),
        ("b", None, "left_only"),
        ("c", None, "right_only"),
    ]
    assert_rows_equal(
        full_outer_join(left_df, right_df, ["key"]).drop("other"), expected
    )


def test_require_unique_raises_on_duplicate_key(pairs):
    assert_rows_equal(
        require_unique(pairs(("a", "x"), ("b", None)), "key"), [("a", "x"), ("b", None)]
    )
    with pytest.raises(SparkRuntimeException, match="key a occurs 2 times"):
        require_unique(pairs(("a", "x"), ("a", "x")), "key").collect()


def test_keep_first_sorts_nulls_last_and_ignores_input_order(spark):
    rows = [
        ("a", None, "x"),
        ("a", 2, "z"),
        ("a", 2, "y"),
        (None, None, "p"),
        (None, 9, "q"),
        ("b", None, None),
    ]
    for input_rows in (rows, rows[::-1] * 3):
        deduped_df = duplicates.keep_first(
            create_local_dataframe(spark, input_rows, "key string, n int, text string"),
            ["key"],
            ["n"],
        )
        assert_rows_equal(
            deduped_df, [("a", 2, "y"), (None, 9, "q"), ("b", None, None)]
        )


def test_find_duplicate_rows_distinguishes_exact_duplicates_from_conflicts(pairs):
    rows = [
        ("copy", "x"),
        ("copy", "x"),
        ("clash", "80"),
        ("clash", "80.0"),
        ("gap", "x"),
        ("gap", None),
    ]
    duplicates_df = duplicates.find_duplicate_rows(
        pairs(*rows, (None, None), (None, None), ("alone", "x")), ["key"], "value"
    )
    assert_rows_equal(
        duplicates_df,
        [(*row, 2, row[0] != "copy") for row in rows] + [(None, None, 2, False)] * 2,
    )


def test_drop_duplicates_where_keeps_matching_rows_only_if_key_is_unique(pairs):
    df = pairs(
        ("alone", "?"),
        ("mixed", "?"),
        ("mixed", None),
        ("mixed", "x"),
        ("gone", "?"),
        ("gone", "?"),
    )
    deduped_df = duplicates.drop_duplicates_where(df, ["key"], col("value") == "?")
    assert_rows_equal(deduped_df, [("alone", "?"), ("mixed", None), ("mixed", "x")])


def test_deduplicates_only_pairs_within_tolerance(pairs):
    doses = {
        "close": [10, 9.5],
        "edge": [10, 9],
        "far": [10, 5],
        "zeros": [0, 0],
        "three": [10, 9.9, 9.8],
        "one": [3],
    }
    df = pairs(
        *[(key, float(dose)) for key, group in doses.items() for dose in group],
        value="dose double",
    )
    deduped_df = duplicates.deduplicate_close_pairs(
        df, ["key"], "dose", 0.1, order_by=["dose"]
    )
    expected = {**doses, "close": [9.5], "edge": [9]}
    assert_rows_equal(
        deduped_df,
        [(key, float(dose)) for key, group in expected.items() for dose in group],
    )


def test_unpivot_and_pivot_round_trip(spark):
    rows = [("a", 1.0, None), ("b", None, None)]
    wide_df = create_local_dataframe(spark, rows, "key string, x double, y double")
    assert_rows_equal(
        unpivot_long(wide_df, ["key"], ["x", "y"], "name", "value"), [("a", "x", 1.0)]
    )
    long_df = unpivot_long(
        wide_df, ["key"], ["x", "y"], "name", "value", keep_nulls=True
    )
    assert_rows_equal(
        pivot_wide(long_df, ["key"], "name", {name: (name, "value") for name in "xyz"}),
        [(*row, None) for row in rows],
    )


def test_repeat_rows_spreads_copies_across_partitions(pairs):
    repeated_df = repeat_rows(
        pairs(("one", 1), ("full batch", 10), (None, 395), value="n bigint"),
        col("n"),
        batch=10,
    )
    assert_rows_equal(
        repeated_df, [("one", 1)] + [("full batch", 10)] * 10 + [(None, 395)] * 395
    )
    assert (
        repeated_df.filter("key IS NULL")
        .select(spark_partition_id())
        .distinct()
        .count()
        > 2
    )


def test_diff_rows_compares_occurrence_counts(pairs):
    old_df = pairs(("a", None), ("a", None), ("b", "x"), (None, None))
    new_df = pairs(("a", None), ("b", "y"), (None, None))
    expected = [
        ("a", None, 2, 1, "removed"),
        ("b", "x", 1, 0, "removed"),
        ("b", "y", 0, 1, "added"),
    ]
    assert_rows_equal(diff_rows(old_df, new_df), expected)


def test_classifies_changes_by_key(pairs):
    old_df = pairs(("a", None), ("b", None))
    new_df = pairs(("a", None), ("b", "x"), ("c", None))
    expected = [
        ("a", None, "unchanged"),
        ("b", "x", "updated"),
        ("c", None, "inserted"),
    ]
    assert_rows_equal(classify_changes(old_df, new_df, "key"), expected)


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


@pytest.mark.parametrize("min_score", [40, 80, 100])
def test_similarity_join_matches_brute_force(spark, min_score):
    rng = random.Random(min_score)
    alphabet = "abcdeéÉ😀"
    terms = {"".join(rng.choices(alphabet, k=rng.randrange(2, 14))) for _ in range(40)}

    def add_typos(term: str) -> str:
        return "".join(
            rng.choice([char] * 16 + ["", rng.choice(alphabet), char + "x"])
            for char in term
        )

    def brute_force_match(text: str) -> tuple:
        def score(term: str) -> float:
            a, b = text.strip().lower(), term.lower()
            return (
                100.0
                if b in a
                else 100
                * (max(len(a), len(b)) - edit_distance(a, b))
                / max(len(a), len(b))
            )

        best_term = min(terms, key=lambda term: (-score(term), -len(term), term))
        return text, best_term, score(best_term)

    texts = {f" {add_typos(term)}" for term in sorted(terms) for _ in range(5)} | {""}
    matches_df = find_best_matches(
        create_local_dataframe(
            spark, [(text,) for text in [*texts, None]], "text string"
        ),
        "text",
        create_local_dataframe(spark, [(term,) for term in terms], "term string"),
        "term",
        min_score,
    )
    assert_rows_equal(
        matches_df,
        [match for match in map(brute_force_match, texts) if match[2] >= min_score],
    )


@pytest.fixture
def readings(spark):
    rows = [
        ("a", 0.5, 1.0),
        ("a", 2.0, 1.0),
        ("odd", None, None),
        ("odd", 1.0, None),
        (None, None, None),
    ]
    return create_local_dataframe(spark, rows, "kind string, low double, high double")


def test_validate_reports_failure_count_for_each_rule(readings, pairs):
    checks = [
        rules.not_null("kind"),
        rules.all_null("high"),
        rules.in_range("low", 0.5, 2),
        rules.in_set("kind", ["a"]),
        rules.in_set("kind", build_lookup(pairs(("odd", None)), "key", inline_limit=0)),
        rules.in_order("low", "high"),
        rules.has_payload(["low", "high"]),
        rules.set_equals("kind", ["a", "b", "c"]),
    ]
    failure_counts = [1, 2, 0, 2, 2, 1, 2, 3]
    expected = [
        (rule.subject, rule.name, 5, n, n == 0)
        for rule, n in zip(checks, failure_counts, strict=True)
    ]
    assert_rows_equal(rules.validate(readings, checks), expected)


def test_validate_reports_schema_mismatches_alongside_rule_failures(readings):
    schema = StructType.fromDDL("kind string, low string, absent int")
    checks = [rules.not_null("kind"), rules.not_null("absent"), rules.not_null("low")]
    expected = [
        ("kind", "not_null"),
        ("low", "column_type"),
        ("absent", "column_present"),
        ("high", "column_declared"),
    ]
    assert_rows_equal(
        rules.validate(readings, checks, schema)
        .filter("NOT passed")
        .select("column_name", "rule"),
        expected,
    )
    assert rules.validate(readings, checks, schema, allow_extra=True).count() == 3


def test_failure_cases_list_each_rule_violation(readings):
    failures_df = rules.get_failure_cases(
        readings,
        [rules.in_set("kind", ["a"]), rules.has_payload(["low", "high"])],
        ["low"],
    )
    in_set_failures = [(None, "kind", "in_set", "odd"), (1.0, "kind", "in_set", "odd")]
    assert_rows_equal(
        failures_df, in_set_failures + [(None, "*", "has_payload", None)] * 2
    )
