"""Validate a table against data quality rules in one pass, collecting all failures instead of failing fast."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from wardloom.functions.columns import all_of
from wardloom.operators.lookup import Lookup
from wardloom.operators.reshape import fan_out

ALL_COLUMNS = "*"


@dataclass(frozen=True)
class Rule:
    """A named validation rule and the ``columns`` it reads.

    ``failures`` is the aggregate that counts violations. A row-level rule also has the
    predicate ``row_fails``. ``prepare`` adds any helper columns that these expressions need.
    """

    name: str
    columns: Sequence[str]
    failures: Column
    row_fails: Column | None = None
    prepare: Callable[[DataFrame], DataFrame] | None = None

    @property
    def subject(self) -> str:
        return self.columns[0] if len(self.columns) == 1 else ALL_COLUMNS


def row_rule(
    name: str,
    columns: Sequence[str],
    failure_condition: Column,
    prepare: Callable | None = None,
) -> Rule:
    """Build a row-level rule that fails where ``failure_condition`` is true. A null result passes."""
    return Rule(name, columns, count_if(failure_condition), failure_condition, prepare)


def not_null(column: str) -> Rule:
    return row_rule("not_null", [column], isnull(column))


def all_null(column: str) -> Rule:
    return row_rule("all_null", [column], isnotnull(column))


def in_range(column: str, min_value: float, max_value: float) -> Rule:
    return row_rule("in_range", [column], ~col(column).between(min_value, max_value))


def in_set(column: str, allowed_values: Collection[str] | Lookup) -> Rule:
    """Require non-null values to be in the given collection, or among the keys of a lookup."""
    if not isinstance(allowed_values, Lookup):
        return row_rule("in_set", [column], ~col(column).isin(*allowed_values))
    flag_col = f"_{column}_is_listed"
    failure_condition = isnotnull(column) & ~col(flag_col)
    return row_rule(
        "in_set",
        [column],
        failure_condition,
        lambda df: allowed_values.flag(df, column, flag_col),
    )


def has_payload(columns: Sequence[str]) -> Rule:
    """Require at least one of the columns to be non-null."""
    return row_rule("has_payload", columns, all_of(map(isnull, columns)))


def in_order(earlier_col: str, later_col: str) -> Rule:
    """Require ``earlier_col <= later_col`` where both are non-null."""
    return row_rule(
        "in_order", [earlier_col, later_col], col(later_col) < col(earlier_col)
    )


def set_equals(column: str, expected: Collection[str]) -> Rule:
    """Require the set of non-null values to equal ``expected``. Each missing or unexpected value is one failure."""
    value = col(column)
    missing_flags = [
        (count_if(value == expected_value) == 0).cast("bigint")
        for expected_value in expected
    ]
    unexpected_count = count_distinct(when(~value.isin(*expected), value))
    return Rule("set_equals", [column], sum(missing_flags, unexpected_count))


def find_schema_violations(
    actual: StructType, expected: StructType, allow_extra: bool = False
) -> dict[str, str]:
    """Map each invalid column to the rule it violates: column_present, column_type or column_declared."""
    actual_types = {field.name: field.dataType for field in actual}
    violations = {
        field.name: "column_type" if field.name in actual_types else "column_present"
        for field in expected
        if actual_types.get(field.name) != field.dataType
    }
    extra_cols = (
        []
        if allow_extra
        else [name for name in actual_types if name not in expected.names]
    )
    return violations | dict.fromkeys(extra_cols, "column_declared")


def validate(
    df: DataFrame,
    rules: Sequence[Rule],
    schema: StructType | None = None,
    allow_extra: bool = False,
) -> DataFrame:
    """Return one result row per rule: ``column_name``, ``rule``, ``rows_checked``, ``failures`` and ``passed``.

    A column that does not match ``schema`` is reported as a failure, and the rules that read it are skipped.
    """
    schema_violations = (
        find_schema_violations(df.schema, schema, allow_extra) if schema else {}
    )
    rules = [
        rule for rule in rules if schema_violations.keys().isdisjoint(rule.columns)
    ]
    counts_df = _prepare_rule_inputs(df, rules).agg(
        count("*").alias("rows_checked"),
        *[rule.failures.alias(f"_rule_{i}") for i, rule in enumerate(rules)],
    )
    results = [
        [lit(column), lit(rule_name), lit(1).cast("bigint")]
        for column, rule_name in schema_violations.items()
    ]
    results += [
        [lit(rule.subject), lit(rule.name), f"_rule_{i}"]
        for i, rule in enumerate(rules)
    ]
    return fan_out(
        counts_df, ["rows_checked"], ["column_name", "rule", "failures"], results
    ).selectExpr(
        "column_name", "rule", "rows_checked", "failures", "failures = 0 AS passed"
    )


def get_failure_cases(
    df: DataFrame, rules: Sequence[Rule], keep_cols: Sequence[str]
) -> DataFrame:
    """Return one row per input row and violated rule, with the invalid value as a string in ``failure_case``."""
    rules = [rule for rule in rules if rule.row_fails is not None]

    def build_failure_case(rule: Rule) -> Column:
        value = lit(None) if rule.subject == ALL_COLUMNS else col(rule.subject)
        failure_struct = struct(
            lit(rule.subject).alias("column_name"),
            lit(rule.name).alias("rule"),
            value.cast("string").alias("failure_case"),
        )
        return when(rule.row_fails, failure_struct)

    return _prepare_rule_inputs(df, rules).select(
        *keep_cols, inline(array_compact(array(*map(build_failure_case, rules))))
    )


def _prepare_rule_inputs(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    for rule in rules:
        df = rule.prepare(df) if rule.prepare else df
    return df
