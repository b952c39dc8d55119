"""Completeness checks for orphaned foreign keys, null values and unparseable numeric strings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    isnull,
    lit,
    row_number,
)

from wardloom.functions.columns import all_of
from wardloom.functions.numbers import is_numeric_string
from wardloom.operators.reshape import fan_out, unpivot_long
from wardloom.operators.small import create_local_dataframe
from wardloom.sources.events import read_routed_events
from wardloom.sources.reader import Sources
from wardloom.tables.labs import parse_lab_comments
from wardloom.tables.respiratory import respiratory_support_table
from wardloom.tables.schemas import (
    RESPIRATORY_SETTING_COLUMNS,
    RESPIRATORY_TEXT_COLUMNS,
)
from wardloom.tables.vitals import TEMPERATURE_SITE_ITEM

# The parent table of each key column, and the foreign keys of each child table.
PARENT_TABLES = {
    "subject_id": "patients",
    "hadm_id": "admissions",
    "stay_id": "icustays",
    "itemid": "d_items",
}
FOREIGN_KEYS = {
    "admissions": ("subject_id",),
    "transfers": ("hadm_id",),
    "icustays": ("hadm_id",),
    "chartevents": ("hadm_id", "stay_id", "itemid"),
    "labevents": ("hadm_id", "itemid"),
    "procedureevents": ("hadm_id", "stay_id", "itemid"),
    "inputevents": ("hadm_id", "stay_id", "itemid"),
}

# Placeholder for values redacted during de-identification.
DEID_MASK = "___"


def source_reference_audit(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Count null and orphaned foreign keys per table and column. Builds drop these rows or leave them incomplete.

    Each table is scanned once and pre-aggregated by key so that hot keys do not skew the join.
    """
    sources = Sources.of(spark, source)
    group_keys = ["child_table", "column_name"]

    def select_foreign_keys(table: str) -> DataFrame:
        ids = unpivot_long(
            sources[table],
            [],
            FOREIGN_KEYS[table],
            "column_name",
            "id",
            keep_nulls=True,
        )
        return ids.selectExpr(
            f"'{table}' AS child_table", "column_name", "id", "1L AS uses"
        )

    def select_parent_keys(column: str) -> DataFrame:
        parent = (
            sources.dictionary if column == "itemid" else sources[PARENT_TABLES[column]]
        )
        return parent.selectExpr(
            f"'{column}' AS column_name", f"{column} AS id", "true AS has_parent"
        )

    empty_table_placeholders = create_local_dataframe(
        spark,
        [
            (table, column, None, 0)
            for table, columns in FOREIGN_KEYS.items()
            for column in columns
        ],
        "child_table string, column_name string, id bigint, uses bigint",
    )
    child_ids = reduce(
        DataFrame.unionByName,
        map(select_foreign_keys, FOREIGN_KEYS),
        empty_table_placeholders,
    )
    parent_ids = reduce(DataFrame.unionByName, map(select_parent_keys, PARENT_TABLES))
    is_orphan = "id IS NOT NULL AND has_parent IS NULL"
    return (
        child_ids.groupBy(*group_keys, "id")
        .agg(F.sum("uses").alias("uses"))
        .join(parent_ids, ["column_name", "id"], "left")
        .groupBy(*group_keys)
        .agg(
            expr("sum(uses) AS row_count"),
            expr("sum(if(id IS NULL, uses, 0)) AS null_rows"),
            expr(f"sum(if({is_orphan}, uses, 0)) AS orphan_rows"),
            expr(f"count_if({is_orphan}) AS orphan_ids"),
        )
    )


def lab_missing_value_rates(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Compute per-item rates of null lab numbers, text and result times, and of masked or non-numeric text."""
    sources = Sources.of(spark, source)
    conditions = {
        "null_number_rate": isnull("valuenum"),
        "null_text_rate": isnull("value"),
        "masked_rate": col("value") == DEID_MASK,
        "non_numeric_rate": isnull("value") | ~is_numeric_string("value"),
        "null_result_time_rate": isnull("storetime"),
    }
    rates = [
        (count_if(condition) / count("*")).alias(name)
        for name, condition in conditions.items()
    ]
    item_rates = (
        sources["labevents"]
        .groupBy("itemid")
        .agg(count("*").alias("row_count"), *rates)
    )
    labels = sources.dictionary.select("itemid", "label")
    return item_rates.join(labels, "itemid", "left").select(
        "itemid", "label", "row_count", *conditions
    )


def null_rates(
    df: DataFrame, keys: Sequence[str], null_checks: Mapping[str, Column]
) -> DataFrame:
    """Compute the row count, null count and null rate per key and named check, aggregating before unpivoting."""
    counts = df.groupBy(*keys).agg(
        count("*").alias("row_count"),
        *[count_if(check).alias(f"_{name}") for name, check in null_checks.items()],
    )
    projections = [[lit(name), "row_count", f"_{name}"] for name in null_checks]
    unpivoted = fan_out(
        counts, keys, ["column_name", "row_count", "null_count"], projections
    )
    return unpivoted.selectExpr("*", "null_count / row_count AS null_rate")


def respiratory_null_rates(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Compute each respiratory column's null rate, and the rate of all-null settings, per device category."""
    null_checks = {
        name: isnull(name)
        for name in (*RESPIRATORY_TEXT_COLUMNS, *RESPIRATORY_SETTING_COLUMNS)
    }
    null_checks["all_settings"] = all_of(
        null_checks[name] for name in RESPIRATORY_SETTING_COLUMNS
    )
    return null_rates(
        respiratory_support_table(Sources.of(spark, source)),
        ["device_category"],
        null_checks,
    )


def unreadable_chart_numbers(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Count the charted vital sign and respiratory setting values that cannot be parsed as numbers."""
    sources = Sources.of(spark, source).only(respiratory=RESPIRATORY_SETTING_COLUMNS)

    def count_non_numeric_values(sheet_name: str) -> DataFrame:
        sheet = sources.vocabulary.sheet(sheet_name)
        counts = (
            read_routed_events(sources, "chartevents", sheet)
            .filter(
                ~is_numeric_string("value") & (col("itemid") != TEMPERATURE_SITE_ITEM)
            )
            .groupBy("itemid", "value")
            .agg(count("*").alias("row_count"))
        )
        categorized = sheet.attach(counts, "itemid", category="category")
        return categorized.select(
            lit(sheet_name).alias("sheet"), "category", *counts.columns
        )

    return count_non_numeric_values("vitals").unionByName(
        count_non_numeric_values("respiratory")
    )


def top_unparsed_lab_comments(
    spark: SparkSession, source: str | Sources, limit: int = 40
) -> DataFrame:
    """Return the most frequent lab comments that yield no numeric value, to help prioritize new parsing rules."""
    frequency_order = [desc("row_count"), asc("comments")]
    top_comments = (
        parse_lab_comments(Sources.of(spark, source)["labevents"])
        .filter("comments IS NOT NULL AND parsed_value IS NULL")
        .groupBy("comments")
        .agg(
            count("*").alias("row_count"), count_distinct("itemid").alias("item_count")
        )
        .orderBy(*frequency_order)
        .limit(limit)
    )
    return top_comments.select(
        row_number().over(Window.orderBy(*frequency_order)).alias("place"), "*"
    )
