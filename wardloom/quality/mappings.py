"""Audits that help curators find gaps and inconsistencies in the mapping sheets."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, min_by

from wardloom.functions.columns import sort_key, sql_in_list
from wardloom.operators.joins import join_group_aggregates
from wardloom.operators.reshape import fan_out
from wardloom.scratch import checkpoint
from wardloom.sources.catalog import MAPPING_TABLE
from wardloom.sources.reader import Sources
from wardloom.sources.vocabulary import filter_accepted_mappings
from wardloom.tables.adt import adt_table
from wardloom.tables.hospitalization import hospitalization_table
from wardloom.tables.labs import IS_LABORATORY_ITEM
from wardloom.tables.patient import patient_table
from wardloom.tables.position import position_table
from wardloom.tables.respiratory import (
    DEVICE_ITEM,
    MODE_ITEMS,
    NO_DEVICE,
    respiratory_support_table,
)


def unmapped_source_values(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Count rows per source value missing from its mapping sheet, using the same lookup keys as the builds."""
    sources = Sources.of(spark, source)
    is_device = f"itemid = {DEVICE_ITEM}"
    care_units = sources["transfers"].selectExpr(
        "'care_units' AS sheet", "careunit AS source_value"
    )
    admission_values = sources["admissions"].selectExpr(
        "stack(2, 'discharge', discharge_location, 'race', race)"
    )
    chart_values = (
        sources["chartevents"]
        .filter(
            f"itemid IN {sql_in_list([DEVICE_ITEM, *MODE_ITEMS])} AND value <> '{NO_DEVICE}'"
        )
        .selectExpr(
            f"if({is_device}, 'devices', 'modes')",
            f"if({is_device}, trim(value), value)",
        )
    )
    source_values = (
        care_units.union(admission_values)
        .union(chart_values)
        .filter("source_value IS NOT NULL")
    )
    counts = source_values.groupBy("sheet", "source_value").agg(
        count("*").alias("row_count")
    )
    mapped_values = filter_accepted_mappings(sources[MAPPING_TABLE]).selectExpr(
        "sheet", "lookup_key AS source_value"
    )
    return counts.join(mapped_values, ["sheet", "source_value"], "left_anti")


def name_category_pairs(table: DataFrame, *fields: str) -> DataFrame:
    """Unpivot each ``<field>_name`` and ``<field>_category`` column pair to long format."""
    projections = [
        [lit(field), f"{field}_name", f"{field}_category"] for field in fields
    ]
    return fan_out(table, [], ["field", "source_name", "category"], projections)


def name_category_coverage(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Count each pair of source name and controlled category in the output tables, including nulls."""
    sources = Sources.of(spark, source)
    tables = [
        name_category_pairs(patient_table(sources), "race"),
        name_category_pairs(hospitalization_table(sources), "discharge"),
        name_category_pairs(adt_table(sources), "location"),
        name_category_pairs(position_table(sources), "position"),
        name_category_pairs(respiratory_support_table(sources), "device", "mode"),
    ]
    pairs = reduce(DataFrame.unionByName, tables)
    counts = checkpoint(
        pairs.groupBy(*pairs.columns).agg(count("*").alias("row_count"))
    )
    totals = counts.groupBy("field").agg(F.sum("row_count").alias("table_rows"))
    return join_group_aggregates(counts, totals, ["field"]).selectExpr(
        *counts.columns, "row_count / table_rows AS share"
    )


def lab_unit_audit(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Compare each mapped lab test's most frequently recorded unit with its target unit."""
    sources = Sources.of(spark, source)
    unit_stats = (
        sources["labevents"]
        .filter(f"{IS_LABORATORY_ITEM} AND valueuom <> ''")
        .groupBy("itemid", "valueuom")
        .count()
        .groupBy("itemid")
        .agg(
            count("*").alias("unit_count"),
            min_by("valueuom", sort_key(-col("count"), "valueuom")).alias(
                "dominant_unit"
            ),
            expr("max(count) / sum(count) AS dominant_share"),
        )
    )
    lab_mappings = sources.vocabulary.sheet_table("labs").filter(IS_LABORATORY_ITEM)
    return lab_mappings.join(unit_stats, "itemid", "left").selectExpr(
        "itemid",
        "category AS lab_category",
        "detail AS target_unit",
        "decision = 'TO MAP, CONVERT UOM' AS marked_for_conversion",
        "coalesce(unit_count, 0) AS unit_count",
        "dominant_unit",
        "dominant_share",
        "dominant_unit <> detail AS differs",
    )
