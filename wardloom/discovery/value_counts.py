"""Counts of each item's text values and units, one row per distinct value, for curators to filter and map."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from wardloom.discovery.profiles import INPUT_DESCRIPTORS
from wardloom.operators.joins import join_group_aggregates
from wardloom.operators.lookup import build_lookup
from wardloom.operators.reshape import unpivot_long
from wardloom.operators.timeline import Timeline, running_sum, scan, split_skewed_slices
from wardloom.scratch import checkpoint
from wardloom.sources.reader import Sources

# Event table -> (item filter, columns whose values are counted).
_VALUE_COUNT_SPECS = {
    "chartevents": ("param_type IN ('Text', 'Checkbox')", ["value"]),
    "inputevents": ("true", INPUT_DESCRIPTORS),
    "labevents": ("true", ["valueuom"]),
}


def item_value_counts(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Return the count, share and frequency rank of each text value, unit and order category per item.

    Unlike a profile histogram, this never collects all of an item's values in one place, so it scales to free text.
    """
    sources = Sources.of(spark, source)

    def unpivot_text_values(table: str) -> DataFrame:
        item_filter, columns = _VALUE_COUNT_SPECS[table]
        item_lookup = build_lookup(
            sources.dictionary.filter(f"linksto = '{table}' AND {item_filter}").select(
                "itemid"
            ),
            "itemid",
        )
        return unpivot_long(
            item_lookup.restrict(sources[table], "itemid"),
            ["itemid"],
            columns,
            "column_name",
            "text",
        )

    group_keys = ["itemid", "column_name"]
    counts = checkpoint(
        reduce(DataFrame.union, map(unpivot_text_values, _VALUE_COUNT_SPECS))
        .filter("text <> ''")
        .groupBy(*group_keys, col("text").alias("value"))
        .agg(count("*").alias("value_count"))
    )
    frequency_order = Timeline(
        group_keys, -col("value_count"), ["value"], slice_width=1
    )
    ranked_df = scan(
        split_skewed_slices(counts, frequency_order),
        frequency_order,
        place=running_sum(lit(1)),
    )
    totals = (
        counts.groupBy(*group_keys)
        .agg(F.sum("value_count").alias("total"))
        .join(sources.dictionary.select("itemid", "linksto", "label"), "itemid")
    )
    return join_group_aggregates(ranked_df, totals, group_keys).selectExpr(
        "linksto AS source_table",
        "itemid",
        "label",
        "column_name",
        "value",
        "value_count",
        "value_count / total AS share",
        "place",
    )
