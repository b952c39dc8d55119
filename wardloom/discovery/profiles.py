"""Per-item statistics for each event table.

Events are aggregated first and then left-joined onto the dictionary, so unused items appear with a count of zero.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit, nullif, try_divide

from wardloom.operators.histograms import format_histogram
from wardloom.operators.quantiles import medians_from_counts
from wardloom.operators.reshape import fan_out
from wardloom.scratch import checkpoint
from wardloom.sources.reader import Sources

FLOW_MEASURES = ("rate", "amount")
INPUT_DESCRIPTORS = (
    "amountuom",
    "rateuom",
    "ordercategoryname",
    "secondaryordercategoryname",
    "ordercategorydescription",
)


def chart_statistics(events: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Compute the min, mean and max of each numeric item and the value histogram of each text or checkbox item."""
    typed_events = events.join(
        dictionary.select("itemid", "param_type"), "itemid"
    ).selectExpr(
        "itemid",
        "if(param_type = 'Numeric', valuenum, NULL) AS number",
        "if(param_type IN ('Text', 'Checkbox') AND value <> '', value, NULL) AS text",
    )
    return range_and_histogram(typed_events, "number", "text", "value_histogram")


def range_and_histogram(
    events: DataFrame, number: str, text: str, histogram_alias: str
) -> DataFrame:
    """Compute each item's event count, min, mean and max of ``number``, and histogram of ``text`` in one scan."""
    partial_aggregates = events.groupBy("itemid", text).agg(
        count("*").alias("events"),
        count(number).alias("numbers"),
        F.sum(number).alias("total"),
        F.min(number).alias("low"),
        F.max(number).alias("high"),
    )
    return partial_aggregates.groupBy("itemid").agg(
        F.sum("events").alias("event_count"),
        F.min("low").alias("min_value"),
        try_divide(F.sum("total"), F.sum("numbers")).alias("mean_value"),
        F.max("high").alias("max_value"),
        format_histogram(text, "events").alias(histogram_alias),
    )


def procedure_statistics(events: DataFrame) -> DataFrame:
    """Compute the min, mean and max value per item, without unit conversion."""
    return _aggregate_per_item(
        events,
        F.min("value").alias("min_value"),
        avg("value").alias("mean_value"),
        F.max("value").alias("max_value"),
    )


def datetime_statistics(events: DataFrame) -> DataFrame:
    """Compute the earliest and latest charted datetime value per item."""
    return _aggregate_per_item(
        events, F.min("value").alias("earliest"), F.max("value").alias("latest")
    )


def flow_statistics(
    events: DataFrame, descriptor_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the min, exact median and max of rate and amount per input or ingredient item.

    Each string column in ``descriptor_cols`` adds a histogram of its non-empty values as ``<column>_instances``.
    Events are scanned once into counts per item, column and value, and all statistics are derived from those counts.
    """
    null_number = lit(None).cast("double")
    null_text = lit(None).cast("string")
    unpivot_rows = [[lit(name), name, null_text] for name in FLOW_MEASURES]
    unpivot_rows += [
        [lit(name), null_number, nullif(name, lit(""))] for name in descriptor_cols
    ]
    unpivot_cols = ["origin", "number", "text"]
    counts = checkpoint(
        fan_out(events, ["itemid"], unpivot_cols, unpivot_rows)
        .groupBy("itemid", *unpivot_cols)
        .count()
    )
    medians = medians_from_counts(
        counts.filter("number IS NOT NULL"), ["itemid", "origin"], "number"
    )
    statistics = [
        expr(
            f"{aggregate} FILTER (WHERE origin = '{measure}') AS {statistic}_{measure}"
        )
        for measure in FLOW_MEASURES
        for statistic, aggregate in {
            "min": "min(number)",
            "median": "max(median)",
            "max": "max(number)",
        }.items()
    ]
    histograms = [
        format_histogram(f"if(origin = '{name}', text, NULL)", "count").alias(
            f"{name}_instances"
        )
        for name in descriptor_cols
    ]
    event_count = expr(
        f"sum(count) FILTER (WHERE origin = '{FLOW_MEASURES[0]}') AS event_count"
    )
    counts_and_medians = counts.unionByName(medians, allowMissingColumns=True)
    return counts_and_medians.groupBy("itemid").agg(
        event_count, *statistics, *histograms
    )


def profile_chart_items(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Profile each chart item: event count plus numeric range or value histogram, depending on its type."""
    sources = Sources.of(spark, source)
    items = _items(
        sources,
        "chartevents",
        "label",
        "abbreviation",
        "category",
        "unitname",
        "param_type",
    )
    return _join_statistics(items, chart_statistics(sources["chartevents"], items))


def profile_procedure_items(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Profile each procedure item: event count and value range."""
    sources = Sources.of(spark, source)
    items = _items(sources, "procedureevents", "label", "category")
    return _join_statistics(items, procedure_statistics(sources["procedureevents"]))


def profile_datetime_items(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Profile each datetime item: event count and earliest and latest value."""
    sources = Sources.of(spark, source)
    items = _items(sources, "datetimeevents", "label", "category")
    return _join_statistics(items, datetime_statistics(sources["datetimeevents"]))


def profile_input_items(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Profile each drug and fluid: rate and amount statistics, plus histograms of units and order categories."""
    sources = Sources.of(spark, source)
    items = _items(sources, "inputevents", "label")
    return _join_statistics(
        items, flow_statistics(sources["inputevents"], INPUT_DESCRIPTORS)
    )


def profile_ingredient_items(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Profile each ingredient: min, exact median and max of rate and amount."""
    sources = Sources.of(spark, source)
    items = _items(sources, "ingredientevents", "label", "unitname")
    return _join_statistics(items, flow_statistics(sources["ingredientevents"]))


def _aggregate_per_item(events: DataFrame, *statistics: Column) -> DataFrame:
    return events.groupBy("itemid").agg(count("*").alias("event_count"), *statistics)


def _items(sources: Sources, event_table: str, *columns: str) -> DataFrame:
    return sources.dictionary.filter(col("linksto") == event_table).select(
        "itemid", *columns
    )


def _join_statistics(items: DataFrame, statistics: DataFrame) -> DataFrame:
    return items.join(statistics, "itemid", "left").fillna({"event_count": 0})
