"""Build the vitals table: deduplicated vital sign measurements in standard units."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    expr,
    inline,
    when,
)

from wardloom.functions.columns import sort_key, sql_in_list
from wardloom.functions.numbers import is_numeric_string, parse_number
from wardloom.functions.units import fahrenheit_to_celsius, pounds_to_kilograms
from wardloom.operators.duplicates import first_non_null
from wardloom.operators.spreading import repartition_by_keys
from wardloom.sources.reader import Sources
from wardloom.sources.vocabulary import Vocabulary
from wardloom.tables.schemas import VITALS_SCHEMA, to_output
from wardloom.tables.tally import NOOP_METRICS, MetricsCollector

# Items that need handling beyond the vitals mapping: unit conversion or merging into one temperature reading.
WEIGHT_LBS_ITEM = 226531
FAHRENHEIT_ITEM = 223761
CELSIUS_ITEM = 223762
TEMPERATURE_SITE_ITEM = 224642
TEMPERATURE_ITEMS = (FAHRENHEIT_ITEM, CELSIUS_ITEM, TEMPERATURE_SITE_ITEM)
TEMPERATURE_CATEGORY = "temp_c"

_IS_TEMPERATURE_ITEM = f"itemid IN {sql_in_list(TEMPERATURE_ITEMS)}"
_READING_KEY_COLUMNS = (
    "hadm_id",
    "charttime",
    "is_temperature",
    "vital_category",
    "number",
)


def vitals_table(sources: Sources, tally: MetricsCollector = NOOP_METRICS) -> DataFrame:
    """Build the vitals table with one row per hospitalization, chart time, vital sign and value.

    Duplicate readings from multiple devices take the item name of the earliest stored record. Distinct
    values at the same chart time are all retained, as are outliers. Temperature is the exception: each
    chart time has at most one reading, with its measurement site, and Celsius takes precedence over
    converted Fahrenheit.
    """
    entries_df = tally.count(
        _entries(sources),
        values_not_numbers="NOT is_temperature AND value IS NOT NULL AND number IS NULL",
    )
    readings_df = _aggregate_readings(entries_df).withColumn(
        "vital_value",
        coalesce("number", "celsius", fahrenheit_to_celsius("fahrenheit")),
    )
    readings_df = tally.count(
        readings_df, temperatures_not_numbers="has_degrees AND vital_value IS NULL"
    )
    vitals_df = (
        sources.vocabulary.sheet("vitals")
        .attach(
            readings_df.filter("NOT is_temperature OR vital_value IS NOT NULL"),
            "itemid",
            item_name="source_name",
        )
        .withColumn(
            "scale_name",
            expr(
                "if(celsius IS NULL, 'Temperature Fahrenheit', 'Temperature Celsius')"
            ),
        )
        .withColumn("vital_name", expr("if(is_temperature, scale_name, item_name)"))
    )
    return to_output(vitals_df, VITALS_SCHEMA, sources.clock, recorded_dttm="charttime")


def filter_vital_events(chartevents_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Filter chart events to the items that are routed to ``chartevents`` and relevant to the vitals table."""
    vitals_mapping = vocabulary.sheet("vitals")
    routed_df = vocabulary.items_of(
        "chartevents", vitals_mapping, TEMPERATURE_ITEMS
    ).restrict(chartevents_df, "itemid")
    if TEMPERATURE_CATEGORY not in vocabulary.focus.get(
        "vitals", [TEMPERATURE_CATEGORY]
    ):
        return vitals_mapping.restrict(routed_df, "itemid")
    return (
        vitals_mapping.flag(routed_df, "itemid", "is_mapped")
        .filter(f"is_mapped OR {_IS_TEMPERATURE_ITEM}")
        .drop("is_mapped")
    )


def get_contributing_events(sources: Sources) -> DataFrame:
    """Return the ``itemid`` of each event that supplies a value or measurement site to the vitals table.

    Applies the same deduplication and precedence rules as ``vitals_table``.
    """

    def earliest_entry(condition: str) -> Column:
        return F.min(when(expr(condition), sort_key("storetime", "itemid", "value")))

    component_items = {
        "celsius": CELSIUS_ITEM,
        "fahrenheit": FAHRENHEIT_ITEM,
        "site": TEMPERATURE_SITE_ITEM,
    }
    component_filters = {
        name: f"is_temperature AND itemid = {itemid} AND value IS NOT NULL"
        for name, itemid in component_items.items()
    }
    temperature_entry = coalesce(
        *(
            when(is_numeric_string(f"{scale}.value"), col(scale))
            for scale in ("celsius", "fahrenheit")
        )
    )
    contributing_entries = array_compact(
        array(
            "sign", temperature_entry, when(temperature_entry.isNotNull(), col("site"))
        )
    )
    # An event may contribute as both a non-temperature vital sign and a temperature component.
    # Both entries share a chart time, so distinct() returns the event only once.
    return (
        _entries(sources)
        .groupBy(*_READING_KEY_COLUMNS)
        .agg(
            *(
                earliest_entry(condition).alias(name)
                for name, condition in {
                    "sign": "NOT is_temperature",
                    **component_filters,
                }.items()
            )
        )
        .select("hadm_id", "charttime", inline(contributing_entries))
        .distinct()
        .select("itemid")
    )


def parse_vital_value() -> Column:
    """Parse a chart event's text value as a number, converting weights in pounds to kilograms."""
    numeric_value = parse_number("value")
    return when(
        col("itemid") == WEIGHT_LBS_ITEM, pounds_to_kilograms(numeric_value)
    ).otherwise(numeric_value)


def _entries(sources: Sources) -> DataFrame:
    """Classify each event as a non-temperature vital sign with a parsed ``number`` or as a temperature component.

    A temperature item that is mapped to a non-temperature category produces one row of each kind.
    """
    vitals_mapping = sources.vocabulary.sheet("vitals")
    chartevents_df = sources["chartevents"].select(
        "hadm_id", "charttime", "storetime", "itemid", "value"
    )
    repartitioned_df = repartition_by_keys(
        filter_vital_events(chartevents_df, sources.vocabulary),
        ["hadm_id", "charttime"],
    )
    events_df = vitals_mapping.flag(repartitioned_df, "itemid", "is_mapped")
    return (
        vitals_mapping.attach(events_df, "itemid", category="category")
        .selectExpr("*", "explode(array(false, true)) AS is_temperature")
        .filter(
            f"if(is_temperature, {_IS_TEMPERATURE_ITEM}, is_mapped AND NOT category <=> '{TEMPERATURE_CATEGORY}')"
        )
        .withColumn(
            "vital_category",
            expr(f"if(is_temperature, '{TEMPERATURE_CATEGORY}', category)"),
        )
        .withColumn("number", when(~col("is_temperature"), parse_vital_value()))
    )


def _aggregate_readings(entries_df: DataFrame) -> DataFrame:
    """Deduplicate vital signs and merge temperature components in a single aggregation.

    Temperature components have a null ``number``, so those of the same reading share a grouping key.
    """

    def earliest_raw_value(itemid: int) -> Column:
        return first_non_null(
            expr(f"if(is_temperature AND itemid = {itemid}, value, NULL)"),
            ["storetime"],
        )

    celsius = earliest_raw_value(CELSIUS_ITEM)
    fahrenheit = earliest_raw_value(FAHRENHEIT_ITEM)
    return entries_df.groupBy(*_READING_KEY_COLUMNS).agg(
        first_non_null("itemid", ["storetime"]).alias("itemid"),
        parse_number(celsius).alias("celsius"),
        parse_number(fahrenheit).alias("fahrenheit"),
        coalesce(celsius, fahrenheit).isNotNull().alias("has_degrees"),
        earliest_raw_value(TEMPERATURE_SITE_ITEM).alias("meas_site_name"),
    )
