"""Continuous renal replacement therapy (CRRT): machine settings and fluid outputs, in long and wide format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, when

from wardloom.functions.numbers import is_numeric_string, parse_number
from wardloom.operators.duplicates import first_non_null
from wardloom.sources.events import read_routed_events
from wardloom.sources.reader import Sources
from wardloom.tables.schemas import (
    CRRT_EVENTS_SCHEMA,
    CRRT_NUMERIC_COLUMNS,
    CRRT_THERAPY_SCHEMA,
    to_output,
)
from wardloom.tables.tally import NOOP_METRICS, MetricsCollector


def crrt_events_table(
    sources: Sources, tally: MetricsCollector = NOOP_METRICS
) -> DataFrame:
    """Return all events for dialysis items mapped to a CRRT table, each with its target variable."""
    events = _read_crrt_events(sources).drop("storetime")
    observed_df = tally.count(events, events_without_variable="variable IS NULL")
    return to_output(
        observed_df, CRRT_EVENTS_SCHEMA, sources.clock, recorded_dttm="charttime"
    )


def crrt_therapy_table(
    sources: Sources, tally: MetricsCollector = NOOP_METRICS
) -> DataFrame:
    """Pivot method, flow and fluid removal events to one row per hospitalization and chart time.

    Unparseable values of numeric variables are dropped. Duplicates for a variable are resolved by lowest item id,
    then earliest store time, then smallest string value. Outliers are kept, and values are not forward-filled.
    """
    variable = col("variable")
    events = _read_crrt_events(sources).filter(
        variable.isin("method", *CRRT_NUMERIC_COLUMNS) & isnotnull("value")
    )
    flagged_df = events.drop("label", "valueuom").withColumn(
        "is_readable", (variable == "method") | is_numeric_string("value")
    )

    def get_first_value(name: str) -> Column:
        return first_non_null(
            when(variable == name, col("value")), ["itemid", "storetime"]
        )

    pivoted_df = (
        tally.count(flagged_df, values_not_numbers="NOT is_readable")
        .filter("is_readable")
        .groupBy("hadm_id", "charttime")
        .agg(
            get_first_value("method").alias("method"),
            *(
                parse_number(get_first_value(name)).alias(name)
                for name in CRRT_NUMERIC_COLUMNS
            ),
        )
    )
    return to_output(
        pivoted_df, CRRT_THERAPY_SCHEMA, sources.clock, recorded_dttm="charttime"
    )


def _read_crrt_events(sources: Sources) -> DataFrame:
    sheet = sources.vocabulary.sheet("dialysis")
    events = read_routed_events(sources, "chartevents", sheet, label="label")
    return (
        sheet.attach(events, "itemid", variable="category", target_tables="detail")
        .filter("contains(target_tables, 'crrt')")
        .select(
            "hadm_id",
            "charttime",
            "storetime",
            "itemid",
            "label",
            "variable",
            "value",
            "valueuom",
        )
    )
