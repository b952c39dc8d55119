"""The labs table: results from labevents and chartevents, in standard units."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit, when

from wardloom.functions.comments import parse_comment_number, comment_parse_status
from wardloom.functions.numbers import format_double
from wardloom.functions.text import recode
from wardloom.operators.duplicates import keep_first
from wardloom.operators.reshape import fan_out
from wardloom.operators.spreading import repartition_by_keys
from wardloom.sources.events import read_routed_events
from wardloom.sources.reader import Sources
from wardloom.tables.schemas import LABS_SCHEMA, to_output
from wardloom.tables.tally import NOOP_METRICS, MetricsCollector

# Lab items have five-digit IDs; chart items have six-digit IDs.
IS_LABORATORY_ITEM = "itemid >= 10000 AND itemid <= 99999"
IS_CHART_ITEM = "itemid >= 100000 AND itemid <= 999999"

# (itemid, factor, target unit): converts ionized calcium from mmol/L and the two troponins from ng/mL.
UNIT_CONVERSIONS = (
    (50808, 4.0, "mg/dL"),
    (51624, 4.0, "mg/dL"),
    (51003, 1000.0, "ng/L"),
    (52642, 1000.0, "ng/L"),
)

# Columns that uniquely identify a result within a hospitalization.
RESULT_DEDUP_KEYS = (
    "lab_collect_dttm",
    "lab_result_dttm",
    "lab_category",
    "lab_value_numeric",
)

_EVENT_COLUMNS = ("hadm_id", "itemid", "charttime", "storetime")


def labs_table(sources: Sources, tally: MetricsCollector = NOOP_METRICS) -> DataFrame:
    """Build the labs table with one row per distinct result, preferring lab events over duplicate chart events."""
    labs_df = sources.vocabulary.sheet("labs").attach(
        get_distinct_lab_results(sources), "itemid", lab_name="source_name"
    )
    return to_output(
        tally.count(labs_df, results_without_number="lab_value_numeric IS NULL"),
        LABS_SCHEMA,
        sources.clock,
    )


def get_distinct_lab_results(sources: Sources) -> DataFrame:
    """Union and deduplicate lab and chart results, retaining the ``itemid`` and ``from_chart`` columns."""
    results_df = with_category_and_times(
        get_lab_event_results(sources).unionByName(_get_chart_event_results(sources)),
        sources,
    )
    return keep_first(
        repartition_by_keys(
            results_df.drop("charttime"), ["hadm_id", "lab_result_dttm"]
        ),
        ["hadm_id", *RESULT_DEDUP_KEYS],
        ["from_chart", "storetime", "itemid", "lab_value", "reference_unit"],
    )


def get_lab_event_results(sources: Sources) -> DataFrame:
    """Return mapped inpatient lab events, parsing missing numeric values from comments and converting units.

    ``lab_value`` holds the source text, or the formatted numeric value if a unit conversion was applied.
    """
    inpatient_df = sources["labevents"].filter(
        f"hadm_id IS NOT NULL AND {IS_LABORATORY_ITEM}"
    )
    conversion_factor = recode(
        "itemid", {item_id: factor for item_id, factor, _ in UNIT_CONVERSIONS}
    )
    target_unit = recode(
        "itemid", {item_id: unit for item_id, _, unit in UNIT_CONVERSIONS}
    )
    numeric_value = coalesce("valuenum", parse_comment_number("comments")) * coalesce(
        conversion_factor, lit(1)
    )
    raw_value = expr("if(valuenum IS NULL, comments, value)")
    return (
        sources.vocabulary.sheet("labs")
        .restrict(inpatient_df, "itemid")
        .withColumn("lab_value_numeric", numeric_value)
        .select(
            *_EVENT_COLUMNS,
            lit(False).alias("from_chart"),
            when(conversion_factor.isNull(), raw_value)
            .otherwise(format_double("lab_value_numeric"))
            .alias("lab_value"),
            "lab_value_numeric",
            coalesce(target_unit, "valueuom").alias("reference_unit"),
        )
    )


def _get_chart_event_results(sources: Sources) -> DataFrame:
    events_df = read_routed_events(
        sources, "chartevents", sources.vocabulary.sheet("labs")
    ).filter(IS_CHART_ITEM)
    return events_df.selectExpr(
        *_EVENT_COLUMNS,
        "true AS from_chart",
        "value AS lab_value",
        "valuenum AS lab_value_numeric",
        "valueuom AS reference_unit",
    )


def with_category_and_times(results_df: DataFrame, sources: Sources) -> DataFrame:
    """Add the lab category and UTC collection and result timestamps, dropping rows with a null result timestamp."""
    categorized_df = sources.vocabulary.sheet("labs").attach(
        results_df, "itemid", lab_category="category"
    )
    # Use a generator instead of a projection so Spark does not re-evaluate the conversions in every filter on them.
    utc_timestamps = [
        sources.clock.to_utc("charttime"),
        sources.clock.to_utc("storetime"),
    ]
    timestamped_df = fan_out(
        categorized_df, ["*"], ["lab_collect_dttm", "lab_result_dttm"], [utc_timestamps]
    )
    return timestamped_df.filter("lab_result_dttm IS NOT NULL")


def parse_lab_comments(labevents: DataFrame) -> DataFrame:
    """Return lab events with a null ``valuenum``, adding ``parsed_value`` and ``outcome`` from their comments."""
    return labevents.filter("valuenum IS NULL").withColumns(
        {
            "parsed_value": parse_comment_number("comments"),
            "outcome": comment_parse_status("comments"),
        }
    )


def lab_comment_values(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Return the parsed comment value and parse status for each lab event with no numeric value."""
    parsed_df = parse_lab_comments(Sources.of(spark, source)["labevents"])
    return parsed_df.select("labevent_id", "itemid", "parsed_value", "outcome")
