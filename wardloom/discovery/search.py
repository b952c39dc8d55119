"""Keyword search over the item dictionary, with usage statistics for each match."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    contains,
    desc,
    desc_nulls_last,
    explode,
    expr,
    lower,
    row_number,
)

from wardloom.discovery.profiles import (
    INPUT_DESCRIPTORS,
    chart_statistics,
    datetime_statistics,
    flow_statistics,
    procedure_statistics,
    range_and_histogram,
)
from wardloom.functions.columns import constant_array, sql_in_list
from wardloom.functions.text import matches_keyword
from wardloom.operators.lookup import build_lookup
from wardloom.operators.small import collect_if_small, create_local_dataframe
from wardloom.scratch import checkpoint, new_scratch_path
from wardloom.sources.events import ITEM_COLUMNS, read_routed_events
from wardloom.sources.reader import Sources
from wardloom.sources.staging import write_csv

log = logging.getLogger(__name__)

PROFILED_TABLES = (
    "chartevents",
    "procedureevents",
    "datetimeevents",
    "inputevents",
    "ingredientevents",
)

# Capped because every label is tested against every keyword in a single expression.
MAX_KEYWORDS = 20_000

_STATISTIC_COLUMNS = (
    "min_value",
    "mean_value",
    "max_value",
    "value_histogram",
    "earliest",
    "latest",
    "median_rate",
    "median_amount",
)


def find_items(
    dictionary: DataFrame,
    keywords: Sequence[str],
    column: str = "label",
    case_sensitive: bool = False,
) -> DataFrame:
    """Return one dictionary row per keyword ``kw`` and ICU item whose ``column`` contains that keyword."""

    def contains_keyword(keyword: Column) -> Column:
        return (
            contains(column, keyword)
            if case_sensitive
            else contains(lower(column), lower(keyword))
        )

    matched_keywords = F.filter(
        constant_array(dict.fromkeys(keywords), "string"), contains_keyword
    )
    return dictionary.filter("linksto <> 'labevents'").select(
        explode(matched_keywords).alias("kw"), "itemid", *ITEM_COLUMNS
    )


def with_profiles(
    sources: Sources,
    matches: DataFrame,
    descriptor_cols: Sequence[str] = INPUT_DESCRIPTORS,
) -> DataFrame:
    """Add all profile columns to the matched items. Each event table is scanned once, filtered to those items.

    Items from unprofiled tables get a null count. ``descriptor_cols`` are the input columns that get a histogram.
    """
    item_lookup = build_lookup(matches.select("itemid").distinct(), "itemid")
    events = {
        table: read_routed_events(sources, table, item_lookup)
        for table in PROFILED_TABLES
    }
    flow_events = events["inputevents"].unionByName(
        events["ingredientevents"], allowMissingColumns=True
    )
    profiles = [
        chart_statistics(events["chartevents"], sources.dictionary),
        procedure_statistics(events["procedureevents"]),
        datetime_statistics(events["datetimeevents"]),
        flow_statistics(flow_events, descriptor_cols),
    ]
    statistics = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), profiles
    )
    event_count = expr(
        f"if(linksto IN {sql_in_list(PROFILED_TABLES)}, coalesce(event_count, 0), NULL)"
    )
    profiled_df = matches.join(statistics, "itemid", "left").withColumn(
        "event_count", event_count
    )
    return profiled_df.select(*matches.columns, *statistics.drop("itemid").columns)


def search_items(
    spark: SparkSession,
    source: str | Sources,
    keywords: Sequence[str] = ("dialysis", "pressure", "zzzz"),
    column: str = "label",
    case_sensitive: bool = False,
    full_profile: bool = False,
) -> DataFrame:
    """Find and profile the ICU items whose dictionary ``column`` contains each keyword, ranked by usage.

    ``full_profile`` adds the remaining dictionary columns, the rate and amount ranges, and the unit histograms.
    """
    sources = Sources.of(spark, source)
    matches = find_items(sources.dictionary, keywords, column, case_sensitive)
    profiled_df = with_profiles(
        sources, matches, INPUT_DESCRIPTORS if full_profile else ()
    )
    summary_cols = (
        "itemid",
        "label",
        "linksto",
        "param_type",
        "event_count",
        *_STATISTIC_COLUMNS,
    )
    return profiled_df.select(
        "kw",
        _rank_by_usage("kw"),
        *(profiled_df.columns[1:] if full_profile else summary_cols),
    )


def draft_medication_sheet(
    spark: SparkSession,
    source: str | Sources,
    more_keywords: Sequence[str] = ("fluid",),
    sheet_dir: str | None = None,
) -> DataFrame:
    """List the items whose label contains each drug category, with their current mapping and full profile.

    A category with no matches gets an empty row. The draft is also written as CSV to the new directory ``sheet_dir``.
    """
    sources = Sources.of(spark, source)
    categories = collect_if_small(
        sources.vocabulary.sheet_table("med_groups").select("source_name"), MAX_KEYWORDS
    )
    if categories is None:
        raise ValueError(
            f"The sheet med_groups has more than {MAX_KEYWORDS} categories; search for them in parts."
        )
    keywords = sorted({*(category for (category,) in categories), *more_keywords})
    matches = find_items(sources.dictionary, keywords)
    mapped_df = sources.vocabulary.sheet("medications").attach(
        matches, "itemid", mapped_category="category"
    )
    keywords_df = create_local_dataframe(spark, zip(keywords), "kw string")
    draft = checkpoint(
        keywords_df.join(with_profiles(sources, mapped_df), "kw", "left")
    )
    sheet_dir = sheet_dir or new_scratch_path(spark, "medication-sheet")
    # A sheet must be a single file. One partition is safe: it holds only dictionary rows, regardless of event volume.
    write_csv(
        draft.repartition(1).sortWithinPartitions("kw", desc("event_count"), "itemid"),
        sheet_dir,
    )
    log.info("Wrote the draft of the medication sheet to %s", sheet_dir)
    return draft


def search_lab_items(
    spark: SparkSession,
    source: str | Sources,
    pattern: str = "calcium|sodium|creatinine",
    case_sensitive: bool = False,
    blood_only: bool = True,
) -> DataFrame:
    """Find the lab tests in use whose label matches a regex, ranked by usage, with their value range and units."""
    sources = Sources.of(spark, source)
    lab_items = sources.dictionary.filter("linksto = 'labevents'")
    if blood_only:
        lab_items = lab_items.filter("fluid = 'Blood'")
    item_lookup = build_lookup(
        lab_items.filter(matches_keyword("label", pattern, case_sensitive, regex=True)),
        "itemid",
    )
    lab_results = item_lookup.restrict(sources["labevents"], "itemid")
    statistics = range_and_histogram(
        lab_results, "valuenum", "valueuom", "uom_instances"
    )
    return item_lookup.attach(statistics, "itemid", label="label").select(
        "itemid",
        "label",
        _rank_by_usage(),
        "event_count",
        "min_value",
        "mean_value",
        "max_value",
        "uom_instances",
    )


def _rank_by_usage(*partition_cols: str) -> Column:
    """Rank items by descending event count. The window holds only dictionary rows, regardless of event volume."""
    usage_window = Window.partitionBy(*partition_cols).orderBy(
        desc_nulls_last("event_count"), "itemid"
    )
    return row_number().over(usage_window).alias("place")
