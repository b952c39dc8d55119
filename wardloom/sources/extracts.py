"""The initial steps of every build, exposed as standalone jobs for inspection and reuse."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import floor, lit

from wardloom.functions.clock import SECOND, micros_between, wall_micros
from wardloom.functions.columns import any_of
from wardloom.functions.text import matches_keyword
from wardloom.operators.lookup import build_lookup
from wardloom.operators.timeline import (
    Timeline,
    running_max,
    running_sum,
    scan,
    split_skewed_slices,
)
from wardloom.sources.catalog import MAPPING_TABLE
from wardloom.sources.events import read_full_events, read_lab_events, read_point_events
from wardloom.sources.reader import Sources
from wardloom.sources.vocabulary import get_effective_mappings


def mapping_lookups(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Return the effective mappings used by every build, one row per sheet and key."""
    return get_effective_mappings(Sources.of(spark, source)[MAPPING_TABLE]).drop(
        "itemid"
    )


def local_time_to_utc(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Convert lab collection and result times to UTC, and report the DST case of each collection time."""
    sources = Sources.of(spark, source)
    return sources["labevents"].select(
        "labevent_id",
        sources.clock.to_utc("charttime").alias("collect_dttm"),
        sources.clock.to_utc("storetime").alias("result_dttm"),
        sources.clock.conversion_case("charttime").alias("collect_case"),
    )


def extract_item_events(
    spark: SparkSession, source: str | Sources, keyword: str = "dialysis"
) -> DataFrame:
    """Extract chart and procedure events into a common schema for items whose label contains ``keyword``."""
    sources = Sources.of(spark, source)
    matched_items_df = sources.dictionary.filter(
        matches_keyword("label", keyword)
    ).select("itemid")
    return read_point_events(
        sources, build_lookup(matched_items_df, "itemid"), label="label"
    ).drop("storetime")


def extract_full_item_events(
    spark: SparkSession,
    source: str | Sources,
    keywords: Sequence[str] = ("velaphrine", "dialysis"),
    item_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Extract full events from all ICU event tables for ``item_ids``, or for items whose label matches a keyword."""
    sources = Sources.of(spark, source)
    matched_items_df = sources.dictionary.filter(
        any_of(matches_keyword("label", keyword) for keyword in keywords)
    )
    return read_full_events(sources, matched_items_df if item_ids is None else item_ids)


def extract_lab_events(
    spark: SparkSession,
    source: str | Sources,
    keywords: Sequence[str] = ("calcium", "sodium", "creatinine"),
    items: Sequence[int] | DataFrame | None = None,
) -> DataFrame:
    """Extract raw inpatient results for lab tests whose label matches a keyword, mapped or not, for curator review.

    Pass ``items`` (item IDs or a search result) to select the tests explicitly instead.
    """
    sources = Sources.of(spark, source)
    lab_items_df = sources.dictionary.filter("linksto = 'labevents'")
    matched_items_df = lab_items_df.filter(
        any_of(matches_keyword("label", keyword) for keyword in keywords)
    )
    return read_lab_events(sources, matched_items_df if items is None else items)


def with_event_sequence(events_df: DataFrame) -> DataFrame:
    """Number chart events chronologically per hospitalization and add the seconds since the previous event."""
    timeline = Timeline(
        ["hadm_id"], wall_micros("charttime"), ["storetime", "itemid", "value"]
    )
    sequenced_df = scan(
        split_skewed_slices(
            events_df.select("hadm_id", "charttime", "storetime", "itemid", "value"),
            timeline,
        ),
        timeline,
        ordinal=running_sum(lit(1)),
        previous_time=running_max("charttime", exclusive=True),
    )
    gap_seconds = floor(micros_between("previous_time", "charttime") / SECOND).alias(
        "seconds_since_previous"
    )
    return sequenced_df.select(
        "hadm_id", "ordinal", "charttime", "storetime", "itemid", "value", gap_seconds
    )


def sequence_chart_events(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Return all chart events with their ordinal within the hospitalization and seconds since the previous event."""
    return with_event_sequence(Sources.of(spark, source)["chartevents"])
