"""The respiratory support table: one wide snapshot of device, mode and settings per charted time."""

from __future__ import annotations

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    sort_array,
    trim,
    when,
)

from wardloom.functions.clock import wall_micros
from wardloom.functions.columns import sql_in_list
from wardloom.functions.numbers import parse_number
from wardloom.functions.text import is_distinct_from, recode
from wardloom.functions.units import normalize_fio2
from wardloom.operators.duplicates import keep_first
from wardloom.operators.reshape import pivot_wide
from wardloom.operators.spreading import repartition_by_keys
from wardloom.operators.timeline import SLICE_COL, Timeline, running_max, scan
from wardloom.sources.events import read_point_events, read_routed_events
from wardloom.sources.reader import Sources
from wardloom.tables.schemas import (
    RESPIRATORY_SETTING_COLUMNS,
    RESPIRATORY_SUPPORT_SCHEMA,
    RESPIRATORY_TEXT_COLUMNS,
    to_output,
)
from wardloom.tables.tally import NOOP_METRICS, MetricsCollector

log = logging.getLogger(__name__)

# Item IDs for the oxygen device and the ventilator mode.
DEVICE_ITEM = 226732
MODE_ITEMS = (223849, 229314, 227577)

# Sentinel value charted when no device is in use.
NO_DEVICE = "None"

# Device categories, ordered from most to least intensive.
DEVICE_CATEGORY_PRIORITY = (
    "IMV",
    "NIPPV",
    "CPAP",
    "High Flow NC",
    "Face Mask",
    "Trach Collar",
    "Nasal Cannula",
    "Room Air",
    "Other",
)

# Device names and procedure item IDs that indicate a tracheostomy.
TRACHEOSTOMY_DEVICES = ("Tracheostomy tube", "Trach mask")
TRACHEOSTOMY_PROCEDURES = (225448, 226237)

# Used only when no other item populates the same variable: two spontaneous readings and a mask mode.
FALLBACK_ITEMS = (224421, 224422, 227577)

# Sort order for deduplicating events with the same item and timestamp; the first row is kept.
_DEDUP_ORDER_COLUMNS = (
    "superseded",
    "device_rank",
    "storetime",
    "value_text",
    "value_number",
)


def respiratory_support_table(
    sources: Sources,
    tally: MetricsCollector = NOOP_METRICS,
    superseded_stays: Collection[int] = (),
) -> DataFrame:
    """Return one row per hospitalization and charted time, with every schema column present even if unpopulated."""
    snapshots_df = build_respiratory_snapshots(sources, tally, superseded_stays)
    return to_output(
        snapshots_df,
        RESPIRATORY_SUPPORT_SCHEMA,
        sources.clock,
        recorded_dttm="event_time",
    )


def build_respiratory_snapshots(
    sources: Sources,
    tally: MetricsCollector = NOOP_METRICS,
    superseded_stays: Collection[int] = (),
) -> DataFrame:
    """Pivot respiratory events to one row per ``hadm_id`` and local ``event_time``.

    When several items map to one variable, the lowest item ID takes precedence, with fallback items ranked last.
    The tracheostomy flag is carried forward from the first evidence to the end of the hospitalization.
    """
    unobserved_df = read_point_events(sources, sources.vocabulary.sheet("respiratory"))
    deduplicated_df = keep_first(
        repartition_by_keys(
            _clean_events(sources, tally, superseded_stays),
            ["hadm_id", "event_time"],
            keys_from=unobserved_df,
        ),
        ["hadm_id", "event_time", "variable"],
        [
            expr(f"itemid IN {sql_in_list(FALLBACK_ITEMS)}"),
            "itemid",
            *_DEDUP_ORDER_COLUMNS,
        ],
    )
    indicates_tracheostomy = expr(
        f"(variable = 'device_name' AND trim(value_text) IN {sql_in_list(TRACHEOSTOMY_DEVICES)}"
        " OR variable = 'tracheostomy' AND value_number = 1) IS TRUE"
    )
    timeline = Timeline(["hadm_id"], wall_micros("event_time"))
    flagged_df = scan(
        deduplicated_df,
        timeline,
        keep_slice=True,
        tracheostomy=running_max(indicates_tracheostomy),
    )

    pivot_columns = {name: (name, "value_text") for name in RESPIRATORY_TEXT_COLUMNS}
    pivot_columns |= {
        name: (name, "value_number") for name in RESPIRATORY_SETTING_COLUMNS
    }
    tracheostomy_flag = F.max("tracheostomy").alias("tracheostomy")
    wide_df = pivot_wide(
        flagged_df,
        ["hadm_id", SLICE_COL, "event_time"],
        "variable",
        pivot_columns,
        tracheostomy_flag,
    ).drop(SLICE_COL)

    wide_df = sources.vocabulary.sheet("devices").attach(
        wide_df, trim("device_name"), device_category="category"
    )
    wide_df = sources.vocabulary.sheet("modes").attach(
        wide_df, "mode_name", mode_category="category"
    )
    return tally.count(
        wide_df, unlisted_devices="device_name IS NOT NULL AND device_category IS NULL"
    )


def deduplicate_events(
    sources: Sources, superseded_stays: Collection[int] = ()
) -> DataFrame:
    """Return cleaned events, deduplicated by hospitalization, time and item.

    Rows from ``superseded_stays``, which are known to overlap another stay, have the lowest priority.
    Ties are broken by the most intensive device, then by the earliest ``storetime``.
    """
    events_df = _clean_events(sources, NOOP_METRICS, superseded_stays)
    deduplicated_df = keep_first(
        events_df, ["hadm_id", "event_time", "itemid"], _DEDUP_ORDER_COLUMNS
    )
    return deduplicated_df.select(
        "hadm_id", "event_time", "itemid", "variable", "value_text", "value_number"
    )


def find_mismapped_no_device_events(sources: Sources) -> DataFrame:
    """Return respiratory events with the value 'None' on a non-device item, which suggests a mapping error."""
    events_df = read_routed_events(
        sources, "chartevents", sources.vocabulary.sheet("respiratory")
    )
    return events_df.filter(f"value = '{NO_DEVICE}' AND itemid <> {DEVICE_ITEM}")


def resolve_respiratory_events(
    spark: SparkSession, source: str | Sources, superseded_stays: Collection[int] = ()
) -> DataFrame:
    """Return the respiratory support source events, cleaned and deduplicated by hospitalization, time and item."""
    sources = Sources.of(spark, source)
    mismapped_stats = (
        find_mismapped_no_device_events(sources)
        .agg(count("*"), sort_array(collect_set("itemid")))
        .first()
    )
    if mismapped_stats[0]:
        log.warning(
            "Dropping %d events that read 'None' on items other than the device: %s",
            *mismapped_stats,
        )
    return deduplicate_events(sources, superseded_stays)


def _clean_events(
    sources: Sources, tally: MetricsCollector, superseded_stays: Collection[int]
) -> DataFrame:
    """Return events with a usable value, including their mapped variable and the ``_DEDUP_ORDER_COLUMNS``."""
    respiratory_lookup = sources.vocabulary.sheet("respiratory")
    numeric_value = when(isnull("value_text"), col("value_number")).otherwise(
        parse_number("value_text")
    )
    events_df = (
        respiratory_lookup.attach(
            read_point_events(sources, respiratory_lookup),
            "itemid",
            variable="category",
        )
        .filter(
            "if(source_table = 'chartevents', value_text IS NOT NULL, value_number IS NOT NULL)"
        )
        .select(
            "hadm_id",
            "event_time",
            "itemid",
            "variable",
            "storetime",
            "value_text",
            numeric_value.alias("value_number"),
            (
                col("stay_id").isin(*superseded_stays)
                if superseded_stays
                else lit(False)
            ).alias("superseded"),
        )
    )
    events_df = tally.count(
        events_df,
        settings_not_numbers=f"variable IN {sql_in_list(RESPIRATORY_SETTING_COLUMNS)} AND value_number IS NULL",
        none_outside_device_item=f"value_text = '{NO_DEVICE}' AND itemid <> {DEVICE_ITEM}",
    )

    is_fio2 = expr("variable <=> 'fio2_set'")
    valid_df = (
        events_df.filter(is_distinct_from("value_text", NO_DEVICE))
        .withColumn(
            "value_number",
            when(is_fio2, normalize_fio2("value_number")).otherwise(
                col("value_number")
            ),
        )
        .filter(~is_fio2 | isnotnull("value_number"))
    )
    device_join_key = expr(f"if(itemid = {DEVICE_ITEM}, trim(value_text), NULL)")
    device_ranks = {
        category: rank for rank, category in enumerate(DEVICE_CATEGORY_PRIORITY)
    }
    categorized_df = sources.vocabulary.sheet("devices").attach(
        valid_df, device_join_key, device_category="category"
    )
    return categorized_df.withColumn(
        "device_rank", recode("device_category", device_ranks)
    ).drop("device_category")
