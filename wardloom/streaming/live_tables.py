"""Streaming jobs. Each takes sources whose event tables are streams, and shares its logic with the batch build.

Dates are shifted by a different number of years per patient, so event time does not track progress and a
watermark would drop valid rows. Without one, state grows with the number of keys, and for the join with
the number of dialysis events; the recommended session config keeps state off-heap in RocksDB.
"""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnull, when

from wardloom.analysis.dialysis import SESSION_FLUID_PAIR
from wardloom.functions.clock import (
    HOUR,
    MINUTE,
    local_hour,
    micros_between,
    wall_micros,
)
from wardloom.functions.columns import sql_in_list
from wardloom.functions.numbers import is_numeric_string
from wardloom.functions.units import fahrenheit_to_celsius
from wardloom.operators.duplicates import keep_first
from wardloom.sources.events import read_routed_events
from wardloom.sources.reader import Sources
from wardloom.streaming.feeds import StreamingTable
from wardloom.tables.labs import (
    RESULT_DEDUP_KEYS,
    get_lab_event_results,
    with_category_and_times,
)
from wardloom.tables.position import position_table
from wardloom.tables.respiratory import (
    DEVICE_ITEM,
    TRACHEOSTOMY_DEVICES,
    TRACHEOSTOMY_PROCEDURES,
)
from wardloom.tables.vitals import (
    FAHRENHEIT_ITEM,
    TEMPERATURE_SITE_ITEM,
    parse_vital_value,
)

# An event stored more than this long after it was observed counts as late.
LATENESS_THRESHOLD = HOUR

# Number of salt buckets that spread a hospitalization's simultaneous readings across tasks. Checkpointed state depends on it.
JOIN_SALTS = 8


def live_position(sources: Sources) -> StreamingTable:
    """Stream the position table, appending rows as positions are charted."""
    return StreamingTable(position_table(sources))


def live_lab_results(sources: Sources) -> StreamingTable:
    """Stream harmonized lab results, deduplicated regardless of how far apart duplicates arrive.

    Unlike Spark's streaming deduplication, an aggregation collapses duplicates before the shuffle. Each result is
    emitted only by the first micro-batch that contains it, so the output table is append-only.
    """
    keys = ["hospitalization_id", *RESULT_DEDUP_KEYS]
    deduplicated_df = (
        with_category_and_times(get_lab_event_results(sources), sources)
        .selectExpr(
            "string(hadm_id) AS hospitalization_id",
            *RESULT_DEDUP_KEYS,
            "current_timestamp() AS batch_time",
        )
        .groupBy(*keys)
        .agg(expr("min(batch_time) = max(batch_time) AS is_new"))
    )
    return StreamingTable(
        deduplicated_df.filter("is_new").select(*keys), aggregated=True
    )


def live_charting_monitor(sources: Sources) -> StreamingTable:
    """Track chart event volume, null counts and lateness per stay and local hour."""
    delay = micros_between("charttime", "storetime")
    hourly_metrics = (
        sources["chartevents"]
        .groupBy("stay_id", local_hour("charttime").alias("hour_start"))
        .agg(
            count("*").alias("row_count"),
            count_if(isnull("value")).alias("null_values"),
            count_if(isnull("storetime")).alias("null_storetimes"),
            count_if(delay > LATENESS_THRESHOLD).alias("late_rows"),
            (F.max(delay) / MINUTE).alias("max_delay_minutes"),
        )
    )
    return StreamingTable(hourly_metrics, ["stay_id", "hour_start"])


def live_latest_vitals(sources: Sources) -> StreamingTable:
    """Track the latest value of each vital sign per hospitalization by event time, regardless of arrival order."""
    sheet = sources.vocabulary.sheet("vitals")
    events = read_routed_events(sources, "chartevents", sheet).filter(
        f"itemid <> {TEMPERATURE_SITE_ITEM}"
    )
    parsed_value = parse_vital_value()
    value = when(
        col("itemid") == FAHRENHEIT_ITEM, fahrenheit_to_celsius(parsed_value)
    ).otherwise(parsed_value)
    keys = ["hadm_id", "vital_category"]
    readings = sheet.attach(
        events.filter(is_numeric_string("value")), "itemid", vital_category="category"
    ).select(*keys, "charttime", "storetime", "itemid", value.alias("vital_value"))
    newest_first = [
        -wall_micros("charttime"),
        -wall_micros("storetime"),
        "itemid",
        -col("vital_value"),
    ]
    return StreamingTable(
        keep_first(readings, keys, newest_first).drop("storetime"), keys
    )


def live_tracheostomy_onset(sources: Sources) -> StreamingTable:
    """Track tracheostomy onset per hospitalization, using the earliest device or procedure event that indicates one."""
    devices = (
        sources["chartevents"]
        .filter(
            f"itemid = {DEVICE_ITEM} AND trim(value) IN {sql_in_list(TRACHEOSTOMY_DEVICES)}"
        )
        .selectExpr("hadm_id", "charttime AS seen_at", "false AS is_procedure")
    )
    procedures = (
        sources["procedureevents"]
        .filter(f"itemid IN {sql_in_list(TRACHEOSTOMY_PROCEDURES)} AND value = 1")
        .selectExpr("hadm_id", "endtime AS seen_at", "true AS is_procedure")
    )
    onsets = (
        devices.unionByName(procedures)
        .groupBy("hadm_id")
        .agg(
            F.min("seen_at").alias("onset_time"),
            expr(
                "if(min(if(is_procedure, seen_at, NULL)) = min(seen_at), 'procedure', 'device') AS onset_source"
            ),
            count("*").alias("evidence_rows"),
        )
    )
    return StreamingTable(onsets, ["hadm_id"])


def live_crrt_matches(sources: Sources) -> StreamingTable:
    """Join fluid readings to the continuous dialysis sessions that cover them, regardless of arrival order."""
    matches = SESSION_FLUID_PAIR.join(sources, salts=JOIN_SALTS)
    return StreamingTable(matches.select("orderid", "hadm_id", "charttime", "valuenum"))


STREAMING_TABLES = {
    "position": live_position,
    "lab_results": live_lab_results,
    "charting_monitor": live_charting_monitor,
    "latest_vitals": live_latest_vitals,
    "tracheostomy_onset": live_tracheostomy_onset,
    "crrt_matches": live_crrt_matches,
}
