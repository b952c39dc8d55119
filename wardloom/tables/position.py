"""The position table: every charted body position, classified as prone or not prone."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wardloom.sources.events import read_routed_events
from wardloom.sources.reader import Sources
from wardloom.tables.schemas import POSITION_SCHEMA, to_output
from wardloom.tables.tally import NOOP_METRICS, MetricsCollector

POSITION_ITEM = 224093


def position_table(
    sources: Sources, tally: MetricsCollector = NOOP_METRICS
) -> DataFrame:
    """Return one row per charted position. Only an exact match on 'Prone' counts as prone. Supports streaming input."""
    events_df = read_routed_events(sources, "chartevents", [POSITION_ITEM]).selectExpr(
        "hadm_id",
        "charttime",
        "value",
        "if(value = 'Prone', 'prone', 'not_prone') AS position_category",
    )
    observed_df = tally.count(events_df, positions_without_text="value IS NULL")
    return to_output(
        observed_df,
        POSITION_SCHEMA,
        sources.clock,
        recorded_dttm="charttime",
        position_name="value",
    )
