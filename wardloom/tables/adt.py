"""The admission, discharge and transfer (ADT) table: patient locations over time."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wardloom.functions.text import is_distinct_from
from wardloom.sources.reader import Sources
from wardloom.tables.schemas import ADT_SCHEMA, ADT_WITH_LOCATION_TYPE_SCHEMA, to_output
from wardloom.tables.tally import NOOP_METRICS, MetricsCollector

# An administrative placeholder, not a location. Case matters: 'Unknown' is a real stay in an unnamed unit.
PLACEHOLDER_UNIT = "UNKNOWN"


def transfers_with_location(sources: Sources) -> DataFrame:
    """Return the transfers of admitted patients, with ``location_category`` and ``location_type`` added."""
    transfers = (
        sources["transfers"]
        .filter("hadm_id IS NOT NULL")
        .filter(is_distinct_from("careunit", PLACEHOLDER_UNIT))
    )
    unit_lookup = sources.vocabulary.sheet("care_units")
    return unit_lookup.attach(
        transfers, "careunit", location_category="category", location_type="detail"
    )


def adt_table(
    sources: Sources,
    tally: MetricsCollector = NOOP_METRICS,
    with_location_type: bool = False,
) -> DataFrame:
    """Build one row per transfer. Discharges have no location. ``with_location_type`` adds the ICU type column."""
    transfers = tally.count(
        transfers_with_location(sources),
        units_without_category="careunit IS NOT NULL AND location_category IS NULL",
    )
    schema = ADT_WITH_LOCATION_TYPE_SCHEMA if with_location_type else ADT_SCHEMA
    return to_output(
        transfers,
        schema,
        sources.clock,
        in_dttm="intime",
        out_dttm="outtime",
        location_name="careunit",
    )
