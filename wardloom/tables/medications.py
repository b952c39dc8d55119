"""The medication tables: continuous infusion events (starts, dose changes and stops) and intermittent doses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, isnull, length, lit, when

from wardloom.functions.clock import wall_micros
from wardloom.operators.duplicates import (
    drop_duplicates_where,
    keep_first,
    deduplicate_close_pairs,
)
from wardloom.operators.reshape import fan_out
from wardloom.operators.spreading import repartition_for_window, repartition_by_keys
from wardloom.operators.timeline import Timeline, previous_row, scan
from wardloom.sources.events import read_routed_events
from wardloom.sources.reader import Sources
from wardloom.sources.vocabulary import SINGLE_DOSE_SHEET
from wardloom.tables.schemas import (
    MEDICATION_ADMIN_CONTINUOUS_SCHEMA,
    MEDICATION_ADMIN_INTERMITTENT_SCHEMA,
    to_output,
)
from wardloom.tables.tally import NOOP_METRICS, MetricsCollector

# The source marks an intermittent dose as either a bolus or a drug push.
IS_BOLUS = (
    "(ordercategoryname <=> '05-Med Bolus' OR ordercategorydescription <=> 'Drug Push')"
)

# Interval end statuses that mean the infusion is no longer running.
STOPPING_ACTIONS = ("Stopped", "FinishedRunning", "Paused")

# Maximum relative difference at which two simultaneous doses of the same drug count as duplicates.
DOSE_TOLERANCE = 0.1

_INTERVAL_TIEBREAKERS = (
    "endtime",
    "storetime",
    "linkorderid",
    "rate",
    "statusdescription",
    "rateuom",
)


def get_infusion_intervals(sources: Sources) -> DataFrame:
    """Return each product's infusion intervals, deduplicated by start time and rate, keeping the earliest end time."""
    input_events_df = read_routed_events(
        sources, "inputevents", sources.vocabulary.sheet("medications")
    )
    infusions_df = input_events_df.filter(f"NOT {IS_BOLUS}").select(
        "hadm_id", "itemid", "starttime", *_INTERVAL_TIEBREAKERS
    )
    partition_keys = ["hadm_id", "itemid", "starttime"]
    return keep_first(
        repartition_by_keys(infusions_df, partition_keys),
        [*partition_keys, "rate"],
        _INTERVAL_TIEBREAKERS,
    )


def build_dose_events(sources: Sources) -> DataFrame:
    """Build start, dose change and end events for each infused product, in local time.

    Each interval produces a start event with its rate and an end event with a null dose. An event with the
    same timestamp as the previous one is marked as a continuation, and the null-dose end event is dropped.
    """
    timeline = Timeline(
        ["hadm_id", "itemid"], wall_micros("starttime"), _INTERVAL_TIEBREAKERS
    )
    with_previous_df = scan(
        get_infusion_intervals(sources),
        timeline,
        before=previous_row("endtime", "statusdescription"),
    )

    start_action_sql = "if(starttime = before.endtime, concat_ws('', 'continue after ', before.statusdescription), 'start')"
    end_action_sql = (
        "if(endtime = starttime, 'continue after start', statusdescription)"
    )
    events_df = fan_out(
        with_previous_df,
        keep=["hadm_id", "itemid", "linkorderid"],
        names=["event_time", "action", "dose", "rateuom"],
        variants=[
            ["starttime", expr(start_action_sql), "rate", "rateuom"],
            ["endtime", expr(end_action_sql), lit(None), "rateuom"],
        ],
    )
    # Share one shuffle between the per-product deduplication here and the per-category deduplication downstream.
    partitioned_df = repartition_for_window(events_df, ["hadm_id", "event_time"])
    return drop_duplicates_where(
        partitioned_df, ["hadm_id", "event_time", "itemid"], isnull("dose")
    )


def infusion_dose_timeline(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Return a timeline of infusion starts, dose changes and stops per hospitalization and product."""
    return build_dose_events(Sources.of(spark, source))


def medication_admin_continuous_table(
    sources: Sources, tally: MetricsCollector = NOOP_METRICS
) -> DataFrame:
    """Build the continuous medication table, deduplicating simultaneous events within each drug category.

    When one product ends as another starts, only the start is kept. For two doses within ``DOSE_TOLERANCE``,
    the one with the longer, more descriptive action is kept. Doses that differ by more are all kept.
    """
    vocabulary = sources.vocabulary
    product_lookup = vocabulary.sheet("medications")
    events_df = product_lookup.attach(
        build_dose_events(sources), "itemid", med_category="category"
    )

    dedup_keys = ["hadm_id", "event_time", "med_category"]
    events_df = drop_duplicates_where(events_df, dedup_keys, isnull("dose"))
    events_df = deduplicate_close_pairs(
        events_df,
        dedup_keys,
        "dose",
        DOSE_TOLERANCE,
        [-length("action"), "itemid", "linkorderid", "dose"],
    )
    events_df = events_df.withColumn(
        "dose", coalesce("dose", when(col("action").isin(*STOPPING_ACTIONS), 0.0))
    )

    events_df = vocabulary.sheet("med_groups").attach(
        events_df, "med_category", med_group="category"
    )
    events_df = vocabulary.items_of("inputevents", product_lookup).attach(
        events_df, "itemid", med_name="label"
    )
    return to_output(
        tally.count(
            events_df,
            events_without_group="med_group IS NULL",
            events_without_dose="dose IS NULL",
        ),
        MEDICATION_ADMIN_CONTINUOUS_SCHEMA,
        sources.clock,
        med_order_id="linkorderid",
        admin_dttm="event_time",
        med_dose="dose",
        med_dose_unit="rateuom",
        mar_action_name="action",
    )


def medication_admin_intermittent_table(
    sources: Sources, tally: MetricsCollector = NOOP_METRICS
) -> DataFrame:
    """Return one row per bolus or drug push, including drugs that the mapping excludes from the continuous table.

    Records are deduplicated by order, product, time, amount and unit, keeping the action of the earliest stored record.
    Different doses at the same timestamp are all kept, as are null, zero and negative doses.
    """
    vocabulary = sources.vocabulary
    product_lookup = vocabulary.sheet(SINGLE_DOSE_SHEET)
    dedup_keys = [
        "hadm_id",
        "itemid",
        "linkorderid",
        "starttime",
        "amount",
        "amountuom",
    ]
    tiebreakers = ["storetime", "statusdescription"]
    boluses_df = (
        read_routed_events(sources, "inputevents", product_lookup)
        .filter(IS_BOLUS)
        .select(*dedup_keys, *tiebreakers)
    )
    doses_df = product_lookup.attach(
        keep_first(boluses_df, dedup_keys, tiebreakers),
        "itemid",
        med_category="category",
    )
    doses_df = vocabulary.sheet("med_groups").attach(
        doses_df, "med_category", med_group="category"
    )
    doses_df = vocabulary.items_of("inputevents", product_lookup).attach(
        doses_df, "itemid", med_name="label"
    )
    return to_output(
        tally.count(
            doses_df,
            doses_without_group="med_group IS NULL",
            doses_without_amount="amount IS NULL",
        ),
        MEDICATION_ADMIN_INTERMITTENT_SCHEMA,
        sources.clock,
        med_order_id="linkorderid",
        admin_dttm="starttime",
        med_dose="amount",
        med_dose_unit="amountuom",
        mar_action_name="statusdescription",
    )
