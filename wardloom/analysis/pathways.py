"""Patient pathway analysis: ICU episodes, linked admissions and outcome probabilities per care unit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, max_by, min_by, struct, when

from wardloom.functions.clock import HOUR, micros_between, wall_micros
from wardloom.operators.absorption import absorption_probabilities
from wardloom.operators.joins import join_group_aggregates
from wardloom.operators.timeline import (
    Timeline,
    forward_fill,
    running_max,
    running_sum,
    scan,
    split_skewed_slices,
)
from wardloom.scratch import checkpoint
from wardloom.sources.reader import Sources
from wardloom.tables.adt import transfers_with_location

# An ICU readmission within this many hours counts as a failed ICU discharge.
EARLY_RETURN_HOURS = 48


def find_icu_episodes(transfers: DataFrame) -> DataFrame:
    """Merge a hospitalization's consecutive ICU transfers into episodes, with the gap since the previous episode.

    ``transfers`` is the output of :func:`wardloom.tables.adt.transfers_with_location`.
    """
    flagged_transfers = transfers.filter("intime IS NOT NULL").selectExpr(
        "hadm_id",
        "transfer_id",
        "intime",
        "outtime",
        "location_type",
        "location_category <=> 'icu' AS in_icu",
    )
    timeline = Timeline(["hadm_id"], wall_micros("intime"), ["transfer_id"])
    icu_transfers = scan(
        split_skewed_slices(flagged_transfers, timeline),
        timeline,
        keep_slice=True,
        continues=forward_fill("in_icu", exclusive=True),
        last_icu=forward_fill(
            expr("if(in_icu, struct(outtime), NULL)"), exclusive=True
        ),
    ).filter("in_icu")
    with_episode_no = scan(
        checkpoint(icu_transfers),
        timeline,
        episode_no=running_sum(expr("int(continues IS NOT TRUE)")),
    )

    sort_key = struct("intime", "transfer_id")
    episodes = with_episode_no.groupBy("hadm_id", "episode_no").agg(
        F.min("intime").alias("start_time"),
        max_by("outtime", sort_key).alias("end_time"),
        min_by("location_type", sort_key).alias("location_type"),
        count("*").alias("transfer_count"),
        min_by(micros_between("last_icu.outtime", "intime") / HOUR, sort_key).alias(
            "hours_since_previous"
        ),
    )
    return episodes.selectExpr(
        "*",
        f"(hours_since_previous <= {EARLY_RETURN_HOURS}) IS TRUE AS returned_within_48h",
    )


def icu_episodes_and_returns(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Return ICU episodes per hospitalization, flagging readmissions within 48 hours."""
    return find_icu_episodes(transfers_with_location(Sources.of(spark, source)))


def link_admissions(admissions: DataFrame, max_gap: int = 6 * HOUR) -> DataFrame:
    """Link a patient's admissions that overlap or are at most ``max_gap`` apart, using the earliest admission's ID.

    Uses gaps-and-islands: in admission order, a new chain starts when an admission begins more than ``max_gap`` after
    the running maximum end time. This finds the connected components without pairwise comparisons.
    """
    spans = admissions.selectExpr(
        "hadm_id",
        "subject_id",
        "admittime",
        "greatest(admittime, dischtime) AS endtime",
    )
    timeline = Timeline(["subject_id"], wall_micros("admittime"), ["hadm_id"])
    latest_end = running_max("endtime", exclusive=True)
    with_latest_end = scan(
        split_skewed_slices(spans, timeline),
        timeline,
        keep_slice=True,
        latest_end=latest_end,
    )
    is_chain_start = isnull("latest_end") | (
        micros_between("latest_end", "admittime") > max_gap
    )
    with_chain_id = checkpoint(
        scan(
            with_latest_end,
            timeline,
            chain_id=forward_fill(when(is_chain_start, col("hadm_id"))),
        )
    )
    chain_stats = with_chain_id.groupBy("chain_id").agg(
        count("*").alias("chain_size"),
        F.min("admittime").alias("chain_start"),
        F.max("endtime").alias("chain_end"),
    )
    return join_group_aggregates(
        with_chain_id, chain_stats, ["chain_id"], "left"
    ).selectExpr(
        "string(hadm_id) AS hospitalization_id",
        "string(subject_id) AS patient_id",
        "string(chain_id) AS hospitalization_joined_id",
        "chain_size",
        "chain_start",
        "chain_end",
    )


def link_hospitalizations(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Return each admission with the ``hospitalization_joined_id`` of the continuous hospital stay it belongs to."""
    return link_admissions(Sources.of(spark, source)["admissions"])


def count_unit_transitions(transfers: DataFrame, admissions: DataFrame) -> DataFrame:
    """Count transitions from each care unit (``state``) to the next unit or end of stay; ``hits`` counts deaths."""
    visits = transfers.filter(
        "hadm_id IS NOT NULL AND careunit IS NOT NULL AND intime IS NOT NULL"
    ).selectExpr(
        "hadm_id", "careunit AS state", "intime", "-transfer_id AS later_first"
    )
    reverse_timeline = Timeline(["hadm_id"], -wall_micros("intime"), ["later_first"])
    return (
        scan(
            split_skewed_slices(visits, reverse_timeline),
            reverse_timeline,
            next_state=forward_fill("state", exclusive=True),
        )
        .join(admissions.select("hadm_id", "deathtime"), "hadm_id")
        .groupBy("state", "next_state")
        .agg(
            count("*").alias("moves"),
            expr("count_if(next_state IS NULL AND deathtime IS NOT NULL) AS hits"),
        )
    )


def care_unit_outcome_probabilities(
    spark: SparkSession, source: str | Sources
) -> DataFrame:
    """Estimate the probability of death from each care unit, using an absorbing Markov chain of observed transfers."""
    sources = Sources.of(spark, source)
    transitions = checkpoint(
        count_unit_transitions(sources["transfers"], sources["admissions"])
    )
    unit_totals = transitions.groupBy("state").agg(
        F.sum("moves").alias("move_count"), F.sum("hits").alias("direct_deaths")
    )
    return unit_totals.join(
        absorption_probabilities(transitions), "state"
    ).withColumnsRenamed({"state": "careunit", "probability": "death_probability"})
