"""Checks for duplicate records, conflicting values and overlapping intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    expr,
    size,
    struct,
    when,
)

from wardloom.functions.clock import DAY, HOUR, wall_micros
from wardloom.operators.duplicates import (
    keep_first_with_second_values,
    find_duplicate_rows,
)
from wardloom.operators.intervals import Intervals, join_overlapping_intervals
from wardloom.operators.joins import join_group_aggregates
from wardloom.operators.small import broadcast_if_small
from wardloom.scores.braden import BRADEN_ITEMS
from wardloom.scores.cam_icu import CAM_ITEMS, normalize_question_label
from wardloom.scratch import checkpoint
from wardloom.sources.events import read_routed_events
from wardloom.sources.reader import Sources
from wardloom.tables.labs import labs_table
from wardloom.tables.medications import medication_admin_continuous_table


def duplicate_chart_events(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Return all chart events duplicated on hospitalization, time and item, flagging conflicting values."""
    keys = ["hadm_id", "charttime", "itemid"]
    events = Sources.of(spark, source)["chartevents"].select(
        *keys, "stay_id", "storetime", "value"
    )
    return find_duplicate_rows(events, keys, compare="value")


def find_conflicting_results(labs: DataFrame) -> DataFrame:
    """Find deduplicated results that share a collection time, result time and category, and so differ in value.

    ``cause`` is same_test if one test has multiple results, or merged_tests if distinct tests map to one category.
    """
    # The labs mapping sheet bounds the number of names per category, so the collected set stays small.
    has_repeated_test = size(collect_set(struct("lab_name"))) < count("*")
    return (
        labs.groupBy(
            "hospitalization_id", "lab_collect_dttm", "lab_result_dttm", "lab_category"
        )
        .agg(
            count("*").alias("result_count"),
            F.min("lab_value_numeric").alias("min_value"),
            F.max("lab_value_numeric").alias("max_value"),
            when(has_repeated_test, "same_test")
            .otherwise("merged_tests")
            .alias("cause"),
        )
        .filter("result_count > 1")
    )


def lab_result_conflicts(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Report lab results that still conflict after deduplication, with the cause."""
    return find_conflicting_results(labs_table(Sources.of(spark, source)))


def deduplicate_medications(medications: DataFrame) -> DataFrame:
    """Deduplicate by hospitalization, timestamp and medication category under each ``policy``.

    keep_first keeps the first row of every group; drop_all keeps only rows whose key is unique.
    """
    keys = ["hospitalization_id", "admin_dttm", "med_category"]
    value_columns = [
        "med_order_id",
        "med_name",
        "med_dose",
        "med_dose_unit",
        "mar_action_name",
    ]
    deduplicated = keep_first_with_second_values(
        medications.select(*keys, *value_columns),
        keys,
        order_by=[
            "med_order_id",
            "med_name",
            "med_dose",
            "mar_action_name",
            "med_dose_unit",
        ],
        next_action="mar_action_name",
    )
    policies = (
        "if(group_size = 1, array('keep_first', 'drop_all'), array('keep_first'))"
    )
    return deduplicated.selectExpr(f"explode({policies}) AS policy", "*")


def resolve_medication_conflicts(
    spark: SparkSession, source: str | Sources
) -> DataFrame:
    """Build the medication table and deduplicate it under both the keep_first and drop_all policies."""
    return deduplicate_medications(
        medication_admin_continuous_table(Sources.of(spark, source))
    )


def assessment_pivot_collisions(
    spark: SparkSession, source: str | Sources
) -> DataFrame:
    """Count pivot cells with multiple answers, and with conflicting answers, per Braden and CAM-ICU question."""
    events = read_routed_events(
        Sources.of(spark, source),
        "chartevents",
        (*BRADEN_ITEMS, *CAM_ITEMS),
        label="label",
    )
    cells = events.groupBy(
        "hadm_id", "charttime", normalize_question_label().alias("label")
    ).agg(
        count("*").alias("answers"), expr("min(value) < max(value) AS answers_differ")
    )
    return cells.groupBy("label").agg(
        count("*").alias("cells"),
        expr("count_if(answers > 1) AS colliding_cells"),
        count_if("answers_differ").alias("conflicting_cells"),
        F.max("answers").alias("largest_cell"),
    )


def find_overlapping_stays(icustays: DataFrame, chartevents: DataFrame) -> DataFrame:
    """Find overlapping stay pairs within a hospitalization and count the (charttime, itemid) keys they share."""

    def build_intervals(prefix: str) -> Intervals:
        stays = icustays.select(
            "hadm_id",
            col("stay_id").alias(f"{prefix}_stay_id"),
            wall_micros("intime").alias(f"{prefix}_in"),
            wall_micros("outtime").alias(f"{prefix}_out"),
        )
        return Intervals(stays, col(f"{prefix}_in"), col(f"{prefix}_out"))

    pair_keys = ["first_stay_id", "second_stay_id"]
    overlap_expr = f"(least(first_out, second_out) - greatest(first_in, second_in)) / {HOUR} AS overlap_hours"
    pairs = checkpoint(
        join_overlapping_intervals(
            build_intervals("first"),
            build_intervals("second"),
            ["hadm_id"],
            cell=7 * DAY,
        )
        .selectExpr("hadm_id", *pair_keys, overlap_expr)
        .filter("first_stay_id < second_stay_id AND overlap_hours > 0")
    )

    pair_stays = pairs.selectExpr(
        "hadm_id",
        *pair_keys,
        "explode(array(first_stay_id, second_stay_id)) AS stay_id",
    )
    stay_ids = broadcast_if_small(pair_stays.select("hadm_id", "stay_id").distinct())
    events = join_group_aggregates(
        chartevents.select("stay_id", "charttime", "itemid"), stay_ids, ["stay_id"]
    ).distinct()
    # Filter to events charted under multiple stays before joining, so a long stay does not fan out across its pairs.
    stays_per_event = count("*").over(
        Window.partitionBy("hadm_id", "charttime", "itemid")
    )
    multi_stay_events = events.withColumn("stays", stays_per_event).filter("stays > 1")
    counts = (
        multi_stay_events.join(pair_stays, ["hadm_id", "stay_id"])
        .groupBy(*pair_keys, "charttime", "itemid")
        .count()
        .groupBy(*pair_keys)
        .agg(expr("count_if(count = 2) AS shared_keys"))
    )
    return pairs.join(counts, pair_keys, "left").selectExpr(
        *pairs.columns, "coalesce(shared_keys, 0) AS shared_keys"
    )


def overlapping_icu_stays(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Report overlapping ICU stays within a hospitalization, with the number of events charted under both."""
    sources = Sources.of(spark, source)
    return find_overlapping_stays(sources["icustays"], sources["chartevents"])
