"""Attribute chart events to the care unit the patient was in, using wall-clock time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from wardloom.functions.clock import wall_micros
from wardloom.operators.intervals import Intervals, Points, join_points_to_intervals
from wardloom.scratch import checkpoint
from wardloom.sources.reader import Sources
from wardloom.tables.adt import transfers_with_location

_MAX_TIME_SENTINEL = 2**62


def charting_per_location(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Return chart event counts and first/last chart times per care unit stay, to help detect missing data feeds.

    Stays are half-open intervals ``[intime, outtime)``, unbounded if ``outtime`` is null. Each event, including
    duplicates, counts toward every stay in its hospitalization that contains it. Stays with a null care unit or start
    time are excluded.
    """
    sources = Sources.of(spark, source)
    stays = transfers_with_location(sources).dropna(subset=["careunit", "intime"])
    intervals = Intervals(
        stays.select("hadm_id", "transfer_id", "intime", "outtime"),
        wall_micros("intime"),
        coalesce(wall_micros("outtime") - 1, lit(_MAX_TIME_SENTINEL)),
    )
    counts_by_time = checkpoint(
        sources["chartevents"].groupBy("hadm_id", "charttime").count()
    )
    chart_stats = (
        join_points_to_intervals(
            Points(counts_by_time, wall_micros("charttime")), intervals, ["hadm_id"]
        )
        .groupBy("transfer_id")
        .agg(
            F.sum("count").alias("event_count"),
            count("*").alias("charted_times"),
            F.min("charttime").alias("first_charttime"),
            F.max("charttime").alias("last_charttime"),
        )
    )
    stay_details = stays.select(
        "transfer_id", "hadm_id", "careunit", "location_category", "intime", "outtime"
    )
    return stay_details.join(chart_stats, "transfer_id", "left").fillna(
        0, ["event_count", "charted_times"]
    )
