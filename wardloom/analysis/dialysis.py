"""Reconcile dialysis procedures with the readings charted during them, using wall-clock time."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    expr,
    least,
    try_divide,
)

from wardloom.functions.clock import HOUR, wall_micros
from wardloom.functions.columns import sql_in_list
from wardloom.functions.numbers import round_to_hundredths
from wardloom.functions.text import recode
from wardloom.functions.units import minutes_to_hours
from wardloom.operators.histograms import equal_width_bins
from wardloom.operators.intervals import (
    Intervals,
    Points,
    count_matches,
    join_points_to_intervals,
)
from wardloom.operators.joins import full_outer_join
from wardloom.operators.small import create_local_dataframe
from wardloom.sources.reader import Sources

# Procedure item IDs.
INTERMITTENT_RUN_ITEM = 225441
CONTINUOUS_SESSION_ITEM = 225802

# Chart item IDs.
RUN_OUTPUT_ITEM = 226499
FLUID_REMOVED_ITEM = 226457
DIALYSATE_FLOW_ITEM = 224154

# Values are clipped to these bounds so that outliers do not dominate the histogram range.
HISTOGRAM_UPPER_BOUNDS = {FLUID_REMOVED_ITEM: 1000.0, DIALYSATE_FLOW_ITEM: 6000.0}


@dataclass(frozen=True)
class ProcedureReadingPair:
    """A procedure item, the reading item expected during it, and the time buffer allowed when matching them."""

    procedure_item: int
    reading_item: int
    buffer_hours: int

    def procedures(self, sources: Sources) -> Intervals:
        events = sources["procedureevents"].filter(f"itemid = {self.procedure_item}")
        buffer = self.buffer_hours * HOUR
        return Intervals(
            events.select(
                "hadm_id", "orderid", "starttime", "endtime", "value", "valueuom"
            ),
            wall_micros("starttime") - buffer,
            wall_micros("endtime") + buffer,
        )

    def readings(self, sources: Sources) -> Points:
        events = sources["chartevents"].filter(f"itemid = {self.reading_item}")
        return Points(
            events.select("hadm_id", "charttime", "valuenum"), wall_micros("charttime")
        )

    def distinct_readings(self, sources: Sources) -> Points:
        """Return deduplicated readings, with the number of occurrences in ``copies``."""
        readings = self.readings(sources)
        return Points(
            readings.rows.groupBy(*readings.rows.columns).agg(
                count("*").alias("copies")
            ),
            readings.at,
        )

    def join(self, sources: Sources, how: str = "inner", salts: int = 1) -> DataFrame:
        """Join readings to the procedure intervals that contain them. Inner joins also work stream-to-stream."""
        return join_points_to_intervals(
            self.readings(sources),
            self.procedures(sources),
            ["hadm_id"],
            how,
            salts=salts,
        )

    def procedures_without_reading(self, sources: Sources) -> DataFrame:
        match_counts = count_matches(
            self.distinct_readings(sources), self.procedures(sources), ["hadm_id"]
        )
        return match_counts.filter("span IS NOT NULL AND matches = 0").select(
            "hadm_id", "span.*"
        )


RUN_OUTPUT_PAIR = ProcedureReadingPair(
    INTERMITTENT_RUN_ITEM, RUN_OUTPUT_ITEM, buffer_hours=0
)
SESSION_FLUID_PAIR = ProcedureReadingPair(
    CONTINUOUS_SESSION_ITEM, FLUID_REMOVED_ITEM, buffer_hours=1
)
RUN_FLUID_PAIR = ProcedureReadingPair(
    INTERMITTENT_RUN_ITEM, FLUID_REMOVED_ITEM, buffer_hours=1
)
SESSION_FLOW_PAIR = ProcedureReadingPair(
    CONTINUOUS_SESSION_ITEM, DIALYSATE_FLOW_ITEM, buffer_hours=1
)


def hemodialysis_output_rates(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Join each output reading to its intermittent run and compute the output per hour of that run."""
    matched = RUN_OUTPUT_PAIR.join(Sources.of(spark, source)).select(
        "orderid",
        "hadm_id",
        "charttime",
        minutes_to_hours("value", "valueuom").alias("run_hours"),
        col("valuenum").alias("output"),
    )
    return matched.withColumn(
        "output_per_hour", round_to_hundredths(try_divide("output", "run_hours"))
    )


def match_crrt_readings(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Match continuous sessions to their fluid readings, keeping unmatched rows from both sides."""
    sources = Sources.of(spark, source)
    readings = SESSION_FLUID_PAIR.join(sources, "left").selectExpr(
        "*", "if(orderid IS NULL, 'reading_only', 'both') AS presence"
    )
    sessions = SESSION_FLUID_PAIR.procedures_without_reading(sources).selectExpr(
        "*", "'session_only' AS presence"
    )
    return readings.unionByName(sessions, allowMissingColumns=True).select(
        "hadm_id",
        "orderid",
        "starttime",
        "endtime",
        "charttime",
        "valuenum",
        "presence",
    )


def unmatched_dialysis_records(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Return intermittent runs with no output reading, and output readings that match no run."""
    sources = Sources.of(spark, source)
    runs = RUN_OUTPUT_PAIR.procedures_without_reading(sources).selectExpr(
        "'run' AS kind",
        "hadm_id",
        "orderid",
        "starttime AS from_time",
        "endtime AS to_time",
        "value AS value_number",
    )
    readings = RUN_OUTPUT_PAIR.join(sources, "left_anti").selectExpr(
        "'reading' AS kind",
        "hadm_id",
        "charttime AS from_time",
        "charttime AS to_time",
        "valuenum AS value_number",
    )
    return runs.unionByName(readings, allowMissingColumns=True)


def compute_match_rates(
    sources: Sources, pairs: Sequence[ProcedureReadingPair]
) -> DataFrame:
    """Return match counts and rates for each procedure/reading pair, scanning each source table once."""
    schema = "procedure_itemid bigint, reading_itemid bigint, buffer_hours int"
    pairs_df = create_local_dataframe(sources.spark, map(astuple, pairs), schema)
    procedures = sources["procedureevents"].join(
        broadcast(pairs_df), expr("itemid = procedure_itemid")
    )
    readings = (
        sources["chartevents"]
        .filter(col("itemid").isin([pair.reading_item for pair in pairs]))
        .groupBy("itemid", "hadm_id", "charttime")
        .agg(count("*").alias("copies"))
        .join(broadcast(pairs_df), expr("itemid = reading_itemid"))
    )
    join_keys = [*pairs_df.columns, "hadm_id"]
    buffer = col("buffer_hours") * HOUR
    intervals = Intervals(
        procedures.select(*join_keys, "orderid", "starttime", "endtime"),
        wall_micros("starttime") - buffer,
        wall_micros("endtime") + buffer,
    )
    match_counts = count_matches(
        Points(readings, wall_micros("charttime")), intervals, join_keys
    )
    # Add a placeholder row per pair so that pairs with no events still appear in the report.
    totals = (
        match_counts.unionByName(pairs_df, allowMissingColumns=True)
        .groupBy(*pairs_df.columns)
        .agg(
            expr("count(span) AS procedures"),
            expr("coalesce(sum(point.copies), 0) AS readings"),
            expr("count(span) FILTER (WHERE matches > 0) AS matched_procedures"),
            expr(
                "coalesce(sum(point.copies) FILTER (WHERE matches > 0), 0) AS matched_readings"
            ),
            expr(
                "coalesce(sum(point.copies) FILTER (WHERE matches > 1), 0) AS multi_matched_readings"
            ),
        )
    )
    return totals.selectExpr(
        "*",
        "try_divide(matched_procedures, procedures) AS procedure_match_rate",
        "try_divide(matched_readings, readings) AS reading_match_rate",
    )


def dialysis_match_rates(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Return match rates for each dialysis type with its own reading, and for intermittent runs with fluid removal."""
    return compute_match_rates(
        Sources.of(spark, source), (RUN_OUTPUT_PAIR, SESSION_FLUID_PAIR, RUN_FLUID_PAIR)
    )


def align_dialysis_series(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Full outer join dialysate flow and fluid removal on hospitalization and time, indicating which is present."""
    events = Sources.of(spark, source)["chartevents"]

    def select_series(itemid: int, alias: str) -> DataFrame:
        return events.filter(f"itemid = {itemid}").selectExpr(
            "hadm_id", "charttime", f"valuenum AS {alias}"
        )

    flow = select_series(DIALYSATE_FLOW_ITEM, "dialysate_rate")
    removal = select_series(FLUID_REMOVED_ITEM, "ultrafiltrate")
    return full_outer_join(flow, removal, ["hadm_id", "charttime"])


def crrt_varying_dialysate(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Return continuous sessions with more than one distinct dialysate flow rate, with counts and min/max rates."""
    sources = Sources.of(spark, source)
    return (
        join_points_to_intervals(
            SESSION_FLOW_PAIR.distinct_readings(sources),
            SESSION_FLOW_PAIR.procedures(sources),
            ["hadm_id"],
        )
        .filter("valuenum IS NOT NULL")
        .groupBy("orderid", "hadm_id")
        .agg(
            F.sum("copies").alias("reading_count"),
            count_distinct("valuenum").alias("rate_count"),
            F.min("valuenum").alias("min_rate"),
            F.max("valuenum").alias("max_rate"),
        )
        .filter("rate_count > 1")
    )


def dialysis_value_histograms(
    spark: SparkSession, source: str | Sources, bins: int = 10
) -> DataFrame:
    """Compute equal-width histograms of fluid removal and dialysate flow, clipping high values."""
    events = Sources.of(spark, source)["chartevents"]
    readings = events.filter(
        f"itemid IN {sql_in_list(HISTOGRAM_UPPER_BOUNDS)} AND valuenum IS NOT NULL"
    )
    clipped = readings.select(
        "itemid",
        least("valuenum", recode("itemid", HISTOGRAM_UPPER_BOUNDS)).alias("value"),
    )
    return equal_width_bins(clipped, ["itemid"], "value", bins, keep_empty=True)
